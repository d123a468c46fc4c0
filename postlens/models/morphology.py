"""Build a lemma dictionary with a morphological analyser.

The analyser lemmatises words without context, so each distinct word needs to be analysed only once. Any number of
posts can then be lemmatised with a join.
"""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from postlens.operators.tokens import form_counts
from postlens.sources.wordlists import WordLists

Analyser = Callable[[str], str | None]

# Maps each Russian lemma suffix to the inflectional suffixes that unambiguously reduce to it.
_NORMAL_ENDINGS = {
    "ый": ("ого", "ому", "ыми", "ая", "ую", "ое", "ые", "ым", "ых"),
    "ать": ("аешь", "аете", "ает", "аем", "ают", "али", "аю", "ал"),
    "ить": ("ишь", "или", "ит", "ят", "ил"),
    "а": ("ами", "ой"),
    "": ("ом", "ов"),
}
_MIN_STEM_LENGTH = 3


def lemma_dictionary(
    posts: DataFrame,
    word_lists: WordLists,
    load_analyser: Callable[[], Analyser],
    known: DataFrame | None = None,
) -> DataFrame:
    """Return ``(word, lemma)`` for each word in the posts that needs a lemma. Unrecognised words map to themselves.

    ``load_analyser`` runs once per task. Given a ``known`` dictionary, only new words are analysed and added to it.
    """
    words = form_counts(posts, word_lists)
    if known is None:
        return analyse_words(words, load_analyser)
    return known.unionByName(
        analyse_words(words.join(known, "word", "left_anti"), load_analyser)
    )


def analyse_words(words: DataFrame, load_analyser: Callable[[], Analyser]) -> DataFrame:
    """Return each ``word`` with its ``lemma``, falling back to the word itself if the analyser finds none."""

    @pandas_udf("string")
    def lemmatise(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        analyse = load_analyser()
        for batch in batches:
            yield batch.map(lambda word: analyse(word) or word)

    return words.select("word", lemmatise("word").alias("lemma"))


def load_ending_rules() -> Analyser:
    """Return a heuristic, dependency-free analyser that replaces the longest matching inflectional suffix."""
    rules = {
        suffix: lemma_suffix
        for lemma_suffix, suffixes in _NORMAL_ENDINGS.items()
        for suffix in suffixes
    }
    max_suffix_length = max(map(len, rules))

    def analyse(word: str) -> str | None:
        split_points = range(
            max(_MIN_STEM_LENGTH, len(word) - max_suffix_length), len(word)
        )
        return next(
            (word[:i] + rules[word[i:]] for i in split_points if word[i:] in rules),
            None,
        )

    return analyse
