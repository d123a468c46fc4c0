"""Extend the lemma dictionary, or induce one from scratch, so that all inflected forms match their keywords."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, substring, when

from postlens.functions.numbers import or_zero
from postlens.learning.inflection import InflectionModel
from postlens.learning.paradigms import Paradigms
from postlens.operators.tokens import form_counts
from postlens.sources.tables import store_table, table_path
from postlens.sources.wordlists import TERM_KINDS, WordLists
from postlens.sources.workspace import Workspace

_FOLDS = 5


def is_held_out(word: Column) -> Column:
    """Return whether a word is in the holdout set. Splitting on the first three letters keeps its forms together."""
    return sum(F.ascii(substring(word, pos, 1)) for pos in (1, 2, 3)) % _FOLDS == 0


def complete_dictionary(
    posts: DataFrame, word_lists: WordLists, output_dir: str
) -> DataFrame:
    """Train an inflection model on 80% of the dictionary and the words in ``combined_text``, then predict lemmas.

    Writes to ``output_dir`` the ``model`` for unseen words, ``lemmas.parquet`` with all existing entries plus a
    predicted entry for every other word in the posts, the ``accuracy`` on the 20% holdout set, and the ``guesses``.

    Returns each word in the posts or the holdout set with its ``origin`` (``dictionary``, ``held_out`` or
    ``unknown``), its ``occurrences``, the model's ``guess``, and its ``lemma`` in the completed dictionary.
    """
    in_dictionary = col("lemma").isNotNull()
    held_out = is_held_out(col("word"))
    origin = (
        when(~in_dictionary, "unknown")
        .when(held_out, "held_out")
        .otherwise("dictionary")
    )
    with Workspace(posts.sparkSession, "vocabulary") as workspace:
        vocab = workspace.store(form_counts(posts, word_lists))
        model = InflectionModel.learn(
            word_lists.lemmas.filter(~held_out), vocab, f"{output_dir}/model"
        )
        words = workspace.store(
            vocab.join(word_lists.lemmas, "word", "full").filter(
                col("occurrences").isNotNull() | held_out
            )
        )
        annotated = words.join(model.guess(words), "word").withColumns(
            {
                "origin": origin,
                "occurrences": or_zero(col("occurrences")),
                "lemma": coalesce("lemma", "guess"),
            }
        )
        predictions = store_table(annotated, f"{output_dir}/guesses")
    new_entries = predictions.filter(col("origin") == "unknown").select("word", "lemma")
    store_table(
        word_lists.lemmas.unionByName(new_entries), table_path(output_dir, "lemmas")
    )
    store_table(
        _accuracy(predictions.filter(col("origin") == "held_out")),
        f"{output_dir}/accuracy",
    )
    return predictions.select("word", "origin", "occurrences", "guess", "lemma")


def build_vocabulary(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each ``word`` to lemmatise with its ``occurrences``, setting ``is_lemma`` if it is in any term list."""
    membership_checks = (
        word_lists.holds(name, col("word"))
        for name in (*TERM_KINDS, *word_lists.topics)
    )
    return form_counts(posts, word_lists).withColumn(
        "is_lemma", reduce(or_, membership_checks)
    )


def induce_dictionary(
    posts: DataFrame, word_lists: WordLists, output_dir: str
) -> DataFrame:
    """Lemmatise every word in ``combined_text`` using paradigms learned from the posts.

    Writes to ``output_dir`` the ``paradigms``, ``lemmas.parquet`` with one entry per word, and an inflection ``model``
    for unseen words. The existing dictionary, which may be empty, is used only to measure ``agreement``.

    Returns the stored ``words``, each with its ``occurrences``, its ``lemma`` and the number of observed ``forms``.
    """
    spark = posts.sparkSession
    with Workspace(spark, "vocabulary") as workspace:
        vocab = workspace.store(build_vocabulary(posts, word_lists))
        paradigms = Paradigms.learn(vocab)
        words = store_table(paradigms.lemmatize(vocab), f"{output_dir}/words")
    paradigms.save(spark, f"{output_dir}/paradigms")
    store_table(words.select("word", "lemma"), table_path(output_dir, "lemmas"))
    InflectionModel.learn(words.select("word", "lemma"), words, f"{output_dir}/model")
    store_table(
        _dictionary_agreement(words, word_lists.lemmas), f"{output_dir}/agreement"
    )
    return words


def _dictionary_agreement(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row of word-level and token-level lemma agreement for the words found in the dictionary."""
    matched_words = words.join(dictionary.withColumnRenamed("lemma", "listed"), "word")
    is_match = (col("lemma") == col("listed")).cast("int")
    return matched_words.agg(
        count("*").alias("listed_words"),
        avg(is_match).alias("word_agreement"),
        (F.sum(is_match * col("occurrences")) / F.sum("occurrences")).alias(
            "token_agreement"
        ),
        avg((col("word") == col("listed")).cast("int")).alias("unchanged_agreement"),
    )


def _accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model, the suffix-only baseline and the identity baseline."""
    predictors = {
        "accuracy": "guess",
        "ending_accuracy": "guess_by_ending",
        "unchanged_accuracy": "word",
    }
    metrics = (
        avg((col(column) == col("lemma")).cast("int")).alias(name)
        for name, column in predictors.items()
    )
    return predictions.agg(count("*").alias("held_out_words"), *metrics)
