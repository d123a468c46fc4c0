"""Run a dependency parser over posts, so that negation scope can be based on syntax instead of word order."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

from postlens.functions.text import or_empty, tokenize
from postlens.language import RUSSIAN, Language
from postlens.operators.items import post_key

# Takes a batch of tokenized posts and returns the index of each token's head. A root is its own head.
Parser = Callable[[list[list[str]]], Sequence[Sequence[int]]]


def parse_posts(
    posts: DataFrame, load_parser: Callable[[], Parser], language: Language = RUSSIAN
) -> DataFrame:
    """Return one dependency tree per post as ``(post_id, heads)``, indexed by token position within the post.

    The parser receives pre-tokenized input, so positions stay aligned. ``load_parser`` runs once per task.
    """

    @pandas_udf("array<int>")
    def parse_heads(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        parse = load_parser()
        for batch in batches:
            texts = [list(tokens) for tokens in batch]
            yield pd.Series(
                [
                    _validate_heads(heads, len(tokens))
                    for tokens, heads in zip(texts, parse(texts), strict=True)
                ]
            )

    words = tokenize(or_empty(col("combined_text")), language)
    return posts.select(*post_key(posts), parse_heads(words).alias("heads"))


def _validate_heads(heads: Sequence[int], num_tokens: int) -> Sequence[int]:
    if len(heads) != num_tokens or (
        num_tokens and not 0 <= min(heads) <= max(heads) < num_tokens
    ):
        raise ValueError(
            f"The parser must give each of {num_tokens} tokens a head among them"
        )
    return heads
