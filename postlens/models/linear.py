"""A linear sentiment model, stored as a table of term weights and applied with a join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit

from postlens.functions.numbers import or_zero
from postlens.functions.sentiment import ClassScores
from postlens.functions.text import split_terms
from postlens.operators.items import (
    explode_items,
    sum_items,
    sum_per_post,
    explode_posts,
)
from postlens.operators.lookup import join_lookup
from postlens.sources.tables import SCHEMAS

# Maximum input length, in terms, that the pretrained models were trained with.
MODEL_INPUT_LIMIT = 512
# The (negative, neutral, positive) logits of a text with no known terms: just enough to classify it as neutral.
DEFAULT_BIAS = (0.0, 0.0625, 0.0)
WEIGHT_COLUMNS = ("w_neg", "w_neu", "w_pos")


def model_input(text: Column, max_terms: int | None = MODEL_INPUT_LIMIT) -> Column:
    """Split a text into terms, truncating to ``max_terms`` if it is set."""
    terms = split_terms(text)
    return terms if max_terms is None else F.slice(terms, 1, max_terms)


@dataclass(frozen=True)
class LinearModel:
    """A bag-of-words model whose logits are a bias plus the sum of a text's term weights.

    Every occurrence of a term counts, and out-of-vocabulary terms are ignored. ``weights`` has the columns
    ``(token, w_neg, w_neu, w_pos)``. Set ``max_terms=None`` to disable truncation.
    """

    weights: DataFrame
    bias: tuple[float, float, float] = DEFAULT_BIAS
    max_terms: int | None = MODEL_INPUT_LIMIT

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        location: str,
        max_terms: int | None = MODEL_INPUT_LIMIT,
    ) -> LinearModel:
        """Load a model from a Parquet table of weights."""
        return cls(
            spark.read.schema(SCHEMAS["token_weights"]).parquet(location),
            max_terms=max_terms,
        )

    def with_logits(
        self,
        posts: DataFrame,
        text_column: str = "processed_text",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``logit_neg``, ``logit_neu`` and ``logit_pos`` to posts. ``post_id`` must be unique."""
        return sum_weights(
            posts,
            model_input(col(text_column), self.max_terms),
            self.weights,
            keep,
            self.bias,
        )

    def with_weights(self, tokens: DataFrame, term_column: str) -> DataFrame:
        """Join the weights on ``term_column``. Out-of-vocabulary terms get null weights."""
        return join_lookup(
            tokens,
            term_column,
            self.weights.select(col("token").alias(term_column), *WEIGHT_COLUMNS),
        )

    def logits_of(self, weighted_terms: Column) -> ClassScores:
        """Compute a text's logits from an ordered array of structs holding each term's weights."""
        terms = (
            weighted_terms
            if self.max_terms is None
            else F.slice(weighted_terms, 1, self.max_terms)
        )
        sums = (
            aggregate(terms[name], lit(0.0), lambda acc, x: acc + or_zero(x))
            for name in WEIGHT_COLUMNS
        )
        return ClassScores(
            *(total + class_bias for total, class_bias in zip(sums, self.bias))
        )


def sum_weights(
    posts: DataFrame,
    tokens: Column,
    weights: DataFrame,
    keep: Sequence[str] | None = None,
    bias: tuple[float, float, float] = (0.0, 0.0, 0.0),
) -> DataFrame:
    """Add each post's ``logit_*`` columns: the bias plus the weights of its ``tokens``, summed before any shuffle.

    When all columns are retained, the input should already be partitioned by post. When ``keep`` lists a few narrow
    columns, only one small row per post is shuffled, without the text.
    """
    if keep is None:
        summed = sum_per_post(
            join_lookup(explode_posts(posts, tokens, "token"), "token", weights),
            *WEIGHT_COLUMNS,
        )
    else:
        exploded = explode_items(
            posts.select(*keep, tokens.alias("items")),
            col("items"),
            "token",
            keep_empty=True,
        )
        summed = sum_items(
            join_lookup(exploded, "token", weights), keep, *WEIGHT_COLUMNS
        )
    logits = ClassScores(
        *(
            or_zero(col(name)) + class_bias
            for name, class_bias in zip(WEIGHT_COLUMNS, bias)
        )
    )
    return summed.withColumns(logits.named("logit")).drop(*WEIGHT_COLUMNS)
