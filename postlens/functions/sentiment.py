"""Expressions that derive sentiment labels from model logits and post tags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, greatest, size, when

from postlens.functions import tags
from postlens.functions.arrays import or_empty_array

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
# Listed in tie-breaking order.
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)
# Maps column suffixes, as in ``w_neg`` or ``p_pos``, to labels.
LABEL_BY_SUFFIX = {"neg": NEGATIVE, "neu": NEUTRAL, "pos": POSITIVE}

# Tags that boost the positive or negative score. Strong exclamation always counts as positive.
POSITIVE_BOOSTS = (tags.EMO_POS, tags.SLANG_POS, tags.EXCLAM_STRONG)
NEGATIVE_BOOSTS = (tags.EMO_NEG, tags.SLANG_NEG, tags.PROFANITY)


class ClassScores(NamedTuple):
    """One column per sentiment class, holding logits, probabilities or blended scores."""

    neg: Column
    neu: Column
    pos: Column

    @classmethod
    def of(cls, prefix: str) -> ClassScores:
        """Build scores from the columns ``<prefix>_neg``, ``<prefix>_neu`` and ``<prefix>_pos``."""
        return cls(*(col(f"{prefix}_{suffix}") for suffix in cls._fields))

    def named(self, prefix: str) -> dict[str, Column]:
        """Return the scores keyed by the column names that :meth:`of` reads."""
        return {f"{prefix}_{suffix}": score for suffix, score in self._asdict().items()}

    def normalized(self) -> ClassScores:
        """Normalize the scores to sum to 1."""
        total = self.pos + self.neg + self.neu
        return ClassScores(*(score / total for score in self))

    def softmax(self) -> ClassScores:
        """Convert logits to probabilities, subtracting the maximum first to avoid overflow."""
        max_logit = greatest(*self)
        return ClassScores(*(exp(logit - max_logit) for logit in self)).normalized()

    def label(self) -> Column:
        """Return the highest-scoring class, breaking ties in favor of positive, then neutral."""
        return (
            when(self.pos >= greatest(self.neu, self.neg), POSITIVE)
            .when(self.neu >= self.neg, NEUTRAL)
            .otherwise(NEGATIVE)
        )

    def confidence(self) -> Column:
        """Return the highest score, rounded to four decimal places."""
        return F.round(greatest(*self), 4)


@dataclass(frozen=True)
class Blend:
    """Weights for blending model probabilities with per-tag boosts. Only their ratio matters."""

    model_weight: float = 0.8
    boost_weight: float = 0.02

    def __post_init__(self) -> None:
        if self.model_weight <= 0 or self.boost_weight < 0:
            raise ValueError(
                "model_weight must be positive and boost_weight must not be negative"
            )

    def scores(
        self, probabilities: ClassScores, boost_pos: Column, boost_neg: Column
    ) -> ClassScores:
        """Return the blended scores, normalized to sum to 1."""
        return ClassScores(
            neg=self.model_weight * probabilities.neg + self.boost_weight * boost_neg,
            neu=self.model_weight * probabilities.neu,
            pos=self.model_weight * probabilities.pos + self.boost_weight * boost_pos,
        ).normalized()


DEFAULT_BLEND = Blend()


def count_tags(post_tags: Column, target_tags: Sequence[str]) -> Column:
    """Count a post's tags that are in ``target_tags``, including duplicates."""
    return size(
        F.filter(or_empty_array(post_tags), lambda tag: tag.isin(*target_tags))
    ).cast("long")


def has_sentiment(label: str) -> Column:
    """Check whether a scored post has the given sentiment."""
    return col("sentiment") == label


def count_sentiment(label: str) -> Column:
    """Return an aggregate counting posts with the given sentiment, aliased to ``label``."""
    return count_if(has_sentiment(label)).alias(label)
