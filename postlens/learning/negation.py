"""Learn to predict a negator's head word from dependency trees, so that negation handling needs no parser.

The tokens around a negator are its **candidates**. A logistic regression scores each on distance, lexical and
punctuation features, and the top-scoring one is the head. Features are hashed into a fixed number of weights, so the
trained model is a native column expression that needs no join, shuffle or Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    exp,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    right,
    signum,
    size,
    struct,
    transform,
    when,
)

from postlens.functions.arrays import array_literal, bind_once
from postlens.functions.text import clean_text, or_empty, split_tokens, token_separators
from postlens.language import RUSSIAN, Language
from postlens.operators.tokens import is_negator
from postlens.sources.tables import literal_table, store_table
from postlens.sources.workspace import Workspace

_SCHEMA = "offsets array<int>, weights array<double>"
_NUM_FEATURES = 2**14
# Offsets that account for a smaller fraction of heads yield no candidates, which limits the model to 1,000 offsets.
_MIN_OFFSET_SHARE = 0.001
# L2 regularization strength, in training examples. Keeps a rare word from outweighing word order.
_PRIOR_STRENGTH = 20
# Token boundary types, from weakest to strongest.
_SPACE, _PAUSE, _FULL_STOP, _EDGE = range(4)


@dataclass(frozen=True)
class HeadModel:
    """Negation head classifier, with candidate ``offsets`` from the negator and hashed feature ``weights``."""

    offsets: tuple[int, ...]
    weights: tuple[float, ...]

    @classmethod
    def train(
        cls, posts: DataFrame, parses: DataFrame, language: Language = RUSSIAN
    ) -> HeadModel:
        """Train on negators whose post has a valid tree in ``parses``. Without any, default to the next word."""
        parsed = posts.join(parses, "post_id").select(
            "heads", _tokenize_with_breaks(col("combined_text"), language).alias("text")
        )
        tokenized, heads = col("text"), col("heads")
        with Workspace(posts.sparkSession, "negators") as workspace:
            positions = when(
                is_valid_tree(heads, size(tokenized["words"])),
                _negator_positions(tokenized, language),
            )
            negators = workspace.store(
                parsed.withColumn("places", positions)
            ).withColumn("at", explode("places"))
            true_offset = get(heads, col("at")) - col("at")
            num_negators = negators.count()
            counts = (
                negators.groupBy(true_offset)
                .count()
                .filter(col("count") >= _MIN_OFFSET_SHARE * num_negators)
            )
            offsets = tuple(sorted({0, 1, *(offset for offset, _ in counts.collect())}))
            if not num_negators:
                return cls(offsets, (0.0,) * _NUM_FEATURES)

            def build_example(offset: Column) -> Column:
                is_head = (offset == true_offset).cast("double")
                return struct(
                    is_head.alias("label"),
                    _hashed_features(tokenized, col("at"), offset).alias("hashes"),
                )

            candidates = negators.select(
                inline(
                    transform(
                        _valid_offsets(tokenized, col("at"), offsets), build_example
                    )
                )
            )
            hashing_tf = HashingTF(
                numFeatures=_NUM_FEATURES, inputCol="hashes", outputCol="features"
            )
            reg_param = _PRIOR_STRENGTH / (num_negators * len(offsets))
            estimator = LogisticRegression(
                regParam=reg_param, standardization=False, fitIntercept=False, tol=1e-4
            )
            model = estimator.fit(hashing_tf.transform(workspace.store(candidates)))
        return cls(offsets, tuple(model.coefficients.toArray().round(3).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table."""
        store_table(literal_table(spark, _SCHEMA, [(self.offsets, self.weights)]), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HeadModel:
        """Load a saved model."""
        return cls(*map(tuple, spark.read.schema(_SCHEMA).parquet(path).first()))

    def heads(self, text: Column, language: Language = RUSSIAN) -> Column:
        """Predict each negator's head, returning ``pos``, ``head_pos``, ``head_word`` and ``probability`` in order.

        A negator may be its own head. Ties go to the candidate nearest to the next word. Each result also includes the
        text's token count as ``tokens``.
        """

        def predict_heads(tokenized: Column) -> Column:
            return transform(
                _negator_positions(tokenized, language),
                lambda pos: self._head(tokenized, pos),
            )

        return bind_once(_tokenize_with_breaks(text, language), predict_heads)

    def _head(self, tokenized: Column, pos: Column) -> Column:
        weights = array_literal(self.weights, "array<double>")

        def add_weight(acc: Column, feature: Column) -> Column:
            # Use the same index that MLlib's HashingTF assigns to an integer.
            return acc + get(weights, pmod(F.hash(feature), lit(len(self.weights))))

        def score_candidate(offset: Column) -> Column:
            prob = 1 / (
                1
                + exp(
                    -aggregate(
                        _hashed_features(tokenized, pos, offset), lit(0.0), add_weight
                    )
                )
            )
            return struct(
                prob.alias("chance"),
                (-F.abs(offset - 1)).alias("nearness"),
                (pos + offset).alias("pos"),
            )

        def select_best(candidates: Column) -> Column:
            best = array_max(candidates)
            total = aggregate(candidates["chance"], lit(0.0), lambda acc, x: acc + x)
            return struct(
                pos.alias("pos"),
                best["pos"].alias("head_pos"),
                get(tokenized["words"], best["pos"]).alias("head_word"),
                (best["chance"] / total).alias("probability"),
                size(tokenized["words"]).alias("tokens"),
            )

        return bind_once(
            transform(_valid_offsets(tokenized, pos, self.offsets), score_candidate),
            select_best,
        )


def is_valid_tree(heads: Column, num_tokens: Column) -> Column:
    """Check that a dependency tree has one head per token and that every head index is in bounds."""
    is_valid = (size(heads) == num_tokens) & forall(
        heads, lambda head: (head >= 0) & (head < num_tokens)
    )
    return coalesce(is_valid, lit(False))


def _tokenize_with_breaks(text: Column, language: Language) -> Column:
    """Tokenize text into a struct of ``words`` and ``breaks``, the boundary type after each token."""

    def classify_separator(sep: Column) -> Column:
        break_type = (
            when(sep.rlike(r"[.!?…\n]"), _FULL_STOP)
            .when(sep.rlike(r"[,;:()—]"), _PAUSE)
            .otherwise(_SPACE)
        )
        return when(sep == " ", _SPACE).otherwise(break_type)

    def tokenize(cleaned: Column) -> Column:
        breaks = transform(token_separators(cleaned, language), classify_separator)
        return struct(
            split_tokens(cleaned, language).alias("words"), breaks.alias("breaks")
        )

    return bind_once(clean_text(or_empty(text)), tokenize)


def _negator_positions(tokenized: Column, language: Language) -> Column:
    return array_compact(
        transform(
            tokenized["words"], lambda word, pos: when(is_negator(word, language), pos)
        )
    )


def _valid_offsets(tokenized: Column, pos: Column, offsets: tuple[int, ...]) -> Column:
    """Return the offsets from the negator at ``pos`` that stay within the token array."""
    return F.filter(
        lit(list(offsets)),
        lambda offset: (pos + offset).between(0, size(tokenized["words"]) - 1),
    )


def _hashed_features(tokenized: Column, pos: Column, offset: Column) -> Column:
    """Build the hashed features of the candidate at ``offset`` from the negator at ``pos``."""
    words = tokenized["words"]
    breaks = tokenized["breaks"]

    def break_after(index: Column) -> Column:
        return when(index.between(0, size(words) - 2), get(breaks, index)).otherwise(
            _EDGE
        )

    def suffix_at(index: Column) -> Column:
        return right(get(words, index), lit(2))

    direction = signum(offset)
    clipped_offset = greatest(least(offset, lit(3)), lit(-2))
    strongest_break_between = array_max(
        F.slice(breaks, least(pos, pos + offset) + 1, F.abs(offset))
    )
    feature_crosses = [
        (offset,),
        (offset, break_after(pos)),
        (clipped_offset, break_after(pos - 1), break_after(pos)),
        (clipped_offset, break_after(pos + offset)),
        (direction, strongest_break_between),
        (clipped_offset, get(words, pos)),
        (clipped_offset, suffix_at(pos + 1)),
        (direction, suffix_at(pos + offset)),
        (direction, get(words, pos + offset)),
    ]
    return array(*(F.hash(lit(i), *cols) for i, cols in enumerate(feature_crosses)))
