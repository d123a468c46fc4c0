"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010), for many short documents.

Each iteration is a Spark job that samples documents, infers their themes (LDA topics) and aggregates the sufficient
statistics. Sampling, initialization and the convergence criterion match ``pyspark.ml.clustering.LDA``, so the same seed
gives the same model. That class infers one document at a time, which is mostly overhead for short documents. Here each
task vectorizes inference over thousands of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import ArrayType, DoubleType

_DOCUMENT_PRIOR = 0.4
_THEME_PRIOR = 0.05
_LEARNING_OFFSET = 1.0
_LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its theme parameters is at most this value.
_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
# Spark's fitted LDA models use this seed for inference, regardless of the training seed.
_INFERENCE_SEED = 1421925485
# Each task sorts a chunk of documents by length, then runs inference in blocks that fit in the CPU cache.
_TERMS_PER_CHUNK = 2**22
_TERMS_PER_BLOCK = 2**16
_SHORT_DOC_TERMS = 32
# monotonically_increasing_id() stores the partition ID above this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class ThemeModel:
    """LDA model for documents whose ``columns`` field is a non-empty list of distinct, small term IDs.

    ``columns`` lists all term IDs in use. In the same order, ``importance`` holds each term's weight in a document, and
    ``matrix`` has one row per term with its weight in each theme.
    """

    columns: np.ndarray
    importance: np.ndarray
    matrix: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        term_ids: np.ndarray,
        importance: np.ndarray,
        count: int,
        steps: int,
        seed: int,
    ) -> ThemeModel:
        """Fit ``count`` themes to materialized documents. Each iteration samples with replacement at fraction 1.0."""
        spark = documents.sparkSession
        num_partitions = documents.rdd.getNumPartitions()
        indexed_docs = documents.select(
            monotonically_increasing_id().alias("row"), "columns"
        )
        rng = spark._jvm.java.util.Random(seed)
        matrix = (
            _sample_initial_values(spark, rng.nextLong(), count * len(term_ids))
            .reshape(count, -1)
            .T
        )
        model = cls(term_ids, importance, matrix)
        num_updates = 0
        for _ in range(steps):
            sampled_docs = indexed_docs.sample(True, 1.0, rng.nextLong())
            if sampled_docs.isEmpty():
                continue
            base_seed = rng.nextLong()
            starts = np.array(
                [
                    _sample_initial_values(spark, base_seed + i, count)
                    for i in range(num_partitions)
                ]
            )
            num_updates += 1
            learning_rate = (_LEARNING_OFFSET + num_updates) ** -_LEARNING_DECAY
            estimate = model._expected_counts(sampled_docs, starts) + _THEME_PRIOR
            model = replace(
                model,
                matrix=(1 - learning_rate) * model.matrix + learning_rate * estimate,
            )
        return model

    def shares(self, documents: DataFrame) -> DataFrame:
        """Replace each document's ``columns`` with its inferred theme distribution, ``shares``."""
        spark = documents.sparkSession
        start = _sample_initial_values(spark, _INFERENCE_SEED, self.matrix.shape[1])
        schema = documents.drop("columns").schema.add("shares", ArrayType(DoubleType()))
        return documents.mapInArrow(
            partial(_infer_theme_mixtures, self._broadcast(spark), start), schema
        )

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the model as plain arrays, which executors can deserialize without this package."""
        return spark.sparkContext.broadcast(
            (self.columns, self.importance, self.matrix)
        )

    def _expected_counts(
        self, sampled_docs: DataFrame, starts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected term-theme counts. Only one partial sum per core is shuffled, at any input size."""
        num_cores = sampled_docs.sparkSession.sparkContext.defaultParallelism
        broadcast_model = self._broadcast(sampled_docs.sparkSession)
        schema = "theme int, counts binary"
        partials = sampled_docs.coalesce(num_cores).mapInArrow(
            partial(_count_themes, broadcast_model, starts), schema
        )
        totals = (
            partials.groupBy("theme")
            .applyInArrow(_merge_counts, schema)
            .toArrow()
            .sort_by("theme")
        )
        broadcast_model.destroy()
        return np.column_stack(
            [np.frombuffer(counts) for counts in totals["counts"].to_pylist()]
        )


class _Inference:
    """Executor-side model state, indexed by term ID, with an extra zero-weight term for padding documents."""

    def __init__(
        self, term_ids: np.ndarray, importance: np.ndarray, matrix: np.ndarray
    ) -> None:
        self.columns = term_ids
        self.padding = int(term_ids.max()) + 1
        self.importance = np.zeros(self.padding + 1)
        self.importance[term_ids] = importance
        self.chances = np.ones((matrix.shape[1], self.padding + 1))
        self.chances.T[term_ids] = _exp_digamma(matrix) / _exp_digamma(
            matrix.sum(axis=0)
        )

    def blocks(
        self, documents: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bucket documents by length and yield each block's row indices and term IDs, padded to equal length."""
        values = documents.flatten().to_numpy()
        lengths = documents.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        order = np.argsort(lengths, kind="stable")
        sorted_lengths, end = lengths[order], len(order)
        while end:
            width = int(sorted_lengths[end - 1])
            begin = max(
                np.searchsorted(sorted_lengths, width * 2 // 3),
                end - max(_TERMS_PER_BLOCK // width, 1),
            )
            indices, end = order[begin:end], begin
            term_ids = values.take(
                offsets[indices, None] + np.arange(width), mode="clip"
            )
            yield indices, np.where(
                np.arange(width) < lengths[indices, None], term_ids, self.padding
            )

    def mixtures(self, block: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Infer each document's Dirichlet parameters over themes, taken at the iteration where it first converges."""
        # Vectorized operations are fastest along the last axis, so put documents there unless they are long.
        term_ids, doc_axis, affinity_fn = (
            (block, -2, _theme_affinity_long)
            if block.shape[1] > _SHORT_DOC_TERMS
            else (block.T, -1, _theme_affinity_short)
        )
        term_probs = self.chances.take(term_ids, axis=1)
        importance = self.importance.take(term_ids)
        gamma = starts.T.copy()
        final_gamma = np.empty_like(starts)
        indices = np.arange(len(block))
        active = np.ones(len(block), bool)
        while len(indices):
            theme_weights = _exp_digamma(gamma)
            prev_gamma = gamma
            gamma = (
                theme_weights * affinity_fn(term_probs, importance, theme_weights)
                + _DOCUMENT_PRIOR
            )
            converged = np.flatnonzero(
                active
                & ~(np.abs(gamma - prev_gamma).sum(axis=0) > _TOLERANCE * len(gamma))
            )
            if not len(converged):
                continue
            final_gamma[indices[converged]], active[converged] = (
                gamma.T[converged],
                False,
            )
            # Dropping converged documents copies the remaining ones, so defer it until enough have converged.
            if np.count_nonzero(active) <= 0.75 * len(active):
                term_probs = term_probs.compress(active, doc_axis)
                importance = importance.compress(active, doc_axis)
                gamma = gamma.compress(active, 1)
                indices = indices[active]
                active = active[active]
        return final_gamma

    def add_uses(
        self,
        counts: np.ndarray,
        block: np.ndarray,
        mixtures: np.ndarray,
        sample_counts: np.ndarray,
    ) -> None:
        """Add the block's expected term counts per theme to ``counts`` in place, weighted by ``sample_counts``."""
        expected = self.chances.take(block, axis=1)
        expected *= _exp_digamma(mixtures).T[:, :, None]
        expected *= (
            self.importance.take(block) * sample_counts[:, None] / expected.sum(axis=0)
        )
        for total, theme_counts in zip(counts, expected):
            total += np.bincount(block.ravel(), theme_counts.ravel(), len(total))


def _theme_affinity_short(
    chances: np.ndarray, importance: np.ndarray, themes: np.ndarray
) -> np.ndarray:
    """Compute each document's affinity for each theme, with ``chances`` shaped (theme, term, document)."""
    return np.einsum(
        "twd,wd->td", chances, importance / np.einsum("twd,td->wd", chances, themes)
    )


def _theme_affinity_long(
    chances: np.ndarray, importance: np.ndarray, themes: np.ndarray
) -> np.ndarray:
    """Like :func:`_theme_affinity_short`, with ``chances`` shaped (theme, document, term)."""
    matrices = chances.swapaxes(0, 1)
    ratios = importance / (themes.T.copy()[:, None] @ matrices)[:, 0]
    return (matrices @ ratios[:, :, None])[:, :, 0].T


def _count_themes(
    shared: Broadcast, starts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    inference = _Inference(*shared.value)
    counts = np.zeros_like(inference.chances)
    for chunk in _rechunk_batches(batches):
        row_ids, first_idx, sample_counts = np.unique(
            chunk["row"].to_numpy(), return_index=True, return_counts=True
        )
        for indices, block in inference.blocks(chunk["columns"].take(first_idx)):
            mixtures = inference.mixtures(block, starts[row_ids[indices] >> _ROW_BITS])
            inference.add_uses(counts, block, mixtures, sample_counts[indices])
    serialized_counts = [
        theme_counts.tobytes() for theme_counts in counts[:, inference.columns]
    ]
    yield pa.record_batch(
        {
            "theme": pa.array(range(len(serialized_counts)), pa.int32()),
            "counts": serialized_counts,
        }
    )


def _merge_counts(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(counts.as_buffer()) for counts in parts["counts"])
    return pa.table({"theme": parts["theme"][:1], "counts": [total.tobytes()]})


def _infer_theme_mixtures(
    shared: Broadcast, start: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    inference = _Inference(*shared.value)
    for chunk in _rechunk_batches(batches):
        mixtures = np.tile(start, (chunk.num_rows, 1))
        for indices, block in inference.blocks(chunk["columns"]):
            mixtures[indices] = inference.mixtures(block, mixtures[indices])
        shares = (mixtures / mixtures.sum(axis=1, keepdims=True)).ravel()
        distributions = pa.ListArray.from_arrays(
            np.arange(0, len(shares) + 1, len(start), dtype=np.int32), shares
        )
        yield chunk.drop_columns("columns").append_column("shares", distributions)


def _rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_terms = [], 0
    for batch in batches:
        buffer.append(batch)
        num_terms += len(batch["columns"].flatten())
        if num_terms >= _TERMS_PER_CHUNK:
            yield pa.concat_batches(buffer)
            buffer, num_terms = [], 0
    if num_terms:
        yield pa.concat_batches(buffer)


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(values))`` using six recurrence steps, combined in pairs, and the asymptotic series."""
    product = values * (values + 5)
    shifted = values + 6
    inverse = 1 / shifted
    inverse_sq = inverse * inverse
    exponent = inverse_sq / -12
    for coefficient in (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        exponent += coefficient
        exponent *= inverse_sq
    exponent -= 0.5 * inverse + (2 * values + 5) * (
        1 / product + 1 / (product + 4) + 1 / (product + 6)
    )
    # Spark's digamma shifts its argument to 49 or more and underestimates by this much. Match it for equal weights.
    exponent -= (
        1
        / 60
        / np.square(np.square(np.maximum(values, values - np.floor(values) + 49)))
    )
    return shifted * np.exp(exponent)


def _sample_initial_values(spark: SparkSession, seed: int, count: int) -> np.ndarray:
    """Sample gamma-distributed values near 1, using the same random generator as Spark's LDA."""
    jvm = spark._jvm
    # Py4J passes a small seed as an int, which seeds differently from a long, so pass the long's two 32-bit halves.
    seed_array = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_array[0], seed_array[1] = np.frombuffer(
        (seed % 2**64).to_bytes(8, "big"), ">i4"
    ).tolist()
    distributions = jvm.breeze.stats.distributions
    rng = distributions.RandBasis(
        jvm.org.apache.commons.math3.random.MersenneTwister(seed_array)
    )
    samples = distributions.Gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, rng).sample(
        count
    )
    return np.array(samples.mkString(" ").split(), float)
