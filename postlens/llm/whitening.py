"""PCA whitening: centre embeddings and scale their principal components to unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    floor,
    forall,
    get,
    isnotnull,
    transform,
    when,
)

from postlens.llm.batches import broadcast_model, to_struct_array
from postlens.llm.covariance import Centre, covariance, max_abs
from postlens.llm.frames import with_struct_fields
from postlens.llm.vectors import has_integer_embeddings, matrix
from postlens.sources.tables import literal_table, store_table

# Quantization is fine enough to preserve float32 precision for a typical component of a unit vector.
DEFAULT_STEPS = 2**24

_RESULT = "struct<whitened: array<double>, deviation: long>"
_FIT_SCHEMA = (
    "vectors long, sums array<decimal(38, 0)>, total_variance double, steps long"
)
_AXES_SCHEMA = "component int, variance double, axis array<double>"


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model: the mean and leading principal ``axes`` (one per matrix column) of ``embedding``.

    Sums are computed over integers to keep them exact. Integer vectors are used as is; other types are first quantized
    by rounding down to multiples of ``1 / steps``. A vector is **valid** unless it is null or has a component that is
    null, non-finite, or overflows 64 bits after scaling. Shorter vectors are zero-padded.
    """

    centre: Centre
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    steps: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        components: int | None = None,
        steps: int = DEFAULT_STEPS,
    ) -> Whitening:
        """Fit on all valid vectors, including duplicates, in two passes that shuffle only aggregates.

        Axes are sorted by descending variance and signed so that their largest-magnitude entry is positive. Ties keep
        the eigensolver's order, which is deterministic. Zero-variance directions cannot be scaled and are dropped, so
        there may be fewer than ``components`` axes, and none if the input is empty or all vectors are identical.
        """
        if steps < 1 or (components is not None and components < 1):
            raise ValueError("components and steps must be positive")
        steps = 1 if has_integer_embeddings(vectors) else steps
        valid_vectors = _valid_quantized_vectors(vectors, steps)
        centre = Centre.of(valid_vectors)
        cov_matrix = covariance(valid_vectors, centre)
        variances, axes = np.linalg.eigh(cov_matrix)
        tolerance = variances.max(initial=0) * len(variances) * np.finfo(float).eps
        top_idx = np.flatnonzero(variances > tolerance)[::-1][:components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_idx]]
        return cls(
            centre,
            axes[:, top_idx] * signs,
            variances[top_idx],
            float(cov_matrix.trace()),
            steps,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly, so that future vectors are projected into the same space."""
        fit_row = (
            self.centre.count,
            self.centre.sums.tolist(),
            self.total_variance,
            self.steps,
        )
        axis_rows = zip(
            range(1, len(self.variances) + 1),
            self.variances,
            np.ascontiguousarray(self.axes.T),
        )
        store_table(literal_table(spark, _AXES_SCHEMA, axis_rows), f"{path}/axes")
        store_table(literal_table(spark, _FIT_SCHEMA, [fit_row]), f"{path}/fit")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a saved model."""
        fit_row = spark.read.schema(_FIT_SCHEMA).parquet(f"{path}/fit").first()
        axes_table = (
            spark.read.schema(_AXES_SCHEMA)
            .parquet(f"{path}/axes")
            .toArrow()
            .sort_by("component")
        )
        centre = Centre(
            fit_row.vectors, np.array([int(total) for total in fit_row.sums], object)
        )
        axes = matrix(axes_table["axis"].combine_chunks(), len(fit_row.sums)).T
        return cls(
            centre,
            axes,
            axes_table["variance"].to_numpy(),
            fit_row.total_variance,
            fit_row.steps,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add ``whitened`` (one coordinate per axis) and ``deviation``; both are null for invalid vectors.

        ``deviation`` is an outlier score: the exact squared norm of ``n * (vector - mean)`` in quantized units, or null
        if it overflows 64 bits. Components beyond the fitted dimension are ignored. No shuffle is required.
        """
        model = broadcast_model(vectors.sparkSession, self)

        @arrow_udf(_RESULT)
        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(model.value._project, batches)

        # The UDF is deterministic. Marking it nondeterministic only stops Spark from re-evaluating it in a filter.
        return with_struct_fields(
            vectors,
            project.asNondeterministic()(get(_quantize(vectors, self.steps), 0)),
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        whitened = self.apply(vectors.select("embedding")).select(
            col("whitened").alias("embedding")
        )
        valid_vectors = _valid_quantized_vectors(whitened, DEFAULT_STEPS)
        cov_matrix = (
            covariance(valid_vectors, Centre.of(valid_vectors)) / DEFAULT_STEPS**2
        )
        return float(np.abs(cov_matrix - np.eye(len(cov_matrix))).max(initial=0))

    def _project(self, vectors: pa.ListArray) -> pa.StructArray:
        count = max(self.centre.count, 1)
        remainders = self.centre.remainders.astype(np.int64)
        shifted = self.centre.offsets(vectors.fill_null([]))
        is_invalid = vectors.is_null()
        whitened = (shifted.astype(float) - remainders / count) @ (
            self.axes / np.sqrt(self.variances)
        )
        list_offsets = pa.array(
            np.arange(len(vectors) + 1) * len(self.variances), pa.int32()
        )

        fits_int64 = (count * (max_abs(shifted) + 1)) ** 2 * shifted.shape[1] < 2**63
        deviations = (
            (shifted.astype(np.int64 if fits_int64 else object) * count - remainders)
            ** 2
        ).sum(axis=1)
        null_mask = is_invalid.to_numpy(zero_copy_only=False) | (
            deviations >= 2**63
        ).astype(bool)
        return to_struct_array(
            whitened=pa.ListArray.from_arrays(
                list_offsets, whitened.ravel(), mask=is_invalid
            ),
            deviation=pa.array(
                np.where(null_mask, 0, deviations).astype(np.int64), mask=null_mask
            ),
        )


def _valid_quantized_vectors(vectors: DataFrame, steps: int) -> DataFrame:
    return vectors.select(explode(_quantize(vectors, steps)).alias("vector"))


def _quantize(vectors: DataFrame, steps: int) -> Column:
    """Return a single-element array holding the quantized embedding, or an empty array if it is invalid."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * steps
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    if has_integer_embeddings(vectors) and steps == 1:
        quantized = col("embedding").cast("array<long>")
    else:
        quantized = transform("embedding", quantize_component)
    return F.filter(array(quantized), lambda vector: forall(vector, isnotnull))
