"""Helpers for validating embeddings and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall
from pyspark.sql.types import IntegralType


def finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and only finite components.

    Rows are deduplicated by id, keeping the vector that sorts first.
    """
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return (
        df.filter(col("vec_id").isNotNull() & is_finite)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def has_integer_embeddings(df: DataFrame) -> bool:
    """Return whether ``embedding`` has an integer element type."""
    return isinstance(df.schema["embedding"].dataType.elementType, IntegralType)


def matrix(
    vectors: pa.ListArray, dim: int | None = None, dtype: type = float
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dim`` (by default, the longest vector's length)."""
    lengths = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(vectors), max(lengths.max(initial=0), dim or 0)), dtype)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return padded[:, :dim]
