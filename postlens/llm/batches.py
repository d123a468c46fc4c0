"""Utilities for passing Arrow batches to vectorised code in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

# Vectorised code needs tens of bytes of working memory per byte of text.
SLICE_BYTES = 2**20


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, with its code, to the Python workers. Each worker caches it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to whole texts, about ``slice_bytes`` at a time, with the matching rows of ``extra_cols``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in text_slices(columns[0], slice_bytes):
                yield func(*(column[row_slice] for column in columns))
            # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
            pa.default_memory_pool().release_unused()

    # The UDF is deterministic. The flag only stops Spark from evaluating it a second time inside a filter.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        struct(text, *extra_cols)
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices containing about ``slice_bytes`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return key_run_slices((np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes)


def key_run_slices(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows with equal keys."""
    return [
        slice(*pair)
        for pair in pairwise(
            [*np.flatnonzero(key_change_mask(*keys)).tolist(), len(keys[0])]
        )
    ]


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever any key differs from the previous row."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def column(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Return the named column as a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


CellFunction = Callable[
    [pa.RecordBatch, Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]
]


def map_cells(df: DataFrame, func: CellFunction, schema: str) -> DataFrame:
    """Call ``func`` per ``cell`` with its build rows as one batch and its probe rows (flagged ``visitor``) as a stream.

    Only the build side has to fit in memory, so only its row count needs to be bounded.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[run]
            for batch in batches
            for run in key_run_slices(column(batch, "cell"), column(batch, "visitor"))
        )
        for _, cell_chunks in groupby(
            chunks, key=lambda chunk: chunk["cell"][0].as_py()
        ):
            build_batches, probe_batches = [], ()
            for chunk in cell_chunks:
                if chunk["visitor"][0].as_py():
                    probe_batches = chain([chunk], cell_chunks)
                    break
                build_batches.append(chunk)
            if build_batches:
                yield from func(pa.concat_batches(build_batches), probe_batches)

    return (
        df.repartition("cell")
        .sortWithinPartitions("cell", "visitor")
        .mapInArrow(process_partition, schema)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``size`` rows."""
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )
