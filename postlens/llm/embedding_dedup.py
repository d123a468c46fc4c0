"""Near-duplicate detection for embeddings, using an exact range join on angular distance.

Each vector is assigned to the cell of its nearest pivot, where it is a resident. If two vectors are within the radius,
the triangle inequality puts each at most two radii farther from the other's pivot than from its own, so only vectors
within that bound are replicated to another cell, as visitors. Cells are then joined independently. The savings depend
on the data: vectors with no cluster structure are replicated to most cells, and no exact method avoids comparing them.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    exists,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    xxhash64,
)

from postlens.functions.numbers import or_zero
from postlens.llm.batches import (
    column,
    iter_chunks,
    to_list_array,
    map_cells,
    sizes_to_offsets,
)
from postlens.llm.components import connected_components, merge_components
from postlens.llm.frames import presample
from postlens.llm.hot_keys import salted_join
from postlens.llm.vectors import finite_vectors, matrix
from postlens.sources.workspace import Workspace, materialize

_ROWS_PER_CHUNK = 256
_PRODUCTS_PER_CHUNK = 2**22
_COMPONENTS_PER_CELL = 2**22
_MIN_CELL_ROWS = 4096
# Keeps the prefilters from dropping matches due to rounding errors. The final cosine comparison uses no tolerance.
_TOLERANCE = 1e-6


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    cell_rows: int | None = None,
    max_pivots: int = 4096,
) -> DataFrame:
    """Group near-duplicates, returning one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine similarity of at least ``min_cosine``. ``component_id`` is the
    smallest id in the connected component, and that vector is kept. ``cell_rows`` is the target cell size and defaults
    to as many vectors as memory and cores allow. Cells of 1.5 times that size or more are split into blocks. Neither
    ``cell_rows`` nor ``max_pivots``, which caps the pivot sample, affects the result. Identical vectors are
    deduplicated before comparison, and pairs are counted within tasks and never materialized.

    Null vectors, zero vectors and vectors with a null or non-finite element match nothing. Shorter vectors are
    zero-padded. Duplicate ids count once, rows with a null id are dropped, and other columns are ignored. Empty input
    returns no rows.
    """
    if (
        not -1 <= min_cosine <= 1
        or (cell_rows is not None and cell_rows < 1)
        or max_pivots < 1
    ):
        raise ValueError(
            "min_cosine must lie between -1 and 1, and cell_rows and max_pivots must be positive"
        )
    with Workspace(vectors.sparkSession, "embedding-links") as workspace:
        valid_vectors = workspace.store(
            finite_vectors(vectors).filter(exists("embedding", lambda x: x != 0))
        )
        points = workspace.store(
            valid_vectors.groupBy("embedding").agg(
                F.min("vec_id").alias("node"), count("*").alias("copies")
            )
        )
        join_cell = partial(_join_cell, min_cosine=min_cosine)
        cells = _partition_into_cells(
            points, math.acos(min_cosine), cell_rows, max_pivots, workspace
        )
        edges = workspace.store(
            map_cells(cells, join_cell, "node long, other long, links long")
        )

        degrees = workspace.store(
            edges.groupBy("node").agg(F.sum("links").alias("links"))
        )
        roots = connected_components(edges.select("node", "other"), workspace)
        matched = points.join(degrees, "node", "left").filter(
            (col("links") > 0) | (col("copies") > 1)
        )
        dupes = salted_join(
            valid_vectors,
            workspace.store(matched.join(roots, "node", "left")),
            "embedding",
            workspace,
        )
        component_id = coalesce("root", "node", "vec_id")
        all_ids = vectors.select("vec_id").dropna().distinct()
        groups = all_ids.join(dupes, "vec_id", "left").select(
            "vec_id",
            (or_zero(col("links")) + or_zero(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
        return materialize(groups, "embedding-groups")


def cell_size(num_vectors: int, dim: int, num_cores: int) -> int:
    """Return the largest cell size that fits in a task and leaves one cell per core. More cells add replication."""
    return max(
        min(
            max(math.ceil(num_vectors / num_cores), _MIN_CELL_ROWS),
            _COMPONENTS_PER_CELL // dim,
        ),
        1,
    )


def _partition_into_cells(
    points: DataFrame,
    radius: float,
    cell_rows: int | None,
    max_pivots: int,
    workspace: Workspace,
) -> DataFrame:
    """Assign each point to one block of its cell, and replicate it as a visitor to blocks that may contain a match."""
    num_points, dim = points.agg(count("*"), F.max(size("embedding"))).first()
    cell_rows = cell_rows or cell_size(
        num_points, dim or 1, points.sparkSession.sparkContext.defaultParallelism
    )
    num_pivots = min(math.ceil(num_points / cell_rows), max_pivots) or 1
    # Oversample, since presampling for only num_pivots rows could return no pivots.
    sample = (
        presample(points, num_pivots + 64, lit(num_points))
        .orderBy("draw")
        .limit(num_pivots)
        .toArrow()
    )
    pivots, _ = _normalize_vectors(sample["embedding"].combine_chunks())
    pivots_bc = points.sparkSession.sparkContext.broadcast(pivots)
    schema = points.withColumns(
        {"home": lit(0).cast("long"), "visits": array().cast("array<long>")}
    ).schema
    assigned = workspace.store(
        points.mapInArrow(
            partial(_assign_to_pivots, pivots=pivots_bc, radius=radius), schema
        )
    )

    sizes = dict(assigned.groupBy("home").count().collect())
    block_offsets = lit(
        sizes_to_offsets(
            [round(sizes.get(cell, 0) / cell_rows) or 1 for cell in range(num_pivots)]
        )
    )

    def block_range(cell: Column, start: Column) -> Column:
        return sequence(start, block_offsets[cell + 1] - 1)

    home = col("home")
    home_block = block_offsets[home] + pmod(
        xxhash64("node"), block_offsets[home + 1] - block_offsets[home]
    )
    neighbor_blocks = flatten(
        transform("visits", lambda cell: block_range(cell, block_offsets[cell]))
    )
    replicated = assigned.select(
        *points.columns,
        posexplode(concat(block_range(home, home_block), neighbor_blocks)).alias(
            "stop", "cell"
        )
    )
    return replicated.select(
        *points.columns, "cell", (col("stop") > 0).alias("visitor")
    )


def _assign_to_pivots(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, radius: float
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, _ROWS_PER_CHUNK):
        normalized, _ = _normalize_vectors(batch["embedding"], pivots.value.shape[1])
        angles = np.arccos(np.clip(normalized @ pivots.value.T, -1, 1))
        home = angles.argmin(axis=1)[:, None]
        cell = np.arange(len(pivots.value))
        # Replicate in only one direction for each pair of cells. Choosing the direction by parity balances the load.
        is_eligible = (cell != home) & ((cell < home) == ((cell + home) % 2 == 0))
        should_replicate = is_eligible & (
            angles <= angles.min(axis=1, keepdims=True) + 2 * radius + _TOLERANCE
        )
        target_cells = to_list_array(
            np.nonzero(should_replicate)[1],
            sizes_to_offsets(should_replicate.sum(axis=1)),
        )
        yield batch.append_column("home", pa.array(home.ravel())).append_column(
            "visits", target_cells
        )


def _join_cell(
    residents: pa.RecordBatch, visitors: Iterable[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched point's match count within this cell, with an edge that connects it to those matches."""
    nodes = column(residents, "node").astype(np.int64)
    copies = column(residents, "copies")
    normalized, scaled = _normalize_vectors(residents["embedding"])
    # Prefilter pairs in single precision, lowering the threshold by twice the worst-case rounding error.
    unit_f32 = normalized.astype(np.float32)
    threshold = min_cosine - _TOLERANCE - (normalized.shape[1] + 2) * 2**-23
    max_batch_rows = min(math.ceil(_PRODUCTS_PER_CHUNK / len(nodes)), _ROWS_PER_CHUNK)
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for is_self_join, batches in ((True, [residents]), (False, visitors)):
        for chunk in iter_chunks(batches, max_batch_rows):
            chunk_nodes = column(chunk, "node").astype(np.int64)
            chunk_normalized, chunk_scaled = _normalize_vectors(
                chunk["embedding"], normalized.shape[1]
            )
            candidates = chunk_normalized.astype(np.float32) @ unit_f32.T >= threshold
            if is_self_join:
                candidates &= chunk_nodes[:, None] > nodes
            rows = np.flatnonzero(candidates.any(axis=1))
            cols = np.flatnonzero(candidates[rows].any(axis=0))
            matches = candidates[rows][:, cols] & (
                _cosine_similarities(chunk_scaled[rows], scaled[cols]) >= min_cosine
            )
            rows = rows[matches.any(axis=1)]
            matches = matches[matches.any(axis=1)]
            if len(rows):
                first_matches = cols[matches.argmax(axis=1)]
                row_idx, col_idx = np.nonzero(
                    matches & (roots[cols] != roots[first_matches, None])
                )
                roots = merge_components(roots, first_matches[row_idx], cols[col_idx])
                degrees[cols] += column(chunk, "copies")[rows] @ matches
                yield pa.record_batch(
                    {
                        "node": chunk_nodes[rows],
                        "other": nodes[roots[first_matches]],
                        "links": matches @ copies[cols],
                    }
                )
    yield pa.record_batch(
        {"node": nodes, "other": nodes[roots], "links": degrees}
    ).filter(degrees > 0)


def _normalize_vectors(
    vectors: pa.ListArray, dim: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors truncated or padded to ``dim``, and the full vectors losslessly scaled by powers of two."""
    values = matrix(vectors)
    values = np.ldexp(
        values, -np.frexp(np.abs(values).max(axis=1, keepdims=True, initial=0))[1]
    )
    normalized = values / np.linalg.norm(values, axis=1, keepdims=True)
    return (
        np.pad(normalized, ((0, 0), (0, max((dim or 0) - normalized.shape[1], 0))))[
            :, :dim
        ],
        values,
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    dim = min(left.shape[1], right.shape[1])
    return (
        left[:, :dim]
        @ right[:, :dim].T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
