"""Exact top-k maximum inner product search over a sharded M-tree.

The root page routes queries, and each shard holds its own tree. A query first probes the most promising shard. Its
k-th score there becomes a lower bound, and it then probes only the shards that the covering radii cannot prune. Pruning
effectiveness depends on the data: if the vectors have no cluster structure, a query probes every shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from postlens.llm.batches import (
    broadcast_model,
    column,
    iter_chunks,
    map_cells,
    sizes_to_offsets,
)
from postlens.llm.frames import presample
from postlens.llm.m_tree import MTree
from postlens.llm.root_page import (
    RootPage,
    order_pivots_by_proximity,
    nearest_pivots,
    max_batch_rows,
)
from postlens.llm.vectors import finite_vectors, has_integer_embeddings, matrix
from postlens.operators.ranking import top_per_group
from postlens.sources.workspace import Workspace, materialize

SHARD_ROWS = 32_768
MAX_PIVOTS = 4096

_QUERY_BATCH_SIZE = 2048
# Multiple balls per shard keep the covering radii tight when clusters are smaller than shards.
_BALLS_PER_SHARD = 16
_PIVOT_COMPONENTS = 2**22


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Shards hold about ``shard_rows`` vectors,
    even with many duplicates. Neither ``shard_rows`` nor ``max_pivots``, the cap on the pivot sample, affects the
    result. Ties are broken by ascending id. If both inputs have integer components, scores are exact decimals; those
    over 38 digits are null and are ranked by their nearest double. Otherwise scores are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id, and
    shorter vectors are zero-padded. A query with fewer than ``k`` candidates returns all of them, so an empty input
    yields no rows.
    """
    if min(k, shard_rows, max_pivots) < 1:
        raise ValueError("k, shard_rows and max_pivots must be positive")
    with Workspace(vectors.sparkSession, "vector-shards") as workspace:
        tree = ShardedTree.build(vectors, workspace, shard_rows, max_pivots)
        initial_hits = workspace.store(
            tree.search(tree.first_visits(queries), k, skip_own_id)
        )
        candidates = initial_hits.union(
            tree.search(tree.further_visits(queries, initial_hits, k), k, skip_own_id)
        )
        ranked = top_per_group(
            candidates, ["query_id"], [desc("rounded"), desc("exact"), "vec_id"], k
        )
        score = col(
            "exact"
            if has_integer_embeddings(queries) and has_integer_embeddings(vectors)
            else "rounded"
        ).alias("score")
        return materialize(
            ranked.select("query_id", col("place").alias("rank"), "vec_id", score),
            "best-vectors",
        )


@dataclass(frozen=True)
class ShardedTree:
    """A sharded M-tree: the broadcast root page and the indexed vectors, with their shard id in ``cell``.

    A visit is a row that routes one query to one shard. It holds the query's ``vec_id`` and ``embedding``, the target
    ``cell``, and the minimum score as ``floor``.
    """

    root: Broadcast
    members: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        workspace: Workspace,
        shard_rows: int = SHARD_ROWS,
        max_pivots: int = MAX_PIVOTS,
    ) -> ShardedTree:
        """Sample up to 32 MB of pivots and assign each vector to a shard. Radii and sizes cover all vectors."""
        spark = vectors.sparkSession
        vectors = vectors.select("vec_id", "embedding")
        num_rows, dim = vectors.agg(count("*"), F.max(array_size("embedding"))).first()
        num_shards = max(
            math.ceil(num_rows / shard_rows), spark.sparkContext.defaultParallelism
        )
        num_pivots = min(
            _BALLS_PER_SHARD * num_shards, max_pivots, _PIVOT_COMPONENTS // (dim or 1)
        )
        sample = (
            finite_vectors(presample(vectors, num_pivots or 1, lit(num_rows)))
            .orderBy(xxhash64("vec_id"))
            .limit(num_pivots)
        )
        pivots = order_pivots_by_proximity(
            matrix(sample.toArrow()["embedding"].combine_chunks())
        )

        assign = partial(_assign_balls, pivots=spark.sparkContext.broadcast(pivots))
        assigned = workspace.store(
            _append_arrow_columns(
                finite_vectors(vectors), assign, ball="long", distance="double"
            )
        )
        radii = np.zeros(len(pivots))
        sizes = np.zeros(len(pivots), np.int64)
        for ball, radius, size in (
            assigned.groupBy("ball").agg(F.max("distance"), count("*")).collect()
        ):
            radii[ball], sizes[ball] = radius, size
        root = RootPage(pivots, radii, sizes, math.ceil(sizes.sum() / num_shards) or 1)
        return cls(
            broadcast_model(spark, root),
            assigned.select("vec_id", "embedding", _shard_in_ball(root)),
        )

    def first_visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to one shard of its most promising ball."""
        routed = _append_arrow_columns(
            finite_vectors(queries),
            partial(_select_initial_balls, root=self.root),
            ball="long",
        )
        return routed.select(
            "vec_id",
            "embedding",
            _shard_in_ball(self.root.value),
            lit(-math.inf).alias("floor"),
        )

    def further_visits(
        self, queries: DataFrame, initial_hits: DataFrame, k: int
    ) -> DataFrame:
        """Route each query to the remaining shards that could improve on ``initial_hits``, even by an id tie-break."""
        thresholds = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(
            F.max("cell").alias("searched"),
            when(count("*") >= k, F.min("rounded")).alias("floor"),
        )
        joined = (
            finite_vectors(queries)
            .join(thresholds, "vec_id", "left")
            .fillna({"searched": -1, "floor": -math.inf})
        )
        routed = _append_arrow_columns(
            joined, partial(_route_queries, root=self.root), cells="array<long>"
        )
        visits = routed.withColumn("cell", explode("cells")).filter(
            col("cell") != col("searched")
        )
        return visits.select("vec_id", "embedding", "cell", "floor")

    def search(self, visits: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return each visit's top ``k`` vectors scoring at least ``floor``, with ``rounded`` and ``exact`` scores."""
        dtype = (
            np.int64
            if has_integer_embeddings(visits) and has_integer_embeddings(self.members)
            else float
        )
        indexed_vectors = self.members.withColumns(
            {"floor": lit(None), "visitor": lit(False)}
        )
        return map_cells(
            indexed_vectors.unionByName(visits.withColumn("visitor", lit(True))),
            partial(_search_shard, k=k, skip_own_id=skip_own_id, dtype=dtype),
            "query_id long, cell long, vec_id long, rounded double, exact decimal(38, 0)",
        )


def _append_arrow_columns(
    df: DataFrame, append_fn: partial, **column_types: str
) -> DataFrame:
    """Apply ``append_fn`` with ``mapInArrow``, extending the schema with the ``column_types`` it appends."""
    schema = df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in column_types.items()}
    ).schema
    return df.mapInArrow(append_fn, schema)


def _shard_in_ball(root: RootPage) -> Column:
    """Hash each row's id to a shard within its ball, so the vectors and queries of a skewed ball spread evenly."""
    offsets = lit(sizes_to_offsets(root.sizes))
    ball = col("ball")
    position = offsets[ball] + pmod(
        xxhash64("vec_id"), greatest(offsets[ball + 1] - offsets[ball], lit(1))
    )
    return floor(position / root.shard_rows).alias("cell")


def _assign_balls(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, max_batch_rows(len(pivots.value))):
        balls, distances = nearest_pivots(matrix(batch["embedding"]), pivots.value)
        yield batch.append_column("ball", pa.array(balls)).append_column(
            "distance", pa.array(distances)
        )


def _select_initial_balls(
    batches: Iterator[pa.RecordBatch], root: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, max_batch_rows(len(root.value.pivots))):
        yield batch.append_column(
            "ball", pa.array(root.value.most_promising(matrix(batch["embedding"])))
        )


def _route_queries(
    batches: Iterator[pa.RecordBatch], root: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(
        batches, max_batch_rows(len(root.value.pivots) + root.value.shards)
    ):
        shard_ids = root.value.shards_within_reach(
            matrix(batch["embedding"]), column(batch, "floor")
        )
        yield batch.append_column("cells", shard_ids)


def _search_shard(
    stored: pa.RecordBatch,
    visits: Iterable[pa.RecordBatch],
    k: int,
    skip_own_id: bool,
    dtype: type,
) -> Iterator[pa.RecordBatch]:
    if not visits:
        return
    vectors = matrix(stored["embedding"], dtype=dtype)
    tree = MTree(column(stored, "vec_id"), vectors)
    for batch in iter_chunks(visits, _QUERY_BATCH_SIZE):
        query_ids = column(batch, "vec_id").astype(np.int64)
        thresholds = column(batch, "floor")
        query_vectors = matrix(batch["embedding"], vectors.shape[1], dtype)
        ids, scores = tree.search(
            query_vectors, k, query_ids if skip_own_id else None, thresholds
        )
        query_idx, rank_idx = np.nonzero(
            (scores > -np.inf) & (scores.astype(float) >= thresholds[:, None])
        )
        top_scores = scores[query_idx, rank_idx]
        exact = [
            int(score) if dtype is not float and abs(score) < 10**38 else None
            for score in top_scores.tolist()
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx],
                "cell": column(batch, "cell")[query_idx],
                "vec_id": ids[query_idx, rank_idx],
                "rounded": top_scores.astype(float),
                "exact": pa.array(exact, pa.decimal128(38)),
            }
        )
