from itertools import combinations

import numpy as np
import pytest

from postlens.llm import queries
from postlens.llm.embedding_dedup import cell_size, embedding_groups
from postlens.llm.m_tree import MTree
from postlens.llm.root_page import RootPage, order_pivots_by_proximity, nearest_pivots
from postlens.llm.top_k_search import ShardedTree, top_inner_products
from postlens.sources.tables import literal_table, table_path
from postlens.sources.workspace import Workspace
from tests.llm.support import (
    embeddings,
    reference_connected_components,
    with_extra_columns,
)
from tests.support import assert_matches_sql, sorted_rows, rows

INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]


def make_clustered_vectors(count: int, dim: int, noise_std: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(20, dim))[rng.integers(20, size=count)] + rng.normal(
        0, noise_std, (count, dim)
    )


def brute_force_top_k(
    query: np.ndarray, vectors: np.ndarray, k: int, query_id: int
) -> list[tuple[int, float]]:
    scores = vectors @ query
    return [
        (int(row), float(scores[row]))
        for row in np.argsort(-scores, kind="stable")
        if row != query_id
    ][:k]


@pytest.mark.parametrize("page_size", [2, 8, 128])
def test_tree_search_is_exact_with_ties_duplicates_and_varying_norms(page_size):
    vectors = np.floor(make_clustered_vectors(900, 5, 0.4) * 2)
    vectors[::3], vectors[1] = vectors[0], 0
    query_ids = np.arange(0, 900, 7) % 899

    ids, scores = MTree(np.arange(900), vectors, page_size).search(
        vectors[query_ids], 5, query_ids
    )

    for query_id, neighbors in zip(query_ids, map(zip, ids, scores)):
        assert list(neighbors) == brute_force_top_k(
            vectors[query_id], vectors, 5, query_id
        )


def test_tree_bounds_prune_most_inner_products_on_clustered_vectors():
    vectors = make_clustered_vectors(5000, 16, 0.02)
    tree = MTree(np.arange(5000), vectors, page_size=32)

    tree.search(vectors[:50], 5)

    assert tree.products_computed < 0.2 * 50 * 5000


def test_search_across_shards_matches_brute_force(spark):
    vectors = np.floor(make_clustered_vectors(600, 6, 0.3) * 3)
    df = embeddings(spark, enumerate(vectors.tolist()))

    result = top_inner_products(df.filter("vec_id % 20 = 0"), df, 5, shard_rows=40)

    assert rows(result) == sorted_rows(
        (query_id, rank, *neighbor)
        for query_id in range(0, 600, 20)
        for rank, neighbor in enumerate(
            brute_force_top_k(vectors[query_id], vectors, 5, query_id), 1
        )
    )


@pytest.mark.parametrize("shard_rows, max_pivots", [(3, 4096), (50, 4096), (50, 1)])
def test_routed_search_is_exact_when_duplicates_span_shards(
    spark, shard_rows, max_pivots
):
    vectors = np.floor(make_clustered_vectors(600, 8, 0.05) * 20)
    vectors[::3], vectors[20] = vectors[0], 0
    df = embeddings(spark, enumerate(vectors.tolist()))

    result = top_inner_products(
        df.filter("vec_id % 20 = 0"),
        df,
        5,
        shard_rows=shard_rows,
        max_pivots=max_pivots,
    )

    assert rows(result) == sorted_rows(
        (query_id, rank, *neighbor)
        for query_id in range(0, 600, 20)
        for rank, neighbor in enumerate(
            brute_force_top_k(vectors[query_id], vectors, 5, query_id), 1
        )
    )


def test_search_probes_few_shards_on_clustered_vectors(spark):
    df = embeddings(spark, enumerate(make_clustered_vectors(4000, 16, 0.05).tolist()))
    query_df = df.filter("vec_id % 20 = 0")

    with Workspace(spark, "test-shards") as workspace:
        tree = ShardedTree.build(df, workspace, shard_rows=100)
        initial_results = workspace.store(tree.search(tree.first_visits(query_df), 5))
        num_probes = 200 + tree.further_visits(query_df, initial_results, 5).count()

    assert tree.root.value.shards == 40
    assert num_probes < 0.15 * 200 * 40


def test_duplicate_vectors_do_not_skew_shard_size_or_query_load(spark):
    vectors = make_clustered_vectors(3000, 8, 0.3)
    vectors[::3] = vectors[0] * 3
    df = embeddings(spark, enumerate(vectors.tolist()))

    with Workspace(spark, "test-shards") as workspace:
        tree = ShardedTree.build(df, workspace, shard_rows=100)
        members = tree.members
        probes = tree.first_visits(df.filter("vec_id % 3 = 0"))
        max_sizes = [
            max(size for _, size in side.groupBy("cell").count().collect())
            for side in (members, probes)
        ]

    assert max(max_sizes) < 150


@pytest.mark.parametrize(
    "vector_scale, query_scale", [(1, 1), (1e100, 1e-200), (1e-200, 1e100)]
)
def test_root_page_never_prunes_shards_meeting_score_threshold(
    vector_scale, query_scale
):
    vectors = make_clustered_vectors(500, 4, 0.2) * vector_scale
    query_vectors = make_clustered_vectors(40, 4, 1) * query_scale
    pivots = order_pivots_by_proximity(vectors[:60])
    pivot_ids, distances = nearest_pivots(vectors, pivots)
    radii = np.array(
        [distances[pivot_ids == pivot_id].max(initial=0) for pivot_id in range(60)]
    )
    scores = query_vectors @ vectors[np.argsort(pivot_ids)].T
    thresholds = np.sort(scores, axis=1)[:, -5]

    candidates = RootPage(
        pivots, radii, np.bincount(pivot_ids, minlength=60), 10
    ).shards_within_reach(query_vectors, thresholds)

    for shards, meets_threshold in zip(
        candidates.to_pylist(), scores >= thresholds[:, None]
    ):
        assert shards == sorted({*shards, *(np.flatnonzero(meets_threshold) // 10)})


@pytest.mark.parametrize(
    "stored, best", [([], []), (INVALID_VECTORS, []), ([[]], [(7, 1, 0, 0.0)])]
)
def test_search_handles_corpus_without_pivot_candidates(spark, stored, best):
    result = top_inner_products(
        embeddings(spark, [(7, [1.0, 2.0])]), embeddings(spark, enumerate(stored)), 5
    )

    assert rows(result) == best


@pytest.mark.parametrize("large", [2**27, 2**60])
def test_integer_scores_are_exact_beyond_double_precision(spark, large):
    vectors = [
        [large, *small]
        for small in np.random.default_rng(0).integers(-3, 4, (300, 3)).tolist()
    ]
    df = literal_table(spark, "vec_id long, embedding array<long>", enumerate(vectors))

    result = top_inner_products(df.filter("vec_id % 50 = 0"), df, 5)

    products = np.array(vectors, object)[::50] @ np.array(vectors, object).T
    assert sorted(map(tuple, result.collect())) == [
        (query_id, rank, neighbor_id, scores[neighbor_id])
        for query_id, scores in zip(range(0, 300, 50), products)
        for rank, neighbor_id in enumerate(
            sorted({*range(300)} - {query_id}, key=lambda i: (-scores[i], i))[:5], 1
        )
    ]


def test_search_handles_edge_case_rows(spark):
    valid_vectors = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (3, [0.0, -1.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_extra_columns(
        embeddings(spark, [*valid_vectors, *enumerate(INVALID_VECTORS, 10)]),
        "cell",
        "visitor",
        "score",
        "rank",
    )

    result = top_inner_products(df.filter("vec_id IN (0, 10, 11)"), df, 5)

    assert rows(result) == [(0, 1, 1, 3.0), (0, 2, 2, 0.0), (0, 3, 3, -2.0)]


@pytest.mark.parametrize("width, min_cosine", [(3, 0.99), (8, 0.9)])
def test_range_join_across_cells_matches_brute_force(spark, width, min_cosine):
    vectors = make_clustered_vectors(500, width, 0.3)
    vectors[::4] = vectors[0]
    vectors[1::4] = vectors[1] + make_clustered_vectors(125, width, 1) / 100
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    roots = reference_connected_components(
        range(500), [pair for pair in combinations(range(500), 2) if adjacency[pair]]
    )

    groups = embedding_groups(
        embeddings(spark, enumerate(vectors.tolist())),
        min_cosine,
        cell_rows=25,
        max_pivots=9,
    )

    assert rows(groups) == sorted_rows(
        (i, int(adjacency[i].sum()) - 1, root, root == i) for i, root in roots.items()
    )


def test_range_join_distinguishes_cosines_beyond_single_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(200, 200)))[0]
    cosines = 0.9 + np.resize([1e-12, -1e-12], 100)[:, None]
    vectors = np.vstack(
        [basis[:100], cosines * basis[:100] + np.sqrt(1 - cosines**2) * basis[100:]]
    )

    groups = embedding_groups(embeddings(spark, enumerate(vectors.tolist())))

    assert rows(groups, "vec_id", "n_links") == sorted_rows(
        (vec_id, 1 - vec_id % 2) for vec_id in range(200)
    )


@pytest.mark.parametrize(
    "total, width, cores, size",
    [
        (100, 64, 8, 4096),
        (10**6, 64, 100, 10_000),
        (10**9, 64, 100, 65_536),
        (10**9, 4096, 100, 1024),
    ],
)
def test_cell_size_scales_with_row_count_up_to_memory_limit(total, width, cores, size):
    assert cell_size(total, width, cores) == size


def test_range_join_handles_edge_case_rows(spark):
    valid_vectors = [
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (2, [1e-300]),
        (3, [1.0, 0.0, 5.0]),
        (None, [1.0, 0.0]),
    ]
    singletons = list(enumerate([*INVALID_VECTORS, [], [0.0, 0.0], [0.0, 0.0]], 10))

    groups = embedding_groups(
        with_extra_columns(
            embeddings(spark, valid_vectors + singletons), "node", "copies", "kept"
        )
    )

    assert rows(groups) == sorted_rows(
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            (3, 0, 3, True),
            *((vec_id, 0, vec_id, True) for vec_id, _ in singletons),
        ]
    )


@pytest.fixture(scope="module")
def linked_tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("vectors"))
    df = embeddings(
        spark,
        enumerate(
            [*make_clustered_vectors(300, 8, 0.3).tolist(), *INVALID_VECTORS, [0.0] * 8]
        ),
    )
    df.withColumn("embedding", df.embedding.cast("array<float>")).write.parquet(
        table_path(folder, "embeddings")
    )
    return folder


@pytest.mark.parametrize("folder", ["tables", "linked_tables"])
def test_queries_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)

    assert assert_matches_sql(
        queries.nearest_vectors(spark, folder), folder, queries.NEAREST_VECTORS_SQL
    )
    assert assert_matches_sql(
        queries.embedding_duplicates(spark, folder),
        folder,
        queries.EMBEDDING_DUPLICATES_SQL,
    )
