import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from postlens.llm import queries
from postlens.llm.bit_planes import find_hamming_pairs
from postlens.llm.components import connected_components
from postlens.llm.simhash import drop_near_duplicates, key_masks, simhash_groups
from postlens.sources.tables import literal_table
from postlens.sources.workspace import Workspace
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_connected_components,
    read_table_rows,
    with_extra_columns,
)
from tests.support import sorted_rows, rows


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    simhashes = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    roots = reference_connected_components(
        simhashes,
        [
            (a, b)
            for a, b in combinations(simhashes, 2)
            if (simhashes[a] ^ simhashes[b]).bit_count() <= 4
        ],
    )
    return sorted_rows(
        (doc_id, f"{bits:016x}", roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, bits in simhashes.items()
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_hamming_pairs_match_brute_force_within_each_cell(radius):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(4)]
    simhashes = [
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(400)
    ]
    stops = np.repeat([1, 64, 65, 270, 400], [1, 63, 1, 205, 130])

    pairs = [
        pair
        for batch in find_hamming_pairs(np.array(simhashes, np.uint64), stops, radius)
        for pair in zip(*batch)
    ]

    assert sorted(pairs) == [
        (a, b)
        for a in range(400)
        for b in range(a + 1, stops[a])
        if (simhashes[a] ^ simhashes[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count, keys", [(10**6, 5), (10**9, 15), (10**11, 35)])
def test_blocking_keys_scale_with_corpus_size_without_losing_recall(count, keys):
    masks = key_masks(count, 4, 2048)
    rng = random.Random(0)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3000)
    ]

    assert len(masks) == keys
    assert all(
        any(mask & difference == 0 for mask in masks) for difference in differences
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 900)),
        (7, 7),
        (1000, 1000),
    ]

    with Workspace(spark, "components") as workspace:
        roots = rows(
            connected_components(
                literal_table(spark, "node long, other long", edges), workspace
            )
        )

    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert roots == sorted_rows(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_match_brute_force_when_skewed_keys_are_tiled(spark):
    rng = random.Random(0)
    original = random_text("original", 400).split()
    texts = [
        " ".join(word if rng.random() > 0.004 else "Other" for word in original)
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "One",
        "oNE",
        "É",
        "é",
        "two\twords",
        "TWO  words\n",
        *(random_text(seed, seed) for seed in range(30)),
    ]

    result = simhash_groups(documents(spark, texts).repartition(3), tile=8)

    assert rows(result) == brute_force_duplicate_groups(dict(enumerate(texts)))


def test_dedup_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    input_rows = [
        (5, "a"),
        (3, "A"),
        (3, "A"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (5, "c"),
        (8, None),
        (9, ""),
    ]
    extra_columns = "identity", "place", "bits", "kept", "version"

    deduped = drop_near_duplicates(
        with_extra_columns(
            literal_table(spark, DOCUMENT_SCHEMA, input_rows), *extra_columns
        )
    )

    assert rows(deduped, "doc_id", "text", *extra_columns) == sorted_rows(
        row + extra_columns for row in [(3, "A"), (None, "b"), (5, "c"), (8, None)]
    )


def test_dedup_is_independent_of_row_order(spark):
    input_rows = [(1, "a", "en", source) for source in "yxz"] + [
        (2, "b", "en", source) for source in "zyx"
    ]
    docs = with_extra_columns(
        literal_table(spark, DOCUMENT_SCHEMA, input_rows), "rest"
    ).selectExpr("*", "map(1, 2) AS `a.b`")

    assert rows(drop_near_duplicates(docs), "doc_id", "source", "rest") == [
        (1, "x", "rest"),
        (2, "x", "rest"),
    ]


def test_query_matches_brute_force(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}

    assert rows(
        queries.simhash_duplicates(spark, tables)
    ) == brute_force_duplicate_groups(texts)
