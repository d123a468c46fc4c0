"""Tests for joins to lookup tables too large to broadcast, without relying on adaptive query execution."""

import re
from statistics import median

import pytest
from pyspark.sql.functions import count, spark_partition_id

from postlens.operators import lookup
from postlens.operators.lookup import frequent_entries, join_lookup
from postlens.operators.partitioning import (
    MAX_BROADCAST_BYTES_CONF,
    SMALL_TABLE_BYTES_CONF,
)
from postlens.queries import inputs
from postlens.session import temporary_settings
from tests.support import executed_plan, operator_row_counts, rows

LIMIT = 100_000
TOKEN_COUNT = 300_000


@pytest.fixture(autouse=True)
def small_limit(spark):
    with temporary_settings(
        spark,
        {
            MAX_BROADCAST_BYTES_CONF: str(LIMIT),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def tokens(spark):
    """Return skewed tokens: a third share one unmatched hot key, a sixth are null, and the rest follow Zipf's law."""
    zipf_expr = "string(int(pow(50000, pmod(hash(id), 9973) / 9973)))"
    word_expr = f"CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 > 1 THEN {zipf_expr} END"
    return spark.range(TOKEN_COUNT, numPartitions=8).selectExpr(
        "id", "id DIV 30 AS post_id", f"{word_expr} AS word"
    )


@pytest.fixture
def dictionary(spark):
    return spark.range(0, 50_000, 2).selectExpr(
        "string(id) AS word", "concat('lemma ', id) AS lemma"
    )


def test_join_lookup_matches_left_join_with_small_sample(
    tokens, dictionary, monkeypatch
):
    monkeypatch.setattr(lookup, "_SAMPLE_BYTES", 50_000)
    expected = tokens.join(dictionary, "word", "left")

    actual = join_lookup(tokens, "word", dictionary)

    assert actual.columns == expected.columns
    assert actual.count() == TOKEN_COUNT and actual.exceptAll(expected).isEmpty()


def test_join_lookup_limits_shuffled_rows_and_partition_skew(spark, tokens, dictionary):
    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        by_partition = join_lookup(tokens.drop("post_id"), "word", dictionary).groupBy(
            spark_partition_id()
        )
        sizes = [
            size
            for _, size, _ in sorted(
                by_partition.agg(count("*"), count("lemma")).collect()
            )
        ]

    unshuffled_sizes = sizes[:8]
    shuffled_sizes = sizes[8:]
    assert len(shuffled_sizes) == 32 and sum(shuffled_sizes) < TOKEN_COUNT / 3
    assert max(unshuffled_sizes) < 2 * median(unshuffled_sizes) and max(
        shuffled_sizes
    ) < 2 * median(shuffled_sizes)


def test_frequent_entries_fit_within_broadcast_limit(tokens, dictionary):
    entries = dict(rows(frequent_entries(tokens, "word", dictionary)))

    assert (entries["hot"], entries["2"]) == (None, "lemma 2")
    assert sum(len(word) + len(lemma or "") for word, lemma in entries.items()) <= LIMIT


def test_grouping_after_lookup_does_not_shuffle_frequent_tokens(spark, small_tables):
    with temporary_settings(spark, {SMALL_TABLE_BYTES_CONF: "0"}):
        enriched = inputs.enrichment(spark, small_tables).apply(
            inputs.raw_posts(spark, small_tables)
        )
        downstream_plan, _ = executed_plan(enriched).split("Union", 1)

    assert not re.search(r"\bExchange ", downstream_plan)
    assert (
        len(
            [
                node
                for node, _ in operator_row_counts(enriched)
                if node.startswith("SortMergeJoin")
            ]
        )
        == 1
    )
