import pytest
from pyspark.sql.functions import spark_partition_id

from postlens.llm import id_filter, queries
from postlens.llm.frames import split_affected_docs
from postlens.llm.hot_keys import salted_join
from postlens.session import temporary_settings
from postlens.sources.workspace import Workspace
from tests.support import rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_tables(spark, num_rows: int):
    """Return a skewed table (a third of the keys are 0, a few are null) and a lookup table of even keys."""
    skewed_df = spark.range(num_rows).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 0 THEN id END AS key"
    )
    return skewed_df, spark.range(0, num_rows, 2).selectExpr("id AS key", "-id AS fact")


@pytest.mark.parametrize(
    "how, count",
    [("inner", 3000), ("left", 3000), ("semi", 3000), ("left", 2), ("left", 0)],
)
def test_salted_join_matches_unsalted_join(spark, how, count):
    skewed_df, lookup_df = make_skewed_tables(spark, count)
    skewed_df = skewed_df.union(skewed_df.filter("id < 10"))

    with temporary_settings(spark, NO_BROADCAST), Workspace(
        spark, "salted"
    ) as workspace:
        joined_df = salted_join(
            skewed_df, workspace.store(lookup_df), "key", workspace, how
        )

        assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))


def test_salted_join_reduces_partition_skew_without_aqe(spark):
    skewed_df, lookup_df = make_skewed_tables(spark, 60_000)
    settings = NO_BROADCAST | {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }

    def get_max_partition_rows(df) -> int:
        return max(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )

    with temporary_settings(spark, settings), Workspace(spark, "salted") as workspace:
        assert get_max_partition_rows(skewed_df.join(lookup_df, "key", "left")) > 20_000
        assert (
            get_max_partition_rows(
                salted_join(
                    skewed_df, workspace.store(lookup_df), "key", workspace, "left"
                )
            )
            < 5_000
        )


def test_id_filter_prunes_most_unaffected_docs_unless_over_capacity(spark, monkeypatch):
    docs_df, affected_ids_df = (
        spark.range(0, 10_000, step).toDF("doc_id") for step in (1, 10)
    )

    candidates, unaffected = (
        set(rows(df)) for df in split_affected_docs(docs_df, affected_ids_df)
    )

    assert (
        set(rows(affected_ids_df)) <= candidates
        and len(candidates) < 2000
        and len(candidates ^ unaffected) == 10_000
    )
    monkeypatch.setattr(id_filter, "_MAX_WORDS", 16)
    assert [df.count() for df in split_affected_docs(docs_df, affected_ids_df)] == [
        10_000,
        0,
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.boilerplate_lines,
        queries.simhash_duplicates,
        queries.repeated_passages,
        queries.embedding_duplicates,
    ],
)
def test_query_results_are_unchanged_with_auto_broadcast_disabled(spark, tables, query):
    expected = query(spark, tables).collect()

    with temporary_settings(spark, NO_BROADCAST):
        assert sorted(query(spark, tables).collect()) == sorted(expected)
