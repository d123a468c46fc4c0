"""Tests that partitions stay balanced under word, node or file skew without adaptive query execution."""

from statistics import median

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from postlens.learning.graphs import skew_join_edges
from postlens.operators.partitioning import (
    MAX_BROADCAST_BYTES_CONF,
    repartition_by_cost,
)
from postlens.queries import learning
from postlens.session import temporary_settings
from tests.support import assert_same_rows, rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_BROADCAST_NO_AQE = {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}


def partition_loads(df: DataFrame, load_expr: Column) -> list[int]:
    return [
        total for _, total in df.groupBy(spark_partition_id()).agg(load_expr).collect()
    ]


def test_skew_join_spreads_hot_key_across_partitions(spark):
    edges = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS term"
    )
    nodes = spark.range(5000).selectExpr("id AS term", "-id AS node")

    with temporary_settings(spark, NO_BROADCAST_NO_AQE):
        joined = skew_join_edges(edges, nodes, ["term"], col("term") == 0)
        loads = partition_loads(joined, count("node"))

    assert max(loads) < 2 * median(loads)
    assert rows(joined) == rows(edges.join(nodes, "term"))


@pytest.mark.parametrize(
    "query", [learning.train_topic_classifier, learning.cluster_complaints]
)
def test_models_match_when_vocabulary_is_too_large_to_broadcast(
    spark, small_tables, query
):
    expected = query(spark, small_tables).collect()

    with temporary_settings(spark, {**NO_BROADCAST, MAX_BROADCAST_BYTES_CONF: "1000"}):
        actual = query(spark, small_tables).collect()

    assert expected
    assert_same_rows(actual, expected)


def test_partition_size_exceeds_mean_by_at_most_one_file(spark):
    files = spark.range(2000).selectExpr(
        "string(id) AS file_path", "if(id % 50 = 0, 1000000, 1 + id) AS bytes"
    )

    repartitioned = repartition_by_cost(files, "file_path", col("bytes"), 20)

    loads = partition_loads(repartitioned, F.sum("bytes"))
    assert len(loads) == 20 and max(loads) <= sum(loads) / 20 + 1_000_000
    assert rows(repartitioned) == rows(files)


def test_repartition_by_cost_handles_empty_input(spark):
    assert repartition_by_cost(spark.range(0), "id", lit(1), 4).collect() == []
