"""Token aggregation stages scale their partition count with input size to keep per-task memory bounded."""

import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from postlens.insights.search_index import SearchIndex
from postlens.operators.partitioning import (
    MAX_BROADCAST_BYTES_CONF,
    SMALL_TABLE_BYTES_CONF,
    STORED_BYTES_PER_TASK_CONF,
    TEXT_BYTES_PER_TASK_CONF,
)
from postlens.operators.selection import Selection
from postlens.plans.publish import publish_changes
from postlens.queries import inputs, scoring, steps, text
from postlens.session import temporary_settings
from postlens.sources.tables import table_path
from postlens.sources.versions import VersionedTable
from tests.support import data_file_mtimes, executed_plan, raw_posts, rows, scored_posts

POST_COUNT = 600
TASKS_PER_CORE = 3
STORY_BYTES = len("Цены супер! Ужааас, курьер опоздал".encode())


@pytest.fixture(scope="module")
def folder(spark, settings_folder, tmp_path_factory) -> Path:
    """The word lists and the model, beside posts of two brands that are made up for the test."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for table in Path(settings_folder).iterdir():
        (tables_dir / table.name).symlink_to(table)
    post = {"title": "Цены супер!", "post_text": "Ужааас, курьер опоздал"}
    posts = (
        {**post, "file_name": f"site_posts_{'ab'[i % 2]}.csv"}
        for i in range(POST_COUNT)
    )
    raw_posts(spark, *posts).coalesce(1).write.parquet(
        table_path(str(tables_dir), "raw_posts")
    )
    return tables_dir


@pytest.fixture
def tasks(spark, folder) -> Iterator[int]:
    """Lower the stored bytes per task to force several tasks per core, and yield the expected task count."""
    num_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    stored_bytes = sum(
        path.stat().st_size for path in data_file_mtimes(folder / "raw_posts.parquet")
    )
    with temporary_settings(
        spark, {STORED_BYTES_PER_TASK_CONF: str(stored_bytes // num_tasks + 1)}
    ):
        yield num_tasks


@pytest.fixture
def tasks_by_text(spark) -> Iterator[int]:
    """Like ``tasks``, but sized by text length. The repeated text compresses to far less than one task's input."""
    num_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with temporary_settings(
        spark,
        {TEXT_BYTES_PER_TASK_CONF: str(POST_COUNT * STORY_BYTES // num_tasks + 1)},
    ):
        yield num_tasks


def fixed_partition_counts(df: DataFrame) -> set[int]:
    """Return the partition counts of shuffles that adaptive query execution cannot coalesce."""
    return {
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", executed_plan(df))
    }


def test_lemma_coverage_partitions_scale_with_input_size(spark, folder, tasks):
    coverage_df = text.lemma_coverage(spark, str(folder))
    posts_per_brand = POST_COUNT // 2

    assert fixed_partition_counts(coverage_df) == {tasks}
    assert rows(
        coverage_df, "brand", "posts", "tokens", "known_tokens", "changed_topics"
    ) == [
        (
            brand,
            posts_per_brand,
            5 * posts_per_brand,
            2 * posts_per_brand,
            posts_per_brand,
        )
        for brand in "ab"
    ]


def test_rare_word_tokens_are_copartitioned_with_their_posts(spark, folder, tasks):
    with temporary_settings(spark, {MAX_BROADCAST_BYTES_CONF: "0"}):
        analyzed_df = text.analyze_text(spark, str(folder))
        plan_after_lookup, _ = executed_plan(analyzed_df).split("Union", 1)

        assert fixed_partition_counts(analyzed_df) == {tasks}
    assert not re.search(r"\bExchange ", plan_after_lookup)


def test_aspect_sentiment_partitions_scale_with_input_size(spark, folder, tasks):
    aspects_df = scoring.aspect_sentiment(spark, str(folder))

    assert fixed_partition_counts(aspects_df) == {tasks}
    assert rows(aspects_df.groupBy("topic", "sentiment").count()) == [
        ("TOPIC_DELIVERY_TIME", "negative", POST_COUNT),
        ("TOPIC_PRICING", "positive", POST_COUNT),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 0], ids=["small dictionary", "large dictionary"]
)
def test_aspect_sentiment_partitions_scale_with_text_length(
    spark, folder, tasks_by_text, broadcast_bytes
):
    with temporary_settings(spark, {MAX_BROADCAST_BYTES_CONF: str(broadcast_bytes)}):
        aspects_df = scoring.aspect_sentiment(spark, str(folder))

    assert fixed_partition_counts(aspects_df) == {tasks_by_text}
    assert Counter((row.topic, row.sentiment) for row in aspects_df.collect()) == {
        ("TOPIC_DELIVERY_TIME", "negative"): POST_COUNT,
        ("TOPIC_PRICING", "positive"): POST_COUNT,
    }


def test_lemma_vocabulary_partitions_scale_with_input_size(spark, folder, tasks):
    vocabulary_df = text.lemma_vocabulary(spark, str(folder))

    assert fixed_partition_counts(vocabulary_df) == {tasks}
    assert rows(vocabulary_df.filter("stretched > 0")) == [
        ("ужас", "ужас", False, POST_COUNT, POST_COUNT, POST_COUNT)
    ]


def test_lemma_vocabulary_partitions_scale_with_text_length(
    spark, folder, tasks_by_text
):
    vocabulary_df = text.lemma_vocabulary(spark, str(folder))

    assert fixed_partition_counts(vocabulary_df) == {tasks_by_text}
    assert rows(vocabulary_df.filter("stretched > 0")) == [
        ("ужас", "ужас", False, POST_COUNT, POST_COUNT, POST_COUNT)
    ]


def test_publish_scales_partitions_and_writes_few_compressed_files(
    spark, folder, tasks, enrichment, tmp_path
):
    posts_df = inputs.raw_posts(spark, str(folder))

    publish_changes(
        enrichment, posts_df, VersionedTable.create(spark, str(tmp_path), keep=1)
    )

    assert fixed_partition_counts(enrichment.apply(posts_df)) == {tasks}
    footers = [pq.read_metadata(path) for path in data_file_mtimes(tmp_path)]
    assert sum(footer.num_rows for footer in footers) == POST_COUNT
    assert len(footers) <= 4 * spark.sparkContext.defaultParallelism
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_attach_features_does_not_shuffle_tokens_for_large_table(spark, folder, tasks):
    with temporary_settings(spark, {SMALL_TABLE_BYTES_CONF: "0"}):
        features_df = steps.attach_features(spark, str(folder))

    assert fixed_partition_counts(features_df) == {tasks}
    assert len(re.findall(r"\bExchange ", executed_plan(features_df))) == 1
    assert (
        rows(features_df, "processed_text")
        == [("цена супер ужас курьер опоздать",)] * POST_COUNT
    )


def test_postings_are_partitioned_without_splitting_blocks(spark, tasks, tmp_path):
    posts_df = scored_posts(
        spark, *({"processed_text": f"тариф {i}"} for i in range(256 * tasks))
    )
    index = SearchIndex.create(spark, str(tmp_path))

    index.add(posts_df, batch_id=0)

    arrow_tables = [pq.ParquetFile(path).read() for path in data_file_mtimes(tmp_path)]
    blocks_per_file = [
        set(table["_block"].to_pylist())
        for table in arrow_tables
        if "trigram" in table.column_names
    ]
    assert len(blocks_per_file) > tasks and sum(map(len, blocks_per_file)) == len(
        set().union(*blocks_per_file)
    )
    assert rows(index.select(Selection(search_pattern="тариф 77$")), "post_id") == [
        (78,)
    ]
