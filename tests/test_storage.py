"""Tests for table storage and the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, sha2, spark_partition_id

from postlens.operators.partitioning import repartition_by_brand
from postlens.sources import folders
from postlens.sources.revisions import KeyedTable
from postlens.sources.store import (
    append_batch,
    read_posts,
    read_prepared_posts,
    replace_table,
)
from postlens.sources.tables import collect_settings, literal_table
from tests.support import sorted_rows, rows

POST_SCHEMA = "post_id bigint, brand string"


@pytest.mark.parametrize(
    "brands", [["042", "007", "42"], ["x y", "a+б", "", "a/b=c%20", "2024-01-01"], [""]]
)
def test_brand_names_round_trip(spark, tmp_path, brands):
    posts = list(enumerate(brands))

    assert (
        rows(replace_table(literal_table(spark, POST_SCHEMA, posts), str(tmp_path)))
        == posts
    )
    assert rows(read_posts(spark, str(tmp_path))) == posts


def test_replace_table_removes_stale_brand_partitions(spark, tmp_path):
    replace_table(
        literal_table(spark, POST_SCHEMA, [(1, "a"), (2, "b")]), str(tmp_path)
    )

    assert rows(
        replace_table(literal_table(spark, POST_SCHEMA, [(3, "b")]), str(tmp_path))
    ) == [(3, "b")]


def test_replace_table_backs_up_previous_table(spark, tmp_path):
    for post in [(1, "a"), (2, "b")]:
        replace_table(
            literal_table(spark, POST_SCHEMA, [post]), str(tmp_path / "scored")
        )

    (backup_path,) = (tmp_path / ".scored.replaced").iterdir()
    assert rows(read_posts(spark, str(backup_path))) == [(1, "a")]


def test_append_batch_retry_recovers_from_failed_file_move(
    spark, tmp_path, monkeypatch
):
    posts = literal_table(spark, POST_SCHEMA, [(1, "a"), (2, "b")])
    original_move = folders.move

    def move_only_first_brand(spark, source: str, target: str) -> None:
        if "brand=b" in target:
            raise OSError("a failure made up for the test")
        original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "move", move_only_first_brand)
        append_batch(posts, str(tmp_path), 0)
    append_batch(posts, str(tmp_path), 0)

    assert rows(read_posts(spark, str(tmp_path)), "post_id", "brand") == [
        (1, "a"),
        (2, "b"),
    ]


def test_replace_table_rejects_non_table_paths(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")

    for location in (tmp_path, notes):
        with pytest.raises(ValueError, match="will not be replaced"):
            replace_table(literal_table(spark, POST_SCHEMA, [(1, "a")]), str(location))
    assert notes.read_text() == "keep me"


def test_append_batch_is_idempotent(spark, tmp_path):
    for batch_id, post in [(0, (1, "a")), (1, (2, "a")), (1, (2, "a"))]:
        append_batch(literal_table(spark, POST_SCHEMA, [post]), str(tmp_path), batch_id)

    assert rows(read_posts(spark, str(tmp_path)), "post_id") == [(1,), (2,)]


def test_skewed_brand_is_split_across_partitions(spark):
    posts = spark.range(80_000).selectExpr(
        "id AS post_id", "if(id < 60000, 'hot', string(id DIV 1000)) AS brand"
    )
    padded = posts.withColumn(
        "text",
        concat(*(sha2(col("post_id").cast("string"), bits) for bits in (384, 512))),
    )

    partition_sizes = (
        repartition_by_brand(padded)
        .groupBy(spark_partition_id())
        .agg(count("*").alias("posts"), F.max("text"))
    )

    assert max(row.posts for row in partition_sizes.collect()) < 30_000


def test_per_brand_files_are_read_by_column_name(spark, tmp_path):
    literal_table(
        spark, "processed_text string, rating int", [("a", 5), ("a", 5)]
    ).toPandas().to_parquet(tmp_path / "prepared_site_a+b c.parquet")
    literal_table(
        spark, "brand string, processed_text string", [("wrong", "b")]
    ).toPandas().to_parquet(tmp_path / "prepared_site_042.parquet")

    posts = read_prepared_posts(spark, str(tmp_path))

    assert rows(posts, "brand", "processed_text", "rating") == [
        ("042", "b", None),
        *[("a+b c", "a", 5)] * 2,
    ]
    assert posts.select("post_id").distinct().count() == 3


def test_missing_posts_raise_file_not_found(spark, tmp_path):
    for location in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError, match="No stored posts"):
            read_prepared_posts(spark, str(location))


def test_keyed_table_keeps_latest_value_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",))
    expected = {}
    for revision in [*range(17), 16, 17]:
        changes = {revision % 5: revision, 100 + revision: None}
        table.upsert(
            literal_table(spark, "key int, value int", changes.items()), revision
        )
        expected |= changes

    assert rows(table.read()) == sorted_rows(expected.items())
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "revision=16",
        "revision=17",
    }


def test_uncommitted_revision_is_ignored_and_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("key",))
    table.upsert(literal_table(spark, "key int, value int", [(1, 1)]))
    literal_table(spark, "key int, value int", [(2, 99)]).write.parquet(
        str(tmp_path / "revision=1")
    )

    assert rows(table.read()) == [(1, 1)]
    table.upsert(literal_table(spark, "key int, value int", [(3, 3)]))
    assert rows(table.read()) == [(1, 1), (3, 3)]
    with pytest.raises(ValueError, match="does not follow"):
        table.upsert(table.read(), revision=0)


def test_latest_revision_is_found_without_listing_despite_stale_marker(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ("key",))
    table.upsert(literal_table(spark, "key int, value int", [(1, 1)]))
    monkeypatch.delattr(folders, "find")

    table.upsert(literal_table(spark, "key int, value int", [(1, 2)]))
    folders.write_note(spark, f"{tmp_path}/_NEWEST", "0")

    assert rows(table.read()) == [(1, 2)]


def test_collect_settings_raises_instead_of_truncating(spark):
    assert len(collect_settings(spark.range(3), "test", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3"):
        collect_settings(spark.range(4), "test", limit=3)


def test_output_path_must_not_overlap_input_path(spark, tmp_path):
    folders.require_no_path_overlap(
        spark, f"{tmp_path}/posts-scored", f"{tmp_path}/posts"
    )
    for output in (tmp_path, tmp_path / "posts", tmp_path / "posts" / "scored"):
        with pytest.raises(ValueError, match="overlaps"):
            folders.require_no_path_overlap(
                spark, str(output), f"file:{tmp_path}/posts/"
            )


def fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_folder_for_work_folders():
    configured_session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:/shared/"})

    assert folders.new_work_folder(configured_session, "x").startswith(
        "hdfs:/shared/x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(fake_cluster_session({}))
