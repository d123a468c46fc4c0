"""Tests for versioned tables, change detection and date-based data skipping. All failures are simulated."""

import datetime as dt
import threading
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
)

from postlens.functions.sentiment import LABELS
from postlens.models.batched import BatchedModel
from postlens.operators.selection import Selection
from postlens.plans.enrich import ResumableRun
from postlens.plans.fingerprint import checksum, fingerprint
from postlens.plans.preprocess import REJECTS_PATH, run_preprocess
from postlens.plans.publish import PublishResult, publish_changes
from postlens.plans.report import run_report
from postlens.plans.score import run_score
from postlens.sources import folders
from postlens.sources.drop_folder import DropFolder
from postlens.sources.store import (
    POSTS,
    append_batch,
    compact,
    read_sidecar_table,
    read_for_selection,
    read_posts,
    replace_brands,
    replace_table,
)
from postlens.sources.tables import literal_table
from postlens.sources.versions import VersionedTable
from postlens.streaming.ingest import ExportWatcher
from tests.support import (
    data_file_mtimes,
    operator_row_counts,
    raw_posts,
    rows,
    write_files,
)

HEADER = "date,title,post_text\n"


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable.create(spark, str(tmp_path / "the table"), keep=2)


def posts(spark, *records: tuple, schema: str = "post_id bigint, brand string"):
    return literal_table(spark, schema, records).coalesce(1)


def inject_failure(func, should_fail):
    def wrapper(spark, *args):
        if should_fail(*args):
            raise OSError("made up")
        func(spark, *args)

    return wrapper


def test_versions_reuse_unchanged_partitions_and_preserve_special_brand_names(
    spark, table, tmp_path
):
    initial_rows = list(enumerate(["042", "x y", "a+б", "", "a/b=c%20", "[*]"]))
    assert (
        rows(replace_table(posts(spark, *initial_rows), table.location)) == initial_rows
    )
    mtimes_before = data_file_mtimes(tmp_path)

    stored_df = replace_brands(posts(spark, (9, "042")), table.location, emptied=[""])

    assert rows(stored_df) == [*initial_rows[1:3], *initial_rows[4:], (9, "042")]
    assert rows(read_for_selection(spark, table.location, version=1)) == initial_rows
    assert (
        mtimes_before.items() < data_file_mtimes(tmp_path).items()
        and len(data_file_mtimes(tmp_path)) == len(mtimes_before) + 1
    )


@pytest.mark.parametrize("step", ["rows", "side table", "draft-", ".json", "newest"])
def test_commit_is_atomic_when_any_step_fails(spark, table, monkeypatch, step):
    def publish(run_id: int, failing_step: str = "") -> None:
        def build_run_df(step_name: str):
            run_col = (
                raise_error("made up") if step_name == failing_step else lit(run_id)
            )
            return spark.range(2, numPartitions=1).select(
                run_col.cast("int").alias("run"), F.hex("id").alias("brand")
            )

        replace_brands(
            build_run_df("rows"),
            table.location,
            beside={"_side": build_run_df("side table")},
        )

    def read_committed_run_ids() -> list:
        return rows(
            read_posts(spark, table.location).union(
                read_sidecar_table(spark, table.location, "_side")
            ),
            "run",
        )

    publish(1)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(
            folders,
            "write_note",
            inject_failure(folders.write_note, lambda path, _: step in Path(path).name),
        )
        patch.setattr(
            folders,
            "move",
            inject_failure(folders.move, lambda _, target: target.endswith(step)),
        )
        publish(2, step)

    assert read_committed_run_ids() == [(2 if step == "newest" else 1,)] * 4
    publish(3)
    assert read_committed_run_ids() == [(3,)] * 4


def test_rejects_second_concurrent_commit(spark, table):
    with pytest.raises(FileExistsError), table.draft() as slow_draft:
        slow_draft.replace(POSTS, posts(spark, (1, "slow")), by_brand=True)
        replace_table(posts(spark, (2, "quick")), table.location)

    assert rows(read_posts(spark, table.location)) == [(2, "quick")]
    assert [
        path.name
        for folder in table.unused_folders()
        for path in Path(folder).glob("brand=*")
    ] == ["brand=slow"]


def test_reads_schema_from_manifest_and_rejects_type_conflicts(spark, table):
    replace_table(posts(spark, (1, "a")), table.location)
    replace_brands(
        posts(spark, (2, "b", 5), schema="post_id bigint, brand string, rating int"),
        table.location,
    )

    with pytest.raises(ValueError, match="rating:string beside rating:int"):
        replace_brands(
            posts(spark, ("c", "x"), schema="brand string, rating string"),
            table.location,
        )

    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    stored_df = read_posts(spark, table.location)
    assert max(get_job_ids()) == last_job_id and rows(stored_df, "brand", "rating") == [
        ("a", None),
        ("b", 5),
    ]


def test_version_expiry_deletes_only_owned_unreferenced_files(spark, table):
    replace_table(posts(spark, (1, "a")), table.location)
    for changes in ([(2, "a"), (2, "b")], [(3, "a")], [(4, "a")], [(5, "a")]):
        with table.draft() as draft:
            draft.replace_brands(POSTS, posts(spark, *changes))

    assert [rows(table.read(POSTS, table.version(version))) for version in (4, 5)] == [
        [(2, "b"), (n, "a")] for n in (4, 5)
    ]
    with pytest.raises(FileNotFoundError, match="retired"):
        table.version(3)
    first_dir, second_dir, *other_dirs = sorted(Path(table.location, "_data").iterdir())
    assert len(other_dirs) == 2 and table.unused_folders() == [
        str(first_dir),
        str(second_dir / "brand=a"),
    ]


def test_create_rejects_directory_with_unrelated_files(spark, tmp_path):
    with pytest.raises(ValueError, match="neither empty"):
        VersionedTable.create(spark, write_files(tmp_path, {"notes.txt": ""}), keep=1)


def test_out_of_order_appends_are_idempotent_and_compaction_merges_files(spark, table):
    for batch_id in (2, 0, 2, 1, 0):
        batch_df = posts(
            spark,
            (batch_id, "a", None),
            schema="post_id bigint, brand string, date timestamp_ntz",
        )
        append_batch(batch_df, table.location, batch_id)

    compacted_df = compact(spark, table.location)

    assert rows(compacted_df, "post_id", "batch_id") == [(0, 0), (1, 1), (2, 2)]
    assert len(compacted_df.inputFiles()) == 1 and table.current().batches == [[0, 2]]


def test_batch_watcher_scoring_and_report_work_on_versioned_tables(
    spark, table, tmp_path, preprocessor, model
):
    drop_folder = DropFolder(
        spark,
        write_files(tmp_path / "drop", {"site_posts_a.csv": f"{HEADER},супер,\nbad\n"}),
    )
    scored_path = VersionedTable.create(
        spark, str(tmp_path / "scored"), keep=1
    ).location
    run_preprocess(drop_folder, table.location, preprocessor)
    write_files(
        tmp_path / "drop", {"later/site_posts_a.csv": f"{HEADER},ужас,\nworse\n"}
    )

    ExportWatcher(
        drop_folder, table.location, preprocessor, str(tmp_path / "progress")
    ).catch_up()
    run_score(spark, table.location, scored_path, model)

    assert rows(run_report(spark, scored_path).sentiment_counts()) == [
        ("negative", 1),
        ("positive", 1),
    ]
    assert rows(read_sidecar_table(spark, table.location, REJECTS_PATH), "record") == [
        ("bad",),
        ("worse",),
    ]
    with pytest.raises(ValueError, match="batches would clash"):
        ExportWatcher(
            drop_folder, table.location, preprocessor, str(tmp_path / "other progress")
        ).catch_up()


def test_interrupted_unversioned_write_is_complete_and_not_duplicated_by_watcher(
    spark, tmp_path, preprocessor, monkeypatch
):
    exports = {f"site_posts_{brand}.csv": f"{HEADER},супер,\n" for brand in "ab"}
    drop_folder = DropFolder(spark, write_files(tmp_path / "drop", exports))
    output_dir = tmp_path / "output"
    output_dir.mkdir()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            folders,
            "move",
            inject_failure(folders.move, lambda _, target: target.endswith("brand=b")),
        )
        run_preprocess(drop_folder, str(output_dir), preprocessor)

    ExportWatcher(
        drop_folder, str(output_dir), preprocessor, str(tmp_path / "progress")
    ).catch_up()

    assert rows(read_posts(spark, str(output_dir)), "brand") == [("a",), ("b",)]


def test_publish_recomputes_only_changed_brands_and_matches_full_refresh(
    spark, table, enrichment
):
    raw_df = raw_posts(
        spark,
        *(
            {"file_name": f"site_posts_{brand}.csv", "title": "супер цены"}
            for brand in "aabbc"
        ),
    )
    edited_df = raw_df.filter("post_id < 5").withColumn(
        "post_text", expr("if(post_id = 3, '', post_text)")
    )
    updated_enrichment = replace(
        enrichment,
        model=replace(enrichment.model, weights=enrichment.model.weights.limit(0)),
    )

    assert publish_changes(enrichment, raw_df, table) == PublishResult(
        1, ["a", "b", "c"], [], []
    )
    assert publish_changes(
        enrichment, edited_df.orderBy(desc("post_id")), table
    ) == PublishResult(2, ["b"], ["a"], ["c"])
    stored_df = read_posts(spark, table.location)
    expected_df = enrichment.apply(edited_df)
    assert rows(stored_df, *expected_df.columns) == rows(expected_df)
    assert rows(stored_df.select("brand", "made_in").distinct()) == [("a", 1), ("b", 2)]

    compact(spark, table.location)
    assert publish_changes(enrichment, edited_df, table) == PublishResult(
        4, [], ["a", "b"], []
    )
    assert publish_changes(updated_enrichment, edited_df, table).redone == ["a", "b"]
    assert publish_changes(updated_enrichment, edited_df.limit(0), table).removed == [
        "a",
        "b",
    ]
    assert rows(run_report(spark, table.location).kpis(), "posts") == [(0,)]


def test_resumed_run_rejects_changed_input_text(spark, tmp_path, enrichment):
    ResumableRun(
        enrichment, raw_posts(spark, {"title": "супер"}), str(tmp_path)
    ).finish()

    with pytest.raises(ValueError, match="was begun with other"):
        ResumableRun(
            enrichment, raw_posts(spark, {"title": "ужас"}), str(tmp_path)
        ).finish()


def test_checksum_distinguishes_nulls_empty_values_and_microseconds(spark):
    timestamp = dt.datetime(2024, 1, 1)
    variants = [("x", None), (None, "x"), ("x", ""), ("", "x")]
    variants += [
        (None, None, times)
        for times in (None, [], [None], [timestamp], [timestamp.replace(microsecond=1)])
    ]
    variants_df = literal_table(
        spark,
        "a string, `b.c` string, times array<timestamp_ntz>, tags map<string, int>",
        variants,
    )

    checksums_df = variants_df.groupBy(monotonically_increasing_id()).agg(
        checksum(variants_df).alias("sum")
    )

    assert len(set(rows(checksums_df, "sum"))) == len(variants)


def test_model_fingerprint_uses_content_or_declared_version():
    class StubModel:
        def __init__(self, weights: object) -> None:
            self.weights, self.owner = weights, self

    def fingerprint_model(model: object, version: str | None = None) -> str:
        return fingerprint(BatchedModel(lambda: model, LABELS, version=version))

    assert (
        fingerprint_model(StubModel(np.zeros(5000)))
        == fingerprint_model(StubModel(np.zeros(5000)))
        != fingerprint_model(StubModel(np.eye(1, 5000, 2500)[0]))
    )
    assert (
        fingerprint_model(threading.Lock(), "1")
        == fingerprint_model(threading.Lock(), "1")
        != fingerprint_model(threading.Lock(), "2")
    )
    with pytest.raises(ValueError, match="give its model a version"):
        fingerprint_model(threading.Lock())


def test_date_filter_skips_data_before_and_after_compaction(spark, tmp_path):
    date_expr = "timestampadd(MINUTE, pmod(hash(id), 366 * 1440), TIMESTAMP_NTZ '2024-01-01 00:00:00')"
    year_df = spark.range(120_000, numPartitions=2).selectExpr(
        "id AS post_id", "'a' AS brand", f"{date_expr} AS date"
    )
    march_filter = Selection(
        date_from=dt.date(2024, 3, 1), date_to=dt.date(2024, 3, 31), whole_end_day=True
    )

    def count_scanned_rows() -> int:
        count_df = (
            march_filter.apply(read_for_selection(spark, str(tmp_path)))
            .groupBy()
            .count()
        )
        assert count_df.first()[0] == march_filter.apply(year_df).count()
        return next(
            row_count
            for operator, row_count in operator_row_counts(count_df)
            if operator.startswith("FileScan")
        )

    assert replace_table(year_df, str(tmp_path)).columns == ["post_id", "date", "brand"]
    assert count_scanned_rows() < 20_000
    assert len(compact(spark, str(tmp_path), file_bytes=200_000).inputFiles()) > 4
    assert count_scanned_rows() < 20_000


def test_files_without_day_column_are_not_skipped(spark, tmp_path):
    post_df = posts(
        spark,
        (1, "a", dt.datetime(2024, 3, 5)),
        schema="post_id bigint, brand string, date timestamp_ntz",
    )
    replace_table(post_df, str(tmp_path))
    post_df.write.partitionBy("brand").parquet(str(tmp_path), "append")

    march_filter = Selection(
        date_from=dt.date(2024, 3, 1), date_to=dt.date(2024, 3, 31)
    )
    assert march_filter.apply(read_for_selection(spark, str(tmp_path))).count() == 2
