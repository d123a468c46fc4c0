"""The streaming jobs, fed by hand with posts that are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from postlens.plans.preprocess import quarantine_path, run_preprocess
from postlens.plans.score import run_score
from postlens.sources.drop_folder import DropFolder
from postlens.sources.revisions import KeyedTable
from postlens.sources.store import read_posts
from postlens.streaming import ingest, monitors
from postlens.streaming.runner import ParquetInbox, StreamRun
from tests.support import SCORED_SCHEMA, at, raw_posts, rows, scored_posts, write_files


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes posts to the inbox, runs a monitor from its checkpoint and reads its output."""
    inbox = ParquetInbox(spark, str(tmp_path / "inbox"), SCORED_SCHEMA)
    output = str(tmp_path / "output")
    config = StreamRun(str(tmp_path / "progress"), state_partitions=2)

    def run_monitor(monitor: monitors.Monitor, *posts: dict) -> list[tuple]:
        if posts:
            inbox.deliver(scored_posts(spark, *posts).coalesce(1))
        monitor.start(inbox.watch(), output, config).awaitTermination()
        return rows(monitor.read(spark, output))

    return run_monitor


def make_complaint(post_id: int, timestamp: str, **overrides) -> dict:
    return {
        "post_id": post_id,
        "date": at(timestamp),
        "sentiment": "negative",
        "topic_pricing": 1,
        **overrides,
    }


def fail_after(action):
    def wrapper(*args):
        action(*args)
        raise OSError("a failure made up for the test")

    return wrapper


def test_late_post_updates_daily_count_after_failure_recovery(deliver, monkeypatch):
    monitor = monitors.daily_sentiment()
    deliver(
        monitor,
        make_complaint(1, "2020-01-01"),
        make_complaint(2, "2024-06-01"),
        {"post_id": 3},
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_after(KeyedTable.upsert))
        deliver(monitor, make_complaint(1, "2020-01-01"))

    assert deliver(monitor) == [
        ("acme", dt.date(2020, 1, 1), "negative", 2),
        ("acme", dt.date(2024, 6, 1), "negative", 1),
    ]


def test_brand_kpis_deduplicates_posts_and_preserves_session_config(spark, deliver):
    monitor = monitors.brand_kpis()
    original_conf = spark.conf.getAll
    post = make_complaint(1, "2024-01-01", processed_text="abc")

    assert deliver(monitor, post, post) == [("acme", 1, 3, 0.0, 1.0, at("2024-01-01"))]
    assert deliver(monitor, post, {"post_id": 2}) == [
        ("acme", 2, 1, 0.0, 0.5, at("2024-01-01"))
    ]
    assert spark.conf.getAll == original_conf


def test_alert_is_raised_updated_and_cleared(deliver):
    monitor = monitors.negative_alerts()
    window_start = at("2024-03-10 00:00")

    def make_neutral_posts(*post_ids: int) -> list[dict]:
        return [
            make_complaint(post_id, "2024-03-10 05:59:59", sentiment="neutral")
            for post_id in post_ids
        ]

    complaints = [make_complaint(post_id, "2024-03-10 02:30") for post_id in (1, 2, 3)]
    assert deliver(monitor, *complaints, make_complaint(9, "2024-03-10 06:00")) == [
        ("acme", window_start, 3, 3)
    ]
    assert deliver(monitor, *make_neutral_posts(4, 5, 5)) == [
        ("acme", window_start, 5, 3)
    ]
    assert deliver(monitor, *make_neutral_posts(6)) == []


def test_late_complaint_merges_two_bursts(deliver):
    monitor = monitors.complaint_bursts()
    start = "2024-01-01 10:30"
    end = "2024-01-01 12:30"
    after_gap = "2024-01-01 13:30:00.000001"

    assert (
        len(
            deliver(
                monitor,
                make_complaint(1, start),
                make_complaint(2, end),
                make_complaint(3, after_gap),
            )
        )
        == 3
    )
    assert deliver(monitor, make_complaint(4, "2024-01-01 11:30")) == [
        ("acme", "TOPIC_PRICING", at(start), at(end), 3),
        ("acme", "TOPIC_PRICING", at(after_gap), at(after_gap), 1),
    ]


def test_post_falls_in_four_sliding_windows_per_topic(deliver):
    windows = deliver(
        monitors.topic_windows(),
        make_complaint(1, "2024-01-02 00:00", topic_chatbot=None),
    )

    starts = [
        at("2024-01-01 06:00") + dt.timedelta(hours=hours) for hours in (0, 6, 12, 18)
    ]
    assert sorted(windows) == [(start, "TOPIC_PRICING", 1, 1) for start in starts]


def test_each_export_is_preprocessed_once(spark, tmp_path, preprocessor):
    drop_folder = DropFolder(spark, str(tmp_path / "drop"))
    output = str(tmp_path / "output")
    checkpoint = str(tmp_path / "progress")

    def ingest_files(files: dict[str, str]) -> list[tuple]:
        write_files(tmp_path / "drop", files)
        for name in (name for name in files if name.startswith("old")):
            os.utime(tmp_path / "drop" / name, (10**9, 10**9))
        ingest.ExportWatcher(drop_folder, output, preprocessor, checkpoint).catch_up()
        return rows(read_posts(spark, output), "brand", "processed_text")

    first_result = ingest_files(
        {
            "new/site_posts_042.csv": "date,title,post_text\n,цены,\nbad\n",
            "site_posts_x.csv": "no,header\n",
        }
    )
    second_result = ingest_files(
        {
            "old/site_posts_042.csv": 'post_text,title,date\n"длинный\nтекст",,\n',
            "other.csv": "a\n",
        }
    )

    assert first_result == [("042", "цена")]
    assert (
        second_result == ingest_files({}) == [("042", "длинный текст"), ("042", "цена")]
    )
    assert rows(spark.read.parquet(quarantine_path(output)), "reason") == [
        ("missing_columns",),
        ("wrong_cell_count",),
    ]


def test_watcher_appends_to_table_from_batch_run(
    spark, tmp_path, preprocessor, model, monkeypatch
):
    header = "date,title,post_text\n"
    output = str(tmp_path / "output")
    drop_folder = DropFolder(
        spark,
        write_files(
            tmp_path / "drop", {"1/site_posts_a.csv": f"{header},супер,\nbad\n"}
        ),
    )
    watcher = ingest.ExportWatcher(
        drop_folder, output, preprocessor, str(tmp_path / "progress")
    )
    run_preprocess(drop_folder, output, preprocessor)
    write_files(
        tmp_path / "drop", {"_retry/site_posts_a.csv": f"{header},ужас,\nworse\n"}
    )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "append_batch", fail_after(ingest.append_batch))
        watcher.catch_up()
    watcher.catch_up()

    scored = run_score(spark, output, str(tmp_path / "scored"), model)
    assert rows(scored, "sentiment", "batch_id") == [
        ("negative", 0),
        ("positive", None),
    ]
    assert rows(spark.read.parquet(quarantine_path(output)), "record") == [
        ("bad",),
        ("worse",),
    ]
    with pytest.raises(ValueError, match="would clash"):
        ingest.ExportWatcher(
            drop_folder, output, preprocessor, str(tmp_path / "another checkpoint")
        ).catch_up()


def test_batch_that_fails_after_write_is_stored_exactly_once(
    spark, tmp_path, enrichment, monkeypatch
):
    inbox = ParquetInbox(spark, str(tmp_path / "inbox"), ingest.RAW_POST_SCHEMA)
    output = str(tmp_path / "output")
    inbox.deliver(raw_posts(spark, {"title": "супер"}, {"date": None}))

    def run_stream(checkpoint: str = "progress") -> None:
        config = StreamRun(str(tmp_path / checkpoint))
        ingest.start_scoring_stream(
            inbox.watch(), output, enrichment, config
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "append_batch", fail_after(ingest.append_batch))
        run_stream()
    run_stream()

    assert rows(read_posts(spark, output), "post_id", "sentiment") == [
        (1, "positive"),
        (2, "neutral"),
    ]
    with pytest.raises(ValueError, match="would clash"):
        run_stream("another checkpoint")
