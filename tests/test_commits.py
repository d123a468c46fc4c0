"""Tests for atomic commits and recovery in unversioned tables, using simulated writer crashes."""

import shutil
from collections.abc import Callable
from pathlib import Path

import pytest

from postlens.sources import folders
from postlens.sources.store import (
    append_batch,
    compact,
    read_sidecar_table,
    read_posts,
    read_prepared_posts,
    replace_brands,
    replace_table,
)
from postlens.sources.tables import literal_table
from tests.support import rows

SIDECAR_TABLE = "_notes/runs"
OLD_ROWS = [(1, "042"), (2, "x y*"), (3, "gone"), (4, "kept")]
NEW_ROWS = [(5, "042"), (6, "x y*"), (7, "")]


def posts(spark, records: list[tuple]):
    return literal_table(
        spark, "post_id bigint, brand string, date timestamp_ntz", records
    ).coalesce(1)


def make_sidecar_tables(spark, run_id: int) -> dict:
    return {SIDECAR_TABLE: literal_table(spark, "run int", [(run_id,)])}


def read_committed_rows(spark, table: Path) -> tuple[list, list]:
    sidecar = read_sidecar_table(spark, str(table), SIDECAR_TABLE)
    return rows(read_posts(spark, str(table)), "post_id", "brand"), (
        [] if sidecar is None else rows(sidecar)
    )


COMMIT_CASES = {
    "brands": (
        lambda spark, table: replace_brands(
            posts(spark, NEW_ROWS),
            table,
            ["gone", "042"],
            make_sidecar_tables(spark, 2),
        ),
        ([(4, "kept"), *NEW_ROWS], [(2,)]),
    ),
    "batch": (
        lambda spark, table: append_batch(
            posts(spark, NEW_ROWS), table, 0, make_sidecar_tables(spark, 2)
        ),
        ([*OLD_ROWS, *NEW_ROWS], [(1,), (2,)]),
    ),
    "table": (
        lambda spark, table: replace_table(posts(spark, NEW_ROWS), table),
        (NEW_ROWS, []),
    ),
}


@pytest.fixture
def stops(spark, tmp_path, monkeypatch) -> Callable[[Callable], list[Path]]:
    """Provide a function that runs a write and returns table snapshots simulating a crash before each rename."""

    def capture_snapshots(write: Callable) -> list[Path]:
        table = tmp_path / "live" / "posts"
        original_move = folders.move
        snapshots = []
        replace_brands(
            posts(spark, OLD_ROWS), str(table), beside=make_sidecar_tables(spark, 1)
        )

        def snapshot_then_move(*args: object) -> None:
            snapshots.append(
                shutil.copytree(table.parent, tmp_path / str(len(snapshots)))
                / table.name
            )
            original_move(*args)

        with monkeypatch.context() as patch:
            patch.setattr(folders, "move", snapshot_then_move)
            write(spark, str(table))
        return snapshots

    return capture_snapshots


@pytest.mark.parametrize("kind", COMMIT_CASES)
def test_commit_is_atomic_and_retry_is_idempotent_at_every_crash_point(
    spark, stops, kind
):
    write, expected = COMMIT_CASES[kind]
    tables = stops(write)
    files_before = [sorted(table.parent.rglob("*")) for table in tables]

    states = [read_committed_rows(spark, table) for table in tables]

    commit_index = states.index(expected)
    assert commit_index > 0 and states == [(OLD_ROWS, [(1,)])] * commit_index + [
        expected
    ] * (len(states) - commit_index)
    assert [sorted(table.parent.rglob("*")) for table in tables] == files_before
    for table in tables:
        write(spark, str(table))
        assert rows(
            spark.read.schema("post_id bigint").parquet(str(table)), "post_id"
        ) == [post[:1] for post in expected[0]]


def test_compaction_completes_interrupted_commit_despite_reading_pending_rows(
    spark, stops
):
    write, expected = COMMIT_CASES["brands"]
    table = stops(write)[-3]
    assert list(table.glob("_pending/brand=*"))
    assert (
        rows(read_prepared_posts(spark, str(table)), "post_id", "brand") == expected[0]
    )

    compact(spark, str(table))

    assert (
        read_committed_rows(spark, table) == expected
        and not (table / "_pending").exists()
    )
    archives = [
        rows(read_posts(spark, str(archive)), "post_id")
        for archive in table.parent.glob(".posts.replaced/*")
    ]
    assert [(1,), (2,), (3,)] in archives


def test_restores_original_table_after_interrupted_replace(spark, stops):
    table = stops(COMMIT_CASES["table"][0])[1]
    assert not table.exists()

    append_batch(posts(spark, [(9, "kept")]), str(table), 0)

    assert read_committed_rows(spark, table) == ([*OLD_ROWS, (9, "kept")], [(1,)])
