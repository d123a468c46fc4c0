"""Atomic, crash-safe writes to plain Parquet tables.

New data is fully written to a hidden staging directory and committed with a single rename. A multi-partition write is
committed as the table's ``_pending`` directory, and its partitions are then moved into place. If that is interrupted,
:func:`read_committed` reads the remaining data from ``_pending`` and the next writer completes the moves. Concurrent
writers to the same table are not supported.

Overwritten data is not deleted. It is archived in the sibling directory ``.<table>.replaced/<time>``, where it can be
restored or expired by a retention policy.
"""

import datetime as dt
import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from postlens.sources import folders

_PENDING_DIR = "_pending"
_COMMIT_MANIFEST_FILE = "_change.json"
_PARTITION_GLOB = "*=*"


def _new_write_id() -> str:
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class _CommitManifest:
    """How to apply pending partitions and sidecar tables (``beside``): append if ``batch_id`` is set, or overwrite."""

    beside: Sequence[str]
    emptied: Sequence[str] = ()
    batch_id: int | None = None
    stamp: str = field(default_factory=_new_write_id)


def overwrite_table(
    spark: SparkSession, writer: DataFrameWriter, location: str
) -> None:
    """Atomically overwrite an entire table with the writer's output."""
    folders.require_replaceable(spark, location)
    with _stage_write(spark, writer, location, {}) as staging_dir:
        if not folders.exists(spark, location):
            folders.move(spark, staging_dir, location)
            return
        folders.move(spark, location, _outgoing_path(spark, location))
        try:
            folders.move(spark, staging_dir, location)
        finally:
            _recover_table_swap(spark, location)


def overwrite_partitions(
    spark: SparkSession,
    writer: DataFrameWriter,
    location: str,
    partitions_to_clear: Collection[str],
    beside: Mapping[str, DataFrameWriter],
) -> None:
    """Overwrite the partitions in the writer's output and drop any others listed in ``partitions_to_clear``.

    ``beside`` maps subdirectory names to writers for sidecar metadata tables, which are overwritten in the same commit.
    """
    with _stage_write(spark, writer, location, beside) as staging_dir:
        if not folders.exists(spark, location):
            folders.move(spark, staging_dir, location)
            return
        partitions_to_drop = {*partitions_to_clear} - {
            *folders.glob_names(spark, staging_dir, _PARTITION_GLOB)
        }
        _commit(
            spark,
            staging_dir,
            location,
            _CommitManifest([*beside], sorted(partitions_to_drop)),
        )


def append_batch_idempotently(
    spark: SparkSession,
    writer: DataFrameWriter,
    location: str,
    batch_id: int,
    beside: Mapping[str, DataFrameWriter],
) -> None:
    """Append a batch to a partitioned table and its sidecar tables (``beside``) in a single commit.

    Retrying a committed ``batch_id`` only completes any outstanding moves.
    """
    if (
        manifest := _read_pending_manifest(spark, location)
    ) and manifest.batch_id == batch_id:
        _finish_pending_commit(spark, location)
    if not folders.exists(spark, f"{batch_log_path(location)}/{batch_id}"):
        with _stage_write(spark, writer, location, beside) as staging_dir:
            folders.make_folder(spark, batch_log_path(location))
            _commit(
                spark,
                staging_dir,
                location,
                _CommitManifest([*beside], batch_id=batch_id),
            )


def batch_log_path(location: str) -> str:
    """Return the path of a table's batch commit log. The underscore prefix hides it from table readers."""
    return f"{location.rstrip('/')}/_batches"


def read_committed(
    spark: SparkSession, reader: DataFrameReader, location: str
) -> DataFrame:
    """Read a table as of its latest commit, even if the writer was interrupted. No files are modified."""
    location = _resolve_table_path(spark, location)
    if not _read_pending_manifest(spark, location):
        return reader.parquet(location)
    paths = list_committed_paths(spark, location, _PARTITION_GLOB) or [
        folders.escape_glob(f"{location}/{_PENDING_DIR}")
    ]
    return reader.options(basePath=location, ignoreInvalidPartitionPaths=True).parquet(
        *paths
    )


def list_committed_paths(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Return glob-escaped paths of the table subdirectories that match ``pattern``, as of the latest commit."""
    location = _resolve_table_path(spark, location)
    names = folders.glob_names(spark, location, pattern)
    if manifest := _read_pending_manifest(spark, location):
        pending_names = folders.glob_names(spark, f"{location}/{_PENDING_DIR}", pattern)
        replaced = (
            {*manifest.emptied, *pending_names} if manifest.batch_id is None else ()
        )
        names = [name for name in names if name not in replaced] + [
            f"{_PENDING_DIR}/{name}" for name in pending_names
        ]
    return [folders.escape_glob(f"{location}/{name}") for name in names]


@contextmanager
def _stage_write(
    spark: SparkSession,
    writer: DataFrameWriter,
    location: str,
    beside: Mapping[str, DataFrameWriter],
) -> Iterator[str]:
    """Write to a hidden staging directory, recover any interrupted commit, and yield the staging path.

    Recovery runs after the write because it moves files that the writer's query may read.
    """
    staging_dir = _hidden_sibling_path(spark, location, f"new-{uuid.uuid4().hex}")
    try:
        writer.parquet(staging_dir)
        for name, sidecar_writer in beside.items():
            sidecar_writer.parquet(f"{staging_dir}/{name}")
        _recover_table_swap(spark, location)
        _finish_pending_commit(spark, location)
        yield staging_dir
    finally:
        file_system, path = folders.resolve_hadoop_path(spark, staging_dir)
        file_system.delete(path, True)


def _commit(
    spark: SparkSession, staging_dir: str, location: str, manifest: _CommitManifest
) -> None:
    folders.write_note(
        spark, f"{staging_dir}/{_COMMIT_MANIFEST_FILE}", json.dumps(asdict(manifest))
    )
    folders.move(spark, staging_dir, f"{location}/{_PENDING_DIR}")
    _finish_pending_commit(spark, location)


def _read_pending_manifest(
    spark: SparkSession, location: str
) -> _CommitManifest | None:
    manifest_json = folders.read_text_file(
        spark, f"{location}/{_PENDING_DIR}/{_COMMIT_MANIFEST_FILE}"
    )
    return _CommitManifest(**json.loads(manifest_json)) if manifest_json else None


def _finish_pending_commit(spark: SparkSession, location: str) -> None:
    """Move committed data into place. Readers see the same data throughout, and retries skip completed moves."""
    if not (manifest := _read_pending_manifest(spark, location)):
        return
    pending_dir = f"{location}/{_PENDING_DIR}"
    archive_dir = _archive_path(spark, location, manifest.stamp)
    pending_names = [
        name
        for name in manifest.beside
        if folders.exists(spark, f"{pending_dir}/{name}")
    ]
    pending_names += folders.glob_names(spark, pending_dir, _PARTITION_GLOB)
    for name in (
        [*manifest.emptied, *pending_names] if manifest.batch_id is None else ()
    ):
        if folders.exists(spark, f"{location}/{name}"):
            folders.move(spark, f"{location}/{name}", f"{archive_dir}/{name}")
    for name in pending_names:
        _move_data_files(spark, f"{pending_dir}/{name}", f"{location}/{name}")
    commit_record_path = (
        f"{archive_dir}/_replaced_by"
        if manifest.batch_id is None
        else f"{batch_log_path(location)}/{manifest.batch_id}"
    )
    folders.move(spark, pending_dir, commit_record_path)


def _move_data_files(spark: SparkSession, source: str, target: str) -> None:
    if not folders.exists(spark, target):
        folders.move(spark, source, target)
        return
    for name in folders.iter_names(spark, source):
        if name.startswith("part-"):
            folders.move(spark, f"{source}/{name}", f"{target}/{name}")


def _recover_table_swap(spark: SparkSession, location: str) -> None:
    """Archive the previous table if the swap succeeded, or restore it if the swap was interrupted."""
    if folders.exists(spark, outgoing_dir := _outgoing_path(spark, location)):
        was_replaced = folders.exists(spark, location)
        folders.move(
            spark,
            outgoing_dir,
            (
                _archive_path(spark, location, _new_write_id())
                if was_replaced
                else location
            ),
        )


def _resolve_table_path(spark: SparkSession, location: str) -> str:
    """Return the table's location, or the path of its previous version if a swap was interrupted."""
    if not folders.exists(spark, location) and folders.exists(
        spark, outgoing_dir := _outgoing_path(spark, location)
    ):
        return outgoing_dir
    return location


def _outgoing_path(spark: SparkSession, location: str) -> str:
    return _hidden_sibling_path(spark, location, "outgoing")


def _archive_path(spark: SparkSession, location: str, write_id: str) -> str:
    return f"{_hidden_sibling_path(spark, location, 'replaced')}/{write_id}"


def _hidden_sibling_path(spark: SparkSession, location: str, suffix: str) -> str:
    parent, _, name = folders.qualify_path(spark, location).rpartition("/")
    return f"{parent}/.{name}.{suffix}"
