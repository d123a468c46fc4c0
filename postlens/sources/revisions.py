"""A keyed Parquet table that supports batch upserts."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from postlens.operators.history import union_tables
from postlens.sources import folders
from postlens.sources.publishing import overwrite_table

_COMMIT_MARKER = "_PUBLISHED"
_NEWEST = "_NEWEST"
_SNAPSHOT_INTERVAL = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as numbered revisions.

    A revision stores only the changed rows, so write cost scales with batch size rather than table size. A revision is
    visible once its commit marker is written, and earlier revisions are never modified, so a failure before the commit
    leaves the table unchanged. Every sixteenth revision is a full snapshot, which bounds the number of revisions a
    reader must merge and makes all earlier ones obsolete.
    """

    spark: SparkSession
    location: str
    keys: tuple[str, ...]

    def newest(self) -> int:
        """Return the latest committed revision, or -1. Revisions are listed only if there is no valid pointer file."""
        pointer = folders.read_text_file(self.spark, f"{self.location}/{_NEWEST}")
        if not pointer.isdigit():
            markers = folders.find(
                self.spark,
                f"{folders.escape_glob(self.location)}/revision=*/{_COMMIT_MARKER}",
            )
            return max(
                (
                    int(marker.split("/")[-2].removeprefix("revision="))
                    for marker in markers
                ),
                default=-1,
            )
        # The pointer may be stale if a writer failed between committing a revision and updating the pointer.
        revision = int(pointer)
        while folders.exists(
            self.spark, f"{self._folder(revision + 1)}/{_COMMIT_MARKER}"
        ):
            revision += 1
        return revision

    def upsert(self, updates_df: DataFrame, revision: int | None = None) -> None:
        """Upsert rows by key as ``revision``, which defaults to the next one. Retrying the latest is idempotent."""
        latest_revision = self.newest()
        if revision is None:
            revision = latest_revision + 1
        if revision not in (latest_revision, latest_revision + 1):
            raise ValueError(
                f"Revision {revision} does not follow revision {latest_revision} of {self.location}"
            )
        if revision > 0 and revision % _SNAPSHOT_INTERVAL == 0:
            versioned_df = updates_df.withColumn("revision", lit(revision))
            updates_df = self._latest(
                union_tables(self._stored_rows(revision - 1), versioned_df)
            )
        overwrite_table(self.spark, updates_df.write, self._folder(revision))
        folders.touch(self.spark, f"{self._folder(revision)}/{_COMMIT_MARKER}")
        folders.write_note(self.spark, f"{self.location}/{_NEWEST}", str(revision))

    def read(
        self, columns: Collection[str] | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key. Pass ``columns`` or ``keys_of`` to prune data before the merge."""
        latest_revision = self.newest()
        if latest_revision < 0:
            raise FileNotFoundError(f"Nothing has been published at {self.location}")
        df = self._stored_rows(latest_revision)
        if columns is not None:
            df = df.drop(*(set(df.columns) - {"revision", *self.keys, *columns}))
        if keys_of is not None:
            df = df.join(
                keys_of.select(*self.keys).distinct(), list(self.keys), "left_semi"
            )
        return self._latest(df)

    def _stored_rows(self, revision: int) -> DataFrame:
        revisions_to_merge = range(
            revision - revision % _SNAPSHOT_INTERVAL, revision + 1
        )
        reader = self.spark.read.options(basePath=self.location, mergeSchema=True)
        return reader.parquet(
            *(folders.escape_glob(self._folder(rev)) for rev in revisions_to_merge)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_struct = struct(*df.drop("revision", *self.keys).columns)
        latest_df = df.groupBy(*self.keys).agg(
            max_by(value_struct, col("revision").cast("long")).alias("row")
        )
        return latest_df.select(*self.keys, "row.*")

    def _folder(self, revision: int) -> str:
        return f"{self.location}/revision={revision}"
