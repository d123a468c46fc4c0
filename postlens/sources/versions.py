"""Versioned Parquet tables with atomic commits.

Data is written to new, immutable directories under ``_data``. Each version is a small manifest under ``_versions``
that lists its directories and their schemas, and is committed with a single rename. Readers therefore never see a
partial write, even if a run fails, and unchanged brand partitions are shared with earlier versions instead of being
copied. A version may contain several tables, such as posts and the list of their source files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postlens.session import batched_listing
from postlens.sources import folders
from postlens.sources.layout import (
    brand_to_partition_name,
    partition_name_to_brand,
    create_brand_writer,
    restore_empty_brand,
    to_storage_layout,
)


@dataclass(frozen=True)
class TablePart:
    """One data directory of a table. If it is partitioned by brand, ``brands`` holds its active partitions.

    Each brand maps to the digest of its inputs, or None if unknown.
    """

    table: str
    folder: str
    schema: dict
    brands: dict[str, str | None] | None = None


@dataclass(frozen=True)
class Version:
    """A version manifest. ``batches`` holds the committed batch IDs as inclusive ``[first, last]`` ranges."""

    number: int = 0
    oldest_kept: int = 1
    parts: list[TablePart] = field(default_factory=list)
    batches: list[list[int]] = field(default_factory=list)

    def parts_of(self, table: str) -> list[TablePart]:
        """Return the parts of a table, oldest first."""
        return [part for part in self.parts if part.table == table]

    def digests(self, table: str) -> dict[str, str | None]:
        """Map each brand of a table to the input digest from its latest part."""
        return {
            brand: digest
            for part in self.parts_of(table)
            for brand, digest in part.brands.items()
        }

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(first <= batch_id <= last for first, last in self.batches)

    def schema(self, table: str) -> StructType:
        """Merge the schemas of a table's parts by column name. Raise ValueError on conflicting types."""
        columns = {}
        for column in chain(
            *(
                StructType.fromJson(part.schema)
                for part in reversed(self.parts_of(table))
            )
        ):
            latest_column = columns.setdefault(column.name, column)
            if latest_column.simpleString() != column.simpleString():
                raise ValueError(
                    f"Cannot store {latest_column.simpleString()} beside {column.simpleString()}"
                )
        return StructType(list(columns.values()))


class VersionedTable:
    """A versioned table with optimistic concurrency: a second commit from the same base version is rejected."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._written: set[str] = set()

    @classmethod
    def create(cls, spark: SparkSession, location: str, keep: int) -> VersionedTable:
        """Create a versioned table if it does not exist, and set its retention to the latest ``keep`` versions."""
        if keep < 1:
            raise ValueError("A table has to keep at least one version")
        table = cls(spark, location)
        if not cls.at(spark, location) and folders.find(
            spark, f"{folders.escape_glob(table.location)}/*"
        ):
            raise ValueError(f"{location} is neither empty nor a versioned table")
        folders.write_note(spark, table._note("keep"), str(keep))
        return table

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> VersionedTable | None:
        """Open the versioned table at ``location``, or return None if there is no such table."""
        table = cls(spark, location)
        return table if folders.exists(spark, table._note("keep")) else None

    def current(self) -> Version:
        """Return the latest version, or the empty version 0 if there is none. Needs no directory listing."""
        version_hint = folders.read_text_file(self.spark, self._note("newest"))
        number = int(version_hint) if version_hint.isdigit() else 0
        while folders.exists(self.spark, self._manifest(number + 1)):
            number += 1
        return self._load(number) if number else Version()

    def version(self, number: int) -> Version:
        """Load a retained version by number."""
        current = self.current()
        if not current.oldest_kept <= number <= current.number:
            raise FileNotFoundError(
                f"Version {number} of {self.location} is retired or was never published"
            )
        return self._load(number)

    def read(
        self,
        table: str,
        version: Version | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a table as of ``version`` (default: current). The schema defaults to the manifest's, not the files'."""
        version = version or self.current()
        schema = schema or version.schema(table)
        if not schema.fields:
            raise FileNotFoundError(f"No stored {table} at {self.location}")
        if not (parts := version.parts_of(table)):
            return self.spark.createDataFrame([], schema).limit(0)
        # If a table has no brand partitions, all of its part directories are empty.
        active_paths = [path for part in parts for path in self._folders(part)] or [
            self._data(parts[-1].folder)
        ]
        paths = map(folders.escape_glob, active_paths)
        with batched_listing(self.spark):
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self._data(""))
                .parquet(*paths)
                .drop("_write")
            )
        return restore_empty_brand(df) if parts[0].brands is not None else df

    @contextmanager
    def draft(self) -> Iterator[PendingVersion]:
        """Stage changes and commit them as the next version if the block exits without an error."""
        draft = PendingVersion(self, self.current())
        yield draft
        keep = folders.read_text_file(self.spark, self._note("keep"))
        oldest_kept = max(
            draft.base.oldest_kept, draft.number + 1 - int(keep or draft.number)
        )
        version = Version(draft.number, oldest_kept, draft.parts, draft.batches)
        for table in {part.table for part in version.parts}:
            version.schema(table)
        staging_path = self._note(f"draft-{uuid.uuid4().hex}")
        folders.write_note(self.spark, staging_path, json.dumps(asdict(version)))
        if folders.exists(self.spark, self._manifest(version.number)):
            raise FileExistsError(
                f"Another run has published version {version.number} of {self.location}"
            )
        folders.move(self.spark, staging_path, self._manifest(version.number))
        folders.write_note(self.spark, self._note("newest"), str(version.number))
        self._remove_own_retired(version)

    def unused_folders(self) -> list[str]:
        """List directories that are safe to delete because only expired versions or failed runs used them.

        An instance only deletes whole part directories that it wrote itself, so the table's owner must clean these up.
        """
        current = self.current()
        if not current.number:
            return []
        # Dropped data is never referenced again, so the oldest retained version determines which older paths are live.
        retained_parts = {
            part.folder: part for part in self._load(current.oldest_kept).parts
        }
        unused_paths = []
        for folder in folders.glob_names(self.spark, self._data(""), "_write=*"):
            if folder in retained_parts:
                partitions = folders.glob_names(
                    self.spark, self._data(folder), "brand=*"
                )
                unused_paths += {
                    self._data(f"{folder}/{name}") for name in partitions
                } - {*self._folders(retained_parts[folder])}
            elif _parse_write_version(folder) <= current.oldest_kept:
                unused_paths.append(self._data(folder))
        return sorted(unused_paths)

    def write_part(
        self, table: str, df: DataFrame, number: int, by_brand: bool, **options: object
    ) -> TablePart:
        """Write a new part for version ``number``. It is invisible to readers until a manifest references it."""
        folder = f"_write={number}-{uuid.uuid4().hex}"
        writer = (
            create_brand_writer(df).option("compression", "zstd")
            if by_brand
            else df.write
        )
        writer.options(**options).parquet(self._data(folder))
        self._written.add(folder)
        if not by_brand:
            return TablePart(table, folder, df.schema.jsonValue())
        partitions = folders.glob_names(self.spark, self._data(folder), "brand=*")
        brands = dict.fromkeys(
            partition_name_to_brand(self.spark, name) for name in partitions
        )
        return TablePart(
            table, folder, to_storage_layout(df).schema.jsonValue(), brands
        )

    def read_part(self, part: TablePart) -> DataFrame:
        """Read a single part, whether or not it has been committed."""
        return self.read(part.table, Version(parts=[part]))

    def _remove_own_retired(self, current: Version) -> None:
        if expired := {
            folder
            for folder in self._written
            if _parse_write_version(folder) < current.oldest_kept
        }:
            for folder in expired - {
                part.folder for part in self._load(current.oldest_kept).parts
            }:
                file_system, path = folders.resolve_hadoop_path(
                    self.spark, self._data(folder)
                )
                file_system.delete(path, True)
                self._written.remove(folder)

    def _load(self, number: int) -> Version:
        manifest = json.loads(
            folders.read_text_file(self.spark, self._manifest(number))
        )
        return Version(
            **manifest | {"parts": [TablePart(**part) for part in manifest["parts"]]}
        )

    def _folders(self, part: TablePart) -> list[str]:
        if part.brands is None:
            return [self._data(part.folder)]
        return [
            self._data(f"{part.folder}/{brand_to_partition_name(self.spark, brand)}")
            for brand in part.brands
        ]

    def _data(self, folder: str) -> str:
        return f"{self.location}/_data/{folder}"

    def _manifest(self, number: int) -> str:
        return self._note(f"{number:08}.json")

    def _note(self, name: str) -> str:
        return f"{self.location}/_versions/{name}"


class PendingVersion:
    """An uncommitted version that stages changes on top of ``base``."""

    def __init__(self, store: VersionedTable, base: Version) -> None:
        self._store = store
        self.base = base
        self.number = base.number + 1
        self.parts = list(base.parts)
        self.batches = base.batches

    def append(
        self, table: str, df: DataFrame, by_brand: bool = False, **options: object
    ) -> TablePart:
        """Append ``df`` to a table, passing ``options`` to the Parquet writer."""
        self.parts.append(
            self._store.write_part(table, df, self.number, by_brand, **options)
        )
        return self.parts[-1]

    def replace(self, table: str, df: DataFrame, by_brand: bool = False) -> None:
        """Overwrite a table with ``df``."""
        self.parts = [part for part in self.parts if part.table != table]
        self.append(table, df, by_brand)

    def replace_brands(
        self,
        table: str,
        posts: DataFrame,
        emptied: Collection[str] = (),
        digests: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the brand partitions in ``posts``, record their ``digests``, and drop those in ``emptied``."""
        new_part = self._store.write_part(table, posts, self.number, by_brand=True)
        stale_brands = {*new_part.brands, *emptied}

        def drop_stale_brands(part: TablePart) -> TablePart:
            return replace(
                part,
                brands={
                    brand: digest
                    for brand, digest in part.brands.items()
                    if brand not in stale_brands
                },
            )

        existing_parts = [
            drop_stale_brands(part) if part.table == table else part
            for part in self.parts
        ]
        part_with_digests = replace(
            new_part,
            brands={brand: (digests or {}).get(brand) for brand in new_part.brands},
        )
        self.parts = [
            *(part for part in existing_parts if part.table != table or part.brands),
            part_with_digests,
        ]

    def note_batch(self, batch_id: int) -> None:
        """Record that this version commits ``batch_id``."""
        if self.base.has_batch(batch_id):
            raise FileExistsError(
                f"Another run has added batch {batch_id} to {self._store.location}"
            )
        merged_ranges = []
        for first, last in sorted([*self.batches, [batch_id, batch_id]]):
            if merged_ranges and first <= merged_ranges[-1][1] + 1:
                merged_ranges[-1][1] = max(merged_ranges[-1][1], last)
            else:
                merged_ranges.append([first, last])
        self.batches = merged_ranges


def _parse_write_version(folder: str) -> int:
    return int(folder.removeprefix("_write=").partition("-")[0])
