"""Validate the scrapers' CSV exports and parse them into posts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    get,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from postlens.functions.arrays import join_labels
from postlens.functions.files import EXPORT_NAMING, FileNaming, base_name
from postlens.operators.items import record_id
from postlens.sources.csv_records import split_fields
from postlens.sources.tables import store_table

REQUIRED_COLUMNS = ("date", "title", "post_text")

_RESERVED_COLUMNS = ("post_id", "file_path", "record_no", "brand", "extra_columns")
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


@dataclass(frozen=True)
class ExportFormat:
    """The file naming scheme for exports and the columns to read in addition to the required ones.

    ``optional_columns`` are read as strings. ``typed_columns`` maps optional or additional columns to a Spark type such
    as ``int`` or ``double``; a value that fails to cast becomes null and its row is kept.
    """

    naming: FileNaming = EXPORT_NAMING
    optional_columns: tuple[str, ...] = ("story_id", "source", "rating", "comments")
    typed_columns: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        if reserved := {name.lower() for name in self.typed_columns} & {
            *REQUIRED_COLUMNS,
            *_RESERVED_COLUMNS,
        }:
            raise ValueError(
                f"The type of {', '.join(sorted(reserved))} cannot be chosen"
            )


DEFAULT_FORMAT = ExportFormat()


class Exports:
    """A set of export files split into records. A malformed file or record never affects the others.

    A file's status is the first that applies: ``ignored`` if its name does not match the naming scheme, ``empty`` if it
    has no header, ``missing_columns`` if the header lacks a required column, otherwise ``ok``. A record in an ``ok``
    file is valid if its field count matches the header and it is not oversized.
    """

    def __init__(
        self,
        records: DataFrame,
        file_count: int,
        export_format: ExportFormat = DEFAULT_FORMAT,
    ) -> None:
        self.file_count = file_count
        self.format = export_format
        self._brand = export_format.naming.brand(base_name(col("file_path"))).alias(
            "brand"
        )
        missing_columns = array_except(lit(list(REQUIRED_COLUMNS)), "header")
        status = (
            when(~export_format.naming.matches(base_name(col("file_path"))), "ignored")
            .when(col("header").isNull(), "empty")
            .when(size(missing_columns) > 0, "missing_columns")
            .otherwise("ok")
        )
        # Wrapping the fields in explode() blocks predicate pushdown, which would parse each record twice.
        fields = explode(array(split_fields(col("record"))))
        is_well_formed = col("oversized").isNull() & (size("cells") == size("header"))
        is_valid = when(
            (col("status") == "ok") & (col("record_no") > 0), is_well_formed
        )
        self._records = records.select(
            "*", status.alias("status"), fields.alias("cells")
        ).withColumns(
            {
                "missing": when(
                    col("status") == "missing_columns", join_labels(missing_columns)
                ).otherwise(""),
                "good": is_valid,
                "record": when(is_valid, None).otherwise(col("record")),
            }
        )

    @contextmanager
    def parsed_once(self) -> Iterator[Exports]:
        """Persist the records to executor disk for reuse within the context. Lost partitions are recomputed."""
        self._records.persist(StorageLevel.DISK_ONLY)
        try:
            yield self
        finally:
            self._records.unpersist()

    def posts(self) -> DataFrame:
        """Return one row per valid record, mapping fields to columns by header name.

        ``brand`` is derived from the file name. Columns not listed in the format go into the ``extra_columns`` map, so
        the schema is the same across brands and runs.
        """
        column_types = dict.fromkeys(
            [*REQUIRED_COLUMNS, *self.format.optional_columns]
        ) | dict(self.format.typed_columns)
        extra_names = array_except(array_compact("header"), lit(list(column_types)))
        posts_df = self._records.filter("good").select(
            "file_path",
            "record_no",
            self._brand,
            *(
                _cast_field(_get_field(lit(name)), data_type).alias(name)
                for name, data_type in column_types.items()
            ),
            map_from_arrays(extra_names, transform(extra_names, _get_field)).alias(
                "extra_columns"
            ),
        )
        return posts_df.withColumn(
            "post_id", record_id(col("file_path"), col("record_no"))
        )

    def file_report(self) -> DataFrame:
        """Return each file's status, missing columns and brand, with valid and invalid record counts if ``ok``."""
        is_accepted = col("status") == "ok"
        report_df = self._records.groupBy("file_path", "status", "missing").agg(
            when(is_accepted, count_if("good")).alias("good_records"),
            when(is_accepted, count_if(~col("good"))).alias("bad_records"),
        )
        return report_df.select("*", self._brand)

    def rejects(self) -> DataFrame:
        """Return the rejected records as ``(file_path, record_no, reason, detail, record, brand)``.

        A rejected file is included in full, with its header as record 0, so it can be fixed and reingested.
        For a ``too_long`` record, ``record`` is null and ``detail`` gives its size and byte offset.
        """
        is_invalid = ~col("good")
        mismatch_detail = format_string(
            "%d cells, expected %d", size("cells"), size("header")
        )
        reason = when(col("oversized").isNotNull(), "too_long").when(
            is_invalid, "wrong_cell_count"
        )
        return self._records.filter((col("status") != "ok") | is_invalid).select(
            "file_path",
            "record_no",
            reason.otherwise(col("status")).alias("reason"),
            coalesce("oversized", when(is_invalid, mismatch_detail), "missing").alias(
                "detail"
            ),
            "record",
            self._brand,
        )

    def quarantine(self, path: str) -> None:
        """Write the rejected records to ``path``, overwriting those of any previous run."""
        store_table(self.rejects().hint("rebalance"), path)


def _get_field(name: Column) -> Column:
    return get("cells", (array_position("header", name) - 1).cast("int"))


def _cast_field(value: Column, data_type: str | None) -> Column:
    if data_type is None:
        return value
    if isinstance(DataType.fromDDL(data_type), IntegralType):
        # Validate first, since the cast silently trims tabs, line breaks and control characters.
        value = when(value.rlike(_INTEGER_PATTERN), value)
    return value.try_cast(data_type)
