"""Normalize scraped records by adding the columns that downstream steps require."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampNTZType

from postlens.functions.dates import parse_utc
from postlens.functions.files import EXPORT_NAMING, FileNaming
from postlens.functions.text import combine_text


def with_brand(records: DataFrame, naming: FileNaming = EXPORT_NAMING) -> DataFrame:
    """Derive ``brand`` from each record's source ``file_name``, overwriting any existing value."""
    return records.withColumn("brand", naming.brand(col("file_name")))


def with_combined_text(records: DataFrame) -> DataFrame:
    """Concatenate the title and body into ``combined_text``."""
    return records.withColumn(
        "combined_text", combine_text(col("title"), col("post_text"))
    )


def with_utc_date(records: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse ``date`` into a UTC timestamp unless it is already parsed. Unparseable values become null."""
    if records.schema["date"].dataType == TimestampNTZType():
        return records
    return records.withColumn("date", parse_utc(col("date"), date_formats))


def normalize(records: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse ``date`` to UTC and add ``combined_text``, preserving all rows."""
    return with_combined_text(with_utc_date(records, date_formats))
