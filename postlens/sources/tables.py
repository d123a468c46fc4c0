"""Read and write named Parquet tables, and collect small configuration tables with a row limit."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.sources.publishing import overwrite_table

# Tables with a fixed schema. Post schemas are inferred instead, because extra columns pass through the jobs.
SCHEMAS = {
    "lexicon": "kind string, term string",
    "brand_aliases": "alias string, canonical string",
    "topic_keywords": "topic_ord int, topic string, keyword string",
    "lemmas": "word string, lemma string",
    "token_weights": "token string, w_neg double, w_neu double, w_pos double",
    "post_parses": "post_id bigint, heads array<int>",
    "sentiment_labels": "post_id bigint, label string, held_out boolean",
    "export_files": "file_path string, arrived_at timestamp_ntz, content string",
    "saved_views": (
        "view_name string, sentiments array<string>, sources array<string>, brands array<string>, "
        "search_pattern string, date_from date, date_to date, topics array<string>"
    ),
}

MAX_SETTINGS_ROWS = 10_000


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the named table from ``base_dir``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(base_dir, name))


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Missing fields are null.

    Uses Arrow because Spark has size statistics for an Arrow table but not for a Python list.
    """
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def store_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite an unpartitioned table with ``rows`` and return the stored table."""
    overwrite_table(rows.sparkSession, rows.write, location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than ``limit``."""
    collected = rows.coalesce(1).take(limit + 1)
    return collected if len(collected) <= limit else None


def collect_settings(
    rows: DataFrame, label: str, limit: int = MAX_SETTINGS_ROWS
) -> list[Row]:
    """Collect rows used to build a query plan, such as topic names. Raise rather than truncate above ``limit``."""
    collected = collect_if_small(rows, limit)
    if collected is None:
        raise ValueError(f"Found more than {limit:,} {label} entries")
    return collected


def require_unique(lookup_df: DataFrame, key: str) -> None:
    """Raise ValueError if a lookup table has duplicate keys."""
    duplicate = lookup_df.groupBy(key).count().where(col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(f"The {key} {duplicate[key]!r} is listed more than once")
