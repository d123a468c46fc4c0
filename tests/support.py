"""Helpers for comparing results and for building small tables."""

import datetime as dt
import math
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from postlens.sources.tables import literal_table
from postlens.streaming.ingest import RAW_POST_SCHEMA

SCORED_SCHEMA = (
    "post_id bigint, brand string, date timestamp_ntz, source string, author_id bigint, combined_text string, "
    "processed_text string, tags array<string>, topic_pricing bigint, topic_chatbot bigint, sentiment string, "
    "sentiment_confidence double"
)
_SPARK_TYPE = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted_rows((df.select(*columns) if columns else df).collect())


def sorted_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-300)
    return got == wanted


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> int:
    """Assert that the schema and rows match a DuckDB query over the tables in `folder`; return the row count."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPE.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(
            zip(relation.columns, types)
        ), f"{df.dtypes} != {relation.columns} {types}"
        expected = relation.fetchall()
    assert_same_rows(df.collect(), expected)
    return len(expected)


def write_files(folder: Path, files: dict[str, str]) -> str:
    """Write the files under `folder` without newline translation and return the folder path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under `folder`."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def raw_posts(spark: SparkSession, *posts: dict) -> DataFrame:
    """Build a DataFrame of raw posts, with IDs starting at 1 and defaults for omitted fields."""
    defaults = {
        "file_name": "site_posts_acme.csv",
        "date": "2024-08-01",
        "scraped_at": at("2024-08-02"),
    }
    return literal_table(
        spark, RAW_POST_SCHEMA, _with_ids_and_defaults(posts, defaults)
    )


def scored_posts(spark: SparkSession, *posts: dict) -> DataFrame:
    """Build a DataFrame of scored posts, with IDs starting at 1 and defaults for omitted fields."""
    defaults = {
        "brand": "acme",
        "combined_text": "",
        "processed_text": "",
        "tags": [],
        "sentiment": "neutral",
        "sentiment_confidence": 0.5,
    }
    return literal_table(spark, SCORED_SCHEMA, _with_ids_and_defaults(posts, defaults))


def _with_ids_and_defaults(posts: Iterable[dict], defaults: dict) -> list[dict]:
    return [
        {"post_id": post_id, **defaults, **post}
        for post_id, post in enumerate(posts, 1)
    ]


def make_text_posts(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Build a DataFrame of text-only posts, with IDs starting at 0."""
    return literal_table(
        spark, "post_id bigint, combined_text string", enumerate(texts)
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def operator_row_counts(df: DataFrame) -> list[tuple[str, int | None]]:
    """Execute the DataFrame and return each physical operator with its output row count, if reported."""
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def walk_plan(node) -> Iterator[tuple[str, int | None]]:
        metric = node.metrics().get("numOutputRows")
        yield node.simpleString(100), (
            metric.get().value() if metric.isDefined() else None
        )
        for child in (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else as_java(node.children())
        ):
            yield from walk_plan(child)

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))
