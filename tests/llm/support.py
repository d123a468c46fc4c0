"""Test corpus builders and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postlens.sources.tables import literal_table, table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic edge cases: null or blank text, no letters, no whitespace, and unusual Unicode or control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 345 !!!",
    "x" * 20_000,
    "a b \x0b c\x00d 😀 ▁ ﬁ\u0085İ  日本語\n\n  end  ",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return literal_table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def embeddings(spark: SparkSession, vectors: Iterable[tuple]) -> DataFrame:
    return literal_table(spark, "vec_id long, embedding array<double>", vectors)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns, each with its column name as the value."""
    return df.withColumns({name: lit(name) for name in column_names})


def read_table_rows(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(tables_dir, table_name)).to_pylist()


def random_text(seed: object, num_words: int) -> str:
    """Generate reproducible random words with negligible overlap between seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
