"""Explode posts into one row per item (such as a token, term or tag) and aggregate items back to one row per post."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    get,
    lit,
    posexplode_outer,
    raise_error,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postlens.operators.partitioning import BRAND_SALT

# Posts read from files have hashed ids; the file path and record number keep the key unique if hashes collide.
# Including the brand and its salt lets posts partitioned for storage be grouped without another shuffle. Each numbered
# sentence is treated as a separate post, as is each variant of a post that is analysed in several ways at once.
VARIANT = "_variant"
_KEY_COLUMNS = (
    "post_id",
    "brand",
    BRAND_SALT,
    "file_path",
    "record_no",
    "sentence_no",
    VARIANT,
)


def post_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify a post in ``df``."""
    if "post_id" not in df.columns:
        raise ValueError("Posts need a unique post_id column")
    return [column for column in _KEY_COLUMNS if column in df.columns]


def record_id(file_path: Column, record_no: Column) -> Column:
    """Hash the file path and record number into an id that is deterministic across runs and retries."""
    return xxhash64(file_path, record_no)


def explode_items(
    df: DataFrame, items: Column, item_column: str, keep_empty: bool = False
) -> DataFrame:
    """Explode an array, adding the element as ``item_column``, its zero-based ``pos`` and the full array as ``items``.

    With ``keep_empty``, a null or empty array produces one row with a null ``pos``.
    """
    # An inner explode makes Spark add a non-empty filter, which evaluates the array expression a second time.
    exploded = df.withColumn("items", items).select(
        "*", posexplode_outer("items").alias("pos", item_column)
    )
    return exploded if keep_empty else exploded.filter(col("pos").isNotNull())


def previous_item() -> Column:
    """Return the preceding array element for a row from :func:`explode_items`, or null for the first element."""
    return get("items", col("pos") - 1)


def count_items(
    df: DataFrame, items: Column, item_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each non-null element and the rows containing it (``posts``), per group.

    Sorting each array makes duplicates adjacent, so both counts can be partially aggregated before the shuffle.
    A distinct count would shuffle one row per post and element, and would require a unique row id.
    """
    exploded = explode_items(df, sort_array(items), item_column).filter(
        col(item_column).isNotNull()
    )
    flagged = exploded.select(
        *by,
        item_column,
        (~col(item_column).eqNullSafe(previous_item())).alias("is_first"),
    )
    return flagged.groupBy(*by, item_column).agg(
        count("*").alias("occurrences"), count_if("is_first").alias("posts")
    )


def explode_posts(
    posts: DataFrame, items: Column, item_column: str, **context: Column
) -> DataFrame:
    """Explode posts into item rows for :func:`aggregate_per_post`, copying the ``context`` columns to every row.

    Non-key columns are packed into a ``post`` struct on each post's first row only. The aggregation restores them,
    which avoids a second scan of the input and the extra shuffle of a join.
    """
    key_columns = post_key(posts)
    non_key_columns = [
        col(quote_identifier(column))
        for column in posts.columns
        if column not in key_columns
    ]
    packed = posts.select(
        *key_columns,
        struct(*non_key_columns).alias("post"),
        items.alias("items"),
        *(expr.alias(column) for column, expr in context.items()),
    )
    exploded = explode_items(packed, col("items"), item_column, keep_empty=True)
    return exploded.withColumn("post", when(coalesce("pos", lit(0)) == 0, col("post")))


def aggregate_per_post(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate :func:`explode_posts` output to one row per post, with its original columns and the ``aggregates``."""
    key_columns = post_key(df)
    # first() would copy the post struct for every item; collect_list() copies it only once.
    post_structs = collect_list("post")
    post = when(size(post_structs) == 1, post_structs[0]).otherwise(
        _duplicate_id_error()
    )
    aggregated = df.groupBy(*key_columns).agg(
        post.alias("post"), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated.select(*key_columns, "post.*", *aggregates)


def sum_per_post(df: DataFrame, *columns: str) -> DataFrame:
    """Sum ``columns`` per post, like :func:`aggregate_per_post` but without sorting all item rows.

    ``collect_list`` makes Spark sort its input. Sums do not, so each post is pre-aggregated to at most two rows.
    """
    sums = {name: F.sum(name) for name in columns}
    sum_columns = (expr.alias(name) for name, expr in sums.items())
    partial_sums = df.groupBy(*post_key(df), "post").agg(
        count("post").alias("copies"), *sum_columns
    )
    validated_post = when(col("copies") > 1, _duplicate_id_error()).otherwise(
        col("post")
    )
    return aggregate_per_post(partial_sums.withColumn("post", validated_post), **sums)


def sum_items(df: DataFrame, key_columns: Sequence[str], *columns: str) -> DataFrame:
    """Sum ``columns`` of :func:`explode_items` output by ``key_columns``, which must uniquely identify a post."""
    is_unique = count_if(coalesce("pos", lit(0)) == 0) == 1
    sums = (
        when(is_unique, F.sum(name)).otherwise(_duplicate_id_error()).alias(name)
        for name in columns
    )
    return df.groupBy(*key_columns).agg(*sums)


def _duplicate_id_error() -> Column:
    return raise_error(format_string("post_id %s is not unique", "post_id"))


def quote_identifier(column: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including any dots."""
    return "`" + column.replace("`", "``") + "`"
