"""A trigram index over the scored posts that prefilters candidates for regex search (Cox, 2012).

Posts are stored in **blocks** of 64, with a bitmap per trigram and block that holds one bit per post. A pattern's
required trigrams translate to bitwise ANDs and ORs of those bitmaps. Candidates are still verified against the pattern,
so a search returns exactly the same rows as a full scan.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from postlens.functions.trigrams import required_trigrams, trigrams
from postlens.insights.views import match_selections
from postlens.operators.history import union_tables
from postlens.operators.items import explode_items
from postlens.operators.partitioning import broadcast_if_small, repartition_by_text_size
from postlens.operators.selection import Selection
from postlens.sources.tables import collect_if_small, literal_table
from postlens.sources.versions import VersionedTable
from postlens.sources.workspace import materialize

_POSTS, _POSTINGS = "posts", "postings"
_BLOCK_KEYS = ["_batch", "_block"]
_POSTS_PER_BLOCK = 64
# Write one Parquet page per block so that scans can skip non-matching blocks.
_PARQUET_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": _POSTS_PER_BLOCK,
    "parquet.page.size.row.check.min": _POSTS_PER_BLOCK,
}
# Above this many blocks or trigrams, predicate pushdown costs more than it saves, so only the join filters them.
_MAX_PUSHDOWN_VALUES = 256
_RETAINED_VERSIONS = 8


@dataclass(frozen=True)
class SearchIndex:
    """Indexed posts and their postings, versioned together."""

    table: VersionedTable

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> SearchIndex:
        """Open the index at ``location``, creating it if it does not exist."""
        return cls(
            VersionedTable.at(spark, location)
            or VersionedTable.create(spark, location, _RETAINED_VERSIONS)
        )

    def add(self, posts: DataFrame, batch_id: int) -> bool:
        """Index the ``processed_text`` of a numbered batch, unless it was added before, and tell whether it was new.

        All columns are stored, so the posts should have just those that selections and their results need.
        """
        if self.table.current().has_batch(batch_id):
            return False
        row_id = col("_row")
        block_columns = {
            "_batch": lit(batch_id).cast("long"),
            "_block": row_id - row_id % _POSTS_PER_BLOCK,
        }
        with self.table.draft() as draft:
            draft.note_batch(batch_id)
            # Row IDs are nondeterministic across task retries, so read them back from the stored rows.
            with_row_ids = posts.withColumn(
                "_row", monotonically_increasing_id()
            ).withColumns(block_columns)
            stored = self.table.read_part(
                draft.append(_POSTS, with_row_ids, **_PARQUET_PAGE_OPTIONS)
            )
            # Postings far outnumber posts. Partition by block first to group and sort them without a shuffle.
            texts = repartition_by_text_size(
                stored.select(*_BLOCK_KEYS, "_row", "processed_text"), *_BLOCK_KEYS
            )
            post_trigrams = explode_items(
                texts, trigrams(col("processed_text")), "trigram"
            )
            postings = post_trigrams.groupBy("trigram", *_BLOCK_KEYS).agg(
                bit_or(_row_bitmask()).alias("posts")
            )
            draft.append(
                _POSTINGS, postings.sortWithinPartitions("trigram", *_BLOCK_KEYS)
            )
        return True

    def select(self, selection: Selection) -> DataFrame:
        """Return the indexed posts that match a selection."""
        return selection.apply(
            self.candidates(required_trigrams(selection.search_pattern or ""))
        )

    def matches(self, selections: Mapping[str, Selection]) -> DataFrame:
        """Return one row per post and matching selection, identified by ``view_name``.

        Selections with required trigrams share one index lookup, and the rest share one full scan.
        """
        required = {
            name: required_trigrams(selection.search_pattern or "")
            for name, selection in selections.items()
        }
        indexable = {
            name: selection for name, selection in selections.items() if required[name]
        }
        full_scan = {
            name: selection
            for name, selection in selections.items()
            if not required[name]
        }
        hits = match_selections(
            indexable,
            self.candidates(reduce(operator.or_, map(required.get, indexable), set())),
        )
        return (
            union_tables(hits, match_selections(full_scan, self.candidates(None)))
            if full_scan
            else hits
        )

    def candidates(self, trigram_sets: Collection[frozenset[str]] | None) -> DataFrame:
        """Return the posts that contain every trigram of at least one set, or all posts if ``trigram_sets`` is None."""
        version = self.table.current()
        posts = self.table.read(_POSTS, version)
        if trigram_sets is not None:
            blocks = materialize(
                _candidate_blocks(self.table.read(_POSTINGS, version), trigram_sets),
                "candidates",
            )
            if (
                block_rows := collect_if_small(blocks, _MAX_PUSHDOWN_VALUES)
            ) is not None:
                predicates = [
                    expr(f"_batch = {batch} AND _block = {block}")
                    for batch, block, _ in block_rows
                ]
                posts = posts.filter(_balanced_or(predicates))
            posts = posts.join(broadcast_if_small(blocks), _BLOCK_KEYS).filter(
                _row_bitmask().bitwiseAND(col("_posts")) != 0
            )
        return posts.drop(*_BLOCK_KEYS, "_row", "_posts")


def _candidate_blocks(
    postings: DataFrame, trigram_sets: Collection[frozenset[str]]
) -> DataFrame:
    """Return the blocks that contain candidates, with the candidate bitmap as ``_posts``."""
    rows = [
        (trigram, clause_id, len(clause))
        for clause_id, clause in enumerate(trigram_sets)
        for trigram in clause
    ]
    clauses = broadcast_if_small(
        literal_table(
            postings.sparkSession, "trigram string, way int, needed int", rows
        )
    )
    if (
        len(query_trigrams := sorted({trigram for trigram, *_ in rows}))
        <= _MAX_PUSHDOWN_VALUES
    ):
        postings = postings.filter(
            _balanced_or([col("trigram") == trigram for trigram in query_trigrams])
        )
    return (
        postings.join(clauses, "trigram")
        .groupBy(*_BLOCK_KEYS, "way", "needed")
        .agg(bit_and("posts").alias("posts"), count("*").alias("found"))
        .filter((col("found") == col("needed")) & (col("posts") != 0))
        .groupBy(*_BLOCK_KEYS)
        .agg(bit_or("posts").alias("_posts"))
    )


def _row_bitmask() -> Column:
    return expr(f"shiftleft(1L, int(_row % {_POSTS_PER_BLOCK}))")


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree. Unlike a long IN list, this enables Parquet page skipping."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
