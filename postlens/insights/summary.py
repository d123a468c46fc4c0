"""A stored, pre-aggregated summary that serves reports without reading the scored posts.

The summary has a **cell** for each combination of filter dimensions: brand, source, sentiment, day, topic set, and
whether the time is exactly midnight (the end boundary of a date range). A selection matches either all posts in a cell
or none. Cells hold only sums and date bounds, so the summary's size is bounded by the number of combinations rather
than the number of posts. Only text search needs the original posts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.functions.dates import to_day
from postlens.functions.topics import flagged_topics
from postlens.insights import overview
from postlens.operators.history import union_tables
from postlens.sources.versions import VersionedTable

_CELLS = "cells"
# Cells are appended per batch and compacted once a reader would have to open this many batches.
_MERGE_AT = 16
# Retain enough versions for a report to finish while a stream keeps adding batches.
_RETAINED_VERSIONS = 2 * _MERGE_AT


@dataclass(frozen=True)
class Summary:
    """Aggregated cells for all batches added so far. No post IDs or text are stored."""

    table: VersionedTable

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> Summary:
        """Open the summary at ``location``, creating it if it does not exist."""
        return cls(
            VersionedTable.at(spark, location)
            or VersionedTable.create(spark, location, _RETAINED_VERSIONS)
        )

    def add(self, posts: DataFrame, batch_id: int) -> bool:
        """Count a numbered batch of scored posts, unless it was added before, and tell whether it was new.

        Batches may come in any order and size, and may bring new topics. Repeated, late and undated rows all count. No
        earlier post is read, and a batch that fails leaves no trace in the figures.
        """
        if self.table.current().has_batch(batch_id):
            return False
        with self.table.draft() as draft:
            draft.note_batch(batch_id)
            cells = _aggregate_cells(
                posts, *overview.measure_aggregates(posts), *overview.date_span()
            )
            if len(draft.parts) + 1 < _MERGE_AT:
                draft.append(_CELLS, cells)
            else:
                combined = _with_date(
                    union_tables(self.table.read(_CELLS, draft.base), cells)
                )
                draft.replace(
                    _CELLS,
                    _aggregate_cells(
                        combined,
                        *overview.rollup_aggregates(combined),
                        *overview.merged_date_span(),
                    ),
                )
        return True

    def cells(self) -> DataFrame:
        """Return the current cells, possibly several per combination. Selections without a search can filter them."""
        return _with_date(self.table.read(_CELLS))


def _aggregate_cells(df: DataFrame, *aggregates: Column) -> DataFrame:
    # These grouping keys can be derived from a cell's date bounds and topic sums, so they are not stored.
    date = col("date")
    derived_keys = {
        "_day": to_day(date),
        "_midnight": date == to_day(date),
        "_topics": flagged_topics(df),
    }
    return (
        df.withColumns(derived_keys)
        .groupBy(*overview.FACETS, *derived_keys)
        .agg(*aggregates)
        .drop(*derived_keys)
    )


def _with_date(cells: DataFrame) -> DataFrame:
    return cells.withColumn("date", col("first_date"))
