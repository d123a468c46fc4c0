"""Reporting job (stage 3): build report tables from a selection of scored posts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from postlens.insights import overview
from postlens.insights.summary import Summary
from postlens.operators.selection import SELECT_ALL, Selection
from postlens.sources.folders import checkpoint
from postlens.sources.store import read_for_selection
from postlens.sources.tables import store_table
from postlens.sources.versions import VersionedTable


@dataclass(frozen=True)
class Report:
    """A report on a selection of scored posts.

    The selected posts are scanned once and aggregated by day and sentiment, and all metrics derive from those totals.
    Only the facets and the preview rescan the posts.
    """

    posts: DataFrame
    selection: Selection = SELECT_ALL

    @cached_property
    def _totals(self) -> DataFrame:
        return checkpoint(
            overview.compute_daily_totals(self.selection.apply(self.posts))
        )

    def facets(self) -> DataFrame:
        """Return the available sources, brands, labels and date bounds, ignoring the selection."""
        return overview.facets(self.posts)

    def kpis(self) -> DataFrame:
        """Return the KPIs as a single row."""
        return overview.kpis(self._totals)

    def sentiment_counts(self) -> DataFrame:
        """Return post counts per sentiment label."""
        return overview.sentiment_counts(self._totals)

    def daily_sentiment(self) -> DataFrame:
        """Return post counts per day and sentiment label, oldest first."""
        return overview.daily_counts(self._totals).orderBy("day", "sentiment")

    def topic_counts(self) -> DataFrame:
        """Return post counts per topic in descending order."""
        return overview.topic_counts(self._totals).orderBy(desc("posts"), "topic")

    def preview(self, size: int = overview.PREVIEW_SIZE) -> DataFrame:
        """Return the first ``size`` selected posts with their original text."""
        return overview.preview(self.selection.apply(self.posts), size)

    def tables(self) -> dict[str, DataFrame]:
        """Return all report tables, keyed by name."""
        builders = [
            self.facets,
            self.kpis,
            self.sentiment_counts,
            self.daily_sentiment,
            self.topic_counts,
        ]
        if self.posts is not None:
            builders.append(self.preview)
        return {builder.__name__: builder() for builder in builders}

    def figures(self) -> DataFrame:
        """Return all report metrics in long format: ``(section, item, day, value)``."""
        return overview.figures(self._totals)

    def save(self, output_dir: str) -> None:
        """Write each table to ``<output_dir>/<name>``, overwriting any previous report."""
        tables = self.tables()
        # Most tables need only a single task, so write them concurrently.
        with ThreadPoolExecutor(len(tables)) as pool:
            list(
                pool.map(
                    store_table,
                    tables.values(),
                    (f"{output_dir}/{name}" for name in tables),
                )
            )


@dataclass(frozen=True, kw_only=True)
class SummaryReport(Report):
    """A report built from a summary's pre-aggregated ``cells``, so its cost does not grow with the post count.

    ``posts`` is needed only for text search and for the preview, which is omitted without it.
    """

    cells: DataFrame
    posts: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.selection.search_pattern and self.posts is None:
            raise ValueError(
                "A summary holds no text, so a search needs the scored posts"
            )

    @cached_property
    def _totals(self) -> DataFrame:
        if self.selection.search_pattern:
            return super()._totals
        return checkpoint(
            overview.roll_up_daily_totals(self.selection.apply(self.cells))
        )

    def facets(self) -> DataFrame:
        """Return the available sources, brands, labels and date bounds, ignoring the selection."""
        return overview.facets_from_combinations(self.cells)


def run_report(
    spark: SparkSession,
    scored_path: str,
    selection: Selection = SELECT_ALL,
    version: int | None = None,
) -> Report:
    """Build a report from a stored scored table, optionally at an earlier ``version`` if the table is versioned."""
    return Report(read_for_selection(spark, scored_path, version), selection)


def run_summary_report(
    spark: SparkSession,
    summary_path: str,
    selection: Selection = SELECT_ALL,
    posts: DataFrame | None = None,
) -> SummaryReport:
    """Build a report on the posts aggregated in a stored summary."""
    return SummaryReport(
        cells=Summary(VersionedTable(spark, summary_path)).cells(),
        posts=posts,
        selection=selection,
    )
