"""Evaluate all saved selections in one pass over the history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, row_number

from postlens.functions.arrays import labels_where
from postlens.insights import overview
from postlens.operators.history import union_tables
from postlens.operators.selection import Selection
from postlens.sources.folders import checkpoint
from postlens.sources.tables import collect_settings

# Keeps the generated code for each pass small enough to compile.
_VIEWS_PER_PASS = 64


@dataclass(frozen=True)
class SavedViews:
    """A table of saved views, each with a ``view_name`` and the fields of a :class:`Selection`.

    Each view becomes a predicate whose patterns are compiled once, which avoids joining posts with views.
    """

    table: DataFrame

    @cached_property
    def selections(self) -> dict[str, Selection]:
        """The selections keyed by view name."""
        views = [row.asDict() for row in collect_settings(self.table, "saved view")]
        return {view.pop("view_name"): Selection(**view) for view in views}

    def matches(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and matching view, identified by ``view_name``."""
        return match_selections(self.selections, posts)

    def kpis(self, posts: DataFrame) -> DataFrame:
        """Compute KPIs for every view, including views with no matching posts."""
        return overview.kpis(self._totals(posts), by=["view_name"])

    def topic_ranking(self, posts: DataFrame) -> DataFrame:
        """Rank each view's topics by descending ``posts`` count, with the rank in ``place``."""
        rank_window = Window.partitionBy("view_name").orderBy(desc("posts"), "topic")
        counts = overview.topic_counts(self._totals(posts), by=["view_name"])
        return counts.withColumn("place", row_number().over(rank_window))

    def figures(self, cells: DataFrame, posts: DataFrame) -> DataFrame:
        """Compute all report metrics for every view, with a ``from_summary`` flag indicating their source.

        Views without a search pattern are served from the summary ``cells``. The rest share one pass over the posts.
        """
        search_views = {
            name: selection
            for name, selection in self.selections.items()
            if selection.search_pattern
        }
        summary_views = {
            name: selection
            for name, selection in self.selections.items()
            if name not in search_views
        }
        totals = union_tables(
            overview.roll_up_daily_totals(
                match_selections(summary_views, cells), "view_name"
            ),
            *(
                [
                    overview.compute_daily_totals(
                        match_selections(search_views, posts), "view_name"
                    )
                ]
                if search_views
                else []
            ),
            self.table.select("view_name"),
        )
        from_summary = ~col("view_name").isin(list(search_views))
        return overview.figures(checkpoint(totals), ["view_name"]).withColumn(
            "from_summary", from_summary
        )

    def _totals(self, posts: DataFrame) -> DataFrame:
        return union_tables(
            overview.totals(self.matches(posts), "view_name"),
            self.table.select("view_name"),
        )


def match_selections(selections: Mapping[str, Selection], df: DataFrame) -> DataFrame:
    """Return each row once per matching selection, with the selection's name as ``view_name``."""
    conditions = [
        (name, selection.condition(df)) for name, selection in selections.items()
    ]
    offsets = range(0, max(len(conditions), 1), _VIEWS_PER_PASS)
    names_per_pass = [
        labels_where(dict(conditions[offset : offset + _VIEWS_PER_PASS]))
        for offset in offsets
    ]
    return union_tables(
        *(df.withColumn("view_name", explode(names)) for names in names_per_pass)
    )
