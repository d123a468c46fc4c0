"""Word lists and lookup tables for text analysis."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if

from postlens.functions.topics import TOPIC_PREFIX
from postlens.language import RUSSIAN, Language
from postlens.sources.tables import (
    SCHEMAS,
    collect_if_small,
    collect_settings,
    literal_table,
    read_table,
    require_unique,
)

TABLES = ("lexicon", "brand_aliases", "topic_keywords", "lemmas")
# Lexicon kinds whose entries are matched against terms.
TERM_KINDS = ("slang_pos", "slang_neg", "profanity")


@dataclass(frozen=True)
class WordLists:
    """Four manually maintained or imported lookup tables, whose entries are matched exactly as stored.

    ``lexicon`` has ``(kind, term)`` and ``topic_keywords`` has ``(topic_ord, topic, keyword)``; both allow duplicates.
    Up to a combined ``max_inline_entries`` rows, they are inlined into the query plan as ``IN`` predicates; above
    that they are joined. ``brand_aliases`` has ``(alias, canonical)`` and ``lemmas`` has ``(word, lemma)``, each with
    a unique first column. These two are always joined, with a broadcast join if small and a shuffle join otherwise.
    """

    lexicon: DataFrame
    brand_aliases: DataFrame
    topic_keywords: DataFrame
    lemmas: DataFrame
    language: Language = RUSSIAN
    max_inline_entries: int = 5_000

    @classmethod
    def read(
        cls, spark: SparkSession, base_dir: str, language: Language = RUSSIAN
    ) -> WordLists:
        """Load the word lists from the Parquet tables in ``base_dir``."""
        return cls(*(read_table(spark, base_dir, name) for name in TABLES), language)

    @classmethod
    def from_rows(
        cls, spark: SparkSession, language: Language = RUSSIAN, **rows: Iterable[tuple]
    ) -> WordLists:
        """Build the word lists from rows keyed by table name. Omitted tables are empty."""
        tables = dict.fromkeys(TABLES, ()) | rows
        dfs = {
            name: literal_table(spark, SCHEMAS[name], entries)
            for name, entries in tables.items()
        }
        return cls(**dfs, language=language)

    def validate(self) -> None:
        """Reject duplicate aliases or dictionary words, which would duplicate tokens in a join."""
        require_unique(self.brand_aliases, "alias")
        require_unique(self.lemmas, "word")

    @property
    def has_lemmas(self) -> bool:
        """Whether the lemma dictionary has any entries."""
        return self._lemma_counts.entries > 0

    @property
    def lemmas_are_single_terms(self) -> bool:
        """Whether every lemma is non-empty and has no spaces, making it a single term in processed text."""
        return self._lemma_counts.single_terms == self._lemma_counts.entries

    def holds(self, list_name: str, value: Column) -> Column:
        """Return a predicate testing whether ``value`` is in a list. ``list_name`` is a lexicon kind or a topic."""
        if self._inline_rows is None:
            return value.isin(self._list(list_name))
        return value.isin(self.entries(list_name))

    def entries(self, list_name: str) -> list[str]:
        """Return the distinct entries of a list, which must be small enough to inline into a query plan."""
        if self._inline_rows is None:
            return sorted(
                row.entry
                for row in collect_settings(self._list(list_name).distinct(), list_name)
            )
        return sorted(
            {row.entry for row in self._inline_rows if row.list_name == list_name}
        )

    @cached_property
    def topics(self) -> list[str]:
        """Topic names in declaration order."""
        rows = self._inline_rows
        if rows is None:
            rows = collect_settings(
                self._rows.select("topic_ord", "list_name").distinct(), "topic"
            )
        ordered_topics = sorted(
            (row.topic_ord, row.list_name) for row in rows if row.topic_ord is not None
        )
        topics = list(dict.fromkeys(topic for _, topic in ordered_topics))
        for topic in topics:
            if not (
                topic.startswith(TOPIC_PREFIX)
                and topic.isidentifier()
                and topic.isupper()
            ):
                raise ValueError(
                    f"A topic names a column and must look like {TOPIC_PREFIX}PRICING, not {topic!r}"
                )
        return topics

    @cached_property
    def _lemma_counts(self) -> Row:
        single_term_count = count_if(col("lemma").rlike(r"\A[^ ]+\z"))
        return self.lemmas.agg(
            count("lemma").alias("entries"), single_term_count.alias("single_terms")
        ).first()

    @cached_property
    def _rows(self) -> DataFrame:
        lexicon = self.lexicon.selectExpr("kind AS list_name", "term AS entry")
        keywords = self.topic_keywords.selectExpr(
            "topic AS list_name", "keyword AS entry", "topic_ord"
        )
        return lexicon.unionByName(keywords, allowMissingColumns=True)

    @cached_property
    def _inline_rows(self) -> list[Row] | None:
        return collect_if_small(self._rows, self.max_inline_entries)

    def _list(self, list_name: str) -> DataFrame:
        return self._rows.filter(col("list_name") == list_name).select("entry")
