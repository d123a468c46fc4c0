"""Preprocess and score raw posts in a single job, for example after a word list or model change."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from postlens.functions.sentiment import DEFAULT_BLEND, Blend
from postlens.functions.text import text_length
from postlens.models.linear import LinearModel
from postlens.operators.normalize import with_brand
from postlens.operators.partitioning import BRAND_SALT, repartition_by_brand
from postlens.operators.scoring import SentimentModel, label_logits, score
from postlens.plans.fingerprint import (
    BrandContent,
    compute_brand_checksums,
    fingerprint,
)
from postlens.plans.preprocess import Preprocessor
from postlens.sources import folders
from postlens.sources.store import MAX_BRANDS, read_posts, replace_brands, replace_table
from postlens.sources.tables import collect_settings, literal_table
from postlens.sources.workspace import Workspace

_LEDGER_SCHEMA = "brand string, fingerprint string"


@dataclass(frozen=True)
class Enrichment:
    """Pipeline that turns raw posts into scored posts using a preprocessor, a sentiment model and a blend."""

    preprocessor: Preprocessor
    model: SentimentModel
    blend: Blend = DEFAULT_BLEND

    def label(self, records: DataFrame) -> DataFrame:
        """Analyse and score records without repartitioning. A linear model runs in the same pass over the tokens."""
        if isinstance(self.model, LinearModel):
            return label_logits(
                self.preprocessor.apply(records, self.model), self.blend
            )
        return score(self.preprocessor.apply(records), self.model, self.blend)

    def apply(
        self, raw_posts: DataFrame, brand_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Assign brands, analyse and score posts, keeping their columns. All steps and the write share one shuffle.

        Pass ``brand_counts``, if known, to skip counting the posts per brand.
        """
        scored = self.label(
            repartition_by_brand(with_brand(raw_posts), brand_counts)
        ).drop(BRAND_SALT)
        return scored.withColumn("text_length", text_length(col("processed_text")))

    def run(self, raw_posts: DataFrame, output: str) -> DataFrame:
        """Overwrite ``output`` with the enriched posts and return the output table."""
        return replace_table(self.apply(raw_posts), output)


@dataclass(frozen=True)
class ResumableRun:
    """Enrichment run that writes brands in ``steps`` batches, so an interruption loses at most one batch of work.

    A brand is recorded in a progress ledger under the output path only after all its files are written. Restarting
    with the same input and output skips completed brands and overwrites any partial output. Resuming fails if any
    post, word list or model setting has changed; use :func:`~postlens.plans.publish.publish_changes` in that case.
    """

    enrichment: Enrichment
    raw_posts: DataFrame
    output: str
    steps: int = 4

    def finish(self) -> DataFrame:
        """Write all pending brands and return the output table."""
        for _ in self.progress():
            pass
        spark = self.raw_posts.sparkSession
        if not folders.exists(spark, self._ledger):
            # The input was empty, so there are no output files to infer the schema from.
            return self.enrichment.apply(self.raw_posts)
        return read_posts(spark, self.output)

    def progress(self) -> Iterator[list[str]]:
        """Write pending brands in batches, yielding each batch once it is committed."""
        spark = self.raw_posts.sparkSession
        pending = sorted(self._brands.keys() - self.finished_brands())
        batch_size = max(1, math.ceil(len(self._brands) / self.steps))
        batches = [
            pending[start : start + batch_size]
            for start in range(0, len(pending), batch_size)
        ]
        with Workspace(spark, "pending-posts") as workspace:
            for batch, posts in zip(batches, self._posts_of(batches, workspace)):
                replace_brands(self.enrichment.apply(posts), self.output)
                entries = literal_table(
                    spark,
                    _LEDGER_SCHEMA,
                    [(brand, self._fingerprint) for brand in batch],
                )
                entries.coalesce(1).write.mode("append").parquet(self._ledger)
                yield batch

    def finished_brands(self) -> set[str]:
        """Return the brands recorded as complete in the progress ledger."""
        spark = self.raw_posts.sparkSession
        if not folders.exists(spark, self._ledger):
            return set()
        entries = collect_settings(
            spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger), "brand", MAX_BRANDS
        )
        if any(entry.fingerprint != self._fingerprint for entry in entries):
            raise ValueError(
                f"{self.output} was begun with other posts, word lists or model settings"
            )
        return {entry.brand for entry in entries}

    def _posts_of(
        self, groups: list[list[str]], workspace: Workspace
    ) -> list[DataFrame]:
        """Split posts by batch. Multiple batches are staged in one scan, so each reads only its own partition."""
        batch_id_exprs = [
            when(col("brand").isin(batch), batch_id)
            for batch_id, batch in enumerate(groups)
        ]
        posts = (
            with_brand(self.raw_posts)
            .withColumn("_step", coalesce(*batch_id_exprs, lit(-1)))
            .filter("_step >= 0")
        )
        if len(groups) > 1:
            posts = workspace.store(posts, "_step")
        return [
            posts.filter(col("_step") == batch_id).drop("_step")
            for batch_id in range(len(groups))
        ]

    @cached_property
    def _brands(self) -> dict[str, BrandContent]:
        return compute_brand_checksums(self.raw_posts)

    @cached_property
    def _fingerprint(self) -> str:
        return fingerprint((self.enrichment, sorted(self._brands.items())))

    @property
    def _ledger(self) -> str:
        return f"{self.output}/_progress/finished_brands"
