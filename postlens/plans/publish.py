"""Incrementally preprocess and score the brands that changed, publishing each run as one table version."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postlens.operators.normalize import with_brand
from postlens.operators.partitioning import broadcast_if_small
from postlens.plans.enrich import Enrichment
from postlens.plans.fingerprint import compute_brand_checksums, fingerprint
from postlens.sources.folders import require_no_path_overlap
from postlens.sources.store import POSTS
from postlens.sources.tables import literal_table
from postlens.sources.versions import VersionedTable


@dataclass(frozen=True)
class PublishResult:
    """The published version number and the brands that were recomputed, reused or removed."""

    version: int
    redone: list[str]
    reused: list[str]
    removed: list[str]


def publish_changes(
    enrichment: Enrichment, raw_posts: DataFrame, table: VersionedTable
) -> PublishResult:
    """Publish the enriched posts as the table's next version, with the same result as a full refresh.

    A single scan computes a checksum per brand. A brand is recomputed if its checksum, the schema, word lists, model
    or blend changed since the last run; all other brands keep their files. Row order is ignored. Brands with no posts
    are removed from the table. ``made_in`` is the version in which a row was computed.
    """
    checksums = compute_brand_checksums(raw_posts)
    config_digest = fingerprint((enrichment, sorted(raw_posts.dtypes)))
    digests = {
        brand: fingerprint((config_digest, checksum))
        for brand, checksum in checksums.items()
    }
    with table.draft() as draft:
        base_digests = draft.base.digests(POSTS)
        changed = {
            brand: checksums[brand].posts
            for brand in checksums
            if base_digests.get(brand) != digests[brand]
        }
        removed = base_digests.keys() - checksums.keys()
        brands = broadcast_if_small(
            literal_table(table.spark, "brand string", zip(changed))
        )
        recomputed = enrichment.apply(
            with_brand(raw_posts).join(brands, "brand", "left_semi"), changed
        )
        draft.replace_brands(
            POSTS, recomputed.withColumn("made_in", lit(draft.number)), removed, digests
        )
    return PublishResult(
        draft.number,
        sorted(changed),
        sorted(checksums.keys() - changed.keys()),
        sorted(removed),
    )


def run_publish(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    enrichment: Enrichment,
    max_versions: int,
) -> PublishResult:
    """Enrich a stored table of raw posts and publish it to ``output_path``, retaining the latest ``max_versions``."""
    require_no_path_overlap(spark, output_path, input_path)
    return publish_changes(
        enrichment,
        spark.read.parquet(input_path),
        VersionedTable.create(spark, output_path, max_versions),
    )
