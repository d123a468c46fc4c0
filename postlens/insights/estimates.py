"""Approximate metrics from mergeable sketches and samples, for when an exact result is not worth the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    when,
    xxhash64,
)

from postlens.functions.dates import trunc_to_month
from postlens.functions.numbers import or_zero
from postlens.functions.sentiment import NEGATIVE, POSITIVE, count_sentiment
from postlens.functions.text import text_length
from postlens.insights.overview import sentiment_shares
from postlens.insights.terms import post_terms
from postlens.operators.history import filter_dated_posts
from postlens.operators.partitioning import broadcast_if_small
from postlens.operators.ranking import top_per_group
from postlens.sources.workspace import materialize

# 2^14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def brand_reach(posts: DataFrame) -> DataFrame:
    """Estimate distinct ``authors`` per brand and month, per brand, and per month; ``level`` names the grouping set.

    Coarser levels merge the finest-grained HLL sketches, so each author is counted once and posts are scanned once.
    """
    sketches = (
        filter_dated_posts(posts)
        .filter(col("author_id").isNotNull())
        .groupBy("brand", trunc_to_month(col("date")).alias("month"))
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg("author_id", _HLL_PRECISION).alias("sketch"),
        )
    )
    level = concat_ws(
        "_", *(when(grouping(name) == 0, name) for name in ("brand", "month"))
    )
    estimates = sketches.groupingSets(
        [["brand", "month"], ["brand"], ["month"]], "brand", "month"
    ).agg(
        level.alias("level"),
        F.sum("posts").alias("posts"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"),
    )
    return estimates.select("level", "brand", "month", "posts", "authors")


def post_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each brand's text length and confidence, as ``(measure, pct, value)`` rows."""
    measures = {
        "text_length": text_length(col("processed_text")),
        "confidence": col("sentiment_confidence"),
    }
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_aggs = (
        percentile_approx(measure.cast("double"), fractions, _QUANTILE_ACCURACY).alias(
            name
        )
        for name, measure in measures.items()
    )
    return (
        posts.groupBy("brand")
        .agg(count("*").alias("posts"), *percentile_aggs)
        .unpivot(["brand", "posts"], list(measures), "measure", "values")
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
                "pct", "value"
            ),
        )
        .select("brand", "measure", "pct", "posts", "value")
    )


def frequent_terms(posts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate the top terms per sentiment using a frequent-items sketch sized independently of the vocabulary.

    Every term with at least ``min_share`` of the occurrences is reported, and none with less than half of that.
    The count error is less than ``min_share / 4`` of the total.
    """
    # The sketch's error is less than 3.5 / max_tracked of the total count.
    top_k = round(2 / min_share)
    max_tracked = round(20 / min_share)
    sketches = (
        posts.select("sentiment", explode(post_terms()).alias("term"))
        .groupBy("sentiment")
        .agg(
            count("*").alias("total_terms"),
            expr(f"approx_top_k(term, {top_k}, {max_tracked})").alias("top"),
        )
    )
    estimates = sketches.select(
        "sentiment", inline("top").alias("term", "occurrences"), "total_terms"
    )
    return estimates.filter(col("occurrences") >= 0.75 * min_share * col("total_terms"))


def sample_per_brand(
    posts: DataFrame, size: int = 1_000, seed: int = 0, surplus: float = 1.25
) -> DataFrame:
    """Uniformly sample ``size`` rows per brand from a file-backed table, keeping all rows of smaller brands.

    Adds each brand's exact ``brand_posts`` count and ``sampling_rate``. Rows are hashed by file name and row index,
    so duplicate posts are sampled independently and the sample is stable across partitionings and task retries. The
    rows with the lowest hashes are selected. ``surplus`` is the oversampling factor: only about ``surplus * size``
    rows per brand are ranked, and the factor is doubled if any brand ends up with too few rows.
    """
    counts = materialize(
        posts.groupBy("brand").agg(count("*").alias("brand_posts")).dropna(),
        "brand-sizes",
    )
    (expected_count,) = counts.agg(
        or_zero(F.sum(least("brand_posts", lit(size))))
    ).first()
    row_hash = xxhash64(
        "brand", "_metadata.file_name", "_metadata.row_index", lit(seed)
    )
    hashed_posts = (
        posts.withColumn("_draw", shiftrightunsigned(row_hash, 11) / 2**53)
        .join(broadcast_if_small(counts), "brand")
        .withColumn("sampling_rate", least(size / col("brand_posts"), lit(1.0)))
    )
    while True:
        candidates = hashed_posts.filter(col("_draw") < surplus * col("sampling_rate"))
        sample = materialize(
            top_per_group(candidates, ["brand"], ["_draw"], size).drop(
                "_draw", "place"
            ),
            "sample",
        )
        if sample.count() == expected_count:
            return sample
        surplus *= 2


def sampled_kpis(sample: DataFrame) -> DataFrame:
    """Compute each brand's sentiment shares within a sample from :func:`sample_per_brand`."""
    counts = sample.groupBy("brand").agg(
        F.max("brand_posts").alias("posts"),
        count("*").alias("sampled"),
        count_sentiment(POSITIVE),
        count_sentiment(NEGATIVE),
    )
    return counts.select(
        "brand", "posts", "sampled", *sentiment_shares(total="sampled")
    )
