"""Tests that compare sketch-based and sampled estimates with exact results."""

from collections import Counter

import pandas as pd
import pytest

from postlens.insights import estimates
from postlens.operators.ranking import top_per_group
from postlens.queries import reports
from postlens.sources.tables import read_table, store_table
from tests.support import at, rows, scored_posts


@pytest.fixture(scope="module")
def history(large_tables) -> pd.DataFrame:
    posts = pd.read_parquet(f"{large_tables}/scored_posts.parquet")
    return posts.assign(
        text_length=posts.processed_text.str.len(),
        confidence=posts.sentiment_confidence,
    )


def test_reach_is_within_five_percent(spark, large_tables, history):
    valid_posts = history.dropna(subset=["date", "author_id"])
    valid_posts = valid_posts.assign(
        month=valid_posts.date.dt.to_period("M").dt.start_time.dt.date
    )
    exact = {}
    for group_cols in (["brand", "month"], ["brand"], ["month"]):
        for values, group in valid_posts.groupby(group_cols):
            key = dict(zip(group_cols, values))
            exact["_".join(group_cols), key.get("brand"), key.get("month")] = (
                len(group),
                group.author_id.nunique(),
            )

    estimated = {
        row[:3]: row
        for row in reports.approx_brand_reach(spark, large_tables).collect()
    }

    assert estimated.keys() == exact.keys()
    for key, (post_count, author_count) in exact.items():
        assert estimated[key].posts == post_count
        assert estimated[key].authors == pytest.approx(author_count, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, large_tables, history):
    by_brand = dict(list(history.groupby("brand")))

    estimated = reports.approx_post_quantiles(spark, large_tables).collect()

    assert len(estimated) == len(by_brand) * 8
    for row in estimated:
        values = by_brand[row.brand][row.measure]
        assert row.posts == len(values) and (values == row.value).any()
        assert (
            100 * (values < row.value).mean() - 0.5
            <= row.pct
            <= 100 * (values <= row.value).mean() + 0.5
        )


def test_frequent_terms_are_within_error_bounds(spark, large_tables, history):
    estimated = reports.approx_frequent_terms(spark, large_tables).collect()

    for sentiment, group in history.groupby("sentiment"):
        counts = Counter(" ".join(group.processed_text).split())
        total, reported = counts.total(), {
            row.term: row for row in estimated if row.sentiment == sentiment
        }
        assert {
            term for term, count in counts.items() if count >= 0.002 * total
        } <= reported.keys()
        for term, row in reported.items():
            assert row.total_terms == total and counts[term] >= 0.001 * total
            assert abs(row.occurrences - counts[term]) <= 0.0005 * total


def test_sampled_shares_are_within_tolerance_and_exact_for_small_brands(
    spark, large_tables, history
):
    by_brand = dict(list(history.groupby("brand").sentiment))

    estimated = reports.sampled_brand_kpis(spark, large_tables).collect()

    assert len(estimated) == len(by_brand) and any(
        row.sampled < row.posts for row in estimated
    )
    for row in estimated:
        labels = by_brand[row.brand]
        assert (row.posts, row.sampled) == (len(labels), min(len(labels), 1_000))
        tolerance = 0.08 if row.sampled < row.posts else 1e-12
        assert row.positive_share == pytest.approx(
            (labels == "positive").mean(), abs=tolerance
        )
        assert row.negative_share == pytest.approx(
            (labels == "negative").mean(), abs=tolerance
        )


def test_duplicate_posts_are_sampled_as_separate_rows(spark, tmp_path):
    duplicates = [{"post_id": 0, "sentiment": "negative"}] * 1_000
    posts = store_table(
        scored_posts(spark, *[{}] * 2_000, *duplicates), str(tmp_path / "posts")
    )

    sample = rows(
        estimates.sample_per_brand(posts, size=600),
        "post_id",
        "brand_posts",
        "sampling_rate",
    )

    id_counts = Counter(post_id for post_id, _, _ in sample)
    assert {row[1:] for row in sample} == {(3_000, 0.2)} and id_counts.total() == 600
    assert id_counts.pop(0) == pytest.approx(200, abs=40) and set(
        id_counts.values()
    ) == {1}
    assert rows(
        estimates.sample_per_brand(posts.repartition(3), size=600), "post_id"
    ) == [row[:1] for row in sample]
    assert rows(
        estimates.sample_per_brand(posts, size=600, surplus=0.7), "post_id"
    ) == [row[:1] for row in sample]
    assert rows(estimates.sample_per_brand(posts, size=600, seed=1), "post_id") != [
        row[:1] for row in sample
    ]


def test_ranked_row_count_is_proportional_to_sample_size(
    spark, large_tables, monkeypatch
):
    candidate_counts = []

    def spy_top_per_group(candidates, *args):
        candidate_counts.append(candidates.count())
        return top_per_group(candidates, *args)

    monkeypatch.setattr(estimates, "top_per_group", spy_top_per_group)
    sample = estimates.sample_per_brand(
        read_table(spark, large_tables, "scored_posts"), size=20, surplus=3
    )

    assert sum(candidate_counts) < 3.3 * sample.count()


def test_estimates_are_exact_for_small_edge_case_input(spark):
    posts = scored_posts(
        spark,
        {
            "author_id": 1,
            "date": at("2024-01-31"),
            "processed_text": " a  a b",
            "sentiment": "negative",
        },
        {"author_id": 1, "date": at("2024-02-01")},
        {"author_id": 2},
        {"date": at("2024-03-01")},
    )

    assert rows(
        estimates.brand_reach(posts).where("level = 'brand'"), "posts", "authors"
    ) == [(2, 1)]
    assert rows(estimates.frequent_terms(posts)) == [
        ("negative", "a", 2, 3),
        ("negative", "b", 1, 3),
    ]
    length_quantiles = estimates.post_quantiles(posts).where("measure = 'text_length'")
    assert rows(length_quantiles, "pct", "value") == [
        (10, 0.0),
        (50, 0.0),
        (90, 7.0),
        (99, 7.0),
    ]
