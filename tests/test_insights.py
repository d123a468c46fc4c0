"""Edge cases of the analyses, on posts that are made up for the test."""

import datetime as dt
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc, lit

from postlens.insights import authors, brands, curation, quality, timeline, wording
from postlens.operators.items import count_items
from postlens.operators.ranking import row_number_per_group, top_per_group
from postlens.operators.scoring import explain_scores
from postlens.session import temporary_settings
from postlens.sources.tables import literal_table
from tests.support import at, sorted_rows, rows, scored_posts, make_text_posts


def test_items_are_counted_per_occurrence_and_per_row(spark):
    posts = literal_table(
        spark,
        "tags array<string>",
        [(["b", "a", None, "b"],), (["b"],), (["b"],), ([],), (None,)],
    )

    assert rows(count_items(posts, col("tags"), "tag")) == [("a", 1, 1), ("b", 4, 3)]


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_per_group_is_exact_for_small_and_large_limits(spark, limit):
    numbers = spark.range(5_000).withColumn("large", col("id") >= 2)

    top = top_per_group(numbers, ["large"], [desc("id")], limit)

    assert rows(top) == sorted_rows(
        [
            (1, False, 1),
            (0, False, 2),
            *((5_000 - n, True, n) for n in range(1, limit + 1)),
        ]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    numbers = spark.range(1_000).withColumn("large", col("id") >= 100)

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = rows(row_number_per_group(numbers, "large", "id"), "id", "place")

    assert numbered == sorted_rows(
        (number, number + 1 if number < 100 else number - 99) for number in range(1_000)
    )


def test_sentiment_transitions_are_counted_across_partitions(spark):
    rng = random.Random(0)
    sentiments = rng.choices(["positive", "neutral", "negative"], k=400)
    bot_posts = [
        {"post_id": n, "author_id": 7, "date": at("2024-01-01"), "sentiment": label}
        for n, label in enumerate(sentiments)
    ]
    other_posts = [
        {"post_id": 900, "author_id": 8, "date": at("2024-01-01")},
        {"post_id": 901, "author_id": 7},
        {"post_id": 902, "date": at("2024-01-01")},
    ]
    posts = rng.sample([*bot_posts, *bot_posts[:50], *other_posts], k=453)

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        transitions = rows(authors.sentiment_transitions(scored_posts(spark, *posts)))

    assert transitions == sorted_rows(
        ("acme", *pair, count, 1)
        for pair, count in Counter(pairwise(sentiments)).items()
    )


def test_previous_share_is_zero_for_absent_brand_and_null_for_empty_week(spark):
    brand_days = [
        ("a", "2024-01-01"),
        ("a", "2024-01-08"),
        ("b", "2024-01-14"),
        ("b", "2024-01-22"),
    ]
    posts = scored_posts(
        spark, *({"brand": brand, "date": at(day)} for brand, day in brand_days), {}
    )

    shares = timeline.share_of_voice(posts)

    assert [row[1:] for row in shares.orderBy("week", "brand").collect()] == [
        ("a", 1, 1.0, None),
        ("a", 1, 0.5, 1.0),
        ("b", 1, 0.5, 0.0),
        ("b", 1, 1.0, None),
    ]


def test_spike_threshold_is_exclusive(spark):
    def make_complaints(brand: str, day: str, count: int) -> list[dict]:
        return [{"brand": brand, "date": at(day), "sentiment": "negative"}] * count

    baseline = [
        *make_complaints("at", "2024-01-01", 21),
        *make_complaints("over", "2024-01-01", 20),
    ]
    posts = scored_posts(
        spark,
        *baseline,
        *make_complaints("at", "2024-01-29", 3),
        *make_complaints("over", "2024-01-29", 3),
    )

    spikes = timeline.negative_spikes(posts).filter("negative = 3")

    assert rows(spikes) == [("over", dt.date(2024, 1, 29), 3, 20 / 28, None)]


def test_co_mentions_ignore_duplicate_tags_and_posts(spark):
    two_brand_post = {
        "post_id": 1,
        "tags": ["TAG_BRAND_b", None, "TAG_BRAND_A a", "TAG_BRAND_b", "TAG_HASHTAG"],
    }

    pairs = brands.co_mentions(
        scored_posts(spark, two_brand_post, two_brand_post, {"tags": ["TAG_BRAND_b"]})
    )

    assert rows(pairs) == [("A a", "b", 1, 0.5)]


def test_five_token_context_window_applies_negation_from_outside_window(spark, lists):
    posts = make_text_posts(
        spark, "далеко не круто и и и и озон и и и и цены далеко", "вб цены вб"
    )

    assert rows(
        wording.mention_context(posts, lists), "canonical", "term", "pairs", "posts"
    ) == [
        ("OZON", "NEG_круто", 1, 1),
        ("OZON", "цена", 1, 1),
        ("Wildberries", "цена", 2, 1),
    ]


def test_missed_mentions_include_latin_two_word_and_inflected_aliases(spark, lists):
    posts = make_text_posts(
        spark,
        "OZON на озоне",
        "озон",
        "xозон",
        "Яндекс.Маркет",
        "маркет яндекс и маркет",
        "www.ozon.example",
    )

    missed = curation.missed_mentions(posts, lists).filter(
        "canonical IN ('OZON', 'Yandex Market', 'DNS')"
    )

    assert rows(missed) == [
        ("DNS", 0, 0, 0),
        ("OZON", 2, 2, 1),
        ("Yandex Market", 0, 1, 1),
    ]


def test_alias_candidates_have_edit_distance_one(spark, lists):
    posts = make_text_posts(
        spark, "мвидио видео мвидеоо мвидео вмидео озоон", "Видео видео"
    )

    assert rows(
        curation.alias_candidates(posts, lists), "word", "occurrences", "posts"
    ) == [
        ("видео", 3, 2),
        ("мвидеоо", 1, 1),
        ("мвидио", 1, 1),
    ]


def test_evaluation_returns_metric_rows_without_labelled_posts(spark, model):
    empty_df = explain_scores(scored_posts(spark), model).withColumn(
        "label", lit("neutral")
    )

    assert rows(quality.evaluate(empty_df), "actual", "f1") == [(0, None)] * 3
    assert rows(quality.sweep_blend(empty_df).filter("best")) == [
        (100, 0, 0, None, True)
    ]


def test_confidence_bands_include_lower_bound(spark):
    posts = scored_posts(
        spark, *({"sentiment_confidence": value} for value in (0.5999, 0.6, 0.7, 1.0))
    )

    assert rows(
        quality.calibration(posts.withColumn("label", lit("neutral"))), "band"
    ) == [(5,), (6,), (7,), (9,)]
