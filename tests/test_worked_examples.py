"""Reports on a few posts that are made up for the test, with every figure worked out by hand."""

import datetime as dt
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.insights.engagement import engagement
from postlens.queries.catalog import CATALOG
from postlens.sources.tables import SCHEMAS, literal_table, table_path
from tests.support import assert_same_rows, at, raw_posts, scored_posts

PREPARED_SCHEMA = (
    "post_id bigint, brand string, processed_text string, tags array<string>"
)
PRICING = "TOPIC_PRICING"
CHATBOT = "TOPIC_CHATBOT"
GOOD = {"sentiment": "positive"}
BAD = {"sentiment": "negative"}
SETTINGS = {
    "lexicon": [
        ("slang_pos", "кайф"),
        ("slang_pos", "кайф"),
        ("profanity", "блин"),
        ("stop_word", "это"),
    ],
    "brand_aliases": [("озон", "Ozon")],
    "topic_keywords": [
        (1, PRICING, "цена"),
        (1, PRICING, "цена"),
        (1, PRICING, "тариф"),
        (2, CHATBOT, "тариф"),
        (2, CHATBOT, "бот"),
    ],
    "lemmas": [("цены", "цена"), ("ужасы", "ужас")],
    "token_weights": [
        ("ужас", 2.0, 0.0, 0.5),
        ("беда", 3.0, 0.0, 0.0),
        ("супер", 0.0, 0.0, 1.0),
        ("так", 1.0, 0.0, 1.0),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a catalog query against ``SETTINGS`` and the given tables."""

    def run_query(query_name: str, **tables):
        for name, records in (SETTINGS | tables).items():
            if name in ("scored_posts", "raw_posts"):
                table = (scored_posts if name == "scored_posts" else raw_posts)(
                    spark, *records
                ).toArrow()
            else:
                schema = to_arrow_schema(
                    StructType.fromDDL(SCHEMAS.get(name, PREPARED_SCHEMA))
                )
                table = pa.Table.from_pylist(
                    [dict(zip(schema.names, row)) for row in records], schema
                )
            pq.write_table(table, table_path(str(tmp_path), name))
        return CATALOG[query_name](spark, str(tmp_path)).collect()

    return run_query


def terms(text: str, **extra_fields) -> dict:
    return {"processed_text": text, **extra_fields}


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_brands_with_equal_net_sentiment_share_a_rank(run):
    posts = [
        {"brand": "a", "author_id": 1, "sentiment_confidence": 1.0, **GOOD},
        {"brand": "a", "author_id": 1},
    ]
    posts += [
        *[{"post_id": 9, "brand": "b", **GOOD}] * 3,
        {"brand": "b", **BAD},
        {"brand": "c", **BAD},
    ]

    assert_same_rows(
        run("brand_scorecard", scored_posts=posts),
        [
            ("a", 2, 1, 0.5, 0.0, 0.5, 0.75, 1),
            ("b", 4, 0, 0.75, 0.25, 0.5, 0.5, 1),
            ("c", 1, 0, 0.0, 1.0, -1.0, 0.5, 3),
        ],
    )


def test_peer_share_pools_other_brands_and_is_null_without_peers(run):
    pricing_posts = [
        {"brand": "a", **BAD},
        {"brand": "b", **GOOD},
        {"brand": "b"},
        {"brand": "c", "topic_chatbot": 1, **BAD},
    ]
    posts = [{"topic_pricing": 1, **post} for post in pricing_posts] + [
        {"brand": "a", "topic_pricing": 0}
    ]

    assert_same_rows(
        run("brand_topic_sentiment", scored_posts=posts),
        [
            ("a", PRICING, 1, 0, 1, 1.0, 1 / 3),
            ("b", PRICING, 2, 1, 0, 0.0, 1.0),
            ("c", PRICING, 1, 0, 1, 1.0, 1 / 3),
            ("c", CHATBOT, 1, 0, 1, 1.0, None),
        ],
    )


def test_repeated_tags_count_as_mentions_but_not_as_posts(run):
    posts = [
        {"tags": ["TAG_BRAND_A b", None, "TAG_BRAND_A b", "tag_brand_x"], **BAD},
        {"tags": ["TAG_BRAND_A b"]},
        BAD,
    ]

    assert_same_rows(
        run("brand_mention_matrix", scored_posts=posts), [("acme", "A b", 3, 2, 0, 1)]
    )
    assert_same_rows(
        run("tag_profile", scored_posts=posts),
        [
            ("negative", "TAG_BRAND_A b", 1, 2, 0.5),
            ("negative", "tag_brand_x", 1, 1, 0.5),
            ("neutral", "TAG_BRAND_A b", 1, 1, 1.0),
        ],
    )


def test_rolling_window_spans_seven_days_and_fills_date_gaps(run):
    posts = [
        {"date": at("2024-03-04 23:59"), **GOOD},
        {"date": at("2024-03-12"), **BAD},
        {"date": at("2024-03-12")},
        BAD,
    ]

    assert_same_rows(
        run("rolling_brand_sentiment", scored_posts=posts),
        [
            *(
                ("acme", dt.date(2024, 3, day_of_month), int(day_of_month == 4), 1, 1.0)
                for day_of_month in range(4, 11)
            ),
            ("acme", day("2024-03-11"), 0, 0, None),
            ("acme", day("2024-03-12"), 2, 2, -0.5),
        ],
    )


def test_previous_topic_share_is_null_after_month_without_posts(run):
    flags = [
        ("2024-01-31", 1),
        ("2024-01-01", None),
        ("2024-02-01", 0),
        ("2024-04-01", 1),
    ]

    trends = run(
        "topic_trends",
        scored_posts=[
            {"date": at(date), "topic_pricing": flag} for date, flag in flags
        ],
    )

    assert_same_rows(
        [row for row in trends if row.topic == PRICING],
        [
            ("acme", day("2024-01-01"), PRICING, 1, 0.5, None),
            ("acme", day("2024-02-01"), PRICING, 0, 0.0, 0.5),
            ("acme", day("2024-04-01"), PRICING, 1, 1.0, None),
        ],
    )


def test_trending_terms_require_growth_and_three_distinct_posts(run):
    sunday = at("2024-01-07 23:00")
    monday = at("2024-01-08")
    posts = (
        [terms("flat", date=sunday)] * 3
        + [terms("old", date=sunday)]
        + [terms("flat old b a a", date=monday)] * 3
    )
    posts += [terms("copied", date=monday, post_id=99)] * 3 + [terms("undated")] * 3

    assert_same_rows(
        run("trending_terms", scored_posts=posts),
        [
            (day("2024-01-01"), "flat", 3, 0, 4.0, 1),
            (day("2024-01-08"), "a", 3, 0, 4.0, 1),
            (day("2024-01-08"), "b", 3, 0, 4.0, 2),
            (day("2024-01-08"), "old", 3, 1, 2.0, 3),
        ],
    )


def test_complaint_terms_ignore_neutral_posts_and_count_empty_ones(run):
    posts = (
        [terms("late late rare", **BAD)] * 4
        + [BAD, terms("late", **GOOD)]
        + [terms("late rare")] * 5
    )

    assert_same_rows(
        run("complaint_terms", scored_posts=posts), [("late", 4, 1, (5 / 7) / (2 / 3))]
    )


def test_only_lemmas_with_a_negated_use_are_listed(run):
    posts = [terms("NEG_a a  NEG_a b neg_b NEG_c"), terms("a", brand="other")]

    assert_same_rows(
        run("negated_terms", scored_posts=posts),
        [("acme", "a", 2, 1, 2 / 3), ("acme", "c", 1, 0, 1.0)],
    )


@pytest.mark.parametrize(
    ("other_pairs", "expected"), [(12, [("a", "b", 3, 3, 5.0)]), (11, [])]
)
def test_key_phrases_require_minimum_lift_of_five(run, other_pairs, expected):
    posts = [terms("a  b")] * 3 + [terms("x " * (other_pairs + 1), post_id=9)] * 2

    assert_same_rows(run("key_phrases", scored_posts=posts), expected)


@pytest.mark.parametrize(("flag", "expected"), [(1, (1, 1, 2.0)), (None, (0, 0, None))])
def test_cooccurrence_lift_includes_posts_without_topics(run, flag, expected):
    posts = [
        {"topic_pricing": 1, "topic_chatbot": flag, **BAD},
        {"topic_pricing": 1},
        {},
        {},
    ]

    assert_same_rows(
        run("topic_cooccurrence", scored_posts=posts), [(CHATBOT, PRICING, *expected)]
    )


def test_cube_distinguishes_null_source_from_grand_total(run):
    cube = run(
        "report_cube",
        scored_posts=[terms("a😀", topic_pricing=1), terms("abc", source="forum")],
    )

    assert len({row.grouped_by for row in cube}) == 16
    assert_same_rows(
        [
            (row.grouped_by, row.source, *row[5:])
            for row in cube
            if row.grouped_by in ("", "source")
        ],
        [
            ("", None, 2, 5, 1, 0),
            ("source", None, 1, 2, 1, 0),
            ("source", "forum", 1, 3, 0, 0),
        ],
    )


def test_boosts_flip_only_low_margin_predictions(run):
    posts = [
        (1, "a", None, None),
        (2, "a", "", ["TAG_PROFANITY"]),
        (3, "a", "", ["TAG_SARCASM"]),
    ]

    assert_same_rows(
        run("boost_effect", prepared_posts=[*posts, (4, "a", "беда", ["TAG_EMO_POS"])]),
        [
            ("a", "neutral", "neutral", 2, 2 / 3),
            ("a", "neutral", "negative", 1, 1 / 3),
            ("a", "negative", "negative", 1, 1.0),
        ],
    )


def test_negative_drivers_count_only_negative_posts_and_respect_token_limit(run):
    posts = [
        (1, "a", "ужас так ужас беда" + " x" * 508 + " беда", []),
        (2, "a", "ужас" + " супер" * 5, []),
    ]

    assert_same_rows(
        run("negative_drivers", prepared_posts=posts),
        [("a", "беда", 1, 1, 3.0, 1), ("a", "ужас", 2, 1, 3.0, 2)],
    )


def test_review_queue_ranks_sarcastic_positives_before_low_confidence_labels(run):
    sarcastic = {"tags": ["TAG_SARCASM"], "sentiment_confidence": 0.9}
    posts = [{**sarcastic, **BAD}, {}, {}, {**sarcastic, **GOOD}, {"post_id": 2}]

    queue = run("review_queue", scored_posts=posts)

    assert sorted(row[1:4] for row in queue) == [
        (1, 4, True),
        (2, 2, False),
        (3, 3, False),
        (4, 1, False),
    ]


def test_lexicon_audit_reports_each_entry_once(run):
    posts = [{"title": "Кайф кааайф, не кайф ОЗОН"}, {"post_text": "цены не озон"}]

    assert_same_rows(
        run("lexicon_audit", raw_posts=posts),
        [
            ("slang_pos", "кайф", 2, 1, 1),
            ("brand_alias", "озон", 2, 2, 0),
            (PRICING, "цена", 1, 1, 0),
            *(
                (*entry, 0, 0, 0)
                for entry in [
                    ("profanity", "блин"),
                    (PRICING, "тариф"),
                    (CHATBOT, "тариф"),
                    (CHATBOT, "бот"),
                ]
            ),
        ],
    )


def test_shared_keyword_is_evidence_for_both_topics(run):
    assert_same_rows(
        run(
            "topic_evidence",
            raw_posts=[{"title": "не цена цены тариф цена"}, {"title": "нет бот"}],
        ),
        [
            (1, PRICING, 3, 1, "тариф,цена", 2),
            (1, CHATBOT, 1, 0, "тариф", 3),
            (2, CHATBOT, 0, 1, "", None),
        ],
    )


def test_hashtags_rank_by_posts_then_uses(run):
    posts = [
        {"title": "#ЯЯ #вв #вв #вв а#бб1 # гг #latin http://x#дд"},
        {"title": "#яя #аа"},
    ]

    assert_same_rows(
        run("hashtag_ranking", raw_posts=posts),
        [
            ("acme", "яя", 2, 2, 1),
            ("acme", "вв", 1, 3, 2),
            ("acme", "аа", 1, 1, 3),
            ("acme", "бб", 1, 1, 4),
        ],
    )


def test_token_weights_are_smoothed_and_exclude_held_out_labels(run):
    posts = [
        (1, "a", "x x y"),
        (2, "a", "y"),
        (3, "a", "z"),
        (4, "a", "z"),
        (5, "a", None),
    ]
    labels = [
        (1, "negative", False),
        (2, "positive", False),
        (3, "neutral", True),
        (4, None, False),
        (5, "neutral", False),
    ]

    assert_same_rows(
        run("fit_token_weights", prepared_posts=posts, sentiment_labels=labels),
        [
            ("x", *map(math.log, (3 / 5, 1 / 2, 1 / 3))),
            ("y", *map(math.log, (2 / 5, 1 / 2, 2 / 3))),
        ],
    )


def test_label_drift_deduplicates_posts(run):
    posts = [terms("супер", post_id=9, **BAD)] * 2 + [
        terms("", sentiment_confidence=0.9, **BAD)
    ]

    assert_same_rows(
        run("label_drift", scored_posts=posts),
        [
            ("acme", "negative", "positive", 1, 0.5, 0.5683, 0.5),
            ("acme", "negative", "neutral", 1, 0.9, 0.3474, 0.5),
        ],
    )


def test_keyword_change_impact_counts_retained_added_and_removed_posts(run):
    posts = [
        terms("цена цена", topic_pricing=1),
        terms("NEG_цена", topic_pricing=1),
        *[terms("тариф", post_id=9)] * 2,
    ]

    assert_same_rows(
        run("keyword_change_impact", scored_posts=posts),
        [("acme", PRICING, 1, 1, 1), ("acme", CHATBOT, 0, 1, 0)],
    )


def test_negation_agreement_excludes_out_of_range_dependency_heads(run):
    posts = [{"title": "не раз не два не не не"}, {"title": "не так"}]
    parses = [(1, [1, 1, 5, 3, 0, 5, 7])]

    assert_same_rows(
        run("negation_agreement", raw_posts=posts, post_parses=parses),
        [("не", 4, 1, 1, 1, 1, 0.25)],
    )


def test_aspect_sentiment_scores_each_topic_from_matching_sentences(run):
    posts = [
        {"title": "Цены супер", "post_text": "Это не. Бот беда\nА цена?Вот"},
        {"title": "не цена. ужас"},
        {},
    ]

    assert_same_rows(
        run("aspect_sentiment", raw_posts=posts),
        [
            (1, PRICING, "acme", 2, "positive", 0.5683, "negative"),
            (1, CHATBOT, "acme", 1, "negative", 0.9068, "negative"),
        ],
    )


def test_lemma_coverage_reports_dictionary_impact(run):
    posts = [
        {"title": "Это цеееены озон"},
        {"title": "ужасы бот"},
        {"title": "цены тариф"},
        {"file_name": "site_posts_b.csv"},
    ]

    assert_same_rows(
        run("lemma_coverage", raw_posts=posts),
        [("acme", 3, 5, 3, 3, 2, 1, 1), ("b", 1, 0, 0, 0, 0, 0, 0)],
    )


def test_median_rating_is_interpolated_and_ignores_nulls(spark):
    schema = (
        "brand string, sentiment string, topics array<string>, rating int, comments int"
    )
    ratings = [
        ([PRICING], -3, 1),
        ([PRICING], 2**31 - 1),
        ([PRICING], 2**31 - 1),
        ([], 2, 4),
        ([CHATBOT], None),
    ]

    report_df = engagement(
        literal_table(spark, schema, [("a", "neutral", *row) for row in ratings])
    )

    assert_same_rows(
        report_df.drop("brand", "sentiment").collect(),
        [
            ("ALL", 5, 4, 2**32 - 3, (2**31 + 1) / 2, 5),
            (PRICING, 3, 3, 2**32 - 5, 2.0**31 - 1, 1),
            (CHATBOT, 1, 0, None, None, None),
        ],
    )
