"""Selections and reports, on scored posts that are made up for the test."""

import datetime as dt

import pytest

from postlens.insights import overview
from postlens.insights.views import SavedViews
from postlens.operators.selection import Selection
from postlens.plans.report import Report
from postlens.sources.tables import SCHEMAS, literal_table
from tests.support import at, rows, scored_posts

JANUARY = {"date_from": dt.date(2024, 1, 1), "date_to": dt.date(2024, 1, 10)}


@pytest.fixture(scope="module")
def posts(spark):
    return scored_posts(
        spark,
        {
            "date": at("2024-01-10"),
            "source": "forum",
            "processed_text": "цена",
            "topic_pricing": 1,
        },
        {
            "date": at("2024-01-10 09:00"),
            "source": "",
            "processed_text": "бот",
            "topic_chatbot": 1,
            "brand": "042",
        },
        {
            "sentiment": "negative",
            "processed_text": "бот😀",
            "topic_chatbot": 1,
            "topic_pricing": 0,
        },
    )


@pytest.mark.parametrize(
    ("choices", "kept"),
    [
        ({}, [1, 2, 3]),
        ({"sources": [], "brands": [], "topics": [], "search_pattern": ""}, [1, 2, 3]),
        ({"sentiments": []}, []),
        ({"sentiments": ["negative", None]}, [3]),
        ({"sources": ["", None]}, [2]),
        ({"sources": [None]}, []),
        ({"brands": ["42"]}, []),
        ({"topics": ["TOPIC_PRICING", "TOPIC_UNKNOWN", None]}, [1]),
        ({"topics": ["topic_pricing"]}, []),
        ({"search_pattern": "Цена"}, []),
        ({"search_pattern": r"^\w{4}$"}, [1]),
        ({"search_pattern": "цена("}, []),
        ({"search_pattern": "*"}, []),
        (JANUARY, [1]),
        (JANUARY | {"whole_end_day": True}, [1, 2]),
        ({"date_from": dt.date(2030, 1, 1)}, [1, 2, 3]),
        (
            {
                "sentiments": ["neutral"],
                "topics": ["TOPIC_CHATBOT"],
                "search_pattern": "бот",
            },
            [2],
        ),
    ],
)
def test_selection(posts, choices, kept):
    assert [
        post_id for (post_id,) in rows(Selection(**choices).apply(posts), "post_id")
    ] == kept


def test_report_saves_all_tables(spark, tmp_path, posts):
    Report(posts).save(str(tmp_path))

    def read_saved_rows(name: str) -> list[tuple]:
        return [
            tuple(row) for row in spark.read.parquet(str(tmp_path / name)).collect()
        ]

    assert read_saved_rows("kpis") == [(3, 0, 2, 1, 3, 0.0, 1 / 3)]
    assert sorted(read_saved_rows("sentiment_counts")) == [
        ("negative", 1),
        ("neutral", 2),
    ]
    assert read_saved_rows("daily_sentiment") == [(dt.date(2024, 1, 10), "neutral", 2)]
    assert read_saved_rows("topic_counts") == [
        ("TOPIC_CHATBOT", 2),
        ("TOPIC_PRICING", 1),
    ]
    assert [row[:2] for row in read_saved_rows("preview")] == [(1, 1), (2, 2), (3, 3)]
    assert len(read_saved_rows("facets")) == 7


def test_empty_selection_has_zero_counts_and_all_facets(posts):
    report = Report(posts, Selection(sentiments=[]))

    assert rows(report.figures(), "item", "value") == [
        ("TOPIC_CHATBOT", 0.0),
        ("TOPIC_PRICING", 0.0),
        ("avg_length", None),
        ("negative_share", None),
        ("positive_share", None),
        ("posts", 0.0),
    ]
    assert rows(report.facets().filter("facet = 'source'"), "value", "place") == [
        ("", 1),
        ("forum", 2),
    ]


def test_handles_empty_input_and_missing_topic_columns(posts):
    assert rows(overview.facets(posts.limit(0))) == [("all", "", 1, None, None)]
    assert (
        rows(Report(posts.drop("topic_pricing", "topic_chatbot")).topic_counts()) == []
    )


def test_snippet_context_is_measured_in_code_points(spark):
    posts = scored_posts(
        spark,
        {"processed_text": "😀😀😀 купон 😀😀 купоны"},
        {"processed_text": "купон"},
        {},
    )

    results = overview.search(posts, r"купон\w*", context=2)

    assert rows(results, "post_id", "matches", "first_match", "snippet") == [
        (1, 2, "купон", "😀 купон 😀"),
        (2, 1, "купон", "купон"),
    ]


@pytest.mark.parametrize("count", [0, 70])
def test_kpis_support_any_number_of_saved_views(spark, posts, count):
    views = [
        {"view_name": f"{i:02}", "sentiments": ["neutral"] * (i % 2)}
        for i in range(count)
    ]

    kpis = SavedViews(literal_table(spark, SCHEMAS["saved_views"], views)).kpis(posts)

    assert rows(kpis, "view_name", "posts") == [
        (f"{i:02}", 2 * (i % 2)) for i in range(count)
    ]
