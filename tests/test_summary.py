"""Tests that summary reports and indexed searches match results computed directly from the posts."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from postlens.functions.sentiment import LABELS
from postlens.functions.trigrams import required_trigrams
from postlens.insights import summary as summary_module
from postlens.insights.search_index import SearchIndex
from postlens.insights.summary import Summary
from postlens.insights.views import match_selections
from postlens.operators.selection import (
    Selection,
    is_valid_pattern,
    with_unicode_classes,
)
from postlens.plans.report import Report, run_summary_report
from postlens.streaming.ingest import start_summary_stream
from postlens.streaming.runner import ParquetInbox, StreamRun
from tests.support import SCORED_SCHEMA, at, operator_row_counts, rows, scored_posts

TIMES = [
    None,
    *(
        at(f"2024-03-0{day} {time}")
        for day in (1, 2, 3)
        for time in ("00:00", "00:00:00.000001", "17:00")
    ),
]
FIRST = dt.date(2024, 3, 1)
SECOND = dt.date(2024, 3, 2)
REGEX_FRAGMENTS = (
    r"ab ba aab bab a b ( ) (?: | ? * + {0} {2} {1,} . [ab] [^a] \w \. ^ $".split()
)


@pytest.fixture(scope="module")
def posts(spark):
    rng = random.Random(0)
    choices = {
        "brand": ["a", "b"],
        "source": [None, "", "forum"],
        "date": TIMES,
        "sentiment": LABELS,
        "topic_pricing": [None, 0, 1],
        "processed_text": ["", "цена", "NEG_цена 😀"],
    }
    records = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(400)
    ]
    unique_posts = scored_posts(spark, *records).withColumn(
        "topic_chatbot", expr("if(post_id > 100, post_id % 2, null)")
    )
    return unique_posts.union(unique_posts.filter("post_id < 20")).coalesce(2)


@pytest.fixture(scope="module")
def summary(spark, posts, tmp_path_factory) -> str:
    """Build a summary from out-of-order batches, covering a missing topic column, an empty batch, a merge and two retries."""
    location = str(tmp_path_factory.mktemp("summary"))
    batches = {
        7: posts.filter("post_id <= 100").drop("topic_chatbot"),
        3: posts.limit(0),
        5: posts.filter("post_id > 300"),
        4: posts.filter("post_id BETWEEN 101 AND 300"),
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(summary_module, "_MERGE_AT", 3)
        added_flags = [
            Summary.create(spark, location).add(batches[batch_id], batch_id)
            for batch_id in (7, 3, 5, 7, 4, 4)
        ]
    assert added_flags == [True, True, True, False, True, False]
    return location


@pytest.mark.parametrize(
    "selection",
    [
        Selection(),
        Selection(sentiments=[]),
        Selection(
            date_from=FIRST, date_to=SECOND, topics=["TOPIC_CHATBOT", "TOPIC_PRICING"]
        ),
        Selection(
            ["negative"],
            [""],
            ["a"],
            "",
            SECOND,
            SECOND,
            ["TOPIC_PRICING"],
            whole_end_day=True,
        ),
    ],
)
def test_summary_metrics_match_report_from_posts(spark, posts, summary, selection):
    assert rows(run_summary_report(spark, summary, selection).figures()) == rows(
        Report(posts, selection).figures()
    )


def test_summary_preserves_facets_and_omits_ids_and_text(spark, posts, summary):
    report = run_summary_report(spark, summary)

    assert rows(report.facets()) == rows(Report(posts).facets())
    assert not {"post_id", "author_id", "processed_text", "combined_text"} & set(
        report.cells.columns
    )
    assert len({path.rsplit("/", 1)[0] for path in report.cells.inputFiles()}) == 2


def test_summary_report_requires_posts_for_text_search(spark, posts, summary):
    search = Selection(search_pattern="NEG_")

    assert rows(run_summary_report(spark, summary, search, posts).kpis()) == rows(
        Report(posts, search).kpis()
    )
    with pytest.raises(ValueError, match="holds no text"):
        run_summary_report(spark, summary, search)


def test_stream_updates_summary_and_rejects_different_checkpoint(spark, tmp_path):
    inbox = ParquetInbox(spark, str(tmp_path / "inbox"), SCORED_SCHEMA)
    live_summary = Summary.create(spark, str(tmp_path / "summary"))
    for _ in range(2):
        inbox.deliver(scored_posts(spark, {}))
        start_summary_stream(
            inbox.watch(), live_summary, StreamRun(str(tmp_path / "progress"))
        ).awaitTermination()

    assert rows(live_summary.cells().groupBy().sum("posts")) == [(2,)]
    with pytest.raises(ValueError, match="batches would clash"):
        start_summary_stream(
            inbox.watch(), live_summary, StreamRun(str(tmp_path / "other"))
        )


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("тариф|чек", ["тар ари риф", "чек"]),
        ("NEG_(да|нет)", ["NEG EG_ G_д _да", "NEG EG_ G_н _не нет"]),
        (r"^(NEG_)?чек[а-я]*\.com+и\b", ["чек .co com"]),
        *(
            (pattern, None)
            for pattern in (
                "",
                "да",
                "чек|да",
                "(?i)чек",
                "чек(?!и)",
                r"\Qчек",
                "[[а]чек]",
                "(чек)*",
            )
        ),
    ],
)
def test_extracts_required_trigrams_from_pattern(pattern, expected):
    assert required_trigrams(pattern) == (
        expected and {frozenset(alternative.split()) for alternative in expected}
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(REGEX_FRAGMENTS), max_size=8),
    st.lists(st.text("ab.", max_size=9), min_size=5, max_size=5),
)
def test_matching_text_always_contains_required_trigrams(spark, fragments, texts):
    pattern = "".join(fragments)
    if (required := required_trigrams(pattern)) and is_valid_pattern(
        spark, with_unicode_classes(pattern)
    ):
        compiled = spark._jvm.java.util.regex.Pattern.compile(
            with_unicode_classes(pattern)
        )
        for text in filter(lambda text: compiled.matcher(text).find(), texts):
            assert any(
                all(trigram in text for trigram in alternative)
                for alternative in required
            )


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    rare_texts = {
        70: "купон😀😀 на\nчай",
        5000: "NEG_купон",
        5001: "куп упо пон",
        9000: None,
        9001: "я" * 50_000 + " купон",
    }
    source_posts = scored_posts(
        spark,
        *({"processed_text": rare_texts.get(i, f"тариф {i}")} for i in range(10_000)),
    )
    index = SearchIndex.create(spark, str(tmp_path_factory.mktemp("index")))
    for batch_id in (0, 1, 1):
        index.add(
            source_posts.filter(col("post_id") % 2 == batch_id).coalesce(2), batch_id
        )
    return source_posts, index


def test_index_search_matches_full_scan(indexed):
    source_posts, index = indexed
    patterns = [
        "купон",
        "н😀😀|а\nч",
        "тариф 1+7$",
        "Тариф",
        "(?i)neg_",
        "^я+ ",
        "купон(",
        None,
    ]
    views = {repr(pattern): Selection(search_pattern=pattern) for pattern in patterns}

    assert rows(index.matches(views)) == rows(match_selections(views, source_posts))


def test_rare_word_search_scans_few_rows(indexed):
    row_counts = operator_row_counts(
        indexed[1].select(Selection(search_pattern="купон")).groupBy().count()
    )

    assert (
        3
        <= next(
            row_count
            for operator, row_count in row_counts
            if "FileScan parquet [processed_text" in operator
        )
        <= 4 * 64
    )
