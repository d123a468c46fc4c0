"""Tests for the physical plan properties that determine how the jobs scale."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from postlens.operators.normalize import with_combined_text
from postlens.operators.partitioning import (
    MAX_BROADCAST_BYTES_CONF,
    SMALL_TABLE_BYTES_CONF,
    repartition_by_brand,
)
from postlens.operators.scoring import score
from postlens.operators.selection import Selection
from postlens.operators.tokens import annotate, token_table, with_lemma
from postlens.queries import inputs, reports, scoring, text, trends
from postlens.session import temporary_settings
from postlens.sources.retail_lists import build_retail_word_lists
from postlens.sources.store import replace_table
from postlens.sources.tables import read_table
from tests.support import executed_plan, operator_row_counts, scored_posts


def count(pattern: str, plan: str) -> int:
    return len(re.findall(pattern, plan))


@pytest.fixture(
    params=[str(2**40), "0"], ids=["small table", "large table"], autouse=True
)
def table_size(request, spark):
    """Run each test against both the small-table and the large-table plan."""
    with temporary_settings(spark, {SMALL_TABLE_BYTES_CONF: request.param}):
        yield


def matching_row_counts(
    pattern: str, row_counts: list[tuple[str, int | None]]
) -> list[int | None]:
    return [
        row_count for operator, row_count in row_counts if re.match(pattern, operator)
    ]


def test_enrichment_scans_tokenises_and_shuffles_posts_once(spark, small_tables):
    posts = inputs.raw_posts(spark, small_tables)
    enriched = inputs.enrichment(spark, small_tables).apply(posts)

    assert matching_row_counts(
        r"FileScan parquet \[post_id", operator_row_counts(enriched)
    ) == [posts.count()]
    plan = executed_plan(enriched)
    assert count(r"\bExchange ", plan) == 1
    assert count("regexp_extract_all", plan) == 1
    assert "Python" not in plan
    # Outside whole-stage codegen, explode would copy the post for each of its tokens.
    assert count(r"\*\(\d+\) Generate", plan) == count("Generate", plan) == 1


def test_scoring_sorts_posts_instead_of_terms(spark, small_tables):
    posts = inputs.prepared_posts(spark, small_tables)

    row_counts = operator_row_counts(
        score(repartition_by_brand(posts), inputs.linear_model(spark, small_tables))
    )

    assert len(matching_row_counts("Exchange", row_counts)) == 1
    assert matching_row_counts("HashAggregate", row_counts)[0] <= 2 * posts.count()


def test_evaluation_scans_posts_and_labels_once_without_shuffling_text(
    spark, small_tables
):
    plan = executed_plan(scoring.evaluate_sentiment(spark, small_tables))

    assert count(r"FileScan parquet \[post_id", plan) == 2
    assert not re.search(r"Aggregate.*processed_text", plan)


def test_rescoring_history_shuffles_once(spark, small_tables):
    assert (
        count(
            r"Exchange hashpartitioning\(post_id",
            executed_plan(scoring.label_drift(spark, small_tables)),
        )
        == 1
    )


def test_aspect_sentiment_shuffles_once(spark, small_tables):
    assert (
        count(
            r"\bExchange ", executed_plan(scoring.aspect_sentiment(spark, small_tables))
        )
        == 1
    )


def test_null_forms_do_not_skew_dictionary_shuffle_join(spark, lists):
    forms = spark.range(8000).selectExpr(
        "id AS post_id", "if(id = 0, 'цены', null) AS form"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        MAX_BROADCAST_BYTES_CONF: "0",
    }

    with temporary_settings(spark, settings):
        by_partition = with_lemma(forms, lists.lemmas).groupBy(spark_partition_id())
        partition_counts = by_partition.agg(F.count("*"), F.count("lemma")).collect()

    assert (
        max(row[1] for row in partition_counts) < 2000
        and sum(row[2] for row in partition_counts) == 1
    )


def test_lookup_tables_are_broadcast_only_within_size_limit(spark, small_tables):
    def count_broadcast_rows(max_bytes: int) -> int:
        with temporary_settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                MAX_BROADCAST_BYTES_CONF: str(max_bytes),
            },
        ):
            return sum(
                matching_row_counts(
                    "BroadcastExchange",
                    operator_row_counts(text.annotate_tokens(spark, small_tables)),
                )
            )

    alias_count, lemma_count = (
        read_table(spark, small_tables, name).count()
        for name in ("brand_aliases", "lemmas")
    )
    # The aliases take about 1 KB and the dictionary about 100 KB, so only a few frequent entries fit in 10 KB.
    rows_at_zero, rows_at_10kb, rows_at_1mb = map(
        count_broadcast_rows, (0, 10_000, 1_000_000)
    )
    assert (
        rows_at_zero == 0
        and alias_count < rows_at_10kb < 2 * alias_count + 100
        and rows_at_1mb == alias_count + lemma_count
    )


def test_built_in_word_lists_do_not_trigger_token_shuffle(spark, small_tables):
    tokens = token_table(with_combined_text(inputs.raw_posts(spark, small_tables)))

    assert (
        count(
            r"\bExchange ",
            executed_plan(annotate(tokens, build_retail_word_lists(spark))),
        )
        == 0
    )


def test_selection_prunes_partitions_and_pushes_down_filters(spark, tmp_path):
    stored = replace_table(
        scored_posts(spark, {"brand": "a"}, {"brand": "b"}), str(tmp_path)
    )
    selection = Selection(
        ["negative"],
        brands=["a"],
        date_from=dt.date(2024, 1, 1),
        date_to=dt.date(2024, 2, 1),
    )

    plan = executed_plan(selection.apply(stored).select("post_id"))

    assert re.search(r"PartitionFilters: \[[^]]*brand", plan)
    assert re.search(
        r"PushedFilters: \[[^]]*EqualTo\(sentiment,negative\), GreaterThanOrEqual\(date",
        plan,
    )
    assert "combined_text" not in plan


def test_daily_counts_read_two_columns(spark, small_tables):
    plan = executed_plan(reports.daily_sentiment(spark, small_tables))

    assert "ReadSchema: struct<date:timestamp_ntz,sentiment:string>" in plan


def test_saved_views_share_one_scan_without_joins(spark, small_tables):
    plan = executed_plan(reports.saved_view_kpis(spark, small_tables))

    assert count(r"FileScan parquet \[[^]]*processed_text", plan) == 1
    assert "Join" not in plan


def test_top_terms_applies_window_group_limit_before_shuffle(spark, small_tables):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        executed_plan(trends.top_terms(spark, small_tables)),
    )


def test_share_of_voice_scans_posts_once(spark, small_tables):
    plan = executed_plan(trends.share_of_voice(spark, small_tables))

    assert count("FileScan", plan) == 1
