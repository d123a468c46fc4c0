"""The batch jobs, on posts that are made up for the test."""

from dataclasses import replace
from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc

from postlens.functions.files import FileNaming
from postlens.functions.sentiment import LABELS, Blend
from postlens.models.batched import BatchedModel
from postlens.operators.scoring import score
from postlens.plans import enrich
from postlens.plans.enrich import ResumableRun
from postlens.plans.preprocess import Preprocessor, quarantine_path, run_preprocess
from postlens.plans.promotion import run_promotion
from postlens.plans.report import run_report
from postlens.plans.score import combine_tables, run_score
from postlens.plans.stories import merge_scrape, story_table
from postlens.plans.workflow import run_workflow
from postlens.queries import jobs
from postlens.sources.drop_folder import DropFolder
from postlens.sources.store import read_posts, replace_brands
from postlens.sources.tables import SCHEMAS, literal_table
from tests.support import (
    at,
    data_file_mtimes,
    operator_row_counts,
    raw_posts,
    rows,
    write_files,
)

EXPORTS = {
    "site_posts_042.csv": "date,title,post_text,likes\n2024-03-01T01:30:00+03:00,Кааайф,,7\nbroken\n",
    "site_posts_a b.csv": "title,post_text,date,source\n"
    + "Ужас,курьер опоздал,junk,forum\n" * 2,
    "site_posts_refused.csv": "date,title\n1,2\n",
}


@pytest.fixture
def drop(spark, tmp_path) -> DropFolder:
    return DropFolder(spark, write_files(tmp_path / "drop", EXPORTS))


def test_preprocessing_overwrites_only_input_brand_partitions(
    spark, tmp_path, drop, preprocessor
):
    output = tmp_path / "preprocessed"
    first_run = run_preprocess(drop, str(output), preprocessor)
    assert rows(
        first_run.where("brand = '042'"), "date", "tags", "topics", "extra_columns"
    ) == [
        (at("2024-02-29 22:30"), ["TAG_ELONGATED", "TAG_SLANG_POS"], [], {"likes": "7"})
    ]
    quarantined = spark.read.parquet(quarantine_path(str(output)))
    assert set(rows(quarantined, "reason")) == {
        ("missing_columns",),
        ("wrong_cell_count",),
    }
    mtimes_before = data_file_mtimes(output / "brand=a b")

    update_dir = write_files(
        tmp_path / "update", {"site_posts_042.csv": "date,title,post_text\n,цены,\n"}
    )
    second_run = run_preprocess(
        DropFolder(spark, update_dir), str(output), preprocessor
    )

    assert rows(second_run, "brand", "processed_text") == [
        ("042", "цена"),
        *[("a b", "ужас курьер опоздать")] * 2,
    ]
    assert mtimes_before and data_file_mtimes(output / "brand=a b") == mtimes_before


def test_header_only_file_clears_its_brand_and_preserves_other_quarantined_rows(
    spark, tmp_path, drop, preprocessor
):
    output = str(tmp_path / "preprocessed")
    run_preprocess(drop, output, preprocessor)
    new_exports = {
        "new/site_posts_042.csv": "date,title,post_text\n",
        "new/site_posts_a b.csv": "date\n",
    }

    stored = run_preprocess(
        DropFolder(spark, write_files(tmp_path / "update", new_exports)),
        output,
        preprocessor,
    )

    assert rows(stored, "brand") == [("a b",)] * 2
    assert rows(spark.read.parquet(quarantine_path(output)), "brand") == [
        ("a b",),
        ("refused",),
        ("refused",),
    ]


def test_preprocessor_warns_without_dictionary_or_analyser(spark, lists, caplog):
    lists_without_lemmas = replace(lists, lemmas=lists.lemmas.limit(0))

    for preprocessor in (
        Preprocessor(lists),
        Preprocessor(lists_without_lemmas, load_analyser=lambda: str.lower),
    ):
        preprocessor.apply(raw_posts(spark))
    assert not caplog.text
    Preprocessor(lists_without_lemmas).apply(raw_posts(spark))
    assert "dictionary is empty" in caplog.text


@pytest.mark.parametrize("lemma", ["цена", "супер цена", ""])
def test_inline_scoring_matches_scoring_after_preprocessing(
    spark, lists, enrichment, lemma
):
    preprocessor = Preprocessor(
        replace(
            lists, lemmas=literal_table(spark, SCHEMAS["lemmas"], [("цены", lemma)])
        )
    )
    posts = raw_posts(
        spark,
        {},
        {"title": "и цены не круто!!"},
        {"title": "и цены " + "слово " * 510 + "ужас супер"},
    )

    scored_inline = replace(enrichment, preprocessor=preprocessor).label(posts)

    assert rows(scored_inline) == rows(
        score(preprocessor.apply(posts), enrichment.model), *scored_inline.columns
    )


def test_scoring_accepts_files_with_and_without_ids_and_preserves_output_on_failure(
    spark, tmp_path, model
):
    (tmp_path / "in").mkdir()
    texts = literal_table(
        spark,
        "post_id long, processed_text string, tags array<string>",
        [(1, "топ", ["a"]), (2, "")],
    )
    texts.toPandas().to_parquet(tmp_path / "in" / "ready_a.parquet")
    texts.drop("post_id").toPandas().to_parquet(tmp_path / "in" / "ready_b.parquet")
    input_dir = str(tmp_path / "in")
    output = str(tmp_path / "scored")
    naming = FileNaming("ready_", ".parquet")
    expected = [(brand, label) for brand in "ab" for label in ("neutral", "positive")]

    assert (
        rows(
            run_score(spark, input_dir, output, model, naming=naming),
            "brand",
            "sentiment",
        )
        == expected
    )
    with pytest.raises(PySparkException):
        run_score(
            spark,
            input_dir,
            output,
            BatchedModel(lambda: lambda texts: [], LABELS),
            naming=naming,
        )

    assert rows(read_posts(spark, output), "brand", "sentiment") == expected
    assert {path.name for path in tmp_path.iterdir()} == {"in", "scored"}


@pytest.mark.parametrize(
    ("test_labels", "promoted"),
    [
        ([(3, "negative")], True),
        ([(3, "negative"), (4, "positive")], False),
        ([], False),
    ],
)
def test_new_weights_are_promoted_only_if_strictly_better(
    spark, tmp_path, settings_folder, test_labels, promoted
):
    posts = [
        (1, "a", "топ", [], 7),
        (2, "a", "ужас", []),
        (3, "a", "топ", []),
        (4, "b", "супер", []),
        (5, "b"),
    ]
    label_rows = [
        (1, "negative", False),
        (2, "positive", False),
        (9, "neutral", True),
        (5, None, True),
    ]
    input_dir, labels_dir, trial_dir, output = (
        str(tmp_path / name) for name in ("prepared", "labels", "trial", "scored")
    )
    schema = "post_id long, brand string, processed_text string, tags array<string>, rating int"
    literal_table(spark, schema, posts).write.parquet(input_dir)
    label_rows += [(*row, True) for row in test_labels]
    literal_table(spark, SCHEMAS["sentiment_labels"], label_rows).write.parquet(
        labels_dir
    )

    published = run_promotion(
        spark,
        input_dir,
        labels_dir,
        f"{settings_folder}/token_weights.parquet",
        trial_dir,
        output,
    )

    current = ["positive", "negative", "positive", "positive", "neutral"]
    candidate = ["negative", "positive", "negative", "neutral", "neutral"]
    assert rows(
        published,
        "post_id",
        "current_label",
        "candidate_label",
        "sentiment",
        "promoted",
        "rating",
    ) == list(
        zip(
            range(1, 6),
            current,
            candidate,
            candidate if promoted else current,
            [promoted] * 5,
            [7, *[None] * 4],
        )
    )
    assert rows(
        spark.read.parquet(f"{trial_dir}/decision"), "test_posts", "promoted"
    ) == [(len(test_labels), promoted)]


def test_workflow_can_restart_from_any_stage(
    spark, tmp_path, drop, preprocessor, model
):
    work_dir = str(tmp_path / "work")
    missing_drop = DropFolder(spark, str(tmp_path / "gone"))

    boosted = rows(run_workflow(drop, work_dir, preprocessor, model).sentiment_counts())
    rescored = rows(
        run_workflow(
            missing_drop, work_dir, preprocessor, model, Blend(1, 0), start_at="score"
        ).sentiment_counts()
    )
    reported = rows(
        run_workflow(
            missing_drop, work_dir, preprocessor, model, start_at="report"
        ).sentiment_counts()
    )

    assert boosted == [("negative", 2), ("positive", 1)]
    assert rescored == reported == [("negative", 2), ("neutral", 1)]
    with pytest.raises(ValueError, match="start_at"):
        run_workflow(drop, work_dir, preprocessor, model, start_at="scrape")


def test_exports_without_valid_records_produce_empty_report(
    spark, tmp_path, preprocessor, model
):
    drop = DropFolder(spark, write_files(tmp_path / "drop", {"site_posts_a.csv": ""}))

    report = run_workflow(drop, str(tmp_path / "work"), preprocessor, model)

    assert rows(report.kpis(), "posts", "avg_length") == [(0, None)]


def test_report_query_writes_facets_sorted_topics_and_preview(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "output_folder", lambda spark, purpose: str(tmp_path))

    metrics = (
        jobs.brand_report(spark, tables)
        .where("section = 'topic'")
        .orderBy(desc("value"), "item")
    )

    facets, topics, preview = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("facets", "topic_counts", "preview")
    )
    assert {row.facet for row in facets.collect()} >= {"source", "brand", "sentiment"}
    assert [(row.topic, row.posts) for row in topics.collect()] == [
        (row.item, row.value) for row in metrics.collect()
    ]
    assert preview.count() == 100


def test_combine_tables_unions_by_name_and_rejects_overwriting_inputs(spark, tmp_path):
    old_df = literal_table(
        spark, "post_id bigint, brand string, source string", [(1, "a", "forum")]
    )
    new_df = literal_table(
        spark, "rating int, brand string, post_id bigint", [(5, "a", 1)]
    )
    tables = {
        "history": replace_brands(old_df, str(tmp_path / "the history")),
        "new": new_df,
    }

    with pytest.raises(ValueError, match="overlaps"):
        combine_tables(tables, str(tmp_path / "the history"))
    combined = combine_tables(tables, str(tmp_path / "combined"))

    assert rows(combined, "origin", "source", "rating") == [
        ("history", "forum", None),
        ("new", None, 5),
    ]


def test_preprocessor_uses_custom_analyser_and_parser(spark, lists):
    def stub_parser(posts):
        return [[len(tokens) - 1] * len(tokens) for tokens in posts]

    preprocessor = Preprocessor(
        lists, load_analyser=lambda: str.upper, load_parser=lambda: stub_parser
    )

    posts = preprocessor.apply(raw_posts(spark, {"title": "не такие цены"}, {}))

    assert rows(posts, "post_id", "processed_text") == [(1, "ТАКИЕ NEG_цена"), (2, "")]


def test_resumed_run_skips_completed_brands_and_rewrites_partial_brands(
    spark, tmp_path, enrichment
):
    posts = raw_posts(
        spark,
        *(
            {"file_name": f"site_posts_{brand}.csv", "title": "супер"}
            for brand in "aabbcc"
        ),
    )
    output = tmp_path / "scored"
    assert next(ResumableRun(enrichment, posts, str(output), steps=2).progress()) == [
        "a",
        "b",
    ]
    completed_mtimes = data_file_mtimes(output / "brand=a")
    # Simulate an interruption that leaves the last brand partition partially written.
    replace_brands(enrichment.apply(posts.where("post_id = 5")), str(output))

    stored = ResumableRun(enrichment, posts, str(output), steps=2).finish()

    assert rows(stored, "post_id", "sentiment") == [
        (post_id, "positive") for post_id in range(1, 7)
    ]
    assert completed_mtimes and data_file_mtimes(output / "brand=a") == completed_mtimes
    all_mtimes = data_file_mtimes(output)
    ResumableRun(enrichment, posts, str(output)).finish()
    assert data_file_mtimes(output) == all_mtimes
    assert rows(run_report(spark, str(output)).kpis(), "posts", "avg_length") == [
        (6, 5)
    ]


def test_each_step_scans_only_its_posts_and_resume_rejects_changed_model_or_input(
    spark, tmp_path, enrichment, monkeypatch
):
    posts = raw_posts(
        spark, *({"file_name": f"site_posts_{brand}.csv"} for brand in "abb")
    )
    scan_counts = []

    def record_scan_counts(enriched, output):
        scan_counts.extend(
            count
            for node, count in operator_row_counts(enriched)
            if "FileScan parquet [post_id" in node
        )

    monkeypatch.setattr(enrich, "replace_brands", record_scan_counts)
    list(ResumableRun(enrichment, posts, str(tmp_path), steps=2).progress())

    assert scan_counts == [1, 2]
    other_model = replace(
        enrichment.model, weights=enrichment.model.weights.where("token != 'топ'")
    )
    for changed_args in (
        (replace(enrichment, model=other_model), posts),
        (enrichment, posts.where("post_id < 3")),
    ):
        with pytest.raises(ValueError, match="was begun with other"):
            ResumableRun(*changed_args, str(tmp_path)).finish()


@pytest.mark.parametrize("order", [(*order, 0) for order in permutations(range(2))])
def test_merge_scrape_is_order_independent_and_idempotent(
    spark, tmp_path, preprocessor, order
):
    early, late = at("2024-08-01"), at("2024-09-01")
    scrapes = [
        raw_posts(
            spark,
            {
                "post_id": 9,
                "story_id": 1,
                "title": "старое",
                "rating": 5,
                "scraped_at": early,
            },
            {
                "post_id": 2,
                "story_id": 1,
                "title": "чужое",
                "scraped_at": early,
                "file_name": "site_posts_b.csv",
            },
            {"post_id": 3, "story_id": None},
        ),
        raw_posts(
            spark,
            {
                "post_id": 4,
                "story_id": 1,
                "title": "почти",
                "rating": 1,
                "scraped_at": late,
            },
            {
                "post_id": 5,
                "story_id": 1,
                "title": None,
                "rating": None,
                "scraped_at": late,
            },
        ),
    ]
    stories = story_table(spark, str(tmp_path))

    for index in order:
        merge_scrape(stories, scrapes[index], preprocessor)

    assert rows(
        stories.read(),
        "brand",
        "post_id",
        "rating",
        "processed_text",
        "first_seen",
        "last_seen",
    ) == [
        ("acme", 5, None, "", early, late),
        ("b", 2, None, "чужое", early, early),
    ]
