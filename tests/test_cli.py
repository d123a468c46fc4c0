"""The command line, on posts that are made up for the test."""

import pytest

from postlens import cli
from tests.support import raw_posts, rows, scored_posts, write_files


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout and stderr."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(*args: object, exit_code: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == exit_code
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_preprocess_score_and_report_end_to_end(spark, run, tmp_path, settings_folder):
    export = "date,title,post_text\n2024/01/05,Ужас,с курьером\n,супер,\nbad\n"
    drop_dir = write_files(tmp_path / "drop", {"shop_a.csv": export})
    prefix_arg = "--file-prefix=shop_"
    prepared = tmp_path / "prepared"
    scored = tmp_path / "scored"
    report = tmp_path / "report"

    validate_out = run("validate", drop_dir, tmp_path / "quarantine", prefix_arg)
    prep_out = run(
        "preprocess",
        drop_dir,
        prepared,
        prefix_arg,
        "--analyser",
        "endings",
        "--date-formats",
        "y/M/d",
    )
    score_out = run(
        "score",
        prepared,
        scored,
        "--weights",
        f"{settings_folder}/token_weights.parquet",
    )
    run(
        "report",
        scored,
        "--topics=topic_delivery_time",
        "--from=2024-01-01",
        "--to=2024-02-01",
        "--output",
        report,
    )

    assert (
        "shop_a.csv" in validate_out
        and "2 posts" in prep_out
        and "1 rejected" in prep_out
        and "2 posts" in score_out
    )
    assert rows(spark.read.parquet(str(report / "sentiment_counts"))) == [
        ("negative", 1)
    ]


def test_engagement_report_uses_typed_columns_with_term_limit_disabled(
    spark, run, tmp_path, settings_folder
):
    export = f"date,title,post_text,rating,comments\n,{'слово ' * 600},ужас,-4,2\n"
    drop_dir = write_files(tmp_path / "drop", {"site_posts_a.csv": export})
    column_args = "--column rating int --column comments int"
    word_lists = f"--word-lists={settings_folder}"
    weights = f"--weights={settings_folder}/token_weights.parquet"

    run(
        "run",
        drop_dir,
        tmp_path / "work",
        word_lists,
        weights,
        *column_args.split(),
        "--max-terms=0",
    )
    run("engagement", tmp_path / "work" / "scored", "--output", tmp_path / "report")

    assert rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("a", "ALL", "negative", 1, 1, -4, -4.0, 2)
    ]


def test_enriches_and_merges_raw_posts(spark, run, tmp_path, settings_folder):
    raw = str(tmp_path / "raw")
    raw_posts(spark, {"story_id": 1}, {"story_id": 1}).write.parquet(raw)
    word_lists = f"--word-lists={settings_folder}"
    weights = f"--weights={settings_folder}/token_weights.parquet"

    assert "2 posts" in run("enrich", raw, tmp_path / "scored", word_lists, weights)
    assert "1 posts" in run("merge", raw, tmp_path / "stories", word_lists)


def test_score_accepts_trained_classifier(run, tmp_path, small_tables):
    prepared, labels = (
        f"{small_tables}/{name}.parquet"
        for name in ("prepared_posts", "sentiment_labels")
    )

    assert "accuracy" in run("train", prepared, labels, tmp_path / "model")
    assert "posts are in" in run(
        "score", prepared, tmp_path / "scored", "--classifier", tmp_path / "model"
    )


def test_promote_prints_decision(run, tmp_path, small_tables):
    inputs = (
        f"{small_tables}/{name}.parquet"
        for name in ("prepared_posts", "sentiment_labels", "token_weights")
    )

    assert "candidate_accuracy" in run(
        "promote",
        *inputs,
        tmp_path / "trial",
        tmp_path / "scored",
        "--file-prefix=site_",
    )


def test_monitor_prints_metrics(spark, run, tmp_path):
    scored_posts(spark, {"brand": "042"}).write.parquet(str(tmp_path / "inbox"))

    assert "042" in run(
        "monitor",
        "brand_kpis",
        tmp_path / "inbox",
        tmp_path / "figures",
        tmp_path / "progress",
    )


def test_query_prints_results(run, small_tables):
    assert "TOPIC_PRICING" in run("query", "topic_counts", small_tables)


def test_invalid_input_exits_with_error_message(run, tmp_path):
    assert "No stored posts" in run("report", tmp_path, exit_code=1)
    assert "not a valid regular expression" in run(
        "report", tmp_path, "--search", "(", exit_code=1
    )
    assert "label_order" in run(
        "score", tmp_path / "a", tmp_path / "b", "--onnx", tmp_path, exit_code=1
    )


def test_summarizes_and_indexes_published_posts(spark, run, tmp_path, settings_folder):
    raw, scored, summary, index = (
        tmp_path / name for name in ("raw", "scored", "summary", "index")
    )
    posts = raw_posts(
        spark,
        {"title": "супер цены"},
        {"title": "ужас", "file_name": "site_posts_b.csv"},
    )
    posts.write.parquet(str(raw))
    options = (
        f"--word-lists={settings_folder}",
        f"--weights={settings_folder}/token_weights.parquet",
        "--keep=1",
    )

    assert "Version 1: 2 brands redone" in run("publish", raw, scored, *options)
    assert "2 posts" in run("compact", scored)
    assert "Versions 2 to 2 are kept\nunused: " in run("versions", scored)
    assert "is retired" in run("report", scored, "--version=1", exit_code=1)
    assert "is added" in run("summarize", scored, summary, "--batch=1")
    assert "was added before" in run("summarize", scored, summary, "--batch=1")
    assert "TOPIC_PRICING|    1" in run("summary-report", summary, "--brands=acme")
    assert "is added" in run("index", scored, index, "--batch=1")
    search_out = run("search", index, "--search=цен[аы]")
    assert "супер цена" in search_out and "ужас" not in search_out


def test_preprocess_uses_trained_models(spark, run, tmp_path, small_tables):
    raw, parses = (
        f"{small_tables}/{name}.parquet" for name in ("raw_posts", "post_parses")
    )
    drop_dir = write_files(
        tmp_path / "drop",
        {"site_posts_a.csv": "date,title,post_text\n,не щёлкает,\nbad\n"},
    )

    assert "unchanged_accuracy" in run(
        "learn-lemmas", raw, tmp_path / "words", "--word-lists", small_tables
    )
    assert "next_word_accuracy" in run(
        "learn-negation", raw, parses, tmp_path / "heads"
    )
    model_args = (
        f"--inflections={tmp_path}/words/model",
        f"--head-model={tmp_path}/heads/model",
    )
    run(
        "preprocess",
        drop_dir,
        tmp_path / "prepared",
        f"--lemmas={tmp_path}/words/lemmas.parquet",
        *model_args,
    )

    assert rows(spark.read.parquet(str(tmp_path / "prepared")), "processed_text") == [
        ("NEG_щёлкать",)
    ]
    assert "wrong_cell_count" in run("rejects", tmp_path / "prepared")


def test_lemmas_induced_without_dictionary_generalize_to_new_words(
    spark, run, tmp_path, small_tables
):
    drop_dir = write_files(
        tmp_path / "drop",
        {"site_posts_a.csv": "date,title,post_text\n,щёлкает скидками,\n"},
    )

    assert "[а, ами, ах, е, ой, у]" in run(
        "induce-lemmas", f"{small_tables}/raw_posts.parquet", tmp_path / "words"
    )
    lemma_args = (
        f"--lemmas={tmp_path}/words/lemmas.parquet",
        f"--inflections={tmp_path}/words/model",
    )
    run("preprocess", drop_dir, tmp_path / "prepared", *lemma_args)

    prepared = spark.read.parquet(str(tmp_path / "prepared"))
    assert rows(prepared, "processed_text", "topics_str") == [
        ("щёлкать скидка", "TOPIC_PRICING")
    ]
