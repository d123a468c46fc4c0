import logging

import numpy as np
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

import corpus_pipeline
from postlens.llm import __main__ as command_line
from postlens.llm import queries
from postlens.llm.model_files import tokenizer_path
from postlens.sources import folders
from postlens.sources.tables import literal_table, read_table, table_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
)

EXTRA_COLUMNS = (
    "row",
    "score",
    "rejected",
    "dropped_lines",
    "n_removed",
    "identity",
    "piece",
)


def test_each_stage_processes_previous_stage_output(spark, small_tables, tmp_path):
    corpus = read_table_rows(small_tables, "documents")
    english_words = [
        word
        for doc in corpus
        if doc["lang"] == "en"
        for word in doc["text"].split()
        if word.isalpha()
    ]
    first, second, third, shared, *pages = (
        " ".join(np.random.default_rng(seed).choice(english_words, 200))
        for seed in range(10)
    )
    # Add synthetic documents that exercise each stage.
    synthetic_texts = dict(enumerate(EDGE_CASE_TEXTS[:4], 1000))
    synthetic_texts |= {
        1010 + i: f"{page}\nPage {i} of the archive" for i, page in enumerate(pages)
    }
    synthetic_texts[999] = (
        f"{' '.join(reversed(english_words[:200]))}\nPage 99 of the archive"
    )
    synthetic_texts |= {
        1020: first,
        1021: first,
        1022: first.upper(),
        1030: f"{second} {shared}",
        1031: f"{shared}\n{third}",
    }
    input_rows = [*corpus, *synthetic_texts.items(), (1020, first), (None, None)]
    docs_df = with_extra_columns(
        literal_table(spark, DOCUMENT_SCHEMA, input_rows), *EXTRA_COLUMNS
    )

    stage_outputs = []
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, small_tables).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(
            docs_df.filter("doc_id IS NULL OR doc_id >= 1000")
            .orderBy("doc_id")
            .collect()
        )
    lang_filtered, line_deduped, doc_deduped, substring_deduped, packed = stage_outputs

    assert [row.doc_id for row in lang_filtered] == [
        *range(1010, 1016),
        1020,
        1020,
        1021,
        1022,
        1030,
        1031,
    ]
    assert [(row.text, row.n_chars) for row in line_deduped[:6]] == [
        (page, len(page)) for page in pages
    ]
    assert [row.doc_id for row in doc_deduped[6:]] == [1020, 1030, 1031]
    assert [row.text for row in substring_deduped] == [
        *pages,
        first,
        synthetic_texts[1030],
        third,
    ]
    assert {
        tuple(row[name] for name in EXTRA_COLUMNS) for row in substring_deduped
    } == {EXTRA_COLUMNS}
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    assert [tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1]) for row in packed] == [
        row.text for row in substring_deduped
    ]


def test_unlabeled_corpus_keeps_all_texts_containing_letters(spark, caplog):
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, documents(spark, EDGE_CASE_TEXTS), ""
    )

    assert [row.text for row in filtered_df.collect()] == EDGE_CASE_TEXTS[4:]
    assert "No document has a language" in caplog.text


def test_regional_variants_are_treated_as_one_language(spark, small_tables):
    docs_df = read_table(spark, small_tables, "documents")
    regional_df = docs_df.withColumn(
        "lang", expr("if(doc_id % 2 = 0, upper(lang) || '-XX', lang)")
    )

    base_count, regional_count = (
        corpus_pipeline.keep_identified_languages(spark, df, "").count()
        for df in (docs_df, regional_df)
    )

    assert regional_count == base_count > 0.95 * docs_df.count()


def test_downstream_stages_handle_null_empty_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, random_text("long", 100_000)]

    line_deduped, doc_deduped, substring_deduped, packed = (
        stage(spark, documents(spark, texts), "").orderBy("doc_id").collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )

    assert (
        [row.text for row in line_deduped]
        == [row.text for row in substring_deduped]
        == texts
    )
    assert [row.text for row in doc_deduped] == [None, *texts[3:]]
    assert {row.doc_id for row in packed} == set(range(len(texts))) and packed[
        0
    ].length == packed[1].length == 1


def test_run_logs_stage_counts_and_cleans_up_intermediate_output(
    spark, small_tables, caplog, tmp_path, monkeypatch
):
    caplog.set_level(logging.INFO, corpus_pipeline.__name__)
    monkeypatch.setattr(folders, "shared_folder", lambda spark: str(tmp_path))

    packed_df = corpus_pipeline.run(spark, small_tables)

    assert {
        path.parent.name.rsplit("-", 1)[0] for path in tmp_path.rglob("*.parquet")
    } == {"packed-corpus"}
    assert (
        f"substring_dedup kept {packed_df.select('doc_id').distinct().count()} of"
        in caplog.messages[-1]
    )


@pytest.fixture(scope="module")
def empty_tables(spark, small_tables, tmp_path_factory) -> str:
    tables_dir = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "embeddings", "benchmark"):
        read_table(spark, small_tables, name).limit(0).write.parquet(
            table_path(tables_dir, name)
        )
    return tables_dir


@pytest.mark.parametrize("query", [*command_line.QUERIES.values(), corpus_pipeline.run])
def test_empty_tables_return_empty_results(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_cli_writes_query_result(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda settings: spark)

    command_line.main(["nearest_vectors", small_tables, str(tmp_path / "nearest")])

    assert spark.read.parquet(str(tmp_path / "nearest")).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
