"""Guessing lemmas. The nouns of the small dictionary are made up for the test."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, reverse, upper, when

from postlens.learning.inflection import InflectionModel
from postlens.models.morphology import load_ending_rules
from postlens.plans.lemmas import complete_dictionary, is_held_out
from postlens.plans.preprocess import Preprocessor
from postlens.queries import inputs
from postlens.queries.sql import build_duckdb_sql
from postlens.sources.tables import SCHEMAS, literal_table, read_table, table_path
from postlens.sources.wordlists import WordLists
from tests.support import assert_matches_sql, raw_posts, rows

MASCULINE_STEMS = [f"{first}урк" for first in "бвгдзклмнпрст"]
FEMININE_STEMS = [f"{first}аурк" for first in "бвгдзклм"]
LEMMA_ENTRIES = [
    *(
        (stem + ending, stem)
        for stem in MASCULINE_STEMS
        for ending in ("", "а", "у", "ом")
    ),
    *(
        (stem + ending, f"{stem}а")
        for stem in FEMININE_STEMS
        for ending in ("а", "у", "ой", "ами")
    ),
    ("люди", "человек"),
]


def words(spark, *values: str):
    return literal_table(spark, "word string", zip(values))


@pytest.fixture(scope="module")
def inflections(spark, tmp_path_factory) -> InflectionModel:
    model_dir = str(tmp_path_factory.mktemp("inflections"))
    InflectionModel.learn(
        literal_table(spark, SCHEMAS["lemmas"], LEMMA_ENTRIES),
        words(spark, "скидкой", "скидками"),
        model_dir,
    )
    return InflectionModel.load(spark, model_dir)


@pytest.fixture(scope="module")
def completed(spark, tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("completed"))
    return (
        complete_dictionary(
            inputs.raw_texts(spark, tables), WordLists.read(spark, tables), output_dir
        ),
        output_dir,
    )


def test_saved_model_predicts_lemmas_from_suffixes_and_related_forms(
    spark, inflections
):
    expected = {
        "курьером": ("курьер", "курьер"),
        "заказу": ("заказ", "заказ"),
        "скидку": ("скидка", "скидк"),
        "ом": ("ом", "ом"),
        "у": ("у", "у"),
        "": ("-", "-"),
        "я" * 4000 + "ами": ("я" * 4000 + "а",) * 2,
    }

    assert {
        word: tuple(lemmas)
        for word, *lemmas in inflections.guess(words(spark, *expected)).collect()
    } == expected


def test_empty_dictionary_leaves_words_unchanged(spark, tmp_path):
    model = InflectionModel.learn(
        literal_table(spark, SCHEMAS["lemmas"], []), words(spark), str(tmp_path)
    )

    assert rows(model.guess(words(spark, "скидками")), "guess") == [("скидками",)]


def test_unknown_forms_match_keywords_and_known_forms_use_dictionary_lemma(
    spark, lists, inflections
):
    posts = raw_posts(spark, {"title": "Скидками и курьером"}, {"title": "опоздал"})

    assert rows(
        Preprocessor(lists, inflections=inflections).apply(posts),
        "processed_text",
        "topics_str",
    ) == [("опоздать", ""), ("скидка курьер", "TOPIC_PRICING,TOPIC_DELIVERY_TIME")]
    with pytest.raises(ValueError, match="would go unused"):
        Preprocessor(lists, load_analyser=load_ending_rules, inflections=inflections)


def test_predictions_outperform_suffix_rule_and_identity_baselines(spark, completed):
    predictions, output_dir = completed
    held_out = rows(predictions.filter("origin = 'held_out'"), "word", "guess", "lemma")
    suffix_rules = load_ending_rules()

    def compute_accuracy(predict) -> float:
        return sum(
            predict(word, guess) == lemma for word, guess, lemma in held_out
        ) / len(held_out)

    report = spark.read.parquet(f"{output_dir}/accuracy").first()
    assert report.held_out_words == len(held_out) > 1000
    assert report.accuracy == pytest.approx(compute_accuracy(lambda word, guess: guess))
    assert report.unchanged_accuracy == pytest.approx(
        compute_accuracy(lambda word, guess: word)
    )
    assert (
        report.accuracy
        > 0.93
        > report.ending_accuracy
        > compute_accuracy(lambda word, guess: suffix_rules(word) or word)
    )


def test_completed_dictionary_covers_all_words_and_preserves_existing_entries(
    spark, tables, completed
):
    predictions, output_dir = completed
    existing = {
        entry["word"]: entry["lemma"]
        for entry in pq.read_table(table_path(tables, "lemmas")).to_pylist()
    }

    vocabulary = predictions.select("word", "origin", "occurrences")
    assert (
        assert_matches_sql(vocabulary, tables, build_duckdb_sql("words_to_guess")) > 0
    )
    predicted = dict(rows(predictions, "word", "guess"))
    assert sorted(rows(read_table(spark, output_dir, "lemmas"))) == sorted(
        (predicted | existing).items()
    )
    assert dict(rows(predictions, "word", "lemma")) == {
        word: existing.get(word, guess) for word, guess in predicted.items()
    }


def test_predictions_are_independent_of_held_out_entries_and_letter_case(
    spark, tables, completed, tmp_path
):
    lists = WordLists.read(spark, tables)
    held_out = is_held_out(col("word"))
    lemma_subset = lists.lemmas.filter(~held_out | (length("word") % 2 == 0))
    corrupted_lemmas = lemma_subset.withColumn(
        "lemma", when(held_out, reverse("word")).otherwise(col("lemma"))
    )
    uppercase_texts = inputs.raw_texts(spark, tables).withColumn(
        "combined_text", upper("combined_text")
    )

    predictions = complete_dictionary(
        uppercase_texts, replace(lists, lemmas=corrupted_lemmas), str(tmp_path)
    )

    assert (
        set()
        < set(rows(predictions, "word", "guess"))
        < set(rows(completed[0], "word", "guess"))
    )
