"""Tests for paradigm induction without a dictionary, using a small synthetic language."""

import random

import pytest

from postlens.learning.paradigms import Paradigms
from postlens.models.morphology import analyse_words, load_ending_rules
from postlens.plans.lemmas import induce_dictionary
from postlens.queries import inputs
from postlens.queries.sql import build_duckdb_sql
from postlens.sources.tables import literal_table, read_table
from postlens.sources.wordlists import WordLists
from tests.support import assert_matches_sql, rows

NOUN_ENDINGS = {"": 9, "is": 5, "um": 3, "orum": 1}
VERB_ENDINGS = {"are": 2, "at": 8, "ant": 4, "o": 3}


def stems(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfghjklpqvwxz", k=9)) for _ in range(count)]


def forms(word_stems: list[str], endings: dict[str, int]) -> dict[str, int]:
    return {
        stem + ending: occurrences
        for stem in word_stems
        for ending, occurrences in endings.items()
    }


def words(spark, counts: dict[str, int], lemmas: tuple[str, ...] = ()):
    records = [
        (word, occurrences, word in lemmas) for word, occurrences in counts.items()
    ]
    return literal_table(
        spark, "word string, occurrences long, is_lemma boolean", records
    )


@pytest.fixture(scope="module")
def paradigms(spark, tmp_path_factory) -> Paradigms:
    complete_forms = forms(stems(1, 40), NOUN_ENDINGS) | forms(
        stems(2, 20), VERB_ENDINGS
    )
    partial_forms = forms(stems(3, 30), {"": 1, "is": 1, "um": 1}) | forms(
        stems(4, 50), {"are": 1, "at": 1, "ant": 1}
    )
    homonyms = forms(stems(5, 4), NOUN_ENDINGS | VERB_ENDINGS)
    location = str(tmp_path_factory.mktemp("paradigms") / "table")
    Paradigms.learn(
        words(
            spark, complete_forms | partial_forms | homonyms, (stems(2, 1)[0] + "are",)
        )
    ).save(spark, location)
    return Paradigms.load(spark, location)


def test_learn_skips_partial_paradigms_and_homonyms_and_prefers_known_lemma_to_most_frequent_form(
    paradigms,
):
    assert [paradigm[:3] for paradigm in paradigms.members] == [
        ("", 40, sorted(NOUN_ENDINGS)),
        ("are", 20, sorted(VERB_ENDINGS)),
    ]
    assert paradigms.members[0].shares == pytest.approx(
        [NOUN_ENDINGS[ending] / 18 for ending in sorted(NOUN_ENDINGS)]
    )


def test_lemmatize_disambiguates_by_related_forms_and_leaves_outliers_unchanged(
    spark, paradigms
):
    expected = {
        "cantat": ("cantare", 1),
        **dict.fromkeys(["senat", "senatis", "senatum"], ("senat", 3)),
        "x" * 4000 + "orum": ("x" * 4000, 1),
        "ergo": ("ergo", 1),
        "is": ("is", 0),
        "": ("", 0),
    }
    words_df = words(spark, dict.fromkeys(expected, 1) | {"ergo": 1000})

    assert {
        row.word: (row.lemma, row.forms)
        for row in paradigms.lemmatize(words_df.repartition(3)).collect()
    } == expected
    expected_by_ending = {word: lemma for word, (lemma, _) in expected.items()} | {
        "senat": "senare",
        "ergo": "ergare",
    }
    assert (
        dict(analyse_words(words_df, paradigms.load_analyser).collect())
        == expected_by_ending
    )


@pytest.mark.parametrize("counts", [{}, forms(stems(1, 2), NOUN_ENDINGS)])
def test_small_vocabulary_yields_no_paradigms_and_leaves_words_unchanged(spark, counts):
    learned = Paradigms.learn(words(spark, counts))

    assert learned.members == () and learned.load_analyser()("cantat") is None
    assert dict(rows(learned.lemmatize(words(spark, counts)), "word", "lemma")) == {
        word: word for word in counts
    }


def test_induced_lemmas_agree_with_held_out_dictionary(spark, tables, tmp_path):
    lists = WordLists.read(spark, tables)

    induced = induce_dictionary(inputs.raw_texts(spark, tables), lists, str(tmp_path))

    assert (
        assert_matches_sql(
            induced.select("word", "occurrences"),
            tables,
            build_duckdb_sql("words_to_induce"),
        )
        > 0
    )
    induced_lemmas = dict(read_table(spark, str(tmp_path), "lemmas").collect())
    reference_lemmas = {
        word: lemma for word, lemma in lists.lemmas.collect() if word in induced_lemmas
    }

    def compute_agreement(analyse) -> float:
        return sum(
            (analyse(word) or word) == lemma for word, lemma in reference_lemmas.items()
        ) / len(reference_lemmas)

    report = spark.read.parquet(f"{tmp_path}/agreement").first()
    learned = Paradigms.load(spark, f"{tmp_path}/paradigms")
    assert (report.listed_words, report.word_agreement) == (
        len(reference_lemmas),
        pytest.approx(compute_agreement(induced_lemmas.get)),
    )
    assert (
        report.word_agreement
        > 0.95
        > compute_agreement(learned.load_analyser())
        > compute_agreement(load_ending_rules())
    )
