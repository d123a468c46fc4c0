"""Tests for predicting the dependency heads of negators, using a small synthetic treebank."""

import random

import pytest
from pyspark.sql.functions import col

from postlens.learning.negation import HeadModel
from postlens.plans.negation import learn_heads
from postlens.plans.preprocess import Preprocessor
from postlens.queries import learning, text
from postlens.sources.tables import SCHEMAS, literal_table
from tests.support import executed_plan, raw_posts, rows, make_text_posts


def make_parsed_sentence(seed: int) -> tuple[str, list[int]]:
    """Return a text and its parse. The negator's head is the next verb, or the previous verb if sentence-final."""
    rng = random.Random(seed)
    first, second, third = ("".join(rng.choices("бвгдклмпрст", k=3)) for _ in range(3))
    return rng.choice(
        [
            (f"{first}ик не {second}ает {third}ик", [2, 2, 2, 2]),
            (f"{first}ик не {second}но {third}ает", [3, 3, 3, 3]),
            (f"{first}ает нет. {second}ает {third}ик", [0, 0, 2, 2]),
        ]
    )


SENTENCES = [make_parsed_sentence(seed) for seed in range(1000)]
# Invalid parses: too few heads, an out-of-range head and a null head. The next post has no parse.
STALE_TREES = {1000: [0], 1001: [0, 2], 1002: [None, 1]}
TEXTS = [
    *(sentence for sentence, _ in SENTENCES),
    *["не так"] * 4,
    "Не",
    "без отрицания",
    None,
]
TREES = {
    **{post_id: heads for post_id, (_, heads) in enumerate(SENTENCES)},
    **STALE_TREES,
    9999: [0],
}


@pytest.fixture(scope="module")
def learned(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("heads"))
    parses = literal_table(spark, SCHEMAS["post_parses"], TREES.items())
    return learn_heads(make_text_posts(spark, *TEXTS), parses, output_dir), output_dir


def test_model_outperforms_next_word_baseline(spark, learned):
    report = spark.read.parquet(f"{learned[1]}/accuracy").first()

    assert (report.negators, report.accuracy) == (200, 1.0)
    assert report.next_word_accuracy < 0.45 and report.mean_probability > 0.6


def test_stale_parses_are_ignored_and_standalone_negator_is_its_own_head(learned):
    unparsed = learned[0].filter("post_id >= 1000")

    assert rows(unparsed, "post_id", "role", "tree_head") == [
        (post_id, "unparsed", None) for post_id in range(1000, 1005)
    ]
    assert rows(
        unparsed.filter("post_id = 1004"), "head_pos", "head_word", "probability"
    ) == [(0, "не", 1.0)]


def test_predictions_are_independent_of_held_out_parses(spark, learned, tmp_path):
    corrupted = [
        (post_id, heads if post_id % 5 else [1] * len(heads))
        for post_id, heads in TREES.items()
    ]

    predictions = learn_heads(
        make_text_posts(spark, *TEXTS),
        literal_table(spark, SCHEMAS["post_parses"], corrupted),
        str(tmp_path),
    )

    assert rows(predictions.drop("tree_head")) == rows(learned[0].drop("tree_head"))


def test_preprocessing_falls_back_from_parse_to_model_to_next_word(
    spark, lists, learned
):
    posts = raw_posts(spark, *[{"title": "ящик не нормально работает"}] * 2)
    parses = literal_table(spark, SCHEMAS["post_parses"], [(1, [0, 0, 0, 0])])
    head_model = HeadModel.load(spark, f"{learned[1]}/model")

    assert rows(
        Preprocessor(lists, parses=parses, head_model=head_model).apply(posts),
        "parsed",
        "processed_text",
    ) == [(False, "ящик нормально NEG_работает"), (True, "NEG_ящик нормально работает")]
    assert (
        rows(Preprocessor(lists).apply(posts), "processed_text")
        == [("ящик NEG_нормально работает",)] * 2
    )


def test_model_trained_on_no_parses_predicts_next_word_without_shuffle(spark):
    posts = make_text_posts(spark, "это не так нет")
    model = HeadModel.train(posts, literal_table(spark, SCHEMAS["post_parses"], []))

    heads = posts.select(model.heads(col("combined_text"))["head_pos"])

    assert rows(heads) == [([2, 3],)] and "Exchange" not in executed_plan(heads)


def test_learned_models_preserve_posts_and_term_counts(spark, small_tables):
    def count_terms(analysed) -> dict[int, int]:
        return {
            post_id: len(terms.split())
            for post_id, terms in rows(analysed, "post_id", "processed_text")
        }

    with_models = learning.analyze_text_learned(spark, small_tables)
    baseline = text.analyze_text_parsed(spark, small_tables)

    assert count_terms(with_models) == count_terms(baseline) and rows(
        with_models
    ) != rows(baseline)
