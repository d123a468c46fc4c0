"""Tests for models, score blending and the hooks for custom language models."""

import math
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException, PythonException
from pyspark.sql.functions import col, posexplode

from postlens.functions.sentiment import DEFAULT_BLEND, LABELS, Blend, ClassScores
from postlens.insights.curation import vocabulary
from postlens.models.batched import BatchedModel, load_weight_table
from postlens.models.linear import LinearModel
from postlens.models.morphology import lemma_dictionary, load_ending_rules
from postlens.models.syntax import parse_posts
from postlens.models.transformer import onnx_transformer
from postlens.operators.scoring import classify, explain_scores, score
from postlens.operators.tokens import negated_by_parse
from postlens.queries import inputs, text
from postlens.sources.tables import literal_table
from postlens.sources.wordlists import WordLists
from tests.support import assert_same_rows, rows, make_text_posts

PREPARED_SCHEMA = "post_id bigint, processed_text string, tags array<string>"

# Probabilities (negative, neutral, positive), boosts (positive, negative), label and confidence.
BLEND_CASES = [
    (0.10, 0.20, 0.70, 0, 0, "positive", 0.7),
    (0.30, 0.36, 0.34, 0, 0, "neutral", 0.36),
    (0.30, 0.36, 0.34, 1, 0, "positive", 0.3561),
    (0.33, 0.37, 0.30, 0, 1, "neutral", 0.361),
    (0.33, 0.37, 0.30, 0, 2, "negative", 0.3619),
    (0.50, 0.00, 0.50, 0, 0, "positive", 0.5),
    (0.50, 0.50, 0.00, 0, 0, "neutral", 0.5),
    (0.00, 0.50, 0.50, 0, 0, "positive", 0.5),
]


def test_blending_and_tie_breaking(spark):
    cases = literal_table(
        spark, "p_neg double, p_neu double, p_pos double, up int, down int", BLEND_CASES
    )
    scores = DEFAULT_BLEND.scores(ClassScores.of("p"), col("up"), col("down"))

    assert [
        tuple(row)
        for row in cases.select("*", scores.label(), scores.confidence()).collect()
    ] == BLEND_CASES


def test_blend_rejects_zero_model_weight():
    with pytest.raises(ValueError):
        Blend(model_weight=0)


def test_missing_text_is_neutral_and_non_boost_tags_are_ignored(spark, model):
    posts = [
        (1, None, None),
        (2, "", ["TAG_SARCASM", None]),
        (3, "кайф", ["TAG_SLANG_POS"]),
        (4, "NEG_рекомендовать", []),
    ]

    scored = score(literal_table(spark, PREPARED_SCHEMA, posts), model)

    assert scored.columns == [
        "post_id",
        "processed_text",
        "tags",
        "sentiment",
        "sentiment_confidence",
    ]
    assert rows(scored, "post_id", "sentiment", "sentiment_confidence") == [
        (1, "neutral", 0.3474),
        (2, "neutral", 0.3474),
        (3, "positive", 0.3427),
        (4, "negative", 0.5683),
    ]


@pytest.mark.parametrize("scoring", [score, explain_scores])
def test_duplicate_post_id_raises_instead_of_doubling_score(spark, model, scoring):
    with pytest.raises(PySparkException, match="post_id 1 is not unique"):
        scoring(
            literal_table(spark, PREPARED_SCHEMA, [(1, "топ", [])] * 2), model
        ).collect()


def test_max_terms_truncates_input_and_large_logits_do_not_overflow(spark, model):
    posts = literal_table(
        spark,
        PREPARED_SCHEMA,
        [(1, "слово  " * 511 + "ужас супер", []), (2, "супер " * 600, [])],
    )

    limited = explain_scores(posts, model).orderBy("post_id").collect()
    unlimited = LinearModel(model.weights, max_terms=None).with_logits(posts)

    assert [(post.logit_neg, post.logit_pos) for post in limited] == [
        (1.5, 0.0),
        (0.0, 768.0),
    ]
    assert all(
        math.isclose(post.p_neg + post.p_neu + post.p_pos, 1) for post in limited
    )
    assert rows(unlimited, "post_id", "logit_pos") == [(1, 1.5), (2, 900.0)]


@pytest.mark.parametrize(
    ("order", "batch_size"), [(LABELS, 1), (("neutral", "negative", "positive"), 32)]
)
def test_batched_model_matches_join_based_model_for_any_label_order(
    spark, settings_folder, model, order, batch_size
):
    texts = [None, "", "топ топ ужас", "цена", "ужас " * 600, "супер ужас"]
    posts = literal_table(spark, "post_id bigint, body string", enumerate(texts))
    loader = partial(
        load_weight_table, f"file:{settings_folder}/token_weights.parquet", order
    )

    batched_predictions = classify(
        posts, BatchedModel(loader, order, batch_size), "body"
    )

    assert_same_rows(rows(batched_predictions), rows(classify(posts, model, "body")))


def test_load_weight_table_rejects_oversized_table(settings_folder):
    with pytest.raises(ValueError, match="more than 2 weights"):
        load_weight_table(
            f"file:{settings_folder}/token_weights.parquet", LABELS, max_rows=2
        )


def test_batched_model_respects_batch_size(spark):
    batch_size_model = BatchedModel(
        lambda: lambda batch: np.full((len(batch), 3), len(batch)), LABELS
    )
    posts = spark.range(100, numPartitions=1).selectExpr(
        "id AS post_id", "string(id) AS processed_text"
    )

    assert rows(batch_size_model.with_logits(posts).groupBy("logit_pos").count()) == [
        (4.0, 4),
        (32.0, 96),
    ]


@pytest.mark.parametrize(
    "order", [(), LABELS[:2], ("positive", "positive", "neutral"), (*LABELS, "mixed")]
)
def test_label_order_must_contain_each_label_once(order):
    with pytest.raises(ValueError, match="label_order"):
        BatchedModel(lambda: None, order)


def test_wrong_model_output_shape_raises(spark):
    two_class_model = BatchedModel(
        lambda: lambda batch: np.zeros((len(batch), 2)), LABELS
    )

    with pytest.raises(PythonException, match="three finite logits"):
        two_class_model.with_logits(
            make_text_posts(spark, "a"), "combined_text"
        ).collect()


def test_transformer_pads_batches_and_truncates_to_token_limit(tmp_path, monkeypatch):
    onnxruntime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"[PAD]": 0, "[UNK]": 1, "топ": 2}, "[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").touch()
    # Instead of logits, this stub returns each text's token ID sum and non-padding token count.
    stub_session = SimpleNamespace(
        get_inputs=lambda: [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ],
        run=lambda _, feed: [
            np.column_stack(
                [feed["input_ids"].sum(axis=1), feed["attention_mask"].sum(axis=1)]
            )
        ],
    )
    monkeypatch.setattr(onnxruntime, "InferenceSession", lambda *_: stub_session)
    monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(cpus=lambda: 1))

    predict = onnx_transformer(f"file:{tmp_path}", LABELS).load()

    assert predict(["топ чат", "", "топ " * 700]).tolist() == [
        [3, 2],
        [0, 0],
        [1024, 512],
    ]


def test_analyser_processes_only_new_words_that_need_a_lemma(spark, lists):
    posts = make_text_posts(spark, "Цены бооотом ботом и на ОЗОН #", "ботом окно", None)

    dictionary = lemma_dictionary(
        posts, lists, load_ending_rules, known=lists.lemmas.filter("word = 'цены'")
    )

    assert rows(dictionary) == [("ботом", "бот"), ("окно", "окно"), ("цены", "цена")]


def test_built_dictionary_covers_vocabulary_and_beats_identity_baseline(spark, tables):
    lemma_by_word = dict(text.build_lemma_dictionary(spark, tables).collect())

    vocabulary_rows = vocabulary(
        inputs.raw_texts(spark, tables), WordLists.read(spark, tables)
    ).collect()
    assert set(lemma_by_word) == {row.word for row in vocabulary_rows}
    known_rows = [row for row in vocabulary_rows if row.known]
    assert sum(lemma_by_word[row.word] == row.lemma for row in known_rows) > 1.5 * sum(
        row.word == row.lemma for row in known_rows
    )


def load_stub_parser():
    """Return a loader for a stub parser that makes the last token the head of every token."""
    return lambda: lambda posts: [[len(tokens) - 1] * len(tokens) for tokens in posts]


def test_negation_uses_parse_trees(spark):
    posts = make_text_posts(spark, "Никогда такого не видел", "", None, "не круто")

    trees = parse_posts(posts, load_stub_parser())

    assert rows(trees) == [(0, [3, 3, 3, 3]), (1, []), (2, []), (3, [1, 1])]
    assert rows(negated_by_parse(posts, trees)) == [
        (0, 3, "видел", 2),
        (3, 1, "круто", 1),
    ]


def test_trees_have_a_head_for_every_token(spark, small_tables):
    trees = parse_posts(inputs.raw_texts(spark, small_tables), load_stub_parser())

    assert trees.count() == inputs.raw_posts(spark, small_tables).count()
    heads = trees.select("post_id", posexplode("heads"))
    assert rows(heads, "post_id", "pos") == rows(
        text.tokenize_posts(spark, small_tables), "post_id", "pos"
    )


def test_parse_posts_raises_when_parser_drops_tokens(spark):
    with pytest.raises(PythonException, match="each of 2 tokens"):
        parse_posts(
            make_text_posts(spark, "не круто"),
            lambda: lambda posts: [[0] for _ in posts],
        ).collect()
