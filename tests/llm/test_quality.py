import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, when

from postlens.llm import queries
from postlens.llm.attention_pooling import (
    AttentionNetwork,
    forward,
    gradients,
    initial_weights,
)
from postlens.llm.quality import PASSAGE_WORDS, QualityClassifier, passage_features
from postlens.sources.tables import literal_table, read_table, table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import rows


def make_labels(spark, pairs):
    return literal_table(spark, "doc_id long, label int", pairs)


def make_garbled_text(seed: int, num_passages: int, garbled_index: int | None) -> str:
    """Generate random text, deliberately garbling the passage at ``garbled_index`` if given."""
    passages = [random_text((seed, i), PASSAGE_WORDS) for i in range(num_passages)]
    return " ".join(
        passage.replace(" ", "#$ ") if i == garbled_index else passage
        for i, passage in enumerate(passages)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.4, value.shape)
        for name, value in initial_weights(5).items()
    }
    inputs = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])

    def loss(name: str, step: np.ndarray) -> float:
        scores = forward(weights | {name: weights[name] + step}, inputs, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in gradients(weights, inputs, offsets, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_passage_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "go go go", "go go go go go", random_text(0, 1000), None]

    batched, offsets = passage_features(pa.array(texts, pa.string()))

    assert np.diff(offsets).tolist() == [1] * 8 + [16, 1]
    assert np.array_equal(
        batched,
        np.vstack(
            [passage_features(pa.array([text], pa.string()))[0] for text in texts]
        ),
    )


def test_attention_locates_garbled_passage_from_document_level_labels(spark):
    texts = [
        make_garbled_text(
            seed, 1 + seed % 11, seed % (1 + seed % 11) if seed % 2 else None
        )
        for seed in range(300)
    ]
    model = QualityClassifier.fit(
        documents(spark, texts),
        make_labels(spark, [(i, 1 - i % 2) for i in range(300)]),
    )

    clean, garbled = model.apply(
        documents(
            spark, [make_garbled_text(-1, 30, None), make_garbled_text(-1, 30, 28)]
        )
    ).collect()

    assert clean.score > 0.8 and garbled.score < 0.3
    assert (garbled.n_passages, garbled.key_passage) == (30, 28)


def test_training_uses_all_passages_of_long_documents(spark):
    texts = [
        make_garbled_text(seed // 2, 40, 39 if seed % 2 else None) for seed in range(40)
    ]
    labels = make_labels(spark, [(i, 1 - i % 2) for i in range(40)])

    model = QualityClassifier.fit(documents(spark, texts), labels, steps=150)

    clean, garbled = model.apply(
        documents(
            spark, [make_garbled_text(-1, 40, None), make_garbled_text(-1, 40, 39)]
        )
    ).collect()
    assert clean.score > 0.8 and garbled.score < 0.3


def test_oversized_document_does_not_consume_sample_budget(spark):
    docs = documents(
        spark,
        [
            random_text(0, 5 * PASSAGE_WORDS),
            random_text(1, 2 * PASSAGE_WORDS),
            random_text(2, 9),
            None,
        ],
    )
    labels = make_labels(spark, [(0, 0), (1, 1), (2, 0), (3, 0)])

    capped_model = QualityClassifier.fit(docs, labels, max_passages=4, steps=20)
    filtered_model = QualityClassifier.fit(docs.filter("doc_id > 0"), labels, steps=20)

    assert capped_model.apply(docs).collect() == filtered_model.apply(docs).collect()


def test_classifier_handles_edge_case_rows_and_labels(spark):
    docs = with_extra_columns(
        documents(spark, EDGE_CASE_TEXTS), "label", "score", "bag"
    )
    labels = make_labels(
        spark,
        [(0, 0), (1, None), (2, 7), (4, 1), (4, 1), (5, 0), (5, 1), (None, 1), (99, 0)],
    )

    scored = QualityClassifier.fit(docs.union(docs), labels).apply(docs).collect()
    scored_without_labels = (
        QualityClassifier.fit(docs, labels.limit(0)).apply(docs).collect()
    )

    assert (
        scored[0].score == scored[1].score < 0.1
        and scored[4].score > 0.9
        and 0.4 < scored[5].score < 0.6
    )
    assert {(row.score, row.label) for row in scored_without_labels} == {(0.5, "label")}


def test_query_is_accurate_on_held_out_documents(spark, large_tables):
    quality = {
        row["doc_id"]: row["quality"] for row in read_table_rows(large_tables, "labels")
    }

    scored = queries.quality_scores(spark, large_tables).collect()

    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in scored
            if row.held_out and quality.get(row.doc_id) == label
        ]
        assert predicted.count(label) > 0.95 * len(predicted)


def test_held_out_labels_do_not_affect_scores(spark, small_tables, tmp_path):
    docs, labels = (
        read_table(spark, small_tables, name) for name in ("documents", "labels")
    )
    held_out_ids = {
        doc_id
        for (doc_id,) in rows(docs, "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped = when(col("doc_id").isin(held_out_ids), 1 - col("quality")).otherwise(
        col("quality")
    )
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    labels.withColumn("quality", flipped).write.parquet(
        table_path(str(tmp_path), "labels")
    )

    scored = rows(queries.quality_scores(spark, str(tmp_path)))

    assert scored == rows(queries.quality_scores(spark, small_tables))
    assert {doc_id for doc_id, is_held_out, *_ in scored if is_held_out} == held_out_ids


def sqrt_frequencies(values: list[int], num_buckets: int) -> list[float]:
    counts = Counter(values)
    return [
        math.sqrt(counts[bucket] / max(len(values), 1)) for bucket in range(num_buckets)
    ]


def reference_passage_features(text: str | None) -> list[list[float]]:
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        " ",
        "\n",
        *string.punctuation,
    ]
    class_ids = {
        ord(character): class_id
        for class_id, members in enumerate(char_classes, 1)
        for character in members
    }
    data = (text or "").encode()
    matches = list(re.finditer(rb"\S+", data))
    words = [match[0] for match in matches]
    num_passages = max(math.ceil(len(matches) / PASSAGE_WORDS), 1)
    ngrams = [words[max(i - 3, 0) : i + 1] for i in range(len(words))]
    word_offsets = [
        passage * len(words) // num_passages for passage in range(num_passages + 1)
    ]
    byte_offsets = [
        0,
        *(matches[offset].start() for offset in word_offsets[1:-1]),
        len(data),
    ]
    return [
        [
            *sqrt_frequencies(
                [
                    class_ids.get(byte, 0)
                    for byte in data[byte_offsets[passage] : byte_offsets[passage + 1]]
                ],
                len(char_classes) + 1,
            ),
            *sqrt_frequencies([min(len(words[i]), 16) - 1 for i in word_range], 16),
            sqrt_frequencies(
                [i > 0 and words[i] == words[i - 1] for i in word_range], 2
            )[1],
            sum(words[i] in words[word_range.start : i] for i in word_range)
            / max(len(word_range), 1),
            sum(ngrams[i] in ngrams[:i] for i in word_range) / max(len(word_range), 1),
            math.log1p(len(word_range)),
            math.log1p(len(words)),
            passage / num_passages,
            *sqrt_frequencies(
                [xxhash.xxh3_64_intdigest(words[i]) % 128 for i in word_range], 128
            ),
        ]
        for passage, word_range in enumerate(map(range, word_offsets, word_offsets[1:]))
    ]


def reference_score(network: AttentionNetwork, text: str | None) -> float:
    weights = network.weights
    weighted_sum = 0.0
    attention_sum = 0.0
    for passage in reference_passage_features(text):
        encoded = np.tanh(
            (passage - network.centre) * network.scale @ weights["encoder"]
            + weights["encoder_bias"]
        )
        gated = np.tanh(encoded @ weights["content"]) / (
            1 + np.exp(-encoded @ weights["gate"])
        )
        attention = math.exp(gated @ weights["attention"])
        weighted_sum = weighted_sum + attention * encoded
        attention_sum = attention_sum + attention
    return 1 / (
        1
        + math.exp(
            -(weighted_sum / attention_sum @ weights["classifier"] + weights["bias"][0])
        )
    )


def test_scores_match_reference_implementation(spark):
    texts = [
        make_garbled_text(seed, 1 + seed % 4, None if seed % 2 else 0)
        for seed in range(40)
    ]
    labels = make_labels(spark, [(seed, seed % 2) for seed in range(40)])
    texts += [
        *EDGE_CASE_TEXTS,
        "go go go go go",
        f"  {random_text(0, 70)}\n{random_text(0, 70)}. The END 42 ",
    ]
    classifier = QualityClassifier.fit(documents(spark, texts), labels, steps=10)

    scores = dict(rows(classifier.apply(documents(spark, texts)), "doc_id", "score"))

    expected = {
        doc_id: reference_score(classifier.network, text)
        for doc_id, text in enumerate(texts)
    }
    assert scores == pytest.approx(expected, abs=1e-6)
    assert max(scores.values()) - min(scores.values()) > 0.1
