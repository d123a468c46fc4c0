"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the document level. The network learns which passages determine
the label, so a low-quality section is not averaged out in a long text. The top-attention passage explains the score.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    regexp_count,
    xxhash64,
)

from postlens.llm.attention_pooling import AttentionNetwork
from postlens.llm.batches import (
    key_change_mask,
    column,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    segment_ids,
    to_struct_array,
)
from postlens.llm.frames import bounded_sample, with_struct_fields
from postlens.llm.words import Words, rolling_hashes
from postlens.operators.partitioning import repartition_if_small
from postlens.sources.workspace import Workspace

PASSAGE_WORDS = 64

_CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (idx for idx, chars in enumerate(_CHARACTER_CLASSES, 1) if chr(byte) in chars),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 128
_PHRASE_WORDS = 4
_SHAPE_FEATURES = 6
_FEATURE_SCALES = np.repeat(
    [1.0, 0.2],
    [_NUM_CHARACTER_CLASSES + _WORD_LENGTH_BINS + _SHAPE_FEATURES, _WORD_BUCKETS],
)


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier that predicts the probability that a text has label 1."""

    network: AttentionNetwork

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_documents: int = 6000,
        max_passages: int = 2**16,
        steps: int = 800,
    ) -> "QualityClassifier":
        """Train on the texts for at most ``max_documents`` rows of ``labels_df`` (``doc_id`` and a 0/1 ``label``).

        The sample is capped at ``max_passages`` passages in total. Documents are never truncated, because any passage
        may determine the label. Invalid labels and labels with no matching document are ignored. Multiple labels for
        a document are averaged. With no training data, all scores are 0.5.
        """
        valid_labels_df = labels_df.where(col("label").isin(0, 1)).select(
            "doc_id", col("label").cast("double")
        )
        sample_df = (
            bounded_sample(valid_labels_df, max_documents)
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
        )
        labelled_df = (
            docs_df.select("doc_id", "text")
            .join(broadcast(sample_df), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
        )
        bag = map_texts(_training_bags, "array<float>", col("text"))
        with Workspace(docs_df.sparkSession, "quality-sample") as workspace:
            train_df = _limit_sample_by_passages(
                workspace.store(labelled_df), max_passages
            )
            examples = (
                repartition_if_small(train_df, "doc_id")
                .select("doc_id", "label", bag.alias("bag"))
                .toArrow()
                .sort_by("doc_id")
            )
        bags = examples["bag"].combine_chunks()
        features = bags.flatten().to_numpy().reshape(-1, len(_FEATURE_SCALES))
        offsets = sizes_to_offsets(
            bags.value_lengths().to_numpy() // len(_FEATURE_SCALES)
        )
        return cls(
            AttentionNetwork.fit(
                features, offsets, column(examples, "label"), _FEATURE_SCALES, steps
            )
        )

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Score each row's full ``text``, adding ``score``, ``n_passages`` and the zero-based ``key_passage``.

        Null or blank text is scored as a single empty passage. Rows are scored independently. The key passage is the
        one with the highest attention, with ties going to the earliest.
        """
        schema = "score double, n_passages long, key_passage long"
        return with_struct_fields(docs_df, map_texts(self._score, schema, col("text")))

    def _score(self, texts: pa.Array) -> pa.Array:
        features, offsets = passage_features(texts)
        scores, attention = self.network.predict(features, offsets)
        key_passages = (
            np.lexsort((-attention, segment_ids(offsets)))[offsets[:-1]] - offsets[:-1]
        )
        return to_struct_array(
            score=scores.round(9), n_passages=np.diff(offsets), key_passage=key_passages
        )


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offset into it.

    Texts are split evenly into passages of at most ``PASSAGE_WORDS`` words. Features cover character classes, word
    lengths, repetition (consecutive words, words within the passage, and n-grams seen earlier in the text), size and
    position, and a hashed bag of words.
    """
    words = Words.of(texts)
    num_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(num_passages)
    text_idx = segment_ids(offsets)
    passage_idx = np.arange(len(text_idx)) - offsets[text_idx]
    word_offsets = np.append(
        words.offsets[text_idx]
        + passage_idx * words.counts[text_idx] // num_passages[text_idx],
        words.offsets[-1],
    )
    byte_offsets = np.append(words.starts, 0)[word_offsets]
    byte_offsets[offsets] = words.bounds

    def compute_freqs(
        values: np.ndarray, starts: np.ndarray, num_bins: int
    ) -> np.ndarray:
        bins = np.repeat(np.arange(len(text_idx)) * num_bins, np.diff(starts)) + values
        return (
            np.bincount(bins, minlength=len(text_idx) * num_bins).reshape(-1, num_bins)
            / np.diff(starts).clip(1)[:, None]
        )

    def compute_duplicate_rate(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
        is_duplicate = pd.Index(
            keys + segment_ids(starts).astype(np.uint64)
        ).duplicated()
        return compute_freqs(is_duplicate, word_offsets, 2)[:, 1]

    hashes = words.hashes()
    ngram_hashes = rolling_hashes(np.pad(hashes, (_PHRASE_WORDS - 1, 0)), _PHRASE_WORDS)
    # A text's leading words do not complete an n-gram, so give them unique keys to avoid false duplicates.
    position = np.arange(len(hashes)) - np.repeat(words.offsets[:-1], words.counts)
    ngram_hashes = np.where(
        position < _PHRASE_WORDS - 1, (position << 40).astype(np.uint64), ngram_hashes
    )
    char_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    columns = [
        np.sqrt(compute_freqs(char_classes, byte_offsets, _NUM_CHARACTER_CLASSES)),
        np.sqrt(
            compute_freqs(
                np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS) - 1,
                word_offsets,
                _WORD_LENGTH_BINS,
            )
        ),
        np.sqrt(
            compute_freqs(~key_change_mask(hashes) & (position > 0), word_offsets, 2)[
                :, 1
            ]
        ),
        compute_duplicate_rate(hashes, word_offsets),
        compute_duplicate_rate(ngram_hashes, words.offsets),
        np.log1p(np.diff(word_offsets)),
        np.log1p(words.counts[text_idx]),
        passage_idx / num_passages[text_idx],
        np.sqrt(
            compute_freqs(
                (hashes % _WORD_BUCKETS).astype(np.int64), word_offsets, _WORD_BUCKETS
            )
        ),
    ]
    return np.column_stack(columns).astype(np.float32), offsets


def _limit_sample_by_passages(sample_df: DataFrame, max_passages: int) -> DataFrame:
    """Greedily select documents from a bounded sample, in deterministic hash order, within the passage budget."""
    num_passages = greatest(
        ceil(regexp_count("text", lit(r"\S+")) / PASSAGE_WORDS), lit(1)
    )
    budget, excluded_ids = max_passages, []
    for _, doc_id, size in sorted(
        sample_df.select(xxhash64("doc_id"), "doc_id", num_passages).collect()
    ):
        if size <= budget:
            budget -= size
        else:
            excluded_ids.append(doc_id)
    return sample_df.where(~col("doc_id").isin(excluded_ids))


def _training_bags(texts: pa.Array) -> pa.Array:
    features, offsets = passage_features(texts)
    return to_list_array(features.ravel(), offsets * features.shape[1])
