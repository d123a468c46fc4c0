"""Encode texts into their N-best SentencePiece segmentations, and decode them.

A segmentation's score is the sum of its pieces' log-probabilities. Unigram models store these, so the result matches
SentencePiece. For BPE models they are estimated from the merge order, which gives an encoding of about the same length
as standard BPE, though not always with the same pieces.

Texts are split into **words** at boundaries that no piece can span, and each distinct word is segmented once. A text's
N-best paths can differ only in the N - 1 words with the smallest score gap between their best and second-best paths,
so the backward search is restricted to those words.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    reverse,
    size,
    struct,
    transform,
)

from postlens.llm.batches import (
    broadcast_model,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    segment_ids,
    to_struct_array,
)
from postlens.llm.frames import unique_column_name, with_struct_fields
from postlens.llm.model_files import read_model
from postlens.llm.piece_lattice import Lattices
from postlens.llm.piece_vocabulary import PieceVocabulary
from postlens.llm.words import byte_strings, text_bytes

_SLICE_BYTES = 2 * 2**20
_DECODE_BATCH_SIZE = 1024
_EDIT = pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_ALTERNATIVES = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))])
)
_ENCODED = (
    "ids array<int>, score double, "
    "alternatives array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>, "
    "lossless boolean"
)


class PieceCodec:
    """Encodes and decodes text using a SentencePiece model file."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self._vocabulary = broadcast_model(
            spark, PieceVocabulary(read_model(model_path))
        )

    def encode(self, docs: DataFrame, n_best: int = 4) -> DataFrame:
        """Encode ``text``, adding the best segmentation's ``ids`` and ``score``, ``alternatives`` and ``lossless``.

        Up to ``n_best - 1`` alternatives are returned, best first. Each has a score and a list of ``edits`` that
        replace ``length`` of the best ids beginning at ``start``; :func:`expand_segmentations` applies them.
        ``lossless`` is true if decoding reproduces the text. Tie-breaking is deterministic and independent of other
        rows. Null text is treated as empty: no ids, a score of 0 and no alternatives. Texts are never truncated,
        duplicate rows get identical results, and empty input returns no rows.
        """
        if n_best < 1:
            raise ValueError("n_best must be positive")
        vocabulary = self._vocabulary

        def encode_batch(texts: pa.Array) -> pa.Array:
            return _encode(vocabulary.value, texts, n_best)

        return with_struct_fields(
            docs,
            map_texts(
                encode_batch,
                _ENCODED,
                make_valid_utf8("text"),
                slice_bytes=_SLICE_BYTES,
            ),
        )

    def decode(self, ids: Column) -> Column:
        """Decode arrays of token ids to text, preserving nulls.

        Control pieces are skipped, out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 becomes U+FFFD.
        """
        vocabulary = self._vocabulary

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            starts = range(0, len(id_lists), _DECODE_BATCH_SIZE)
            chunks = [
                vocabulary.value.decode(id_lists.slice(start, _DECODE_BATCH_SIZE))
                for start in starts
            ]
            return pc.if_else(
                id_lists.is_valid(), pa.concat_arrays(chunks).cast(pa.binary()), None
            )

        return make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string"))


def expand_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode :meth:`PieceCodec.encode` output to one row per segmentation: 1-based ``rank``, ``score`` and ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def build_segmentation(rank: Column, score: Column, ids: Column) -> Column:
        return struct(rank.alias("rank"), score.alias("score"), ids.alias("ids"))

    def expand_alternative(alt: Column, index: Column) -> Column:
        return build_segmentation(
            index + 2,
            alt["score"],
            aggregate(reverse(alt["edits"]), col("ids"), apply_edit),
        )

    best = build_segmentation(lit(1), col("score"), col("ids"))
    temp_col = unique_column_name(encoded, "segmentation")
    exploded = encoded.withColumn(
        temp_col,
        explode(concat(array(best), transform("alternatives", expand_alternative))),
    )
    return with_struct_fields(exploded, col(temp_col)).drop(temp_col, "alternatives")


def _encode(vocabulary: PieceVocabulary, texts: pa.Array, n_best: int) -> pa.Array:
    data, text_bounds = vocabulary.prepare(texts)
    word_bounds = vocabulary.word_edges(data, text_bounds)
    encoded_words = byte_strings(data, word_bounds).dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    word_offsets = np.searchsorted(word_bounds, text_bounds)

    word_bytes, byte_offsets = text_bytes(encoded_words.dictionary)
    lattices = Lattices(
        vocabulary.matches(word_bytes, byte_offsets), byte_offsets, vocabulary.scores
    )
    token_offsets = sizes_to_offsets(np.diff(lattices.best_offsets)[word_ids])
    ids = to_list_array(
        to_list_array(lattices.best_ids, lattices.best_offsets)
        .take(word_ids)
        .flatten(),
        token_offsets[word_offsets],
    )
    scores = np.bincount(
        segment_ids(word_offsets), lattices.best_scores[word_ids], len(texts)
    ).astype(float)

    alternatives = [
        _alternatives(
            lattices, word_ids[start:stop], token_offsets[start:stop], score, n_best - 1
        )
        for start, stop, score in zip(word_offsets, word_offsets[1:], scores.tolist())
    ]
    lossless = pc.equal(
        vocabulary.decode(ids), texts.cast(pa.large_binary()).fill_null(b"")
    )
    return to_struct_array(
        ids=ids,
        score=scores,
        alternatives=pa.array(alternatives, _ALTERNATIVES),
        lossless=lossless,
    )


def _alternatives(
    lattices: Lattices,
    word_ids: np.ndarray,
    token_offsets: np.ndarray,
    score: float,
    limit: int,
) -> list:
    positions = np.sort(np.argsort(lattices.gaps[word_ids], kind="stable")[:limit])
    if not len(positions):
        return []
    starts = (token_offsets[positions] - token_offsets[0]).tolist()
    candidate_words = word_ids[positions].tolist()
    best_paths = [lattices.best_path(word) for word in candidate_words]
    return [
        (
            score - loss,
            [
                (start, len(old), new)
                for start, old, new in zip(starts, best_paths, path)
                if new != old
            ],
        )
        for loss, path in islice(lattices.paths(candidate_words), 1, limit + 1)
    ]
