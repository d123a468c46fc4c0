"""Array-backed SentencePiece vocabulary, with a byte trie for matching and an id-to-bytes table for decoding."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from postlens.llm.batches import sizes_to_offsets
from postlens.llm.words import byte_strings, text_bytes

NO_PIECE = -1

_SPACE_MARK = "▁"
# As in SentencePiece, out-of-vocabulary characters get the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10
# Start ranks at this offset because Zipf's law overestimates the most frequent pieces.
_FIRST_RANK = 10
# Quantise log-probabilities to this step so that sums are exact in any order.
_SCORE_STEP = 2.0**-20
# Repeated spaces, a control character, a ligature and an uppercase letter: a normalising model changes at least one.
_NORMALIZATION_PROBE = " a  \tﬁA "


class PieceVocabulary:
    """SentencePiece vocabulary. ``scores[id]`` is a piece's log-probability; ``scores[NO_PIECE]`` is ``-inf``."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        tokens = processor.id_to_piece(ids)
        unk_id = processor.unk_id()
        byte_fallback = {
            int(tokens[piece][1:-1], 16): piece
            for piece in ids
            if processor.is_byte(piece)
        }
        ignored_ids = {
            piece
            for piece in ids
            if processor.is_control(piece) or processor.is_unused(piece)
        }
        normal_ids = sorted(set(ids) - ignored_ids - {unk_id, *byte_fallback.values()})
        id_to_bytes = {
            piece: tokens[piece].replace(_SPACE_MARK, " ").encode()
            for piece in normal_ids
        }
        self._neighbours = np.zeros((256, 256), bool)
        for left, right in {
            pair
            for piece_bytes in id_to_bytes.values()
            for pair in pairwise(piece_bytes)
        }:
            self._neighbours[left, right] = True

        self.prefix = " " * processor.normalize("a").startswith(_SPACE_MARK)
        preserves_text = processor.normalize(_NORMALIZATION_PROBE) == (
            self.prefix + _NORMALIZATION_PROBE
        ).replace(" ", _SPACE_MARK)
        self._normalizer = None if preserves_text else processor
        self._unknown = unk_id
        self._fallback = (
            np.array([byte_fallback[byte] for byte in range(256)], np.int32)
            if byte_fallback
            else None
        )

        self.scores = np.array([*processor.get_score(ids), -np.inf])
        if (self.scores[normal_ids] % 1 == 0).all():
            self.scores[normal_ids] = _log_probabilities(self.scores[normal_ids])
        self.scores[unk_id] = self.scores[normal_ids].min() - _UNKNOWN_PENALTY
        for byte, piece in byte_fallback.items():
            self.scores[piece] = (
                0 if _is_continuation_byte(byte) else self.scores[unk_id]
            )

        transitions, node_to_piece = {}, {}
        for piece, piece_bytes in id_to_bytes.items():
            node = 0
            for byte in piece_bytes:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            node_to_piece[node] = piece
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [node_to_piece.get(node, NO_PIECE) for node in range(len(transitions) + 1)],
            np.int32,
        )

        id_to_bytes |= {piece: bytes([byte]) for byte, piece in byte_fallback.items()}
        id_to_bytes[unk_id] = processor.decode([unk_id]).encode()
        self._spellings = pa.array(
            [id_to_bytes.get(piece, b"") for piece in ids], pa.large_binary()
        )

    def prepare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply the model's normalisation and space prefix, and return the bytes to segment with per-text offsets."""
        if self._normalizer:
            normalized = (
                self._normalizer.normalize(text or "") for text in texts.to_pylist()
            )
            return text_bytes(
                pa.array(
                    [text.replace(_SPACE_MARK, " ") for text in normalized], pa.string()
                )
            )
        data, text_offsets = text_bytes(texts)
        needs_prefix = (np.diff(text_offsets) > 0) & bool(self.prefix)
        return np.insert(
            data, text_offsets[:-1][needs_prefix], ord(" ")
        ), text_offsets + sizes_to_offsets(needs_prefix)

    def word_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets no piece can span: text boundaries and between bytes that are adjacent in no piece."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._neighbours[
            data[:-1], data[1:]
        ] & ~_is_continuation_byte(data[1:])
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Match pieces in the words at ``offsets``. Entry ``[i, n - 1]`` is the n-byte piece ending at byte ``i``."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        char_starts = np.flatnonzero(~_is_continuation_byte(data))
        pos = char_starts
        nodes = np.zeros(len(char_starts), np.int64)
        matches_by_length = []
        while len(pos):
            nodes = self._steps.get_indexer(nodes * 256 + data[pos]) + 1
            pos, nodes = pos[nodes > 0], nodes[nodes > 0]
            matches_by_length.append((pos, self._piece_at[nodes]))
            has_next = pos + 1 < word_ends[pos]
            pos, nodes = pos[has_next] + 1, nodes[has_next]
        pieces = np.full(
            (len(data), max(len(matches_by_length), 4)), NO_PIECE, np.int32
        )
        for length_idx, (ends, piece_ids) in enumerate(matches_by_length):
            pieces[ends, length_idx] = piece_ids

        char_lengths = np.diff(char_starts, append=len(data))
        is_oov = pieces[char_starts + char_lengths - 1, char_lengths - 1] == NO_PIECE
        if self._fallback is None:
            pieces[
                (char_starts + char_lengths - 1)[is_oov], char_lengths[is_oov] - 1
            ] = self._unknown
        else:
            needs_fallback = np.repeat(is_oov, char_lengths)
            pieces[needs_fallback, 0] = self._fallback[data[needs_fallback]]
        return pieces

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode id lists to bytes, treating null lists as empty and null or out-of-range ids as the unknown piece."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._spellings)), flat_ids, self._unknown
        )
        data, piece_offsets = text_bytes(self._spellings.take(flat_ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        has_prefix = (np.diff(text_offsets) > 0) & bool(self.prefix)
        has_prefix[has_prefix] = data[text_offsets[:-1][has_prefix]] == ord(" ")
        return byte_strings(
            np.delete(data, text_offsets[:-1][has_prefix]),
            text_offsets - sizes_to_offsets(has_prefix),
        )


def _log_probabilities(merge_scores: np.ndarray) -> np.ndarray:
    """Estimate log-probabilities from merge rank using Zipf's law, since BPE merges the most frequent pair first."""
    frequencies = 1 / (
        np.argsort(np.argsort(-merge_scores, kind="stable")) + _FIRST_RANK
    )
    return np.round(np.log(frequencies / frequencies.sum()) / _SCORE_STEP) * _SCORE_STEP


def _is_continuation_byte(byte: int | np.ndarray) -> bool | np.ndarray:
    """Return whether a byte is a UTF-8 continuation byte."""
    return byte & 0xC0 == 0x80
