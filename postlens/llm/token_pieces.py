"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, make_valid_utf8
from tokenizers import Tokenizer

from postlens.llm.batches import (
    broadcast_model,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    segment_ids,
    to_struct_array,
)
from postlens.llm.model_files import read_model
from postlens.llm.words import between, byte_strings, text_bytes

_SLICE_BYTES = 4 * 2**20
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 2048


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Each document is encoded with a byte-level BPE tokenizer and terminated with ``eos_id``; ``ids`` is packed as
    little-endian uint32. Only documents longer than ``capacity`` tokens are split, and every chunk after the first is
    full. Null text is treated as empty and yields a single one-token chunk. Each input row is processed independently,
    even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = broadcast_model(
        docs.sparkSession, WordEncoder(read_model(tokenizer_path).decode())
    )

    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        chunk_offsets = sizes_to_offsets(chunk_counts)
        doc_idx = segment_ids(chunk_offsets)
        chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
        ends = (
            token_counts[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        )
        lengths = np.minimum(ends, capacity)
        packed = byte_strings(
            np.insert(ids, offsets[1:], eos_id).view(np.uint8),
            4 * sizes_to_offsets(lengths),
        )
        chunks = to_struct_array(
            piece=chunk_idx.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=packed.cast(pa.binary()),
        )
        return to_list_array(chunks, chunk_offsets)

    return_type = "array<struct<piece: int, start: long, length: long, ids: binary>>"
    chunks = map_texts(
        tokenize_and_chunk,
        return_type,
        make_valid_utf8("text"),
        slice_bytes=_SLICE_BYTES,
    )
    return docs.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", inline("pieces")
    )


class WordEncoder:
    """Wraps a ``tokenizers`` tokenizer with a per-worker cache of recent words, producing identical token ids.

    A byte-level tokenizer never merges a space with a preceding visible character, or with preceding whitespace when
    a letter follows. Texts are split at those spaces, so each segment encodes the same in isolation as in context.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        splits_at_spaces = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        spans_spaces = any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
        modifies_text = any(
            config.get(key) for key in ("normalizer", "truncation", "padding")
        )
        if (
            not splits_at_spaces
            or pre_tokenizer["add_prefix_space"]
            or spans_spaces
            or modifies_text
        ):
            raise ValueError(
                "Expected a byte-level tokenizer that takes texts as they are and splits them at spaces"
            )
        self._definition = tokenizer_json
        self._tokenizer = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._tokenizer is None:
            self._load()
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        letter_follows = between(data[2:], "a", "z") | between(data[2:], "A", "Z")
        is_boundary[1:-2] = (data[1:-1] == ord(" ")) & (
            between(data[:-2], "!", "~") | letter_follows
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = byte_strings(data, word_offsets).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = sizes_to_offsets(encoded.value_lengths().to_numpy())
        return (
            encoded.flatten().to_numpy(),
            token_offsets[np.searchsorted(word_offsets, text_offsets)],
        )

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        batch_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._tokenize(misses.slice(i, _WORDS_PER_CALL))
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids, *new_ids]).take(cache_idx)

        retained_idx = np.flatnonzero(batch_idx < 0)[:_WORD_CACHE_SIZE]
        self._words = pa.concat_arrays([words, self._words.take(retained_idx)])
        self._ids = pa.concat_arrays([ids, self._ids.take(retained_idx)])
        return ids

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_offsets)
        )
