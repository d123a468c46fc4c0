"""Language identification that picks the language whose Zstandard dictionary compresses a text best."""

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, explode, lit, make_valid_utf8

from postlens.llm.batches import broadcast_model, map_texts, to_struct_array
from postlens.llm.frames import presample, with_struct_fields
from postlens.operators.ranking import top_per_group
from postlens.sources.tables import collect_settings

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LETTER = r"\p{L}"

# Scripts without spaces produce very long words, which are split before being added to a dictionary.
_WORD = re.compile(rb"\S{1,32}")
_SHORT_WORD_BYTES = 4
# Chunks are compressed independently. Otherwise back-references within a long text would outweigh the dictionary.
_CHUNK_BYTES = 4096
# Zstandard does not search for matches in the last bytes of its input and stores tiny inputs uncompressed, so very
# short texts would tie across all languages. Padding ensures that every word contributes.
_PADDING = bytes(32)
_EMPTY_CHUNK_BYTES = 12
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_IGNORED_BYTES = (string.punctuation + string.digits).encode()


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one raw-content dictionary per language, most frequent language first.

    A higher compression ``level`` searches the dictionaries more thoroughly.
    """

    dictionaries: Mapping[str, bytes]
    level: int = 6

    @classmethod
    def fit(
        cls, docs: DataFrame, samples: int = 640, dictionary_bytes: int = 2**16
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, using at most ``samples`` distinct, untruncated texts per language.

        Rows with a null language or no letters are ignored. Raises if there are more than ``MAX_LANGUAGES`` languages.
        Each dictionary holds as many of its language's most frequent words as fit in ``dictionary_bytes``.
        """
        labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(LETTER))
        lang_counts = collect_settings(
            labelled.groupBy("lang").count(), "language", MAX_LANGUAGES
        )
        if not lang_counts:
            return cls({})
        lang_count = create_map(*(lit(value) for row in lang_counts for value in row))[
            col("lang")
        ]
        presampled = presample(
            labelled.select("doc_id", "lang", "text"), samples, lang_count
        )
        deduplicated = presampled.groupBy("lang", "text").agg(
            F.min("draw").alias("draw")
        )
        sample = top_per_group(deduplicated, ["lang"], ["draw"], samples)
        words = _most_common_words(
            sample, dictionary_bytes // _SHORT_WORD_BYTES
        ).toArrow()
        langs_by_frequency = [
            row.lang
            for row in sorted(lang_counts, key=lambda row: (-row["count"], row.lang))
        ]
        return cls(
            {
                lang: _build_dictionary(words, lang, dictionary_bytes)
                for lang in langs_by_frequency
            }
        )

    def apply(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``margin`` and ``rejected`` to every row, based only on its full ``text``.

        ``margin`` is the fraction of bytes that the best dictionary saves over the second best. A text is rejected if
        its margin is below ``min_margin``, in which case ``lang_pred`` is only a guess. ``score`` is 0 for a tie and
        approaches 1 as more bytes are saved. Ties go to the more frequent language. A single-language model is compared
        against compression without a dictionary.

        Null texts and texts without letters are labelled ``und``, rejected and scored 0, as are all texts if the model
        has no languages. Rows are scored independently, so duplicates get identical results.
        """
        scorer = broadcast_model(
            docs.sparkSession, _CompressionScorer(self, min_margin)
        )
        schema = "lang_pred string, score double, margin double, rejected boolean"
        return with_struct_fields(
            docs,
            map_texts(
                lambda texts: scorer.value(texts), schema, make_valid_utf8("text")
            ),
        )


class _CompressionScorer:
    """Scores texts by compressed size. Compressors are initialized lazily in each Python worker."""

    def __init__(self, model: LanguageIdentifier, min_margin: float) -> None:
        self._model, self._min_margin = model, min_margin
        self._languages = list(model.dictionaries)
        self._compressors = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._compressors is None:
            contents = [self._model.dictionaries[lang] for lang in self._languages]
            contents += [b""] * (2 - len(contents))
            self._compressors = [
                _build_compressor(content, self._model.level) for content in contents
            ]
        cleaned = _normalize_texts(texts)
        sizes = np.array(
            [
                [_compressed_size(compressor, text) for text in cleaned]
                for compressor in self._compressors
            ]
        )
        best_langs = sizes[: len(self._languages) or 1].argmin(axis=0)
        row_idx = np.arange(len(texts))
        best_sizes = sizes[best_langs, row_idx]
        sizes[best_langs, row_idx] = np.iinfo(sizes.dtype).max
        is_scorable = pc.match_substring_regex(texts, LETTER).fill_null(False).to_numpy(
            False
        ) & bool(self._languages)
        bytes_saved = np.maximum(sizes.min(axis=0) - best_sizes, 0) * is_scorable
        margins = bytes_saved / np.maximum(best_sizes + bytes_saved, 1)
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self._languages]).take(
                (best_langs + 1) * is_scorable
            ),
            score=1 - 0.5**bytes_saved,
            margin=margins,
            rejected=~is_scorable | (margins < self._min_margin),
        )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and strip punctuation and digits, which reflect style more than language."""
    lowercased = (
        pc.utf8_lower(texts.fill_null(""))
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    return [
        b" " + text.translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES) + b" "
        for text in lowercased
    ]


def _most_common_words(docs: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` words per ``lang`` by document frequency, with their 1-based rank in ``place``."""

    def extract_vocab(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sorted(set(_WORD.findall(text))) for text in _normalize_texts(texts)],
            pa.list_(pa.binary()),
        )

    doc_words = docs.select(
        "lang",
        map_texts(extract_vocab, "array<binary>", make_valid_utf8("text")).alias(
            "words"
        ),
    )
    doc_freqs = (
        doc_words.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    return top_per_group(doc_freqs, ["lang"], [desc("count"), "word"], limit)


def _build_dictionary(words: pa.Table, lang: str, size: int) -> bytes:
    """Pack a language's top words into ``size`` bytes. The most frequent go last, where match offsets are shortest."""
    lang_words = words.filter(pc.field("lang") == lang).sort_by(
        [("place", "descending")]
    )
    return (b" " + b" ".join(lang_words["word"].to_pylist()) + b" ")[-size:]


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    # Zstandard ignores dictionaries smaller than eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(compressor: zstandard.ZstdCompressor, text: bytes) -> int:
    chunks = (
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    )
    return sum(
        len(compressor.compress(chunk + _PADDING)) - _EMPTY_CHUNK_BYTES
        for chunk in chunks
    )
