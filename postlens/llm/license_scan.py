"""Detect license notices with a trained paragraph classifier and confirm them by template matching.

A logistic regression over word 1- to 3-grams classifies each paragraph as a license family or ``unknown``. Positive
examples are templates augmented with word replacement, surrounding text and dual licensing. Negative examples come from
a corpus sample, other licenses, plain mentions and negated grants. Probabilities are calibrated on phrasings held out
from an initial fit. A prediction is confirmed if the paragraph also contains most of a template of that family.
"""

import random
import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from postlens.llm import license_wordings as wordings
from postlens.llm.batches import (
    broadcast_model,
    key_change_mask,
    map_texts,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from postlens.llm.frames import bounded_sample, with_struct_fields
from postlens.llm.training import Weights, fit_adamw, softmax
from postlens.llm.words import Words, ascii_lower, between, text_bytes

UNKNOWN = "unknown"
# Many open licenses start with "All rights reserved", so any other family takes precedence over this one.
PROPRIETARY = "proprietary"

# A newline ends a paragraph after a full sentence or before a blank line. Other newlines are treated as line wrapping.
_PARAGRAPH_BREAK = re.compile(r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*")
_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_MAX_NGRAM_SIZE = 3
_BACKGROUND_CHARACTERS = 2000
_EXAMPLES_PER_FAMILY = 400
_FOLDS = 5
# A paragraph may name several families, which splits the probability between them.
_MIN_SHARE = 0.01
_SPELLINGS = dict.fromkeys(
    map(str.encode, wordings.LICENSE_SPELLINGS), wordings.LICENSE_SPELLINGS[0].encode()
)
# Reserved token IDs for out-of-vocabulary words and paragraph boundaries.
_OTHER, _EDGE = 1, 2
_FINDING = pa.struct(
    [
        ("family", pa.string()),
        ("start", pa.int64()),
        ("stop", pa.int64()),
        ("probability", pa.float64()),
        ("similarity", pa.float64()),
        ("confirmed", pa.bool_()),
    ]
)
_FINDINGS = (
    "array<struct<family: string, start: long, stop: long, "
    "probability: double, similarity: double, confirmed: boolean>>"
)


def built_in_templates() -> dict[str, list[str]]:
    """Return each family's templates: its standard notices plus every grant phrasing for each of its names."""
    return {
        family: _build_notices(wordings.NAMES.get(family, ()))
        + wordings.NOTICES.get(family, [])
        for family in sorted(wordings.NAMES | wordings.NOTICES)
    }


class NgramFeatures:
    """Vectorizer that maps a paragraph to the IDs of the word n-grams it shares with the training ``texts``.

    Words outside ``vocabulary`` share one token ID, and paragraph boundaries share another. This distinguishes a
    license name used as a standalone heading from one in the middle of an unrelated sentence.
    """

    def __init__(self, vocabulary: set[bytes], texts: Sequence[str]) -> None:
        spellings = sorted(vocabulary | _SPELLINGS.keys())
        word_to_id = {
            word: token_id for token_id, word in enumerate(spellings, _EDGE + 1)
        }
        self._words = pa.array(spellings, pa.large_binary())
        self._numbers = np.array(
            [*(word_to_id[_SPELLINGS.get(word, word)] for word in spellings), _OTHER]
        )
        self._ngrams = pd.Index(np.unique(self._keys(texts)[1]))

    def __len__(self) -> int:
        return len(self._ngrams)

    def of(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's distinct feature IDs as one flat array, with per-paragraph offsets into it."""
        paragraph_ids, keys = self._keys(paragraphs)
        features = self._ngrams.get_indexer(keys)
        flat_indices = np.sort((paragraph_ids * len(self) + features)[features >= 0])
        paragraph_ids, features = np.divmod(
            flat_indices[key_change_mask(flat_indices)], len(self)
        )
        return features, sizes_to_offsets(
            np.bincount(paragraph_ids, minlength=len(paragraphs))
        )

    def _keys(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = text_bytes(pa.array(paragraphs, pa.large_string()))
        data = ascii_lower(data)
        words = Words.marked(
            data,
            bounds,
            between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80),
        )
        vocab_idx = pc.index_in(words.strings(), self._words).fill_null(-1).to_numpy()
        rows = segment_ids(words.offsets)
        # Concatenate the paragraphs, padded with enough boundary tokens that no n-gram spans two of them.
        positions = np.arange(len(vocab_idx)) + (rows + 1) * _MAX_NGRAM_SIZE
        token_ids = np.full(
            len(vocab_idx) + (len(paragraphs) + 1) * _MAX_NGRAM_SIZE, _EDGE
        )
        token_ids[positions] = self._numbers[vocab_idx]
        anchors = positions[vocab_idx >= 0]
        rows = rows[vocab_idx >= 0]
        base = len(self._numbers) + _EDGE
        ngrams = []
        for lookback in range(_MAX_NGRAM_SIZE):
            keys = 0
            for step in range(_MAX_NGRAM_SIZE):
                keys = keys * base + token_ids[anchors - lookback + step]
                if step >= lookback:
                    ngrams.append((rows, keys))
            # Emit each n-gram only once, anchored at its first in-vocabulary word.
            is_first = token_ids[anchors - lookback - 1] <= _EDGE
            anchors, rows = anchors[is_first], rows[is_first]
        return tuple(np.concatenate(parts) for parts in zip(*ngrams))


class Templates:
    """Inverted index of template unigrams and bigrams. Terms shared by more families get lower weights."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        entries = [
            (family, terms)
            for family, texts in templates.items()
            for text in texts
            if (terms := _terms(text))
        ]
        family_counts = Counter(
            term
            for _, term in {
                (family, term) for family, terms in entries for term in terms
            }
        )
        postings = defaultdict(list)
        for template_id, (_, terms) in enumerate(entries):
            for term in terms:
                postings[term].append(template_id)
        # Integer weights sum exactly, regardless of set iteration order.
        self._terms = {
            term: (np.array(ids), 2**30 // family_counts[term] ** 2)
            for term, ids in postings.items()
        }
        self._families = np.array([family for family, _ in entries])
        self._totals = self._weights_of(postings.keys())

    def similarity(self, paragraph: str, family: str | None = None) -> float:
        """Return the highest weighted fraction of a template found in the paragraph, optionally for one ``family``."""
        scores = self._weights_of(_terms(paragraph) & self._terms.keys()) / self._totals
        return float(
            (scores if family is None else scores[self._families == family]).max(
                initial=0
            )
        )

    def _weights_of(self, terms: Iterable[bytes]) -> np.ndarray:
        sums = np.zeros(len(self._families), np.int64)
        for template_ids, weight in map(self._terms.get, terms):
            sums[template_ids] += weight
        return sums


@dataclass(frozen=True)
class LicenseScanner:
    """License classifier. ``classes[0]`` is ``unknown``; ``weights`` has a row per feature, ``bias`` a value per class.

    ``held_out_accuracy`` is the accuracy of the initial fit on examples with held-out phrasings.
    """

    classes: list[str]
    features: NgramFeatures
    templates: Templates
    weights: np.ndarray
    bias: np.ndarray
    min_probability: float = 0.5
    min_similarity: float = 0.8
    held_out_accuracy: float | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] | None = None,
        max_documents: int = 200,
        max_paragraphs: int = 1000,
    ) -> "LicenseScanner":
        """Train a classifier to distinguish the families in ``templates`` from background text.

        The background is up to ``max_paragraphs`` paragraphs sampled from anywhere in up to ``max_documents`` rows.
        Paragraphs that resemble a template are excluded from it. ``docs`` may be empty.
        """
        templates = templates or built_in_templates()
        template_index = Templates(templates)
        paragraphs = _sample_paragraphs(
            bounded_sample(docs.select("text"), max_documents), max_paragraphs
        )
        background = [
            text for text in paragraphs if template_index.similarity(text) < 0.5
        ]

        class_texts = [_unknown_examples(), *templates.values()]
        texts, labels, held_out = _build_training_set(class_texts, background)
        features = NgramFeatures(
            {word for group in class_texts for text in group for word in _words(text)},
            texts,
        )
        examples = features.of(texts)
        shape = (len(features), len(class_texts))
        initial_model = _fit_logistic_regression(
            *examples, labels, np.flatnonzero(~held_out), shape
        )
        final_model = _fit_logistic_regression(
            *examples, labels, np.arange(len(labels)), shape
        )
        logits = (
            _sparse_logits(initial_model["weights"], *examples) + initial_model["bias"]
        )
        scanner = cls(
            [UNKNOWN, *templates],
            features,
            template_index,
            final_model["weights"],
            final_model["bias"],
        )
        # Background text dominates a real corpus, so weight it as much as all synthetic examples combined.
        is_background = np.flatnonzero(held_out) < len(background)
        sample_weights = np.where(
            is_background, (~is_background).sum() / max(is_background.sum(), 1), 1
        )
        return scanner._calibrated(logits[held_out], labels[held_out], sample_weights)

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return class probabilities, one row per paragraph."""
        return softmax(self._logits(paragraphs))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``findings``, the sorted confirmed ``families``, and the top-ranked ``family`` to every row.

        Every paragraph is classified, regardless of text length. A paragraph whose total license probability is at
        least ``min_probability`` yields a finding for its most likely family, with character offsets. The finding is
        ``confirmed`` if it reaches ``min_similarity``. Other likely families yield findings only if confirmed.

        Texts with no confirmed finding, including null and empty ones, get the family ``unknown``. Rows are scanned
        independently, ties go to the later notice, and empty input returns no rows.
        """
        scanner = broadcast_model(docs.sparkSession, self)
        findings = map_texts(
            lambda texts: scanner.value._findings(texts),
            _FINDINGS,
            make_valid_utf8("text"),
        )
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])

        def build_rank_key(family: Column) -> Column:
            family_findings = F.filter(
                confirmed, lambda finding: finding["family"] == family
            )
            score = aggregate(
                family_findings["probability"], lit(0.0), lambda acc, x: acc + x
            )
            return struct(
                family != PROPRIETARY,
                score,
                array_max(family_findings["start"]),
                family.alias("family"),
            )

        families = sort_array(array_distinct(confirmed["family"]))
        summary = struct(
            coalesce(
                array_max(transform(families, build_rank_key))["family"], lit(UNKNOWN)
            ).alias("family"),
            families.alias("families"),
        )
        return with_struct_fields(docs.withColumn("findings", findings), summary)

    def _logits(self, paragraphs: Sequence[str]) -> np.ndarray:
        return _sparse_logits(self.weights, *self.features.of(paragraphs)) + self.bias

    def _calibrated(
        self, logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "LicenseScanner":
        """Return a copy calibrated with the temperature and ``unknown`` bias shift that minimize held-out log loss."""
        is_unknown = np.arange(len(self.classes)) == 0

        def log_loss(params: tuple[float, float]) -> float:
            probabilities = softmax(logits / params[0] + params[1] * is_unknown)
            return -np.log(probabilities[range(len(labels)), labels]) @ sample_weights

        temperature, shift = min(
            product(np.geomspace(0.5, 4, 10), np.linspace(-3, 3, 13)), key=log_loss
        )
        accuracy = float(
            (
                (logits / temperature + shift * is_unknown).argmax(axis=1) == labels
            ).mean()
        )
        bias = self.bias / temperature + shift * is_unknown
        return replace(
            self,
            weights=self.weights / temperature,
            bias=bias,
            held_out_accuracy=accuracy,
        )

    def _findings(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").to_numpy(zero_copy_only=False)
        spans = [
            (row, start, stop)
            for row, text in enumerate(texts)
            for start, stop in _paragraph_spans(text)
        ]
        paragraphs = [texts[row][start:stop] for row, start, stop in spans]
        probabilities = self.probabilities(paragraphs)[:, 1:]
        findings = [[] for _ in texts]
        for idx in np.flatnonzero(probabilities.sum(axis=1) >= self.min_probability):
            (row, start, stop), max_probability = spans[idx], probabilities[idx].max()
            for family, probability in zip(self.classes[1:], probabilities[idx]):
                similarity = (
                    self.templates.similarity(paragraphs[idx], family)
                    if probability >= _MIN_SHARE
                    else 0
                )
                if (
                    confirmed := similarity >= self.min_similarity
                ) or probability == max_probability:
                    findings[row].append(
                        (
                            family,
                            start,
                            stop,
                            round(probability, 6),
                            similarity,
                            confirmed,
                        )
                    )
        return pa.array(findings, pa.list_(_FINDING))


def _paragraph_spans(text: str) -> list[tuple[int, int]]:
    bounds = [
        0,
        *(
            offset
            for match in _PARAGRAPH_BREAK.finditer(text)
            for offset in match.span()
        ),
        len(text),
    ]
    return [
        (start, stop) for start, stop in zip(bounds[::2], bounds[1::2]) if start < stop
    ]


def _sample_paragraphs(docs: DataFrame, limit: int) -> list[str]:
    """Sample up to ``limit`` distinct paragraphs by content hash. Long paragraphs are split into chunks first."""
    paragraphs = docs.select(
        explode(split(make_valid_utf8("text"), _PARAGRAPH_BREAK.pattern)).alias("text")
    )
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_BACKGROUND_CHARACTERS}}}"), 0)
    distinct_chunks = paragraphs.select(explode(chunks).alias("text")).distinct()
    return [row.text for row in distinct_chunks.orderBy(xxhash64("text")).take(limit)]


def _words(text: str) -> list[bytes]:
    return [_SPELLINGS.get(word, word) for word in _WORD.findall(text.encode().lower())]


def _terms(text: str) -> set[bytes]:
    words = _words(text)
    return {*words, *map(b" ".join, pairwise(words))}


def _grant_templates(adverb: str = "") -> list[str]:
    sentences = [
        f"{subject} {adverb} {phrase}"
        for subject in wordings.SUBJECTS
        for phrase in wordings.VERB_PHRASES
    ]
    return [" ".join(sentence.split()) for sentence in sentences] + (
        [] if adverb else wordings.GRANTS
    )


def _build_headings(names: Iterable[str]) -> list[str]:
    """Build headings from multi-word license names. Single words such as MIT are too ambiguous on their own."""
    return [
        heading.format(name)
        for name in names
        if len(_words(name)) > 1
        for heading in wordings.HEADINGS
    ]


def _build_notices(names: Sequence[str]) -> list[str]:
    return [
        grant.format(name) for grant in _grant_templates() for name in names
    ] + _build_headings(names)


def _unknown_examples() -> list[str]:
    rng = random.Random(0)
    known_names = [name for names in wordings.NAMES.values() for name in names]
    negated_grants = [
        grant for adverb in wordings.NEGATIONS for grant in _grant_templates(adverb)
    ]
    return [
        *_build_notices(wordings.OTHER_NAMES),
        *(
            mention.format(name)
            for name in known_names
            for mention in wordings.MENTIONS * 2
        ),
        *(
            grant.format(name)
            for name in known_names
            for grant in rng.sample(negated_grants, 30)
        ),
        *wordings.HARD_NEGATIVES * 20,
    ]


def _build_training_set(
    class_texts: Sequence[Sequence[str]], background: Sequence[str]
) -> tuple:
    """Return ``(texts, labels, held_out)``, with the background first and then augmented examples for each class.

    Augmentation leaves a text unchanged, replaces a word, embeds it in background text, or adds a second license name.
    All variants of a phrasing are held out together, regardless of which license they name.
    """
    rng = random.Random(0)
    filler = [*background, "".join(rng.choices(string.ascii_lowercase + "    ", k=200))]
    names = {name for aliases in wordings.NAMES.values() for name in aliases}
    headings = set(_build_headings(names))
    held_out_prefixes = [
        t.partition("{}")[0]
        for t in [*wordings.VERB_PHRASES, *wordings.MENTIONS][_FOLDS - 1 :: _FOLDS]
    ]

    def sample_filler() -> str:
        return " ".join(rng.choice(filler).split()[: rng.randint(2, 12)])

    def augment(text: str) -> str:
        words = text.split()
        if len(words) > 16 and rng.random() < 0.5:
            words[rng.randrange(len(words) // 2)] = "something"
        before, after = (
            rng.choice(filler) if rng.random() < 0.3 else "" for _ in range(2)
        )
        return " ".join([before, *words, after])

    # An isolated keyword or license name in unrelated text, such as the German "mit", is not a notice.
    terms = sorted(
        {
            word.decode()
            for texts in class_texts
            for text in texts
            for word in _words(text)
        }
        | names
    )
    negatives = [
        *filler,
        *(f"{sample_filler()} {term} {sample_filler()}" for term in terms * 3),
    ]
    negatives += [
        f"{heading.format(term)} {sample_filler()}"
        for term in terms * 4
        for heading in wordings.HEADINGS
    ]
    negatives += [f"{sample_filler()} {term}" for term in terms]
    negatives += [term for term in terms if len(_words(term)) == 1] * 3
    examples = [
        (text, 0, zlib.crc32(text.encode()) % _FOLDS == 0) for text in negatives
    ]
    labeled_names = [
        (text, label)
        for label, texts in enumerate(class_texts)
        for text in texts
        if text in names
    ]
    for label, texts in enumerate(class_texts):
        sentences = [text for text in texts if text not in headings]
        unnamed_notices = [
            text for text in sentences if not any(name in text for name in names)
        ]
        sampled = (
            [*rng.choices(sentences, k=_EXAMPLES_PER_FAMILY), *unnamed_notices * 40]
            if label
            else sentences
        )
        for text in sampled:
            is_held_out = any(prefix in text for prefix in held_out_prefixes)
            examples.append((augment(text), label, is_held_out))
            if (
                label
                and labeled_names
                and text not in unnamed_notices
                and rng.random() < 0.15
            ):
                second_name, second_label = rng.choice(labeled_names)
                dual_notice = f"{text} {rng.choice(['and', 'or'])} the {second_name}"
                examples += [
                    (dual_notice, label, is_held_out),
                    (dual_notice, second_label, is_held_out),
                ]
        examples += [(text, label, False) for text in texts if text in headings] * 10
    texts, labels, held_out = zip(*examples)
    return list(texts), np.array(labels), np.array(held_out)


def _feature_values(offsets: np.ndarray) -> np.ndarray:
    """Return the per-paragraph scale factor that L2-normalizes its binary feature vector."""
    return np.diff(offsets).clip(1)[:, None] ** -0.5


def _sparse_logits(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    has_features = np.diff(offsets) > 0
    sums[has_features] = np.add.reduceat(weights[features], offsets[:-1][has_features])
    return sums * _feature_values(offsets)


def _fit_logistic_regression(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    train_idx: np.ndarray,
    shape: tuple,
) -> Weights:
    def compute_gradients(params: Weights, sample_idx: np.ndarray) -> Weights:
        batch = train_idx[sample_idx]
        sizes = offsets[batch + 1] - offsets[batch]
        feature_ids = features[concat_ranges(offsets[batch], sizes)]
        batch_offsets = sizes_to_offsets(sizes)
        errors = softmax(
            _sparse_logits(params["weights"], feature_ids, batch_offsets)
            + params["bias"]
        )
        errors[range(len(batch)), labels[batch]] -= 1
        grad = np.zeros(shape, np.float32)
        np.add.at(
            grad,
            feature_ids,
            np.repeat(errors * _feature_values(batch_offsets), sizes, axis=0).astype(
                np.float32
            ),
        )
        return {"weights": grad, "bias": errors.sum(axis=0)}

    init_params = {"weights": np.zeros(shape, np.float32), "bias": np.zeros(shape[1])}
    return fit_adamw(
        init_params,
        compute_gradients,
        len(train_idx),
        steps=500,
        rate=0.2,
        decay=0.001,
        batch_size=128,
    )
