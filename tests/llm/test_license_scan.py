import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from postlens.llm import queries
from postlens.llm.license_scan import LicenseScanner, NgramFeatures, built_in_templates
from postlens.llm.license_wordings import LICENSE_SPELLINGS
from postlens.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
)

# Synthetic license notices and hard negatives. None of them is a built-in template.
NOTICES = {
    "This library is made available under the MIT license, see the LICENSE file.": [
        "MIT"
    ],
    "# This file is distributed under the GNU Lesser\n# General Public License, version 2.1 or later.": [
        "LGPL"
    ],
    "You can redistribute it under the terms of the GNU General Public License as published by its authors.": [
        "GPL"
    ],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL"],
    "All photos are licensed under CC BY-SA 4.0 unless noted.": ["CC-BY-SA"],
    "Our figures are licensed under CC BY 4.0.": ["CC-BY"],
    "© 2020 Example Ltd. ALL RIGHTS RESERVED.\nThe code is released under the BSD 3-Clause License.": [
        "BSD",
        "proprietary",
    ],
    "This work is licensed under the Imaginary Widget License, version 3.": [],
    "Honestly, I have never read the MIT License to the end.": [],
    "This project is MIT licensed.": ["MIT"],
    "Dual licensed under the MIT License and the GNU GPL.": ["GPL", "MIT"],
    "# The MIT Licence (MIT)": ["MIT"],
    "Creative Commons Legal Code\n\nCC0 1.0 Universal": ["public-domain"],
    "This code is not released under the MIT License.": [],
    "The MIT campus is large.": [],
    "Er kam mit dem Zug.": [],
    "He lost his driving license, and the public was told.": [],
}
CORPUS_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "All rights reserved.": "proprietary",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
}


@pytest.fixture(scope="module")
def scanner(spark, small_tables) -> LicenseScanner:
    return LicenseScanner.fit(read_table(spark, small_tables, "documents"))


def test_identifies_unseen_notices_and_rejects_hard_negatives(spark, scanner):
    assert {
        row.text: row.families
        for row in scanner.apply(documents(spark, NOTICES)).collect()
    } == NOTICES


def test_license_grant_takes_precedence_over_all_rights_reserved(spark, scanner):
    text = "All rights reserved.\n\nReleased under the BSD License.\n\nAll rights reserved."

    assert scanner.apply(documents(spark, [text])).first().family == "BSD"


def test_held_out_accuracy_exceeds_threshold(scanner):
    assert scanner.held_out_accuracy > 0.8


def test_features_are_ngrams_containing_vocabulary_words():
    featurizer = NgramFeatures({b"mit"}, ["an MIT licence", "MIT"])

    features, offsets = featurizer.of(
        ["an MIT licence", "Our MIT LICENSE!", "MIT", "nothing known", ""]
    )

    # The first two texts each have 2 unigrams, 3 bigrams and 4 trigrams; "MIT" has 1, 2 and 3.
    assert (
        offsets.tolist() == [0, 9, 18, 24, 24, 24]
        and features[:9].tolist() == features[9:18].tolist()
    )


def test_classifies_all_built_in_templates_correctly(scanner):
    for family, texts in built_in_templates().items():
        assert {
            scanner.classes[class_idx]
            for class_idx in scanner.probabilities(texts).argmax(axis=1)
        } == {family}


def test_non_license_text_is_unknown_with_high_confidence(scanner, tables):
    lines = [
        line
        for doc in read_table_rows(tables, "documents")
        for line in doc["text"].split("\n")
        if len(line) > 100
    ]

    assert scanner.probabilities(lines)[:, 0].mean() > 0.97


def test_locates_notice_at_end_of_long_text(spark, scanner):
    text = (
        ".\n".join(random_text(seed, 50) for seed in range(1000))
        + "\n\nReleased under the MIT License.\nMore."
    )

    (finding,) = scanner.apply(documents(spark, [text])).first().findings

    assert text[finding.start : finding.stop] == "Released under the MIT License."
    assert (finding.family, finding.confirmed, finding.similarity) == ("MIT", True, 1.0)


def test_edge_case_texts_have_no_license(spark, scanner):
    results = scanner.apply(
        with_extra_columns(
            documents(spark, EDGE_CASE_TEXTS * 2), "findings", "family", "fields"
        )
    ).collect()

    assert [
        (row.family, row.families, row.findings, row.fields) for row in results
    ] == [("unknown", [], [], "fields")] * 12


def test_fits_custom_templates_on_empty_corpus(spark):
    custom_scanner = LicenseScanner.fit(
        documents(spark, []), {"in-house": ["For use within Example Ltd only."]}
    )

    results_df = custom_scanner.apply(
        documents(
            spark, ["Note: for use within Example Ltd only!", "For use in the rain."]
        )
    )

    assert [row.family for row in results_df.collect()] == ["in-house", "unknown"]


def test_query_finds_all_corpus_notices_without_false_positives(spark, tables):
    expected = {
        doc["doc_id"]: sorted(
            family for notice, family in CORPUS_NOTICES.items() if notice in doc["text"]
        )
        for doc in read_table_rows(tables, "documents")
    }

    assert {
        row.doc_id: row.families
        for row in queries.document_licenses(spark, tables).collect()
    } == expected


def reference_words(text: str) -> list[str]:
    words = (
        word.decode()
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    )
    return [
        LICENSE_SPELLINGS[0] if word in LICENSE_SPELLINGS else word for word in words
    ]


def reference_ngrams(text: str, vocabulary: set[str]) -> set[tuple]:
    words = [
        "|",
        "|",
        *(word if word in vocabulary else "?" for word in reference_words(text)),
        "|",
        "|",
    ]
    ngrams = (
        tuple(words[start : start + n])
        for n in (1, 2, 3)
        for start in range(len(words) - n + 1)
    )
    return {ngram for ngram in ngrams if vocabulary.intersection(ngram)}


def plain_terms(text: str) -> set:
    words = reference_words(text)
    return {*words, *pairwise(words)}


def reference_probabilities(
    scanner: LicenseScanner, paragraph: str
) -> dict[str, float]:
    features, _ = scanner.features.of([paragraph])
    logits = (
        sum(scanner.weights[feature] for feature in features)
        / math.sqrt(len(features) or 1)
        + scanner.bias
    )
    return {
        label: math.exp(logit) / sum(map(math.exp, logits))
        for label, logit in zip(scanner.classes, logits)
    }


def test_pairwise_feature_overlap_matches_reference_ngrams():
    rng = random.Random(0)
    vocabulary = {"under", "the", "mit", LICENSE_SPELLINGS[0]}
    words = ["Under", "the", "MIT,", "licence", "license.", "cat", "café"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(60)]
    training_ngrams = set().union(
        *(reference_ngrams(text, vocabulary) for text in texts[:20])
    )

    features, offsets = NgramFeatures(
        {word.encode() for word in vocabulary}, texts[:20]
    ).of(texts)

    actual = [set(features[start:stop]) for start, stop in pairwise(offsets)]
    expected = [reference_ngrams(text, vocabulary) & training_ngrams for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_families_match_brute_force_template_comparison(spark, scanner):
    templates = {
        family: list(map(plain_terms, texts))
        for family, texts in built_in_templates().items()
    }
    family_freqs = Counter(
        term
        for family_templates in templates.values()
        for term in set().union(*family_templates)
    )

    def sum_weights(terms: set) -> float:
        return sum(family_freqs[term] ** -2 for term in terms)

    def match_families(paragraph: str) -> set[str]:
        probs = reference_probabilities(scanner, paragraph)
        terms = plain_terms(paragraph)
        candidates = [
            family
            for family in templates
            if probs["unknown"] <= 0.5 and probs[family] >= 0.01
        ]
        return {
            family
            for family in candidates
            if any(
                sum_weights(template & terms) >= 0.8 * sum_weights(template)
                for template in templates[family]
            )
        }

    paragraphs = [
        text
        for text in [*NOTICES, *CORPUS_NOTICES, random_text(0, 40), random_text(1, 300)]
        if "\n" not in text
    ]
    families = {paragraph: match_families(paragraph) for paragraph in paragraphs}
    samples = [random.Random(seed).sample(paragraphs, seed % 4) for seed in range(80)]

    results = scanner.apply(documents(spark, map("\n\n".join, samples))).collect()

    expected = {
        doc_id: sorted(set().union(*map(families.get, sample)))
        for doc_id, sample in enumerate(samples)
    }
    assert {row.doc_id: row.families for row in results} == expected and any(
        expected.values()
    )
