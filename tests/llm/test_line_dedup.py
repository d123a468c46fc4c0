import math
import random
import re
from collections import Counter, defaultdict

import pytest

from postlens.llm import queries
from postlens.llm.line_dedup import (
    MAX_COINCIDENCE,
    MIN_LIFT,
    MIN_RATE,
    UNSEEN_WORDS,
    LineDedup,
)
from postlens.sources.tables import literal_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
    words_of,
)
from tests.support import executed_plan

LEGAL_BOILERPLATE = random_text("legal", 49)
DUPLICATED_TEXT = f"{random_text('copied', 12)}\n{random_text('again', 7)}"
EXTRA_COLUMNS = "line", "lines", "tokens", "leaf", "facts", "fields", "version"


def page(number: int) -> list[tuple[str, str | None]]:
    """Build a synthetic page as (line, expected template) pairs, with None for lines that should be kept."""
    name = random_text(("name", number), 1)
    return [
        ("Skip  to\tcontent\r" if number % 2 else "Skip to content", "Skip to content"),
        (random_text(number, 30), None),
        ("", None),
        (f"It was {random_text(('start', number), 6)}", None),
        (
            f"Posted by {name} in the forum at 12:{number:02}",
            "Posted by <*> in the forum at <*>",
        ),
        (f"{number} comments", "<*> comments"),
        (f"{number} {number * 7}", None),
        (f"{LEGAL_BOILERPLATE} {name}", f"{LEGAL_BOILERPLATE} <*>"),
        ("Only four pages say this" if number < 4 else name, None),
    ]


def reference_template_tree(texts: set[str]) -> dict[tuple[str, int], str]:
    """Return the template of each line that should be dropped, keyed by (document text, line number)."""
    leaves = defaultdict(lambda: defaultdict(list))
    dropped = {}
    for text in texts:
        for line_no, line in enumerate(text.split("\n")):
            tokens = tuple(
                "<*>" if re.search("[0-9]", token) else token
                for token in words_of(line)
            )
            if set(tokens) - {"<*>"}:
                leaves[len(tokens), tokens[:2]][tokens].append((text, line_no))

    def count_distinct_docs(occurrences: list) -> int:
        return len({text for text, _ in occurrences})

    def count_token_support(leaf: dict) -> Counter:
        counts = (
            Counter(
                dict.fromkeys(enumerate(tokens[2:]), count_distinct_docs(occurrences))
            )
            for tokens, occurrences in leaf.items()
        )
        return sum(counts, Counter())

    def filter_candidates(leaf: dict) -> dict:
        support = count_token_support(leaf)
        return {
            line: leaf[line]
            for line in leaf
            if any(support[field] >= 5 for field in enumerate(line[2:7]))
        }

    candidate_leaves = [
        (len(leaf), filter_candidates(leaf))
        for leaf in leaves.values()
        if len(leaf) > 1
    ]
    word_counts = Counter(
        token for _, leaf in candidate_leaves for tokens in leaf for token in tokens[2:]
    )
    word_rates = {
        word: max(count / (word_counts.total() + UNSEEN_WORDS), MIN_RATE)
        for word, count in word_counts.items()
    }
    for tokens, occurrences in (
        line for leaf in leaves.values() for line in leaf.items()
    ):
        dropped |= dict.fromkeys(
            occurrences if count_distinct_docs(occurrences) >= 5 else (),
            " ".join(tokens),
        )
    for leaf_size, leaf in candidate_leaves:
        support, templates = count_token_support(leaf), defaultdict(list)
        for tokens, occurrences in leaf.items():
            token_freqs = [support[field] for field in enumerate(tokens[2:])]
            if (
                median_freq := sorted(token_freqs)[-math.ceil(len(token_freqs) / 2)]
            ) >= 5:
                fields = (
                    token if freq >= max(5, median_freq / 2) else None
                    for token, freq in zip(tokens[2:], token_freqs)
                )
                templates[(*tokens[:2], *fields)] += occurrences
        for template, occurrences in templates.items():
            expected = leaf_size * math.prod(
                word_rates[token] for token in template[2:] if token
            )
            observed = count_distinct_docs(occurrences)
            if observed >= max(5, MIN_LIFT * expected) and "vvvvv" not in "".join(
                "c" if t else "v" for t in template
            ):
                if (math.e * expected / (observed - 1)) ** (
                    observed - 1
                ) <= MAX_COINCIDENCE:
                    dropped |= dict.fromkeys(
                        occurrences, " ".join(token or "<*>" for token in template)
                    )
    return dropped


def collect_dropped_lines(spark, texts: list[str]) -> dict[tuple[str, int], str]:
    cleaned = (
        LineDedup()
        .apply(documents(spark, texts))
        .select("doc_id", "dropped_lines")
        .collect()
    )
    return {
        (texts[doc_id], line.line_no): line.template
        for doc_id, lines in cleaned
        for line in lines
    }


@pytest.fixture(scope="module")
def cleaned(spark):
    input_rows = [
        (doc_id, "\n".join(line for line, _ in page(doc_id))) for doc_id in range(8)
    ]
    input_rows += (
        [(doc_id, DUPLICATED_TEXT) for doc_id in range(10, 20)]
        + [(10, DUPLICATED_TEXT)] * 5
        + list(enumerate(EDGE_CASE_TEXTS, 30))
    )
    input_rows += [
        (40, "A refrain\n" * 5000),
        (41, "Skip to content\n" * 4999 + "7 comments"),
        (None, "Hi\n9 comments"),
    ]
    return LineDedup().apply(
        with_extra_columns(
            literal_table(spark, DOCUMENT_SCHEMA, input_rows),
            *EXTRA_COLUMNS,
            "dropped_lines",
        )
    )


@pytest.fixture(scope="module")
def by_id(cleaned):
    return {row.doc_id: row for row in cleaned.collect()}


def test_drops_recurring_templates_and_keeps_prose(by_id):
    for doc_id in range(8):
        lines = page(doc_id)
        assert by_id[doc_id].text == "\n".join(
            line for line, template in lines if not template
        )
        assert [
            (line.line_no, line.template) for line in by_id[doc_id].dropped_lines
        ] == [
            (line_no, template)
            for line_no, (_, template) in enumerate(lines)
            if template
        ]
    assert [line.documents for line in by_id[0].dropped_lines] == [9, 8, 10, 8]


def test_duplicate_docs_and_repeated_lines_within_a_doc_count_once(by_id):
    assert {by_id[doc_id].text for doc_id in range(10, 20)} == {DUPLICATED_TEXT}
    assert by_id[40].dropped_lines == []


def test_keep_first_preserves_template_in_first_doc_and_its_duplicates(spark):
    texts = [
        f"{DUPLICATED_TEXT}\n{suffix}" for suffix in ("a", "b", "c", "d", "e", "a")
    ]

    result = (
        LineDedup(keep_first=True)
        .apply(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.text for row in result] == [texts[0], "b", "c", "d", "e", texts[0]]


def test_handles_edge_case_rows_and_preserves_extra_columns(cleaned, by_id):
    assert [by_id[doc_id].text for doc_id in range(30, 36)] == EDGE_CASE_TEXTS
    assert (by_id[41].text, len(by_id[41].dropped_lines), by_id[None].text) == (
        "",
        5000,
        "Hi",
    )
    assert tuple(by_id[0][name] for name in EXTRA_COLUMNS) == EXTRA_COLUMNS
    assert cleaned.count() == 32


def test_physical_plan_has_no_python_udfs(cleaned):
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas")
        if operator in executed_plan(cleaned)
    ]


def test_drops_templates_of_any_length_and_keeps_partially_unique_paragraphs(spark):
    def make_templated_line(length: int, seed: int) -> str:
        constants = random_text(length, length).split()
        variables = random_text((length, seed), length).split()
        return " ".join(
            variables[i] if i % 3 == 2 else constants[i] for i in range(length)
        )

    templated = [
        make_templated_line(length, seed)
        for length in (5, 18, 19, 66, 2000)
        for seed in range(10)
    ]
    partially_unique = [
        f"{random_text('shared', 162)} {random_text(seed, num_unique)}"
        for num_unique in (5, 160)
        for seed in range(5)
    ]

    dropped = collect_dropped_lines(spark, templated + partially_unique)

    assert dropped.keys() == {(text, 0) for text in templated}
    assert dropped == reference_template_tree({*templated, *partially_unique})


def test_keeps_distinct_lines_that_share_frequent_words_by_chance(spark):
    rng = random.Random(0)
    vocabulary = random_text("vocabulary", 300).split()
    sampled_words = iter(
        rng.choices(vocabulary, [rank**-1.2 for rank in range(1, 301)], k=6 * 200_000)
    )
    lines = sorted({" ".join(words) for words in zip(*[sampled_words] * 6)})

    assert (
        collect_dropped_lines(
            spark, ["\n".join(lines[start::5000]) for start in range(5000)]
        )
        == {}
    )


def test_query_matches_reference_template_tree(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}
    doc_freqs = Counter(
        line for text in set(texts.values()) for line in set(text.split("\n"))
    )
    expected = reference_template_tree(set(texts.values()))

    for row in queries.boilerplate_lines(spark, tables).collect():
        text, dropped = texts.pop(row.doc_id), {
            line.line_no: line.template for line in row.dropped_lines
        }
        lines = text.split("\n")
        assert row.text == "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in dropped
        )
        assert dropped.keys() >= {
            line_no
            for line_no, line in enumerate(lines)
            if line.strip() and doc_freqs[line] >= 5
        }
        assert dropped == {
            line_no: expected[text, line_no]
            for line_no in range(len(lines))
            if (text, line_no) in expected
        }

    assert not texts
