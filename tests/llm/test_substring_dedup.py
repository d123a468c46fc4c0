import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from postlens.llm import queries
from postlens.llm.batches import sizes_to_offsets
from postlens.llm.fm_index import FMIndex, WaveletTree
from postlens.llm.frames import DOC_KEY_COLUMNS, identity
from postlens.llm.substring_dedup import SubstringDedup
from postlens.sources.tables import literal_table
from postlens.sources.workspace import Workspace
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_extra_columns,
    words_of,
)
from tests.support import assert_matches_sql, sorted_rows, rows

PASSAGES = st.lists(
    st.tuples(st.integers(0, 4), st.lists(st.integers(0, 2), min_size=1, max_size=30)),
    min_size=1,
)


def brute_force_deduplicate(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduped = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        duplicate_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduped.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
        seen.update(ngrams)
    return deduped


def flat(
    passages: list[tuple[int, list[int]]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_ids, symbols = zip(*passages)
    return (
        np.concatenate(symbols),
        sizes_to_offsets(list(map(len, symbols))),
        np.array(doc_ids),
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 10), min_size=1, max_size=200),
    st.integers(0, 10),
    st.data(),
)
def test_wavelet_tree_rank_and_range_minimum_queries(values, symbol, data):
    low = data.draw(st.integers(0, len(values) - 1))
    high = data.draw(st.integers(low + 1, len(values)))
    tree = WaveletTree(np.array(values), 11)
    bounds = np.array([[low], [high]])
    num_smaller = sum(value < symbol for value in values)

    assert tree.smallest(bounds)[0] == min(values[low:high])
    assert tree.sorted_range(np.array([symbol]), bounds).ravel().tolist() == [
        num_smaller + values[:bound].count(symbol) for bound in (low, high)
    ]


@settings(deadline=None)
@given(PASSAGES, PASSAGES)
def test_matching_statistics_return_longest_match_in_earlier_documents(
    indexed_passages, query_passages
):
    def get_longest_match_length(query_doc_id: int, suffix: list[int]) -> int:
        sources = [
            bytes(symbols)
            for doc_id, symbols in indexed_passages
            if doc_id < query_doc_id
        ]
        return sum(
            any(bytes(suffix[:length]) in source for source in sources)
            for length in range(1, len(suffix) + 1)
        )

    match_lengths = FMIndex(*flat(indexed_passages), alphabet=3).matching_statistics(
        *flat(query_passages)
    )

    assert match_lengths.tolist() == [
        get_longest_match_length(doc_id, symbols[i:])
        for doc_id, symbols in query_passages
        for i in range(len(symbols))
    ]


@pytest.mark.parametrize(
    "dedup", [SubstringDedup(), SubstringDedup(window=10, crowd=3, shard_bytes=3000)]
)
def test_dedup_matches_brute_force_with_many_duplicates_and_shared_passages(
    spark, dedup
):
    rng = random.Random(1)
    original = random_text("original", 700).split()
    shared_passage = random_text("common", 70)

    def make_near_duplicate() -> str:
        return " ".join(
            word if rng.random() > 0.01 else rng.choice("xy") for word in original
        )

    texts = (
        [make_near_duplicate() for _ in range(20)]
        + [" ".join(original)] * 10
        + EDGE_CASE_TEXTS
    )
    texts += [
        f"{random_text(seed, seed % 30)}\n{shared_passage}\t{random_text(seed % 7, 20)}"
        for seed in range(300)
    ]
    texts += [
        "echo " * 3000,
        "echo " * 50,
        "echo " * 49,
        "tick tock " * 400,
        "tock tick " * 30,
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(20)]
    rng.shuffle(texts)

    result = (
        dedup.apply(documents(spark, texts).repartition(5)).orderBy("doc_id").collect()
    )

    assert [words_of(row.text) for row in result] == brute_force_deduplicate(
        texts, dedup.window
    )
    assert [row.n_words for row in result] == [len(words_of(text)) for text in texts]
    assert all(row.n_words - row.n_removed == len(words_of(row.text)) for row in result)


def test_excerpts_of_one_long_text_do_not_skew_buckets(spark):
    words = random_text("long", 100_000).split()
    rng = random.Random(0)
    texts = [
        " ".join(words),
        *(
            " ".join(words[start : start + 80])
            for start in rng.sample(range(99_000), 2000)
        ),
    ]
    dedup = SubstringDedup()
    docs = documents(spark, texts)

    with Workspace(spark, "homes") as workspace:
        full_docs = docs.select(
            *identity(), lit(0).cast("long").alias("offset"), "text"
        )
        buckets = dedup._in_shards(
            dedup._passages(full_docs, DOC_KEY_COLUMNS, 10, workspace)
        ).groupBy("home")
        bucket_bytes = [
            size for _, size in buckets.agg(F.sum(octet_length("text"))).collect()
        ]
    result = dedup.apply(docs).orderBy("doc_id").collect()

    assert max(bucket_bytes) < sum(bucket_bytes) / 100
    assert [words_of(row.text) for row in result] == brute_force_deduplicate(texts, 50)


def test_index_uses_under_eleven_bytes_per_word():
    rng = np.random.default_rng(0)
    symbols = np.unique(
        (50_000 ** rng.random(300_000)).astype(int), return_inverse=True
    )[1]

    index = FMIndex(
        symbols,
        np.arange(0, 300_001, 200),
        np.arange(1500),
        alphabet=int(symbols.max()) + 1,
    )

    assert index.nbytes < 11 * len(symbols)


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    input_rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\na  b c\ny\tz a b c "),
        (2, "q r s q r s"),
        (None, "q r s t"),
        (3, None),
    ]
    extra_columns = "version", "offset", "facts", "fields", "spans"
    docs = with_extra_columns(
        literal_table(spark, DOCUMENT_SCHEMA, input_rows), *extra_columns, "n_words"
    )

    result = SubstringDedup(window=3).apply(docs)

    assert rows(result, "doc_id", "text", "n_words", "removed_spans") == sorted_rows(
        (
            doc_id,
            text,
            word_count,
            [Row(start=start, stop=stop) for start, stop in spans],
        )
        for doc_id, text, word_count, spans in [
            (1, "a b c", 3, []),
            (1, "a b c", 3, []),
            (2, "x\ny\tz", 9, [(1, 4), (6, 9)]),
            (2, "q r s q r s", 6, []),
            (None, "t", 4, [(0, 3)]),
            (3, None, 0, []),
        ]
    )
    assert set(rows(result, *extra_columns)) == {extra_columns}


def test_query_matches_reference_sql(spark, tables):
    result = queries.repeated_passages(spark, tables)

    assert_matches_sql(result, tables, queries.REPEATED_PASSAGES_SQL)
    assert result.filter("n_removed BETWEEN 1 AND n_words - 1").count() > 0
