import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm import list_traversal, queries
from postlens.llm.lexical_search import MAX_BATCHES, TERM_PATTERN, Bm25, LexicalIndex
from postlens.llm.list_traversal import TopKCollector, PostingList, search_segment
from postlens.sources.tables import literal_table
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_extra_columns
from tests.support import assert_matches_sql, data_file_mtimes, sorted_rows, rows

QUERY_SCHEMA = "query_id long, text string"


def random_skewed_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(num_words))


# Synthetic corpus: skewed term frequencies, many duplicates with tied scores, a duplicate row, a null ID and a very long text.
DOCUMENTS = [
    *((doc_id, random_skewed_text(doc_id, 5 + doc_id % 60)) for doc_id in range(400)),
    *((doc_id, "Copied W1 page, ÉCOLE école") for doc_id in range(600, 400, -1)),
    *enumerate(EDGE_CASE_TEXTS, 700),
    *[(-5, "twice w2")] * 2,
    (None, "nameless w1"),
    (800, random_skewed_text(800, 200_000) + " finale"),
]
QUERIES = [
    *(
        (query_id, random_skewed_text(1000 + query_id, 1 + 2 * query_id))
        for query_id in range(20)
    ),
    *enumerate(EDGE_CASE_TEXTS, 30),
    *enumerate(
        [
            "copied COPIED page",
            "École",
            "ÉCOLE école",
            "twice",
            "nameless",
            "finale",
            "unheard_of",
        ],
        40,
    ),
    (50, random_skewed_text(50, 5000)),
]


def extract_terms(text: str | None) -> list[str]:
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def reference_bm25_ranking(
    docs: list[tuple], query_rows: list[tuple], k: int, k1: int = 8, b: int = 75
) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None and extract_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    total_terms = sum(tf.total() for _, tf in doc_terms)

    def score(tf: Counter, query_tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * len(doc_terms) // total_terms
        return sum(
            query_tf[term]
            * math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_tf.keys() & tf.keys()
        )

    results = []
    for query_id, text in query_rows:
        query_tf = Counter(extract_terms(text))
        top_k = sorted((-score(tf, query_tf), doc_id) for doc_id, tf in doc_terms)[:k]
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted_rows(results)


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    docs_df = with_extra_columns(
        literal_table(spark, DOCUMENT_SCHEMA, DOCUMENTS), "term", "segment", "score"
    ).repartition(3)
    index_path = str(tmp_path_factory.mktemp("index") / "lists")
    LexicalIndex.build(docs_df, index_path, segment_bytes=4000)
    return LexicalIndex.load(spark, index_path)


@pytest.mark.parametrize(
    "k, options", [(10, {}), (1, {"short_share": 0}), (700, {"block_terms": 100})]
)
def test_rankings_match_brute_force(spark, index, k, options):
    queries_df = literal_table(
        spark,
        QUERY_SCHEMA,
        [*QUERIES, QUERIES[3], (3, "zzz sorts later"), (None, "w1")],
    )

    results_df = index.search(
        with_extra_columns(queries_df, "term", "doc_id", "rank"), k, **options
    )

    assert rows(results_df) == reference_bm25_ranking(DOCUMENTS, QUERIES, k)


def test_search_uses_custom_bm25_parameters(spark, index):
    results_df = index.search(
        literal_table(spark, QUERY_SCHEMA, QUERIES[:5]),
        3,
        Bm25(k1_tenths=12, b_percent=40),
    )

    assert rows(results_df) == reference_bm25_ranking(
        DOCUMENTS, QUERIES[:5], 3, k1=12, b=40
    )


def test_adds_overwrites_and_deletes_batches_without_rewriting_others(spark, tmp_path):
    index_path = tmp_path / "index"
    queries_df = literal_table(spark, QUERY_SCHEMA, QUERIES[:6])
    batches = {0: DOCUMENTS[:60]}
    LexicalIndex.build(
        literal_table(spark, DOCUMENT_SCHEMA, batches[0]), str(index_path)
    )
    initial_mtimes = data_file_mtimes(index_path)

    for batch_id, docs in [
        (MAX_BATCHES - 1, DOCUMENTS[60:99]),
        (MAX_BATCHES - 1, DOCUMENTS[80:150]),
        (0, []),
    ]:
        assert initial_mtimes.items() <= data_file_mtimes(index_path).items()
        index = LexicalIndex.build(
            literal_table(spark, DOCUMENT_SCHEMA, docs), str(index_path), batch=batch_id
        )
        batches[batch_id] = docs
        assert rows(index.search(queries_df, 5)) == reference_bm25_ranking(
            sum(batches.values(), []), QUERIES[:6], 5
        )
    with pytest.raises(ValueError, match="batch must lie"):
        LexicalIndex.build(queries_df, str(index_path), batch=MAX_BATCHES)


def test_posting_list_length_is_bounded_by_segment_size(index):
    doc_counts = [row.holders for row in index.lists.filter("term = 'w1'").collect()]

    assert sum(doc_counts) > 550 and max(doc_counts) < 100


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "?!")]])
def test_corpus_without_terms_returns_no_results(spark, tmp_path, docs):
    index = LexicalIndex.build(
        literal_table(spark, DOCUMENT_SCHEMA, docs), str(tmp_path / "index")
    )

    assert index.size == (0, 0)
    assert (
        index.search(literal_table(spark, QUERY_SCHEMA, QUERIES[:2]), 5).collect() == []
    )


def test_empty_query_table_returns_no_results(spark, index):
    assert index.search(literal_table(spark, QUERY_SCHEMA, []), 5).collect() == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.integers(0, 19), st.integers(0, 5)), st.integers(1, 3)
        ),
        max_size=6,
    ),
    st.permutations(range(20)),
    st.integers(0, 10),
    st.integers(1, 6),
)
def test_pruning_preserves_exact_top_k_with_ties(terms, doc_ids, short_length, k):
    collector = TopKCollector(k)
    for start in (0, 10):
        posting_lists = []
        for impacts, query_tf in terms:
            postings = np.array(
                sorted(
                    entry for entry in impacts.items() if start <= entry[0] < start + 10
                ),
                int,
            )
            ordinals, impact_values = postings.reshape(-1, 2).T
            posting_lists.append(
                (PostingList(ordinals - start, impact_values), query_tf)
            )
        search_segment(
            posting_lists, doc_ids[start : start + 10], short_length, collector
        )

    scores = [
        sum(impacts.get(ordinal, 0) * query_tf for impacts, query_tf in terms)
        for ordinal in range(20)
    ]
    assert (
        sorted(collector.heap)
        == sorted((score, -doc_id) for score, doc_id in zip(scores, doc_ids) if score)[
            -k:
        ]
    )


def test_skips_most_entries_in_long_posting_lists(monkeypatch):
    seek_calls = []
    original_seek = list_traversal._PostingCursor.first_from
    monkeypatch.setattr(
        list_traversal._PostingCursor,
        "first_from",
        lambda *args: seek_calls.append(1) or original_seek(*args),
    )
    rng, posting_lists = np.random.default_rng(0), []
    for doc_freq in (9000, 8000, 6000, 4000, 300, 100, 30):
        impacts = (
            1000 * math.log(10_000 / doc_freq) * rng.uniform(0.5, 1, doc_freq)
        ).astype(int)
        posting_lists.append(
            (
                PostingList(
                    np.sort(rng.choice(10_000, doc_freq, replace=False)), impacts
                ),
                1,
            )
        )

    search_segment(posting_lists, range(10_000), 1000, TopKCollector(10))

    assert len(seek_calls) < 0.03 * 27_000


def test_query_matches_reference_sql(spark, tables):
    assert (
        assert_matches_sql(
            queries.benchmark_matches(spark, tables),
            tables,
            queries.BENCHMARK_MATCHES_SQL,
        )
        > 0
    )
