"""Ranked lexical search: BM25 in integer arithmetic over a document-partitioned inverted index.

The index is a table of posting lists, with one row per term per **segment** of the corpus. A segment is a size-bounded
run of the documents read by one task, so indexing needs no shuffle and no posting list is longer than a segment, even
for a term that appears in every document. A search joins the posting lists with the query terms, repartitions them by
segment, and merges the top documents from all tasks. Term weights and length normalization use corpus-wide statistics.

Posting lists store raw term frequencies, and weights are computed at query time. The index can therefore be updated
incrementally, one numbered **batch** of documents at a time, and always ranks the same as a full rebuild.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from postlens.llm.batches import (
    column,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    key_run_slices,
    text_slices,
)
from postlens.llm.list_traversal import TopKCollector, PostingList, search_segment
from postlens.llm.words import Words, ascii_lower, between, text_bytes
from postlens.operators.history import union_tables
from postlens.operators.partitioning import broadcast_if_small
from postlens.operators.ranking import top_per_group
from postlens.sources.publishing import read_committed, overwrite_partitions
from postlens.sources.workspace import Workspace, materialize

# Terms are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"
# A segment id encodes the batch, the task and the segment's sequence number within that task.
MAX_BATCHES = 2**19
_TASKS_PER_BATCH = 2**24
_SEGMENTS_PER_TASK = 2**20
# Each segment has a null-term row that lists its documents. Posting lists reference them by position in that row.
_INDEX_SCHEMA = (
    "segment long, term string, holders int, places array<int>, counts array<int>, "
    "doc_ids array<long>, lengths array<long>"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1`` in tenths and ``b`` in percent. Scores are integers, so summation order does not matter."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie from 0 to 100"
            )

    def weight(self, doc_freq: Column, num_docs: int) -> Column:
        """Return the IDF, in thousandths, of a term that appears in ``doc_freq`` of ``num_docs`` documents."""
        return floor(1000 * ln((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def norms(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalization factor in percent, given corpus-wide document and term counts."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * num_docs) // total_terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(
        self, weights: np.ndarray, term_freqs: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Return each term's contribution to the score of a document that contains it ``term_freqs`` times."""
        return weights * (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted inverted index, holding the posting ``lists`` for every term in a corpus."""

    lists: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 16 * 2**20, batch: int = 0
    ) -> LexicalIndex:
        """Index documents in segments of about ``segment_bytes``. Longer texts are never split or truncated.

        Atomically overwrites the ``batch`` partition at ``path``, leaving other batches' files untouched. Reruns are
        therefore idempotent, and a batch can be deleted by indexing an empty DataFrame under its number.

        Every row with an id and at least one term is a document, so duplicate rows are counted and returned separately.
        Rows with a null id, a null text or no terms are ignored. Empty input produces an index that matches nothing.
        """
        if segment_bytes < 1 or not 0 <= batch < MAX_BATCHES:
            raise ValueError(
                f"segment_bytes must be positive, and batch must lie from 0 to {MAX_BATCHES - 1:,}"
            )
        texts = docs.select(col("doc_id").cast("long"), "text").dropna()
        postings = texts.mapInArrow(
            partial(_index_segments, segment_bytes=segment_bytes, number=batch),
            _INDEX_SCHEMA,
        )
        writer = (
            postings.withColumn("batch", lit(batch))
            .write.partitionBy("batch")
            .option("compression", "zstd")
        )
        overwrite_partitions(docs.sparkSession, writer, path, [f"batch={batch}"], {})
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LexicalIndex:
        """Load an existing index from ``path``."""
        return cls(read_committed(spark, spark.read.schema(_INDEX_SCHEMA), path))

    @cached_property
    def size(self) -> tuple[int, int]:
        """The number of documents and the total number of term occurrences."""
        doc_lengths = self.lists.select(explode("lengths").alias("length")).filter(
            col("length") > 0
        )
        num_docs, total_terms = doc_lengths.agg(count("*"), F.sum("length")).first()
        return num_docs, total_terms or 0

    def search(
        self,
        queries: DataFrame,
        k: int,
        ranking: Bm25 = Bm25(),
        short_share: float = 0.125,
        block_terms: int = 100_000,
    ) -> DataFrame:
        """Return each query's top ``k`` documents scoring above 0, as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        ``queries`` has an integer ``query_id`` and a ``text`` of any length, whose terms are weighted by frequency.
        Ranks start at 1, and ties go to the smaller id. Queries with a null id or no indexed terms return no results.
        Queries are deduplicated by id, keeping the text that sorts first.

        A posting list is considered short if it covers at most the fraction ``short_share`` of its segment. Queries are
        processed in blocks of about ``block_terms`` terms, with one pass over the index per block. Neither setting
        affects the result.
        """
        if k < 1 or block_terms < 1:
            raise ValueError("k and block_terms must be positive")
        search_partition = partial(
            _search_segments,
            k=k,
            ranking=ranking,
            size=self.size,
            short_share=short_share,
        )
        with Workspace(queries.sparkSession, "query-terms") as workspace:
            query_terms = workspace.store(_query_term_frequencies(queries))
            num_blocks = max(math.ceil(query_terms.count() / block_terms), 1)
            block_results = []
            for block in range(num_blocks):
                terms_in_block = query_terms.filter(
                    pmod(xxhash64("query_id"), lit(num_blocks)) == block
                )
                postings = self._lists_for(terms_in_block, ranking, workspace)
                block_results.append(
                    postings.mapInArrow(
                        search_partition, "query_id long, doc_id long, score long"
                    )
                )
            ranked = top_per_group(
                union_tables(*block_results), ["query_id"], [desc("score"), "doc_id"], k
            )
            return materialize(
                ranked.select(
                    "query_id", col("place").alias("rank"), "doc_id", "score"
                ),
                "ranking",
            )

    def _lists_for(
        self, terms: DataFrame, ranking: Bm25, workspace: Workspace
    ) -> DataFrame:
        """Return each segment's document row, followed by its posting lists for the query ``terms``.

        Each posting list includes the term's IDF as ``weight`` and the queries that contain the term as ``uses``.
        """
        uses = workspace.store(
            terms.groupBy("term").agg(
                collect_list(struct("query_id", "repeats")).alias("uses")
            )
        )
        weights = (
            self.lists.join(broadcast_if_small(uses).select("term"), "term", "semi")
            .groupBy("term")
            .agg(ranking.weight(F.sum("holders"), self.size[0]).alias("weight"))
        )
        postings = self.lists.join(
            broadcast_if_small(workspace.store(uses.join(weights, "term"))), "term"
        )
        segment_docs = self.lists.filter(col("term").isNull()).select(
            "segment", "doc_ids", "lengths"
        )
        combined = union_tables(
            segment_docs,
            postings.select("segment", "places", "counts", "weight", "uses"),
        )
        return combined.repartition("segment").sortWithinPartitions(
            "segment", col("weight").asc_nulls_first()
        )


def _query_term_frequencies(queries: DataFrame) -> DataFrame:
    texts = (
        queries.groupBy(col("query_id").cast("long").alias("query_id"))
        .agg(F.min("text").alias("text"))
        .dropna()
    )
    terms = regexp_extract_all(
        translate("text", _LOWER_CASE.upper(), _LOWER_CASE), lit(TERM_PATTERN), 0
    )
    exploded = texts.select("query_id", explode(terms).alias("term"))
    return exploded.groupBy("query_id", "term").agg(count("*").alias("repeats"))


def _index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int, number: int
) -> Iterator[pa.RecordBatch]:
    task_id = number * _TASKS_PER_BATCH + TaskContext.get().partitionId()
    segment_id = task_id * _SEGMENTS_PER_TASK
    chunks = []
    size = 0
    for rows in (
        batch[span]
        for batch in batches
        for span in text_slices(batch["text"], segment_bytes // 16 + 1)
    ):
        data, offsets = text_bytes(rows["text"])
        data = ascii_lower(data)
        words = Words.marked(
            data,
            offsets,
            between(data, "a", "z") | between(data, "0", "9") | (data > 0x7F),
        )
        chunks.append((column(rows, "doc_id"), words.counts, words.strings()))
        size += len(data) + 16 * len(rows)
        if size >= segment_bytes:
            yield _build_inverted_index(segment_id, *zip(*chunks))
            segment_id, chunks, size = segment_id + 1, [], 0
    if chunks:
        yield _build_inverted_index(segment_id, *zip(*chunks))
    pa.default_memory_pool().release_unused()


def _build_inverted_index(
    segment_id: int, doc_ids: tuple, lengths: tuple, terms: tuple
) -> pa.RecordBatch:
    """Build a segment's index rows from the document ids, lengths and terms of its chunks."""
    doc_ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    vocab = pa.concat_arrays(terms).dictionary_encode()
    occurrences = vocab.indices.to_numpy().astype(np.int64) * len(
        doc_ids
    ) + segment_ids(sizes_to_offsets(lengths))
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    doc_freqs = np.bincount(postings // len(doc_ids) + 1, minlength=1)
    posting_offsets = sizes_to_offsets(doc_freqs)
    doc_offsets = np.r_[0, np.full(len(doc_freqs), len(doc_ids))]
    return pa.record_batch(
        {
            "segment": np.full(len(doc_freqs), segment_id),
            "term": pa.concat_arrays(
                [pa.nulls(1, pa.binary()), vocab.dictionary.cast(pa.binary())]
            ).view(pa.string()),
            "holders": doc_freqs.astype(np.int32),
            "places": to_list_array(
                (postings % len(doc_ids)).astype(np.int32), posting_offsets
            ),
            "counts": to_list_array(term_freqs.astype(np.int32), posting_offsets),
            "doc_ids": to_list_array(doc_ids, doc_offsets),
            "lengths": to_list_array(lengths, doc_offsets),
        }
    )


def _search_segments(
    batches: Iterator[pa.RecordBatch],
    k: int,
    ranking: Bm25,
    size: tuple[int, int],
    short_share: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` documents across a task's segments, holding one segment in memory at a time."""
    collectors = defaultdict(partial(TopKCollector, k))
    chunks = (
        batch[run]
        for batch in batches
        for run in key_run_slices(column(batch, "segment"))
    )
    for _, segment_chunks in groupby(
        chunks, key=lambda chunk: chunk["segment"][0].as_py()
    ):
        rows = pa.concat_batches(list(segment_chunks))
        if len(rows) > 1:
            doc_ids = rows["doc_ids"][0].as_py()
            norms = ranking.norms(rows["lengths"][0].values.to_numpy(), *size)
            for query_id, query_postings in _group_postings_by_query(
                rows[1:], norms, ranking
            ).items():
                search_segment(
                    query_postings,
                    doc_ids,
                    int(short_share * len(doc_ids)),
                    collectors[query_id],
                )
    hits = [
        (query_id, -negated_id, score)
        for query_id, top in collectors.items()
        for score, negated_id in top.heap
    ]
    yield pa.record_batch(
        dict(
            zip(
                ("query_id", "doc_id", "score"),
                np.array(hits, np.int64).reshape(-1, 3).T,
            )
        )
    )


def _group_postings_by_query(
    rows: pa.RecordBatch, norms: np.ndarray, ranking: Bm25
) -> dict[int, list]:
    doc_idx, term_freqs = (
        rows[name].flatten().to_numpy().astype(np.int64)
        for name in ("places", "counts")
    )
    sizes = pc.list_value_length(rows["places"]).to_numpy()
    impacts = ranking.impacts(
        np.repeat(column(rows, "weight"), sizes), term_freqs, norms[doc_idx]
    )
    postings = [
        PostingList(doc_idx[start:end], impacts[start:end])
        for start, end in pairwise(sizes_to_offsets(sizes))
    ]
    query_ids, query_freqs = (
        values.to_numpy().tolist() for values in rows["uses"].flatten().flatten()
    )
    postings_by_query = defaultdict(list)
    for query_id, term_idx, query_freq in zip(
        query_ids, pc.list_parent_indices(rows["uses"]).to_numpy(), query_freqs
    ):
        postings_by_query[query_id].append((postings[term_idx], query_freq))
    return postings_by_query
