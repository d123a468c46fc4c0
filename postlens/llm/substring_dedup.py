"""Remove long passages that already occur in an earlier document, using per-shard FM-indexes.

Streaming every document through every shard would be quadratic, so the corpus is partitioned by content. A window's
**anchor** is its minimizer, the smallest hash among its word n-grams; equal windows have equal anchors. Passages whose
anchor occurs in multiple documents are extracted and partitioned by the anchor's **home**, a key identifying a block of
a few hundred words in the first document that contains it. A duplicate is therefore shuffled in few fragments, while
excerpts of one long text are spread over many keys. Each shard indexes passages from earlier documents and streams
those from later documents through the index. Anchors are used only for partitioning: every removal is based on the
index's matching statistics.

A hot anchor, with more than ``crowd`` occurrences, would skew its partition. For these, only the first document is
indexed, and the streamed passages are salted across many shards. This resolves nearly all of their windows. The rest
may still duplicate another streamed passage, so a second pass uses whole windows as anchors to find the first document
containing each. Only in that pass can a 64-bit hash collision cause a false negative. Collisions never cause false
positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postlens.llm.batches import (
    key_change_mask,
    column,
    map_texts,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    to_struct_array,
    text_slices,
)
from postlens.llm.fm_index import FMIndex
from postlens.llm.frames import (
    DOC_KEY_COLUMNS,
    identity,
    split_affected_docs,
    with_lookup_fields,
)
from postlens.llm.hot_keys import salted_join
from postlens.llm.words import Words, rolling_hashes
from postlens.sources.workspace import Workspace, materialize

# Maximum windows per passage. This bounds the number of search steps regardless of document length.
_PASSAGE_WINDOWS = 256
# Identifies a piece: a full text, or a fragment of one starting at word ``offset``.
_PIECE_KEY = [*DOC_KEY_COLUMNS, "offset"]
_PIECE_SCHEMA = "doc_id long, version long, offset long"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    ``crowd`` (the hot anchor threshold) and ``shard_bytes`` bound memory per task. Neither affects the result, with one
    exception: a window whose anchor has more than ``crowd`` occurrences is partitioned by its 64-bit hash, so a
    collision could cause a duplicate to be missed.
    """

    window: int = 50
    crowd: int = 256
    shard_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if min(self.window, self.crowd, self.shard_bytes) < 1:
            raise ValueError("window, crowd and shard_bytes must be positive")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return all rows with duplicate passages removed from ``text``.

        Adds ``n_words`` (the original word count), ``n_removed`` and ``removed_spans`` (word ranges).

        Windows are matched against the original input, and whitespace between remaining words is preserved. Null text
        stays null and has no words. Duplicates within one document, or among rows with the same id, are kept. Null ids
        sort last. Texts of any length are processed in full, and empty input returns no rows.
        """
        schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
        spans = self.repeated_spans(docs)
        return with_lookup_fields(
            docs,
            spans,
            lambda lookup: map_texts(
                _remove_spans, schema, col("text"), lookup["spans"]
            ),
        )

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return the key and duplicate word ranges of each document that repeats earlier text. Ranges may overlap."""
        spans = sort_array(collect_set(struct("start", "stop"))).alias("spans")
        with Workspace(docs.sparkSession, "substrings") as workspace:
            full_texts = docs.select(
                *identity(), lit(0).cast("long").alias("offset"), "text"
            )
            candidates = self._passages(
                full_texts, DOC_KEY_COLUMNS, max(self.window // 5, 1), workspace
            )
            matches = workspace.store(self._matches(candidates))

            hot_passages = candidates.filter(col("fewest_holders") > self.crowd).select(
                *_PIECE_KEY, "text"
            )
            partly_resolved = hot_passages.join(
                matches.groupBy(*_PIECE_KEY).agg(spans), _PIECE_KEY, "left"
            )
            second_pass_matches = self._matches(
                self._passages(partly_resolved, _PIECE_KEY, self.window, workspace)
            )
            return materialize(
                matches.union(second_pass_matches).groupBy(*DOC_KEY_COLUMNS).agg(spans),
                "repeated-spans",
            )

    def _matches(self, passages: DataFrame) -> DataFrame:
        return self._in_shards(passages).mapInArrow(
            self._search_shards, f"{_PIECE_SCHEMA}, start long, stop long"
        )

    def _passages(
        self,
        pieces: DataFrame,
        key_cols: list[str],
        anchor_words: int,
        workspace: Workspace,
    ) -> DataFrame:
        """Extract passages whose anchors occur in multiple documents, with partition key and indexed/streamed flags."""
        find_runs = partial(_anchor_runs, window=self.window, anchor_words=anchor_words)
        runs = workspace.store(
            pieces.mapInArrow(
                find_runs, f"{_PIECE_SCHEMA}, anchor long, start long, stop long"
            )
        )
        anchor_stats = runs.groupBy("anchor").agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            floor(
                min_by(col("offset") + col("start"), "doc_id") / _PASSAGE_WINDOWS
            ).alias("block"),
            count("*").alias("holders"),
        )
        shared_anchors = workspace.store(
            anchor_stats.filter(col("first_doc") < col("last_doc"))
        )

        is_first = col("doc_id") == col("first_doc")
        may_be_source = (col("doc_id") < col("last_doc")) & (
            col("holders") <= self.crowd
        )
        run = struct(
            "start",
            "stop",
            "holders",
            xxhash64("first_doc", "block").alias("home"),
            (is_first | may_be_source).alias("indexed"),
            (~is_first).alias("streamed"),
        )
        shared_runs = salted_join(runs, shared_anchors, "anchor", workspace)
        runs_by_piece = workspace.store(
            shared_runs.groupBy(*key_cols).agg(
                sort_array(collect_set(run)).alias("runs")
            )
        )
        schema = (
            f"{_PIECE_SCHEMA}, text string, home long, indexed boolean, streamed boolean, "
            "fewest_holders long, most_holders long"
        )
        with workspace.adopting():
            texts = split_affected_docs(
                pieces.select(*_PIECE_KEY, "text"), runs_by_piece
            )[0].dropDuplicates(key_cols)
        return workspace.store(
            texts.join(runs_by_piece, key_cols).mapInArrow(self._cut_passages, schema)
        )

    def _cut_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for pieces in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            runs = pa.RecordBatch.from_struct_array(pieces["runs"].flatten())
            piece_ids = segment_ids(
                sizes_to_offsets(pieces["runs"].value_lengths().to_numpy())
            )
            start, stop, partition_keys, counts = (
                column(runs, name) for name in ("start", "stop", "home", "holders")
            )
            is_boundary = key_change_mask(
                piece_ids,
                partition_keys,
                counts > self.crowd,
                start // _PASSAGE_WINDOWS,
            ) | (start != np.roll(stop, 1))
            first_runs = np.flatnonzero(is_boundary)

            words = Words.of(pieces["text"])
            word_offsets = words.offsets[piece_ids[first_runs]]
            byte_starts = words.starts[word_offsets + start[first_runs]]
            byte_ends = words.ends[
                word_offsets + np.maximum.reduceat(stop, first_runs) + self.window - 2
            ]
            texts = [
                words.data[begin:end].tobytes()
                for begin, end in zip(byte_starts, byte_ends)
            ]
            yield pa.record_batch(
                {
                    **{
                        name: column(pieces, name)[piece_ids[first_runs]]
                        for name in DOC_KEY_COLUMNS
                    },
                    "offset": column(pieces, "offset")[piece_ids[first_runs]]
                    + start[first_runs],
                    "text": pa.array(texts, pa.binary()).view(pa.string()),
                    "home": partition_keys[first_runs],
                    **{
                        role: np.logical_or.reduceat(column(runs, role), first_runs)
                        for role in ("indexed", "streamed")
                    },
                    "fewest_holders": np.minimum.reduceat(counts, first_runs),
                    "most_holders": np.maximum.reduceat(counts, first_runs),
                }
            )

    def _in_shards(self, passages: DataFrame) -> DataFrame:
        """Partition passages by ``home``, sorting indexed passages first within each key.

        Hot keys are salted: indexed passages go to every replica, and each of the others goes to one.
        """
        num_partitions = int(
            passages.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def count_replicas(count_col: str) -> Column:
            return least(ceil(col(count_col) / self.crowd), lit(num_partitions))

        all_salts = sequence(lit(0), count_replicas("most_holders") - 1)
        single_salt = array(
            pmod(xxhash64(*DOC_KEY_COLUMNS), count_replicas("fewest_holders"))
        )
        return (
            passages.withColumn(
                "copy", explode(when(col("indexed"), all_salts).otherwise(single_salt))
            )
            .select(
                *_PIECE_KEY,
                "text",
                xxhash64("home", "copy").alias("home"),
                "indexed",
                "streamed",
            )
            .repartition("home")
            .sortWithinPartitions("home", desc("indexed"))
        )

    def _search_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # A key's rows may span a shard boundary, so carry the last key's indexed passages into the next shard.
        carryover = []
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in text_slices(batch["text"], self.shard_bytes)
        ):
            shard = pa.concat_batches([*carryover, chunk])
            partition_keys = column(shard, "home")
            carryover = [
                shard.filter(
                    column(shard, "indexed") & (partition_keys == partition_keys[-1])
                )
            ]
            yield self._search(shard)

    def _search(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(shard["text"])
        encoded_words = words.strings().dictionary_encode()
        symbols = encoded_words.indices.to_numpy()
        doc_ids = column(shard, "doc_id")

        def select_passages(
            mask: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return (
                symbols[np.repeat(mask, words.counts)],
                sizes_to_offsets(words.counts[mask]),
                doc_ids[mask],
            )

        index = FMIndex(
            *select_passages(column(shard, "indexed")),
            alphabet=len(encoded_words.dictionary),
        )
        is_streamed = column(shard, "streamed")
        lengths = np.zeros(len(symbols), np.int64)
        lengths[np.repeat(is_streamed, words.counts)] = index.matching_statistics(
            *select_passages(is_streamed)
        )

        # Report only maximal matches, since a suffix of the previous match is redundant.
        positions = np.flatnonzero(
            (lengths >= self.window) & (lengths >= np.roll(lengths, 1))
        )
        row_ids = np.searchsorted(words.offsets, positions, "right") - 1
        start = column(shard, "offset")[row_ids] + positions - words.offsets[row_ids]
        match_keys = {name: column(shard, name)[row_ids] for name in _PIECE_KEY}
        return pa.record_batch(
            {**match_keys, "start": start, "stop": start + lengths[positions]}
        )


def _anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``[start, stop)`` runs of consecutive windows that share an anchor.

    If the pieces have a ``spans`` column of known duplicates, windows contained in one of those spans are skipped.
    """
    for pieces in (
        batch[rows] for batch in batches for rows in text_slices(batch["text"])
    ):
        words = Words.of(pieces["text"])
        window_counts = np.maximum(words.counts - window + 1, 0)
        positions, piece_ids = concat_ranges(
            words.offsets[:-1], window_counts
        ), segment_ids(sizes_to_offsets(window_counts))
        if "spans" in pieces.schema.names:
            is_unresolved = _unresolved_windows(pieces, window_counts, window)
            positions, piece_ids = positions[is_unresolved], piece_ids[is_unresolved]
        anchors = _sliding_minimum(
            rolling_hashes(words.hashes(), anchor_words), window - anchor_words + 1
        )[positions]
        start = positions - words.offsets[piece_ids]
        run_starts = np.flatnonzero(
            key_change_mask(
                anchors,
                piece_ids,
                start - np.arange(len(start)),
                start // _PASSAGE_WINDOWS,
            )
        )
        yield pa.record_batch(
            {
                **{
                    name: column(pieces, name)[piece_ids[run_starts]]
                    for name in _PIECE_KEY
                },
                "anchor": anchors[run_starts].view(np.int64),
                "start": start[run_starts],
                "stop": start[run_starts] + np.diff(run_starts, append=len(positions)),
            }
        )


def _unresolved_windows(
    pieces: pa.RecordBatch, window_counts: np.ndarray, window: int
) -> np.ndarray:
    piece_ids = segment_ids(
        sizes_to_offsets(pieces["spans"].value_lengths().fill_null(0))
    )
    window_offsets = sizes_to_offsets(window_counts)
    start, stop = (
        bound.to_numpy() - column(pieces, "offset")[piece_ids]
        for bound in pieces["spans"].flatten().flatten()
    )
    is_unresolved = np.ones(window_offsets[-1], bool)
    is_unresolved[
        concat_ranges(window_offsets[piece_ids] + start, stop - start - window + 1)
    ] = False
    return is_unresolved


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    output_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    merged_spans = [_merge_spans(row or []) for row in spans.to_pylist()]
    for row, row_spans in enumerate(merged_spans):
        if row_spans:
            word_slice = slice(words.offsets[row], words.offsets[row + 1])
            starts = np.append(
                words.starts[word_slice] - words.bounds[row], len(output_texts[row])
            )
            bounds = [0, *starts[np.ravel(row_spans)], len(output_texts[row])]
            text = b"".join(
                output_texts[row][begin:end]
                for begin, end in zip(bounds[::2], bounds[1::2])
            )
            output_texts[row] = text.rstrip() if bounds[-2] == bounds[-1] else text
    return to_struct_array(
        text=pa.array(output_texts, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=pa.array(
            [
                sum(stop - start for start, stop in row_spans)
                for row_spans in merged_spans
            ],
            pa.int64(),
        ),
        removed_spans=pa.array(merged_spans, _SPANS),
    )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["stop"])
        else:
            merged.append((span["start"], span["stop"]))
    return merged
