"""Detect near-duplicate documents using SimHash fingerprints and bit-sliced Hamming comparison.

Fingerprints within the Hamming radius agree on some blocks of bits, so only those sharing such a blocking key are
compared (Manku, Jain and Das Sarma, 2007). Fingerprints are deduplicated first, and hot keys are split into tiles.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from postlens.llm.batches import column, map_texts, sizes_to_offsets, concat_ranges
from postlens.llm.bit_planes import BITS, find_hamming_pairs, pack_bits, unpack_bits
from postlens.llm.components import connected_components, merge_components
from postlens.llm.frames import (
    DOC_KEY_COLUMNS,
    MAX_ID,
    identity,
    split_affected_docs,
    unique_column_name,
)
from postlens.llm.hot_keys import salted_join
from postlens.llm.words import Words, ascii_lower
from postlens.sources.workspace import Workspace, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE = 2048

_SEED = 42
_MAX_KEY_BLOCKS = 4


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile: int = TILE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``kept`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the smallest id in
    the connected component, and ``kept`` flags that document. ``tile`` bounds the work per task and does not affect
    the result.

    Null or blank text has fingerprint zero and is matched like any other. Duplicate rows get identical results. Rows
    with a null id are matched as usual, and a group of only such rows has a null ``component_id``. Other columns are
    ignored. Every shingle contributes regardless of text length, tied bits are 0, and empty input returns no rows.
    """
    return _assign_groups(docs, shingle_words, max_distance, tile).select(
        nullif(col("doc_id"), lit(MAX_ID)).alias("doc_id"),
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        nullif(col("keeper.doc_id"), lit(MAX_ID)).alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` group, the one with the smallest id, with all its columns.

    Ties on id and text are broken by sorting on the other columns cast to a string, regardless of input row order.
    """
    *key_cols, tiebreaker_col, rank_col = (
        unique_column_name(docs, name) for name in (*DOC_KEY_COLUMNS, "rest", "place")
    )
    doc_counts = (
        _assign_groups(docs, shingle_words, max_distance, TILE)
        .groupBy(*DOC_KEY_COLUMNS, "kept")
        .count()
    )
    duplicates = materialize(
        doc_counts.filter(~col("kept") | (col("count") > 1)), "near-duplicates"
    )
    affected, unaffected = split_affected_docs(docs, duplicates)
    # Each task deduplicates locally before the single shuffle shared by this window and the join.
    other_columns = struct("*").dropFields("text").cast("string")
    keyed = affected.withColumns(
        {**dict(zip(key_cols, identity())), tiebreaker_col: other_columns}
    )
    ranked = keyed.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*key_cols).orderBy(tiebreaker_col)),
    )
    deduplicated = ranked.filter(col(rank_col) == 1).drop(tiebreaker_col, rank_col)
    dropped_keys = (
        duplicates.filter(~col("kept")).select(*DOC_KEY_COLUMNS).toDF(*key_cols)
    )
    return (
        deduplicated.join(dropped_keys, key_cols, "anti")
        .drop(*key_cols)
        .union(unaffected)
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    Repeated shingles count each time. ASCII letters are lowercased, a shingle's words are joined by a single space,
    and a text shorter than ``shingle_words`` forms one shingle.
    """
    return map_texts(partial(_fingerprints, shingle_words=shingle_words), "long", text)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts)
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    normalized = np.full(offsets[-1], ord(" "), np.uint8)
    normalized[is_word_byte] = ascii_lower(words.data)[words.inside]

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    spans = zip(
        offsets[first_words].tolist(),
        (offsets[first_words + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    buffer = normalized.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(buffer[start:stop], _SEED) for start, stop in spans], "<u8"
    )

    # Counting the values of each byte is far cheaper than counting each bit.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    byte_to_bits = unpack_bits(np.arange(256))[:, :8].astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        pack_bits(2 * np.hstack(bit_counts) > shingle_counts[:, None])
        .ravel()
        .view("<i8")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, tile: int
) -> DataFrame:
    if shingle_words < 1 or tile < 1 or not 0 <= max_distance <= BITS // 4:
        raise ValueError(
            f"shingle_words and tile must be positive, and max_distance from 0 to {BITS // 4}"
        )
    with Workspace(docs.sparkSession, "simhash") as workspace:
        fingerprints = workspace.store(
            docs.select(*identity(), simhash(col("text"), shingle_words).alias("bits"))
        )
        nodes = workspace.store(
            fingerprints.groupBy("bits").agg(
                F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
            )
        )
        roots = connected_components(
            build_hamming_edges(nodes.select("bits"), max_distance, tile, workspace),
            workspace,
        )
        components = workspace.store(
            nodes.join(roots.toDF("bits", "root"), "bits", "left").withColumn(
                "root", coalesce("root", "bits")
            )
        )
        canonical_docs = workspace.store(
            components.groupBy("root").agg(F.min("first").alias("keeper"))
        )
        canonical_lookup = workspace.store(
            salted_join(
                components.select("bits", "root"), canonical_docs, "root", workspace
            ).drop("root")
        )
        members = salted_join(fingerprints, canonical_lookup, "bits", workspace)
        is_canonical = struct(*DOC_KEY_COLUMNS) == col("keeper")
        return materialize(
            members.select(
                *DOC_KEY_COLUMNS, "bits", "keeper", is_canonical.alias("kept")
            ),
            "simhash-groups",
        )


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, tile: int, workspace: Workspace
) -> DataFrame:
    """Build ``(node, other)`` edges between the distinct fingerprints in ``bits``.

    The edges yield the same connected components as the full set of pairs within ``radius``.
    """
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in key_masks(fingerprints.count(), radius, tile)
        )
    )
    keyed = fingerprints.select("bits", explode(masks).alias("mask")).select(
        "bits", xxhash64("mask", col("bits").bitwiseAND(col("mask"))).alias("key")
    )
    tile_counts = keyed.groupBy("key").agg(ceil(count("*") / tile).alias("tiles"))
    hot_keys = workspace.store(tile_counts.filter(col("tiles") > 1))

    # Each pair of a hot key's tiles is compared in its own cell, which also covers the pairs within each tile.
    num_tiles = coalesce("tiles", lit(1))
    own_tile = pmod(xxhash64("bits"), num_tiles)
    other_tile = col("other")
    cells = (
        salted_join(keyed, hot_keys, "key", workspace, "left")
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .filter((own_tile != other_tile) | (num_tiles == 1))
        .select(
            xxhash64(
                "key", least(own_tile, other_tile), greatest(own_tile, other_tile)
            ).alias("cell"),
            "bits",
        )
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(
        partial(_spanning_edges, radius=radius), "node long, other long"
    )


def key_masks(num_fingerprints: int, radius: int, tile: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Keys use just enough blocks for ``num_fingerprints`` uniformly distributed fingerprints to fit one tile per key.
    Each block takes every n-th bit, so any run of bit planes can contain differences and comparisons can exit early.
    """
    key_blocks = 1
    while key_blocks < _MAX_KEY_BLOCKS and num_fingerprints > tile * 2 ** (
        BITS * key_blocks // (radius + key_blocks)
    ):
        key_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, BITS, radius + key_blocks))
        for block in range(radius + key_blocks)
    ]
    return (
        np.array([sum(key) for key in combinations(blocks, key_blocks)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_cell(batches):
        cells = column(batch, "cell")
        bits = column(batch, "bits")
        roots = np.arange(len(bits))
        for left, right in find_hamming_pairs(
            bits.view(np.uint64), np.searchsorted(cells, cells, "right"), radius
        ):
            roots = merge_components(roots, left, right)
        is_non_root = bits != bits[roots]
        yield pa.record_batch(
            {"node": bits[is_non_root], "other": bits[roots[is_non_root]]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        cells = column(combined, "cell")
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        carryover = [combined[last_cell_start:]]
        if last_cell_start:
            yield combined[:last_cell_start]
    yield from carryover
