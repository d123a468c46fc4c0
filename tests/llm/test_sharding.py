import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from postlens.llm import queries, sharding
from postlens.llm.sharding import HistogramSort, find_corrupt_shards
from postlens.sources.tables import literal_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import executed_plan, rows

TEXTS = [random_text(seed, random.Random(seed).randint(1, 40)) for seed in range(3000)]


def assert_balanced(sharded: list, num_shards: int, tolerance: float = 0.001) -> None:
    slots, sizes = defaultdict(list), Counter()
    for row in sharded:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    mean_size = sizes.total() / num_shards
    max_deviation = max(tolerance * mean_size, *(row.size for row in sharded)) + 1
    assert set(slots) <= set(range(num_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert (
        max(abs(sizes[shard] - mean_size) for shard in range(num_shards))
        <= max_deviation
    )


def test_shards_match_reference_range_partitioning(spark):
    sharded = HistogramSort(7, tolerance=0, range_bytes=10_000).apply(
        documents(spark, TEXTS), key=-col("doc_id")
    )

    sizes = [len(text.encode()) + 1 for text in reversed(TEXTS)]
    offsets = [sum(sizes[:count]) for count in range(len(sizes) + 1)]
    bounds = [
        min(
            range(len(offsets)),
            key=lambda i: abs(offsets[i] - offsets[-1] * shard // 7),
        )
        for shard in range(8)
    ]
    expected = [
        (len(TEXTS) - 1 - i, sizes[i], shard, i - bounds[shard])
        for shard in range(7)
        for i in range(bounds[shard], bounds[shard + 1])
    ]
    assert sorted(
        map(tuple, sharded.select("doc_id", "size", "shard", "slot").collect())
    ) == sorted(expected)


def test_skewed_key_is_split_across_shards_and_partitions(spark):
    docs = documents(spark, TEXTS + [random_text("copied", 20)] * 1500)

    sharded = HistogramSort(8, range_bytes=20_000).apply(docs, key=xxhash64("text"))

    assert_balanced(sharded.collect(), 8)
    partition_sizes = [
        size for _, size in sharded.groupBy(spark_partition_id()).sum("size").collect()
    ]
    assert len(partition_sizes) > 16 and max(partition_sizes) <= 1.5 * 20_000


def test_shards_are_balanced_with_null_and_duplicate_ids(spark):
    docs = literal_table(
        spark,
        DOCUMENT_SCHEMA,
        [((i, None, 7)[i % 3], text) for i, text in enumerate(TEXTS)],
    )

    assert_balanced(HistogramSort(8).apply(docs).collect(), 8)


def test_small_key_groups_are_not_split_across_shards(spark):
    docs = documents(spark, TEXTS[:300] * 3 + [random_text("long", 500)])

    sharded = HistogramSort(5, tolerance=0).apply(docs, key=xxhash64("text")).collect()

    assert_balanced(sharded, 5, tolerance=0)
    assert len({(row.text, row.shard) for row in sharded}) == 301


def test_clustered_and_extreme_keys_converge_in_few_rounds(spark, monkeypatch):
    round_sizes, histogram = [], sharding._histogram
    monkeypatch.setattr(
        sharding,
        "_histogram",
        lambda *args: round_sizes.append(len(args[1])) or histogram(*args),
    )
    key = expr(
        f"CASE doc_id WHEN 0 THEN NULL WHEN 1 THEN {2**63 - 1} ELSE shiftleft(1L, int(doc_id % 60)) END"
    )

    sharded = (
        HistogramSort(16)
        .apply(documents(spark, TEXTS), key)
        .orderBy("shard", "slot")
        .collect()
    )

    assert_balanced(sharded, 16)
    assert (sharded[0].doc_id, sharded[-1].doc_id) == (0, 1)
    assert 2 < len(round_sizes) <= 12 and max(round_sizes) < 1200


def test_result_is_independent_of_input_partitioning(spark):
    docs = documents(spark, TEXTS[:500])
    sorter = HistogramSort(4)

    assert rows(sorter.apply(docs.coalesce(1))) == rows(
        sorter.apply(docs.repartition(11))
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        *[(9, "again")] * 3,
        (10, "é" * 2_000_000),
    ]
    extra_columns = "position", "range_no", "key", "a.b"
    docs = with_extra_columns(
        literal_table(spark, DOCUMENT_SCHEMA, input_rows), *extra_columns, "slot"
    )

    sharded = HistogramSort(16).apply(docs).collect()

    assert_balanced(sharded, 16)
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(input_rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in sharded)
    assert {tuple(row[name] for name in extra_columns) for row in sharded} == {
        extra_columns
    }
    assert HistogramSort(16).apply(docs.limit(0)).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = executed_plan(HistogramSort(4).apply(documents(spark, TEXTS[:50])))

    assert plan.count("Exchange") == 1
    assert not [
        operator for operator in ("Python", "Arrow", "Pandas") if operator in plan
    ]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    written = HistogramSort(3, range_bytes=10_000).write(
        documents(spark, TEXTS[:900]), str(tmp_path / "shards")
    )

    assert rows(written, "doc_id", "text") == rows(
        documents(spark, TEXTS[:900]), "doc_id", "text"
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_manifest_check_detects_modified_missing_and_unexpected_shards(spark, tmp_path):
    original_path = str(tmp_path / "shards")
    corrupt_path = str(tmp_path / "copy")
    written = HistogramSort(3).write(
        documents(spark, [*TEXTS[:90], None, ""]), original_path
    )
    # Simulate corruption: modify one text without changing its size, and renumber the last shard.
    corruptions = {
        "text": expr("if(shard = 0 AND slot = 0, upper(text), text)"),
        "shard": expr("shard * shard"),
    }
    written.withColumns(corruptions).write.partitionBy("shard").parquet(corrupt_path)
    spark.read.parquet(f"{original_path}/_manifest").write.parquet(
        f"{corrupt_path}/_manifest"
    )

    modified, missing, unexpected = (
        find_corrupt_shards(spark, corrupt_path).orderBy("shard").collect()
    )

    assert find_corrupt_shards(spark, original_path).collect() == []
    assert (modified.shard, modified.listed[:2]) == (0, modified.found[:2])
    assert (missing.shard, missing.found, unexpected.shard, unexpected.listed) == (
        2,
        None,
        4,
        None,
    )


def test_empty_corpus_write_passes_manifest_check(spark, tmp_path):
    assert (
        HistogramSort(3).write(documents(spark, []), str(tmp_path / "shards")).collect()
        == []
    )
    assert find_corrupt_shards(spark, str(tmp_path / "shards")).collect() == []


@pytest.mark.parametrize("settings", [(0,), (2**17,), (4, -1.0), (4, 0.1, 0)])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        HistogramSort(*settings)


def test_query_assigns_every_document_to_a_shard(spark, tables):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_table_rows(tables, "documents")
    }

    sharded = queries.balanced_shards(spark, tables).collect()

    assert_balanced(sharded, 16)
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in sharded
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
