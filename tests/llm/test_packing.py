import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postlens.llm import queries
from postlens.llm.model_files import read_model, tokenizer_path
from postlens.llm.packing import assemble_sequences, pack
from postlens.llm.packing_plan import (
    solve_configuration_lp,
    plan_packing,
    build_size_classes,
)
from postlens.llm.token_pieces import WordEncoder, token_pieces
from postlens.sources.tables import literal_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\u0085",
    "\x1c",
    "a",
    "Zed",
    "é",
    "'s",
    "'",
    "42",
    "!",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder() -> WordEncoder:
    return WordEncoder(read_model(tokenizer_path(queries.BYTE_TOKENIZER)).decode())


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that ``(sequence, offset, length)`` placements are contiguous and within capacity; count the sequences."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(lengths: list[int], capacity: int, groups: int) -> int:
    placements = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_packing(Counter(lengths), capacity, groups)
        for i in range(run.stop_rank - run.first_rank)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    return validate_and_count_sequences(placements, capacity)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))

    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        WordEncoder(read_model(tokenizer_path("word_bpe_49k.json")).decode())


def test_size_classes_round_up_lengths_in_equal_count_groups():
    classes = build_size_classes({90: 1, 80: 1, 70: 5, 60: 1, 50: 4}, groups=4)

    assert {size: list(members) for size, members in classes.items()} == {
        90: [(90, 1), (80, 1), (70, 1)],
        70: [(70, 4), (60, 1), (50, 1)],
        50: [(50, 3)],
    }


def test_configuration_lp_meets_demand_with_minimum_sequences():
    configurations, amounts = solve_configuration_lp(
        np.array([45, 36, 31, 14]), np.array([97, 610, 395, 211]), 100
    )

    assert amounts @ configurations == pytest.approx([97, 610, 395, 211])
    assert amounts.sum() == pytest.approx(452.25)


def test_plan_is_optimal_when_best_fit_is_suboptimal():
    assert count_planned_sequences([40] * 600 + [30] * 1200, 100, groups=3) == 600


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40)), st.integers(1, 20))
def test_plan_assigns_each_piece_exactly_once(histogram, groups):
    count_planned_sequences(list(Counter(histogram).elements()), 64, groups)


def test_large_corpus_plan_is_near_lower_bound():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 100_000).astype(int) % 2048 + 1
    ).tolist()

    assert (
        count_planned_sequences(lengths, 2048, groups=256)
        <= 1.004 * sum(lengths) / 2048
    )


def test_packed_sequences_round_trip_edge_case_documents(spark, tokenizer):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, " a" * 63),
        (8, " a" * 64),
        (9, " a" * 127),
        (None, "no id"),
    ]
    input_rows += [(10, random_text(0, 9))] * 3
    docs = with_extra_columns(
        literal_table(spark, DOCUMENT_SCHEMA, input_rows), "pieces", "length", "ids"
    )
    pieces = token_pieces(docs, tokenizer_path(queries.BYTE_TOKENIZER), 64, 0)

    packed = pack(
        with_extra_columns(pieces, "row", "place", "salt", "rank", "offset"), 64
    )

    doc_pieces = defaultdict(dict)
    for sequence in assemble_sequences(packed).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        for span in sequence.documents:
            doc_pieces[span.doc_id][span.piece] = ids[
                span.offset : span.offset + span.length
            ]
    for doc_id, text in input_rows:
        ids = [
            token for _, piece in sorted(doc_pieces[doc_id].items()) for token in piece
        ]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert [
        [len(piece) for _, piece in sorted(doc_pieces[i].items())] for i in (7, 8, 9)
    ] == [[64], [1, 64], [64, 64]]
    assert (
        packed.filter("doc_id = 10 AND place = 'place' AND row = 'row'")
        .distinct()
        .count()
        == 3
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 64"):
        pack(
            literal_table(
                spark, "doc_id long, piece int, length long", [(1, 0, length)]
            ),
            64,
        )


def test_query_packs_all_tokens_with_low_padding(spark, tables, tokenizer):
    expected = []
    for doc in read_table_rows(tables, "documents"):
        ids = np.array(
            tokenizer.encode(doc["text"], add_special_tokens=False).ids + [0], "<u4"
        )
        for piece, stop in enumerate(sorted(range(len(ids), 0, -2048))):
            start = max(stop - 2048, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(ids[start:stop].tobytes()),
                )
            )

    packed = queries.packed_sequences(spark, tables).collect()

    assert sorted_rows(row[:5] for row in packed) == sorted_rows(expected)
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed], 2048
    )
    assert num_sequences <= 1.01 * math.ceil(sum(row.length for row in packed) / 2048)


def brute_force_min_sequences(lengths: list[int], capacity: int) -> int:
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*loads[:i], load + length, *loads[i + 1 :]]))
            for loads in packings
            for i, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def test_small_plans_almost_always_match_brute_force_optimum():
    cases = np.random.default_rng(0).integers(10, 70, (100, 8)).tolist()

    excess = Counter(
        count_planned_sequences(lengths, 100, 8)
        - brute_force_min_sequences(lengths, 100)
        for lengths in cases
    )

    assert excess.keys() <= {0, 1} and excess[0] >= 98
