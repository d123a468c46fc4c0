from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from postlens.llm import queries
from postlens.llm.model_files import read_model, tokenizer_path
from postlens.llm.piece_vocabulary import PieceVocabulary
from postlens.llm.segmentation import PieceCodec, expand_segmentations
from postlens.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
)

SENTENCES = [
    "Hello world",
    "unbelievable results, again and again",
    "Größe über naïve Привет",
    "a",
    "the the the",
]


@pytest.fixture(scope="module")
def processor() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def codec(spark) -> PieceCodec:
    return PieceCodec(spark, tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary(read_model(tokenizer_path(queries.PIECE_MODEL)))


def brute_force_top_scores(
    processor, vocabulary, text: str, n_best: int
) -> list[float]:
    @cache
    def get_top_scores(suffix: str) -> list[float]:
        pieces = [
            (end, processor.piece_to_id(suffix[:end]))
            for end in range(1, len(suffix) + 1)
        ]
        totals = [
            vocabulary.scores[piece] + score
            for end, piece in pieces
            if piece
            for score in get_top_scores(suffix[end:])
        ]
        return sorted(totals, reverse=True)[:n_best] if suffix else [0.0]

    return get_top_scores(processor.normalize(text))


def collect_segmentations(encoded) -> dict[int, list]:
    segmentations = {}
    for row in expand_segmentations(encoded).orderBy("doc_id", "rank").collect():
        segmentations.setdefault(row.doc_id, []).append(row)
    return segmentations


def test_n_best_segmentations_match_brute_force_and_round_trip(
    spark, codec, processor, vocabulary
):
    texts = [
        *SENTENCES,
        "  runs   of spaces ",
        "ab" * 80,
        "theresthere" * 15,
        *(random_text(seed, 15) for seed in range(10)),
    ]

    segmentations = collect_segmentations(
        codec.encode(documents(spark, texts), n_best=9)
    )

    for doc_id, text in enumerate(texts):
        assert [row.score for row in segmentations[doc_id]] == brute_force_top_scores(
            processor, vocabulary, text, 9
        )
        assert len({tuple(row.ids) for row in segmentations[doc_id]}) == len(
            segmentations[doc_id]
        )
        for row in segmentations[doc_id]:
            assert (processor.decode(row.ids), vocabulary.scores[row.ids].sum()) == (
                text,
                row.score,
            )


def test_texts_without_spaces_are_split_into_short_words(vocabulary):
    data, bounds = vocabulary.prepare(
        pa.array([random_text(0, 5000).replace(" ", "\n"), "日本語の文章です。" * 500])
    )

    assert np.diff(vocabulary.word_edges(data, bounds)).max() <= 20


def test_edge_case_texts_round_trip(spark, codec):
    docs = with_extra_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "ids", "score", "fields", "segmentation"
    )

    segmentations = collect_segmentations(
        codec.encode(docs, n_best=3).withColumn("back", codec.decode(col("ids")))
    )

    assert [rows[0].back for rows in segmentations.values()] == [
        text or "" for text in EDGE_CASE_TEXTS * 2
    ]
    assert all(
        rows[0].lossless and rows[0].segmentation == "segmentation"
        for rows in segmentations.values()
    )
    assert [(row.rank, row.ids, row.score) for row in segmentations[0]] == [
        (1, [], 0.0)
    ]
    assert [row.ids for row in segmentations[4]] == [
        row.ids for row in segmentations[10]
    ]


def test_encode_handles_all_null_batch(spark, codec):
    assert codec.encode(documents(spark, [None]), n_best=1).select(
        "ids", "alternatives"
    ).collect() == [([], [])]


def test_decode_handles_null_special_and_invalid_ids(spark, codec, processor):
    hello_ids = processor.encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, 10**6],
        [processor.piece_to_id("<0xFF>")],
    ]

    decoded = literal_table(spark, "ids array<int>", zip(id_lists)).select(
        codec.decode(col("ids"))
    )

    assert [text for (text,) in decoded.collect()] == [
        None,
        "",
        "Hello",
        "Hello ⁇  ⁇ ",
        "�",
    ]


def test_unigram_segmentations_match_sentencepiece(spark, tmp_path):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(read_model(tokenizer_path(queries.PIECE_MODEL)))
    # Reuse the vocabulary as a unigram model with synthetic scores, no byte pieces and extra whitespace removed.
    del model.pieces[3:259]
    for rank, piece in enumerate(model.pieces[3:], 1):
        piece.score = -(rank**0.25)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        False,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    unigram = sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )
    texts = [*SENTENCES, "  wide   gaps\nand more "]

    segmentations = collect_segmentations(
        PieceCodec(spark, str(tmp_path / "unigram.model")).encode(
            documents(spark, texts), n_best=5
        )
    )

    for doc_id, text in enumerate(texts):
        assert segmentations[doc_id][0].ids == unigram.encode(text)
        assert [sorted(row.ids) for row in segmentations[doc_id]] == list(
            map(sorted, unigram.nbest_encode(text, nbest_size=5))
        )


def test_query_encodes_all_documents_losslessly(spark, tables, processor):
    encoded = queries.best_segmentations(spark, tables).collect()

    assert {row.doc_id: processor.decode(row.ids) for row in encoded} == {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(tables, "documents")
    }
    assert all(
        row.lossless and all(alt.score <= row.score for alt in row.alternatives)
        for row in encoded
    )
    reference_token_count = sum(
        len(processor.encode(doc["text"]))
        for doc in read_table_rows(tables, "documents")
    )
    assert sum(len(row.ids) for row in encoded) == pytest.approx(
        reference_token_count, rel=0.02
    )
