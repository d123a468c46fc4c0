import re
import string
import zlib
from collections import Counter

import pytest
import zstandard

from postlens.llm import queries
from postlens.llm.language_id import LanguageIdentifier
from postlens.sources.tables import literal_table, read_table, table_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def identifier(spark, tables) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        read_table(spark, tables, "documents").filter("doc_id < 700")
    )


def test_query_has_high_accuracy_and_low_rejection_rate_on_held_out_docs(spark, tables):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(tables, "documents")
    }

    predictions = queries.document_languages(spark, tables).collect()

    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(labels)
        and 0.25 < len(held_out) / len(predictions) < 0.4
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) < 0.03 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_classifies_full_text_and_rejects_low_margin_predictions(
    spark, tables, identifier
):
    held_out = [
        doc for doc in read_table_rows(tables, "documents") if doc["doc_id"] >= 700
    ]
    german, french = (
        " ".join(doc["text"] for doc in held_out if doc["lang"] == lang)
        for lang in ("de", "fr")
    )
    texts = [
        french[:10_000] + german,
        "Это текст на языке, которого нет ни в одном словаре. " * 3,
    ]

    mixed, unsupported = identifier.apply(documents(spark, texts)).collect()

    assert (mixed.lang_pred, mixed.rejected) == ("de", False)
    assert (
        unsupported.rejected
        and unsupported.lang_pred == next(iter(identifier.dictionaries)) == "en"
    )


def test_identifies_and_accepts_three_word_texts(spark, tables, identifier):
    held_out = [
        doc for doc in read_table_rows(tables, "documents") if doc["doc_id"] >= 700
    ]

    predictions = identifier.apply(
        documents(spark, [" ".join(doc["text"].split()[:3]) for doc in held_out])
    ).collect()

    assert sum(
        row.lang_pred == held_out[row.doc_id]["lang"] and not row.rejected
        for row in predictions
    ) > 0.85 * len(held_out)


def test_fit_uses_full_text_and_handles_scripts_without_spaces(spark):
    # Synthetic texts in two different scripts, both prefixed with the same long header.
    scripts = {
        lang: "".join(map(chr, range(start, start + 400)))
        for lang, start in (("a", 0x4E00), ("b", 0xAC00))
    }
    input_rows = [
        (0, f"{random_text('header', 500)} {text}", lang)
        for lang, text in scripts.items()
    ]

    fitted_model = LanguageIdentifier.fit(
        literal_table(spark, DOCUMENT_SCHEMA, input_rows)
    )

    predictions_df = fitted_model.apply(
        documents(spark, [text[300:340] for text in scripts.values()])
    )
    assert rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (0, "a", False),
        (1, "b", False),
    ]


def test_fit_deduplicates_training_sample(spark):
    input_rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate(["copied"] * 5 + ["first", "second", "third"])
    ]

    fitted_model = LanguageIdentifier.fit(
        literal_table(spark, DOCUMENT_SCHEMA, input_rows), samples=4
    )

    assert set(fitted_model.dictionaries["en"].split()) == {
        b"copied",
        b"first",
        b"second",
        b"third",
    }


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "score", "fields", "draw"
    )

    predictions = identifier.apply(docs_df).collect()

    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:4]] == [
        ("und", 0.0, True)
    ] * 4
    assert all(
        row.lang_pred != "und" and row.fields == "fields" for row in predictions[4:6]
    )
    assert [row[1:] for row in predictions[:6]] == [row[1:] for row in predictions[6:]]


def test_dictionaries_are_independent_of_partitioning(spark, tables, identifier):
    repartitioned_df = (
        with_extra_columns(read_table(spark, tables, "documents"), "draw", "count")
        .filter("doc_id < 700")
        .repartition(7)
    )

    assert LanguageIdentifier.fit(repartitioned_df) == identifier


def test_fit_handles_zero_or_one_language(spark):
    sentence = "the quick brown foxes jumped over the lazy dogs"
    docs_df = literal_table(
        spark,
        DOCUMENT_SCHEMA,
        [(1, sentence, "en"), (2, "zwölf", None), (3, "123", "de")],
    )

    english_model = LanguageIdentifier.fit(docs_df)
    empty_model = LanguageIdentifier.fit(docs_df.filter("doc_id > 1"))

    assert rows(english_model.apply(docs_df), "doc_id", "lang_pred", "rejected") == [
        (1, "en", False),
        (2, "en", True),
        (3, "und", True),
    ]
    assert set(rows(empty_model.apply(docs_df), "lang_pred", "rejected")) == {
        ("und", True)
    }


def test_held_out_labels_do_not_leak_into_predictions(spark, small_tables, tmp_path):
    docs = read_table_rows(small_tables, "documents")
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1
    }
    relabeled_docs = [
        doc | {"lang": "xx"} if doc["doc_id"] in held_out_ids else doc for doc in docs
    ]
    literal_table(spark, DOCUMENT_SCHEMA, relabeled_docs).write.parquet(
        table_path(str(tmp_path), "documents")
    )

    predictions = rows(queries.document_languages(spark, str(tmp_path)))

    assert predictions == rows(queries.document_languages(spark, small_tables))
    assert {
        doc_id for doc_id, is_held_out, *_ in predictions if is_held_out
    } == held_out_ids


def plain_bytes(text: str) -> bytes:
    normalized = "".join(
        char for char in text.lower() if char not in string.punctuation + string.digits
    )
    return re.sub(rb"\s", b" ", f" {normalized} ".encode())


def reference_dictionary(texts: set[str], size: int) -> bytes:
    doc_freqs = Counter(
        word
        for text in texts
        for word in set(re.findall(rb"\S{1,32}", plain_bytes(text)))
    )
    top_words = sorted(doc_freqs, key=lambda word: (-doc_freqs[word], word))[
        : size // 4
    ]
    return b" ".join([b"", *reversed(top_words), b""])[-size:]


def reference_compressed_sizes(texts: list[str], dict_content: bytes) -> list[int]:
    frame_options = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
    }
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=4096, dict_size=len(dict_content), min_match=4, **frame_options
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return [
        sum(
            len(compress(data[offset : offset + 4096] + bytes(32))) - 12
            for offset in range(0, len(data), 4096)
        )
        for data in map(plain_bytes, texts)
    ]


def test_dictionaries_predictions_and_margins_match_reference(spark, small_tables):
    docs = [
        doc
        for doc in read_table_rows(small_tables, "documents")
        if any(map(str.isalpha, doc["text"] or ""))
    ]
    texts = [doc["text"] for doc in docs]
    doc_counts = Counter(doc["lang"] for doc in docs if doc["lang"])
    languages = sorted(doc_counts, key=lambda lang: (-doc_counts[lang], lang))
    dictionaries = [
        reference_dictionary({doc["text"] for doc in docs if doc["lang"] == lang}, 4096)
        for lang in languages
    ]

    fitted_model = LanguageIdentifier.fit(
        read_table(spark, small_tables, "documents"), dictionary_bytes=4096
    )
    predictions = {
        row.doc_id: row for row in fitted_model.apply(documents(spark, texts)).collect()
    }

    assert list(fitted_model.dictionaries.items()) == list(zip(languages, dictionaries))
    for doc_id, sizes in enumerate(
        zip(
            *(
                reference_compressed_sizes(texts, dictionary)
                for dictionary in dictionaries
            )
        )
    ):
        row, (best, second_best, *_) = predictions[doc_id], sorted(sizes)
        margin = (second_best - best) / max(second_best, 1)
        assert (row.lang_pred, row.margin, row.rejected) == (
            languages[sizes.index(best)],
            margin,
            margin < 0.02,
        )
