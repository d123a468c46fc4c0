"""Predefined corpus queries over the ``documents``, ``labels``, ``embeddings`` and ``benchmark`` tables."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    get,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    try_add,
    when,
    xxhash64,
)

from postlens.llm.embedding_dedup import embedding_groups
from postlens.llm.language_id import LanguageIdentifier
from postlens.llm.lexical_search import LexicalIndex
from postlens.llm.license_scan import LicenseScanner
from postlens.llm.line_dedup import LineDedup
from postlens.llm.model_files import tokenizer_path
from postlens.llm.packing import pack
from postlens.llm.quality import QualityClassifier
from postlens.llm.segmentation import PieceCodec
from postlens.llm.sharding import HistogramSort
from postlens.llm.simhash import simhash_groups
from postlens.llm.substring_dedup import SubstringDedup
from postlens.llm.token_pieces import token_pieces
from postlens.llm.top_k_search import top_inner_products
from postlens.llm.whitening import Whitening
from postlens.operators.partitioning import repartition_if_small
from postlens.sources.tables import read_table
from postlens.sources.workspace import Workspace

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

NEAREST_VECTORS_SQL = (
    Path(__file__).with_name("nearest_vectors.sql").read_text(encoding="utf-8")
)
REPEATED_PASSAGES_SQL = (
    Path(__file__).with_name("repeated_passages.sql").read_text(encoding="utf-8")
)
EMBEDDING_DUPLICATES_SQL = (
    Path(__file__).with_name("embedding_duplicates.sql").read_text(encoding="utf-8")
)
BENCHMARK_MATCHES_SQL = (
    Path(__file__).with_name("benchmark_matches.sql").read_text(encoding="utf-8")
)


def best_segmentations(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether its text round-trips."""
    codec = PieceCodec(spark, tokenizer_path(PIECE_MODEL))
    return codec.encode(_read_documents(spark, tables), n_best=4).drop("text")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th vector, after quantising to steps of 1/256."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    vectors_df = read_table(spark, tables, "embeddings").withColumn(
        "embedding", transform("embedding", quantise)
    )
    top_k_df = top_inner_products(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )
    return top_k_df.withColumn("score", col("score").try_cast("long"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with dictionaries fitted on two thirds of the data; the rest is ``held_out``."""
    held_out = _fold_id(3) == 1
    identifier = LanguageIdentifier.fit(
        read_table(spark, tables, "documents").filter(~held_out)
    )
    predictions_df = identifier.apply(_read_documents(spark, tables))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a hash of the remaining text."""
    deduped_df = SubstringDedup(window=50).apply(_read_documents(spark, tables))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, and return each piece's position and token id checksum."""
    pieces_df = token_pieces(
        _read_documents(spark, tables),
        tokenizer_path(BYTE_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def boilerplate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines whose templates occur in at least five documents, and return the cleaned text and templates."""
    cleaned_df = LineDedup().apply(_read_documents(spark, tables))
    return cleaned_df.select(
        "doc_id", "text", size("dropped_lines").alias("n_dropped"), "dropped_lines"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score document quality with a model trained on 80% of the labels; the remaining 20% is ``held_out``."""
    held_out = _fold_id(5) == 0
    labels_df = (
        read_table(spark, tables, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scored_df = QualityClassifier.fit(
        read_table(spark, tables, "documents"), labels_df
    ).apply(_read_documents(spark, tables))
    predicted = (col("score") >= 0.3).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "key_passage",
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.9, its duplicate group, and whether to keep it."""
    return embedding_groups(read_table(spark, tables, "embeddings"), min_cosine=0.9)


def simhash_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    return simhash_groups(
        _read_documents(spark, tables), shingle_words=4, max_distance=4
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the licence families declared in each document and the matching paragraphs."""
    scanner = LicenseScanner.fit(read_table(spark, tables, "documents"))
    return scanner.apply(_read_documents(spark, tables)).select(
        "doc_id", "family", "families", "findings"
    )


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to 16 shards of equal byte size, co-locating identical texts unless that would cause skew."""
    docs_df = read_table(spark, tables, "documents").select("doc_id", "text")
    return (
        HistogramSort(shards=16)
        .apply(docs_df, key=xxhash64("text"))
        .select(
            "doc_id",
            "size",
            crc32(coalesce("text", lit(""))).alias("text_crc32"),
            lit("bytes").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's top 32 whitened components, with fit statistics, after quantising to steps of 1/64."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return when(F.abs(scaled) < 2.0**63, try_add(floor(scaled), lit(1_000_000)))

    raw_df = repartition_if_small(
        read_table(spark, tables, "embeddings").select("vec_id", "embedding"), "vec_id"
    )
    vectors_df = raw_df.withColumn("embedding", transform("embedding", quantise))
    whitening = Whitening.fit(vectors_df, components=32)
    components_df = whitening.apply(vectors_df).select(
        "vec_id", "deviation", posexplode("whitened").alias("axis", "value")
    )
    return components_df.select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(whitening.centre.count).cast("long").alias("n"),
        "deviation",
        col("value").alias("whitened"),
        get(lit(whitening.explained.tolist()).cast("array<double>"), col("axis")).alias(
            "explained"
        ),
        lit(whitening.identity_error(vectors_df)).alias("identity_error"),
    )


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    queries_df = read_table(spark, tables, "benchmark").select(
        col("item_id").alias("query_id"), "text"
    )
    with Workspace(spark, "lexical-index") as workspace:
        index = LexicalIndex.build(
            _read_documents(spark, tables), workspace.new_location()
        )
        return index.search(queries_df, k=10).withColumnRenamed("query_id", "item_id")


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, tables, "documents"), "doc_id"
    ).select("doc_id", "text")


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
