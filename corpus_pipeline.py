"""Five-stage pipeline that cleans and deduplicates raw documents and packs them into training sequences.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input schema and update ``n_chars`` when
the text changes. Stages handle nulls in any column, duplicate rows, extra columns and empty DataFrames.
Text is never truncated, and ties between documents are resolved by keeping the smallest id.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    lower,
    regexp_substr,
    size,
    struct,
    when,
)

from postlens.llm.language_id import LETTER, LanguageIdentifier
from postlens.llm.line_dedup import LineDedup
from postlens.llm.model_files import tokenizer_path
from postlens.llm.packing import pack
from postlens.llm.queries import BYTE_TOKENIZER, END_OF_DOCUMENT, SEQUENCE_TOKENS
from postlens.llm.simhash import drop_near_duplicates
from postlens.llm.substring_dedup import SubstringDedup
from postlens.llm.token_pieces import token_pieces
from postlens.operators.partitioning import repartition_if_small
from postlens.sources.tables import read_table
from postlens.sources.workspace import Workspace, materialize

_log = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    identifier: LanguageIdentifier | None = None,
) -> DataFrame:
    """Drop documents that have an ambiguous language or contain no letters.

    If no ``identifier`` is given, one is fitted on documents labeled with ``lang``, normalizing variants such as
    ``en-US`` to ``en``. If there are no labels, a warning is logged and every document containing a letter is kept.
    """
    language = (
        lower(regexp_substr("lang", lit(r"[^-_\s]+")))
        if "lang" in docs.columns
        else lit(None)
    )
    identifier = identifier or LanguageIdentifier.fit(
        docs.withColumn("lang", language.cast("string"))
    )
    if not identifier.dictionaries:
        _log.warning(
            "No document has a language to learn from, so none is dropped for its language"
        )
        return docs.filter(col("text").rlike(LETTER))
    classified_docs = identifier.apply(_pack_rows(repartition_if_small(docs, "doc_id")))
    return _unpack_edited_rows(classified_docs.filter(~col("rejected")), lit(False))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines by template, keeping them only in their first document. Drop documents this leaves blank."""
    return _unpack_edited_rows(
        LineDedup(keep_first=True).apply(_pack_rows(docs)), size("dropped_lines") > 0
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document. Drop documents this leaves blank."""
    return _unpack_edited_rows(
        SubstringDedup(window=50).apply(_pack_rows(docs)), col("n_removed") > 0
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    chunks = token_pieces(
        docs, tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, logging the row count after each cleaning stage.

    Each stage's output is written to the shared directory as Parquet. Only the final output is retained.
    """
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    rows_in = docs.count()
    with Workspace(spark, "corpus-stages") as workspace:
        for name, stage in cleaning_stages:
            with Workspace(spark, name) as stage_workspace, stage_workspace.adopting():
                docs = workspace.store(stage(spark, docs, sf_dir))
            rows_out = docs.count()
            _log.log(
                logging.WARNING if 2 * rows_out < rows_in else logging.INFO,
                "%s kept %d of %d rows",
                name,
                rows_out,
                rows_in,
            )
            rows_in = rows_out
        with workspace.adopting():
            packed_chunks = packing_stage(spark, docs, sf_dir)
        return materialize(packed_chunks, "packed-corpus")


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_edited_rows(edited: DataFrame, text_changed: Column) -> DataFrame:
    row = col("row").withField("text", col("text"))
    if "n_chars" in edited.schema["row"].dataType.names:
        length = F.length("text").cast(
            edited.schema["row"].dataType["n_chars"].dataType
        )
        row = row.withField(
            "n_chars", when(text_changed, length).otherwise(col("row.n_chars"))
        )
    return (
        edited.filter(~text_changed | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
