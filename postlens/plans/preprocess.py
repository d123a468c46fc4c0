"""Preprocessing job (stage 1): transform CSV exports into cleaned, tagged and topic-flagged posts."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from postlens.learning.inflection import InflectionModel
from postlens.learning.negation import HeadModel
from postlens.models.linear import LinearModel
from postlens.models.morphology import Analyser, lemma_dictionary
from postlens.models.syntax import Parser, parse_posts
from postlens.operators.analysis import analyze
from postlens.operators.normalize import normalize
from postlens.operators.partitioning import repartition_by_brand
from postlens.operators.tokens import form_counts
from postlens.sources.drop_folder import DropFolder
from postlens.sources.folders import require_no_path_overlap
from postlens.sources.store import MAX_BRANDS, read_sidecar_table, replace_brands
from postlens.sources.tables import collect_settings
from postlens.sources.wordlists import WordLists
from postlens.sources.workspace import materialize

_log = logging.getLogger(__name__)

# Sidecar tables of the preprocessed posts: rejected input, and the files read by batch runs.
REJECTS_PATH = "_quarantine/rejects"
FILES_READ_PATH = "_progress/files"


@dataclass(frozen=True)
class Preprocessor:
    """Configuration and models for transforming scraped records into analysed posts.

    ``date_formats`` are Spark datetime patterns for dates that match neither standard format. Words missing from the
    dictionary are lemmatised by ``load_analyser`` or by learned ``inflections``, and left unchanged if neither is set.

    Negation is resolved using a post's dependency tree, from ``load_parser`` or the stored ``parses``. Without a tree
    it falls back to ``head_model`` if set, and otherwise to word order.
    """

    lists: WordLists
    date_formats: Sequence[str] = ()
    load_analyser: Callable[[], Analyser] | None = None
    load_parser: Callable[[], Parser] | None = None
    inflections: InflectionModel | None = None
    parses: DataFrame | None = None
    head_model: HeadModel | None = None

    def __post_init__(self) -> None:
        if self.load_analyser and self.inflections:
            raise ValueError(
                "An analyser gives every word a lemma, so learned inflections would go unused"
            )
        if self.load_parser and (self.parses is not None or self.head_model):
            raise ValueError(
                "A parser gives every post a tree, so stored trees or predicted heads would go unused"
            )

    def apply(self, records: DataFrame, model: LinearModel | None = None) -> DataFrame:
        """Normalise and analyse records with a unique ``post_id``, plus ``date``, ``title`` and ``post_text``.

        If ``model`` is given, its logits are added too. Logs a warning if no source of lemmas is available.
        """
        posts = normalize(records, self.date_formats)
        word_lists = self.lists
        if self.load_analyser:
            lemmas = lemma_dictionary(
                posts, word_lists, self.load_analyser, known=word_lists.lemmas
            )
            word_lists = replace(word_lists, lemmas=materialize(lemmas, "lemmas"))
        elif self.inflections:
            lemmas = self.inflections.complete(
                word_lists.lemmas, form_counts(posts, word_lists)
            )
            word_lists = replace(word_lists, lemmas=materialize(lemmas, "lemmas"))
        elif not word_lists.has_lemmas:
            _log.warning(
                "The lemma dictionary is empty and no analyser is set, so words stay as written and inflected forms "
                "will match no topic keyword, slang entry or model term. Give a dictionary or an analyser, or make "
                "a dictionary from the posts with induce-lemmas."
            )
        parses = (
            parse_posts(posts, self.load_parser, word_lists.language)
            if self.load_parser
            else self.parses
        )
        heads = (
            self.head_model.heads(col("combined_text"), word_lists.language)["head_pos"]
            if self.head_model
            else None
        )
        return analyze(posts, word_lists, parses, model, heads)


def refresh_brands(
    records: DataFrame, output_path: str, preprocessor: Preprocessor
) -> DataFrame:
    """Preprocess records and overwrite their brand partitions. Other brands' files are left untouched."""
    return replace_brands(
        preprocessor.apply(repartition_by_brand(records)), output_path
    )


def quarantine_path(output_path: str) -> str:
    """Return the rejects path of an unversioned preprocessed table. Readers skip underscore-prefixed directories."""
    return f"{output_path.rstrip('/')}/{REJECTS_PATH}"


def run_preprocess(
    drop_folder: DropFolder, output_path: str, preprocessor: Preprocessor
) -> DataFrame:
    """Preprocess all exports in a drop folder, overwrite their brands in ``output_path``, and return the stored table.

    A brand is overwritten if any of its files is accepted, so a header-only file empties it. A brand whose files are
    all rejected keeps its posts. Rejected files and malformed records are written to the output's quarantine with a
    reason; existing rejects for other brands and files are preserved.
    """
    require_no_path_overlap(drop_folder.spark, output_path, drop_folder.location)
    with drop_folder.read().parsed_once() as exports:
        files = exports.file_report().withColumn("folder", lit(drop_folder.root))
        accepted_counts = (
            files.filter(col("status") == "ok").groupBy("brand").sum("good_records")
        )
        row_counts = dict(collect_settings(accepted_counts, "brand", MAX_BRANDS))
        sidecars = {}
        for name, df in {
            FILES_READ_PATH: files,
            REJECTS_PATH: exports.rejects(),
        }.items():
            if (
                existing_df := read_sidecar_table(
                    drop_folder.spark, output_path, name, df.schema
                )
            ) is not None:
                other_brands_df = existing_df.filter(
                    ~col("brand").isin(list(row_counts))
                )
                df = df.unionByName(
                    other_brands_df.join(
                        files.select("file_path"), "file_path", "left_anti"
                    )
                )
            sidecars[name] = df.hint("rebalance")
        posts = preprocessor.apply(repartition_by_brand(exports.posts(), row_counts))
        return replace_brands(
            posts,
            output_path,
            [brand for brand, count in row_counts.items() if not count],
            sidecars,
        )
