"""Queries for text analysis of the raw posts and word list maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.functions.arrays import join_labels
from postlens.insights import changes, curation, wording
from postlens.insights.lemma_coverage import dictionary_coverage
from postlens.learning.paradigms import Paradigms
from postlens.models.morphology import analyse_words
from postlens.operators.analysis import post_signals
from postlens.operators.normalize import with_combined_text
from postlens.operators.tokens import annotate, negated_by_parse, token_table
from postlens.plans.lemmas import build_vocabulary
from postlens.queries.inputs import (
    ANALYSIS_COLUMNS,
    analysed_texts,
    history,
    linear_model,
    output_folder,
    raw_posts,
    raw_texts,
)
from postlens.sources.tables import read_table, store_table
from postlens.sources.wordlists import WordLists
from postlens.sources.workspace import Workspace


def post_signal_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Flag each post for positive or negative emoji, sarcasm, repeated punctuation and laughter."""
    signals = post_signals(col("combined_text"), WordLists.read(spark, tables))
    flags = (
        condition.alias(tag.removeprefix("TAG_").lower())
        for tag, condition in signals.items()
    )
    return raw_texts(spark, tables).select("post_id", *flags)


def tokenize_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize the posts, returning one row per token with its position."""
    return token_table(raw_texts(spark, tables)).drop("negated")


def negation_next_word(spark: SparkSession, tables: str) -> DataFrame:
    """Return the words that directly follow a negator."""
    return token_table(raw_texts(spark, tables)).filter("negated").drop("negated")


def negation_by_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Return the head words of negators according to the stored dependency trees."""
    return negated_by_parse(
        raw_texts(spark, tables), read_table(spark, tables, "post_parses")
    )


def annotate_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Annotate each token with its term and tags using the token rules."""
    tokens = annotate(
        token_table(raw_texts(spark, tables)), WordLists.read(spark, tables)
    )
    return tokens.select(
        "post_id", "pos", "word", "term", join_labels(col("tags")).alias("tags_str")
    )


def analyze_text(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each post's terms, tags and topics."""
    return analysed_texts(spark, tables).select("post_id", *ANALYSIS_COLUMNS)


def analyze_text_parsed(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each post's terms, tags and topics, resolving negation from its dependency tree when available."""
    analysed = analysed_texts(spark, tables, read_table(spark, tables, "post_parses"))
    return analysed.select("post_id", "parsed", *ANALYSIS_COLUMNS)


def topic_evidence(spark: SparkSession, tables: str) -> DataFrame:
    """Return each post's topic keyword matches, including those suppressed by negation."""
    return wording.topic_evidence(
        raw_texts(spark, tables), WordLists.read(spark, tables)
    )


def brand_mention_context(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most frequent terms in the context window around each brand's mentions."""
    return wording.mention_context(
        raw_texts(spark, tables), WordLists.read(spark, tables)
    )


def hashtag_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 10 most common hashtags per brand."""
    return wording.hashtag_ranking(raw_texts(spark, tables, "brand"))


def lemma_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each word to be lemmatized, with its frequency and whether it is in the dictionary."""
    return curation.vocabulary(
        with_combined_text(raw_posts(spark, tables)), WordLists.read(spark, tables)
    )


def lexicon_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the matches for each word list entry."""
    return curation.audit_entries(
        raw_texts(spark, tables), WordLists.read(spark, tables)
    )


def missed_brand_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Find posts missing a brand tag because the mention is in Latin script, spans two words or is inflected."""
    return curation.missed_mentions(
        raw_texts(spark, tables), WordLists.read(spark, tables)
    )


def brand_alias_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Find likely misspellings of brand names."""
    return curation.alias_candidates(
        raw_texts(spark, tables), WordLists.read(spark, tables)
    )


def keyword_change_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Count the historical posts that would gain or lose each topic under the current keywords."""
    return changes.keyword_change_impact(
        history(spark, tables), read_table(spark, tables, "topic_keywords")
    )


def negation_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how often the word after a negator matches its head in the stored dependency trees."""
    return changes.negation_agreement(
        raw_texts(spark, tables), read_table(spark, tables, "post_parses")
    )


def build_lemma_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Write a word-to-lemma table for the posts' vocabulary, using an analyzer that learns its suffixes from it."""
    with Workspace(spark, "vocabulary") as workspace:
        words = workspace.store(
            build_vocabulary(raw_texts(spark, tables), WordLists.read(spark, tables))
        )
        return store_table(
            analyse_words(words, Paradigms.learn(words).load_analyser),
            output_folder(spark, "lemmas"),
        )


def lemma_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the dictionary's coverage per brand and how many topics and labels would change without it."""
    posts = with_combined_text(raw_posts(spark, tables))
    return dictionary_coverage(
        posts, WordLists.read(spark, tables), linear_model(spark, tables)
    )
