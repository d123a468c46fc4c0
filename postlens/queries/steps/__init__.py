"""Individual steps of the preprocessing, scoring and report jobs, for inspecting one rule's effect on a full table."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, size

from postlens.functions import tags, text
from postlens.functions.arrays import join_labels, labels_where, or_empty_array
from postlens.functions.dates import parse_utc
from postlens.functions.sentiment import NEGATIVE, NEUTRAL
from postlens.functions.topics import flagged_topics, topic_columns
from postlens.insights import overview
from postlens.operators import scoring
from postlens.operators.analysis import post_signals
from postlens.operators.history import union_tables
from postlens.operators.partitioning import repartition_by_brand, repartition_by_post
from postlens.operators.selection import Selection
from postlens.operators.tokens import annotate, token_table
from postlens.plans.preprocess import refresh_brands
from postlens.queries import inputs
from postlens.queries.inputs import (
    ANALYSIS_COLUMNS,
    LABEL_COLUMNS,
    history,
    output_folder,
    prepared_posts,
    raw_posts,
    raw_texts,
)
from postlens.sources.store import read_posts, replace_brands, replace_table
from postlens.sources.tables import table_path
from postlens.sources.wordlists import WordLists


def csv_posts_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The good records of the archived exports, each with its place in its file."""
    posts = inputs.restore_drop_folder(spark, tables).read().posts()
    return posts.select("file_path", "record_no", "date", "title", "post_text")


def brand_from_filename(spark: SparkSession, tables: str) -> DataFrame:
    """Return the brand derived from each post's file name."""
    return raw_posts(spark, tables).select("post_id", "file_name", "brand")


def preprocessed_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write the preprocessed posts partitioned by brand and read them back."""
    stored = replace_brands(
        repartition_by_brand(prepared_posts(spark, tables)),
        output_folder(spark, "preprocessed"),
    )
    return stored.select("post_id", "brand", "date", "processed_text")


def preprocessed_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the preprocessed posts used as input to the scoring job."""
    return prepared_posts(spark, tables).select(
        "post_id", "file_name", "brand", "processed_text"
    )


def scored_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write the history for all brands to a single table and read it back."""
    stored = replace_table(
        history(spark, tables).hint("rebalance", "brand"),
        output_folder(spark, "scored"),
    )
    return stored.select("post_id", "brand", "date", *LABEL_COLUMNS)


def scored_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the scored history used as input to the report job."""
    scored = read_posts(spark, table_path(tables, "scored_posts"))
    return scored.select("post_id", "brand", "source", "date", "sentiment")


def parse_date_utc(spark: SparkSession, tables: str) -> DataFrame:
    """Return each scraped date with its parsed UTC timestamp."""
    return raw_posts(spark, tables).select(
        "post_id", "date", parse_utc(col("date")).alias("utc")
    )


def combine_text(spark: SparkSession, tables: str) -> DataFrame:
    """Concatenate each post's title and body."""
    return raw_texts(spark, tables)


def lowercase_text(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase each post's text."""
    return _select_from_raw_texts(
        spark, tables, text.lowercase(col("combined_text")).alias("text")
    )


def strip_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase each post's text and remove URLs."""
    return _select_from_raw_texts(
        spark, tables, text.clean_text(col("combined_text")).alias("text")
    )


def keep_alphabet(spark: SparkSession, tables: str) -> DataFrame:
    """Clean each post's text, keeping only letters of the language's alphabet and hash signs."""
    return _select_from_raw_texts(
        spark,
        tables,
        text.strip_non_alphabet(text.clean_text(col("combined_text"))).alias("text"),
    )


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize the text, returning one row per post."""
    return _select_from_raw_texts(
        spark, tables, join_labels(text.tokenize(col("combined_text"))).alias("tokens")
    )


def emoji_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Return each post's positive and negative emoji tags."""
    return _signal_tags(spark, tables, tags.EMO_POS, tags.EMO_NEG)


def sarcasm_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts tagged as sarcastic."""
    return _signal_tags(spark, tables, tags.SARCASM)


def exclamation_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts with repeated exclamation marks."""
    return _signal_tags(spark, tables, tags.EXCLAM_STRONG)


def question_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts with repeated question marks."""
    return _signal_tags(spark, tables, tags.QUESTION_STRONG)


def laughter_tag(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts containing written laughter."""
    return _signal_tags(spark, tables, tags.LAUGHTER)


def negation_scope(spark: SparkSession, tables: str) -> DataFrame:
    """Return every token with its negation flag."""
    return token_table(raw_texts(spark, tables))


def hashtag_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tokens tagged as hashtags."""
    return _token_tags(spark, tables, tags.HASHTAG)


def slang_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tokens tagged as slang."""
    return _token_tags(spark, tables, tags.SLANG_POS, tags.SLANG_NEG)


def profanity_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tokens tagged as profanity."""
    return _token_tags(spark, tables, tags.PROFANITY)


def brand_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tokens that mention a brand, with the canonical brand name."""
    return _select_annotated_tokens(spark, tables, "canonical").dropna()


def drop_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tokens remaining after removing hash signs, brand names, stop words and short words."""
    return _select_annotated_tokens(spark, tables, "form").dropna().drop("form")


def normalize_elongation(spark: SparkSession, tables: str) -> DataFrame:
    """Return elongated words with their normalized forms."""
    return _select_annotated_tokens(spark, tables, "form").filter(
        col("form") != col("word")
    )


def lemmatize(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tokens remaining after filtering, with their lemmas."""
    return _select_annotated_tokens(spark, tables, "lemma").dropna()


def negation_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tokens whose term is marked as negated."""
    return (
        _select_annotated_tokens(spark, tables, "term", "negated")
        .filter("negated")
        .drop("negated")
        .dropna()
    )


def assemble_text_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate token-level terms and tags for each post."""
    return inputs.analysed_texts(spark, tables).select(
        "post_id", "processed_text", "tags_str"
    )


def detect_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per post and detected topic."""
    return inputs.analysed_texts(spark, tables).select(
        "post_id", explode("topics").alias("topic")
    )


def topic_one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each post's topics as indicator columns."""
    analysed = inputs.with_standard_flags(inputs.analysed_texts(spark, tables))
    return analysed.select("post_id", *topic_columns(analysed).values())


def attach_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each post's scraped columns with its text analysis features."""
    posts = inputs.preprocessor(spark, tables).apply(
        repartition_by_post(raw_posts(spark, tables))
    )
    return posts.select(
        "post_id",
        "story_id",
        "author_id",
        "rating",
        "source",
        "scraped_at",
        *ANALYSIS_COLUMNS
    )


def preprocess_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Preprocess all raw posts and write them partitioned by brand."""
    output = output_folder(spark, "preprocessed")
    stored = refresh_brands(
        raw_posts(spark, tables), output, inputs.preprocessor(spark, tables)
    )
    return stored.select("post_id", "brand", "date", "combined_text", *ANALYSIS_COLUMNS)


def label_strings(spark: SparkSession, tables: str) -> DataFrame:
    """Format each preprocessed post's tags and topics as comma-separated strings."""
    posts = prepared_posts(spark, tables)
    label_arrays = {
        "tags_str": or_empty_array(col("tags")),
        "topics_str": flagged_topics(posts),
    }
    return posts.select(
        "post_id",
        *(join_labels(labels).alias(name) for name, labels in label_arrays.items())
    )


def scoring_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Return each preprocessed post's text and tag count after filling missing values with scoring defaults."""
    posts = scoring.with_scoring_defaults(prepared_posts(spark, tables))
    return posts.select("post_id", "processed_text", size("tags").alias("tag_count"))


def softmax_probs(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the linear model's class probabilities and unboosted label from each post's first 512 terms."""
    return scoring.classify(
        prepared_posts(spark, tables), inputs.linear_model(spark, tables)
    )


def boost_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tags that boost each post's positive and negative scores."""
    return scoring.with_boosts(prepared_posts(spark, tables)).select(
        "post_id", "boost_pos", "boost_neg"
    )


def sentiment_label(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each post's final label and confidence from all its tags and its first 512 terms."""
    posts = prepared_posts(spark, tables).select("post_id", "processed_text", "tags")
    return scoring.explain_scores(posts, inputs.linear_model(spark, tables)).select(
        "post_id", *LABEL_COLUMNS
    )


def union_brands(spark: SparkSession, tables: str) -> DataFrame:
    """Union scored and unscored posts, filling missing columns with null."""
    posts = union_tables(history(spark, tables), prepared_posts(spark, tables))
    return posts.select("post_id", "brand", "rating", "sentiment")


def text_length(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the length of each scored post's processed text."""
    return history(spark, tables).select(
        "post_id", text.text_length(col("processed_text")).alias("text_length")
    )


def filter_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Return the negative and neutral posts."""
    return _filter_history(
        spark, tables, Selection(sentiments=[NEGATIVE, NEUTRAL]), "sentiment"
    )


def filter_source(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts from the shoppers' forum and feed."""
    return _filter_history(
        spark, tables, Selection(sources=["forum_shoppers", "feed_shoppers"]), "source"
    )


def filter_brand(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts for one high-volume brand and one low-volume brand."""
    return _filter_history(spark, tables, Selection(brands=["zorvika", "042"]), "brand")


def filter_text(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts containing a negated verb."""
    return _filter_history(
        spark, tables, Selection(search_pattern=r"NEG_\w+ть\b"), "processed_text"
    )


def filter_date_range(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts from March 2024, including all of March 31."""
    selection = Selection(
        date_from=dt.date(2024, 3, 1), date_to=dt.date(2024, 3, 31), whole_end_day=True
    )
    return _filter_history(spark, tables, selection, "date")


def filter_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts about pricing or the chatbot."""
    selection = Selection(topics=["TOPIC_PRICING", "TOPIC_CHATBOT"])
    return _filter_history(spark, tables, selection, "topic_pricing", "topic_chatbot")


def facet_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct sources and brands in the history, with their sort positions."""
    facets = overview.facets(history(spark, tables))
    return facets.filter(col("facet").isin("source", "brand")).select(
        "facet", "value", "place"
    )


def sentiment_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct sentiment labels in the history."""
    return _totals(spark, tables).select("sentiment")


def date_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Return the earliest and latest dates in the history."""
    return history(spark, tables).agg(*overview.date_span())


def kpi_post_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the posts in the history."""
    return overview.kpis(_totals(spark, tables)).select("posts")


def kpi_avg_length(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the average text length in the history, rounded down."""
    return overview.kpis(_totals(spark, tables)).select("avg_length")


def kpi_sentiment_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the shares of positive and negative posts in the history."""
    return overview.kpis(_totals(spark, tables)).select(
        "positive_share", "negative_share"
    )


def sentiment_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count posts per sentiment label."""
    return overview.sentiment_counts(_totals(spark, tables))


def topic_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count posts per topic."""
    return overview.topic_counts(history(spark, tables))


def _select_from_raw_texts(
    spark: SparkSession, tables: str, value: Column
) -> DataFrame:
    return raw_texts(spark, tables).select("post_id", value)


def _signal_tags(spark: SparkSession, tables: str, *wanted: str) -> DataFrame:
    signals = post_signals(col("combined_text"), WordLists.read(spark, tables))
    return _select_from_raw_texts(
        spark,
        tables,
        explode(labels_where({tag: signals[tag] for tag in wanted})).alias("tag"),
    )


def _select_annotated_tokens(
    spark: SparkSession, tables: str, *columns: Column | str
) -> DataFrame:
    tokens = annotate(
        token_table(raw_texts(spark, tables)), WordLists.read(spark, tables)
    )
    return tokens.select("post_id", "pos", "word", *columns)


def _token_tags(spark: SparkSession, tables: str, *wanted: str) -> DataFrame:
    return _select_annotated_tokens(spark, tables, explode("tags").alias("tag")).filter(
        col("tag").isin(*wanted)
    )


def _filter_history(
    spark: SparkSession, tables: str, selection: Selection, *columns: str
) -> DataFrame:
    return selection.apply(history(spark, tables)).select("post_id", *columns)


def _totals(spark: SparkSession, tables: str) -> DataFrame:
    return overview.totals(history(spark, tables))
