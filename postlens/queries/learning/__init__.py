"""Queries that train and apply models on the posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlens.functions.sentiment import NEGATIVE, has_sentiment
from postlens.learning import graphs, odds, sentiment, topics
from postlens.learning.clusters import Clusters
from postlens.learning.inflection import InflectionModel
from postlens.learning.keywords import suggest_keywords
from postlens.learning.negation import HeadModel
from postlens.learning.sentiment import BayesClassifier
from postlens.learning.themes import Themes
from postlens.operators.partitioning import repartition_by_post
from postlens.operators.tokens import form_counts
from postlens.plans.lemmas import complete_dictionary, induce_dictionary
from postlens.plans.negation import learn_heads
from postlens.plans.preprocess import Preprocessor
from postlens.plans.promotion import run_promotion
from postlens.queries.inputs import (
    ANALYSIS_COLUMNS,
    LABEL_COLUMNS,
    history,
    human_labels,
    output_folder,
    prepared_posts,
    raw_posts,
    raw_texts,
)
from postlens.sources.tables import read_table, store_table, table_path
from postlens.sources.wordlists import WordLists

TOPIC_TEST_PERIOD_START = "2024-06-01"


def guess_unknown_lemmas(spark: SparkSession, tables: str) -> DataFrame:
    """Lemmatize every word using inflections learned from the dictionary, and write the completed dictionary."""
    return complete_dictionary(
        raw_texts(spark, tables),
        WordLists.read(spark, tables),
        output_folder(spark, "lemmas"),
    )


def induce_lemmas(spark: SparkSession, tables: str) -> DataFrame:
    """Infer a lemma for every word from inflection paradigms shared across stems, without a dictionary."""
    return induce_dictionary(
        raw_texts(spark, tables),
        WordLists.read(spark, tables),
        output_folder(spark, "lemmas"),
    )


def learn_negation_heads(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the head word of each negator using a model trained on the stored dependency trees."""
    parses = read_table(spark, tables, "post_parses")
    return learn_heads(
        raw_texts(spark, tables), parses, output_folder(spark, "negation")
    )


def analyze_text_learned(spark: SparkSession, tables: str) -> DataFrame:
    """Extract terms, tags and topics, predicting lemmas for unknown words and negation heads for unparsed posts."""
    texts = raw_texts(spark, tables)
    word_lists = WordLists.read(spark, tables)
    parses = read_table(spark, tables, "post_parses")
    inflections = InflectionModel.learn(
        word_lists.lemmas,
        form_counts(texts, word_lists),
        output_folder(spark, "inflections"),
    )
    preprocessor = Preprocessor(
        word_lists,
        inflections=inflections,
        parses=parses,
        head_model=HeadModel.train(texts, parses),
    )
    return preprocessor.apply(repartition_by_post(raw_posts(spark, tables))).select(
        "post_id", "parsed", *ANALYSIS_COLUMNS
    )


def fit_token_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Fit term weights on human labels and write them as a replacement for the pretrained model."""
    weights = sentiment.fit_token_weights(
        prepared_posts(spark, tables), human_labels(spark, tables)
    )
    return store_table(weights, output_folder(spark, "token-weights"))


def retrain_and_promote(spark: SparkSession, tables: str) -> DataFrame:
    """Retrain the weights, then score and publish all posts with the better of the current and candidate models."""
    input_paths = (
        table_path(tables, name)
        for name in ("prepared_posts", "sentiment_labels", "token_weights")
    )
    published = run_promotion(
        spark,
        *input_paths,
        output_folder(spark, "trial"),
        output_folder(spark, "scored"),
    )
    return published.select(
        "post_id",
        "brand",
        "current_label",
        "candidate_label",
        "promoted",
        *LABEL_COLUMNS,
    )


def topic_complaint_odds(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each topic's effect on negative-post odds, controlling for brand, source, month and other topics."""
    return odds.topic_complaint_odds(history(spark, tables))


def train_sentiment_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a classifier, write its held-out accuracy, and return predictions for all preprocessed posts."""
    posts = prepared_posts(spark, tables)
    labels = human_labels(spark, tables)
    folder = output_folder(spark, "sentiment-classifier")
    BayesClassifier.train(posts, labels).save(f"{folder}/model")
    predictions = store_table(
        BayesClassifier.load(spark, f"{folder}/model").predict(posts),
        f"{folder}/predictions",
    )
    store_table(
        sentiment.held_out_accuracy(predictions, labels), f"{folder}/held_out_accuracy"
    )
    return predictions.join(
        sentiment.training_labels(labels), "post_id", "left"
    ).select(
        "post_id",
        col("label").isNotNull().alias("trained_on"),
        "p_neg",
        "p_neu",
        "p_pos",
        "sentiment",
    )


def train_topic_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train on posts before June 2024 and predict topic probabilities for later posts, without keyword features."""
    keywords = read_table(spark, tables, "topic_keywords")
    return topics.classify_topics(
        history(spark, tables), keywords, is_test=col("date") >= TOPIC_TEST_PERIOD_START
    )


def suggest_topic_keywords(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest 20 candidate keywords per topic."""
    return suggest_keywords(
        history(spark, tables), read_table(spark, tables, "topic_keywords")
    )


def discover_themes(spark: SparkSession, tables: str) -> DataFrame:
    """Fit 10 themes, write their top terms, and return each post's dominant theme."""
    themes = Themes.learn(history(spark, tables))
    store_table(themes.leading_terms, output_folder(spark, "theme-terms"))
    return themes.assignments


def cluster_complaints(spark: SparkSession, tables: str) -> DataFrame:
    """Assign negative posts to eight clusters by text similarity, and write each cluster's size and top terms."""
    clusters = Clusters.find(history(spark, tables).filter(has_sentiment(NEGATIVE)))
    store_table(clusters.leading_terms(), output_folder(spark, "cluster-terms"))
    return clusters.members


def propagate_slang_polarity(spark: SparkSession, tables: str) -> DataFrame:
    """Propagate polarity from known slang to co-occurring terms."""
    return graphs.slang_polarity(
        history(spark, tables), read_table(spark, tables, "lexicon")
    )


def central_complaint_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Compute term centrality within each brand's negative posts."""
    return graphs.central_terms(history(spark, tables).filter(has_sentiment(NEGATIVE)))
