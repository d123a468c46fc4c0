"""Learnt models against held-out data and brute-force versions. Hand-written posts are made up for the test."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from postlens.learning import graphs, lda, odds, sentiment, topics
from postlens.learning.clusters import Clusters
from postlens.learning.keywords import suggest_keywords
from postlens.learning.sentiment import BayesClassifier
from postlens.learning.themes import Themes
from postlens.queries import inputs, learning
from postlens.session import temporary_settings
from postlens.sources.folders import checkpoint
from postlens.sources.tables import SCHEMAS, literal_table
from tests.support import assert_same_rows, executed_plan, rows, scored_posts

TOPIC_COLUMNS = [
    "topic_chatbot",
    "topic_personalization",
    "topic_pricing",
    "topic_suggestions",
    "topic_delivery_time",
]


@pytest.fixture(scope="module")
def history(large_tables) -> pd.DataFrame:
    posts = (
        pd.read_parquet(f"{large_tables}/scored_posts.parquet")
        .drop_duplicates("post_id")
        .set_index("post_id")
    )
    return posts.assign(
        terms=[sorted(set(text.split())) for text in posts.processed_text]
    )


def make_scored_posts_from_texts(spark, *texts: str):
    return scored_posts(spark, *({"processed_text": text} for text in texts))


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.mark.parametrize(
    ("scale", "margin"), [("tables", 0.05), ("large_tables", 0.25)]
)
def test_classifier_outperforms_majority_class_baseline_on_held_out_posts(
    request, spark, scale, margin
):
    tables_dir = request.getfixturevalue(scale)
    labels = pd.read_parquet(f"{tables_dir}/sentiment_labels.parquet").dropna()

    predictions = learning.train_sentiment_classifier(spark, tables_dir)

    posts = predictions.toPandas()
    assert sorted(posts.post_id) == sorted(
        pd.read_parquet(f"{tables_dir}/prepared_posts.parquet").post_id
    )
    assert np.allclose(posts.p_neg + posts.p_neu + posts.p_pos, 1)
    assert posts.trained_on.equals(posts.post_id.isin(labels.post_id[~labels.held_out]))
    held_out = posts.merge(labels[labels.held_out])
    accuracy = (held_out.label == held_out.sentiment).mean()
    baseline = held_out.label.value_counts(normalize=True).max()
    assert accuracy > baseline + margin
    reported = sentiment.held_out_accuracy(
        predictions, inputs.human_labels(spark, tables_dir)
    )
    assert_same_rows(
        reported.collect(), [(len(held_out), float(accuracy), float(baseline))]
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    posts = scored_posts(
        spark,
        {"processed_text": "топ"},
        {"processed_text": None, "tags": ["TAG_EMO_NEG", None]},
        {"tags": None},
    )

    def train_and_predict(*labels: tuple) -> list[tuple]:
        classifier = BayesClassifier.train(
            posts, literal_table(spark, SCHEMAS["sentiment_labels"], labels)
        )
        return rows(classifier.predict(posts))

    train_labels = [
        (1, "positive", False),
        (2, "negative", False),
        (9, "neutral", False),
    ]
    assert train_and_predict(*train_labels, (3, "neutral", True)) == train_and_predict(
        *train_labels, (3, None, False)
    )
    assert [row[-1] for row in train_and_predict(*train_labels)[:2]] == [
        "positive",
        "negative",
    ]
    assert train_and_predict()[0] == (1, 1 / 3, 1 / 3, 1 / 3, "positive")


def test_topics_are_predicted_without_keyword_features(spark, large_tables, history):
    predictions = learning.train_topic_classifier(spark, large_tables).toPandas()

    assert len(predictions) == len(TOPIC_COLUMNS) * (history.date >= "2024-06-01").sum()
    assert predictions.probability.between(0, 1).all()
    labelled = predictions.dropna()
    auc_scores = [
        roc_auc(topic.probability, topic.flagged > 0)
        for _, topic in labelled.groupby("topic")
    ]
    assert np.mean(auc_scores) > 0.8
    assert labelled.probability.mean() == pytest.approx(
        labelled.flagged.mean(), abs=0.01
    )


def test_topic_probabilities_are_independent_of_test_labels_and_keywords(spark):
    keywords = literal_table(
        spark, SCHEMAS["topic_keywords"], [(1, "TOPIC_PRICING", "цена")] * 2
    )
    train_posts = [
        *[{"processed_text": "цена рубль", "topic_pricing": 1, "topic_chatbot": 0}] * 4,
        *[{"processed_text": "окно", "topic_pricing": 0}] * 4,
    ]

    def predict_probabilities(*test_posts: dict) -> list[tuple]:
        predictions = topics.classify_topics(
            scored_posts(spark, *train_posts, *test_posts), keywords, col("post_id") > 8
        )
        return sorted(
            rows(predictions.where("topic = 'TOPIC_PRICING'"), "post_id", "probability")
        )

    baseline = predict_probabilities(
        {"processed_text": "рубль"}, {"processed_text": "окно"}, {}
    )
    with_labels_and_keywords = predict_probabilities(
        {"processed_text": "рубль", "topic_pricing": 0},
        {"processed_text": "окно цена", "topic_pricing": 1},
        {},
    )

    assert_same_rows(baseline, with_labels_and_keywords)
    assert len(baseline) == 3 and baseline[0][1] > baseline[1][1]


def test_suggested_keywords_have_highest_lift_for_their_topic(
    spark, large_tables, history
):
    posts_by_term = (
        history[[*TOPIC_COLUMNS, "terms"]].fillna(0).explode("terms").groupby("terms")
    )
    lifts = posts_by_term.mean() / history[TOPIC_COLUMNS].fillna(0).mean()
    counts = posts_by_term.size()
    keywords = set(pd.read_parquet(f"{large_tables}/topic_keywords.parquet").keyword)

    suggestions = learning.suggest_topic_keywords(spark, large_tables).collect()

    assert len(suggestions) == 20 * len(TOPIC_COLUMNS)
    assert all(
        row.posts == counts[row.term] >= 5 and row.term not in keywords
        for row in suggestions
    )
    assert (
        np.mean(
            [lifts.loc[row.term].idxmax() == row.topic.lower() for row in suggestions]
        )
        > 0.9
    )


def test_similarity_equals_correlation_with_keywords(spark):
    keyword_rows = [(1, "TOPIC_PRICING", "цена"), (2, "TOPIC_CHATBOT", "бот")]
    keywords = literal_table(spark, SCHEMAS["topic_keywords"], keyword_rows)
    posts = make_scored_posts_from_texts(
        spark,
        "цена рубль рубль все NEG_да",
        "цена рубль все NEG_да",
        "рубль окно все",
        "окно бот все",
    )

    suggestions = suggest_keywords(posts, keywords, min_posts=2)

    correlation = float(np.corrcoef([1, 1, 0, 0], [1, 1, 1, 0])[0, 1])
    expected = [("рубль", 1, correlation, 3), ("все", 2, 0.0, 4), ("окно", 3, -1.0, 2)]
    assert_same_rows(
        suggestions.collect(), [("TOPIC_PRICING", *row) for row in expected]
    )


def test_complaint_odds_match_newtons_method(spark, large_tables, history):
    factors = [history.brand, history.source, history.date.dt.to_period("M")]
    flags = history[TOPIC_COLUMNS].fillna(0).to_numpy() > 0
    design = np.column_stack(
        [
            flags,
            np.ones(len(flags)),
            *(pd.get_dummies(factor, dummy_na=True) for factor in factors),
        ]
    )
    is_negative = (history.sentiment == "negative").to_numpy()
    weights = np.zeros(design.shape[1])
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - is_negative) + weights
        )

    actual = {
        row.topic.lower(): row[1:]
        for row in learning.topic_complaint_odds(spark, large_tables).collect()
    }

    for topic_column, has_topic, weight in zip(TOPIC_COLUMNS, flags.T, weights):
        expected_without_topic = (
            1 / (1 + np.exp(weight - design[has_topic] @ weights))
        ).sum()
        assert actual[topic_column] == pytest.approx(
            (
                has_topic.sum(),
                is_negative[has_topic].sum(),
                np.exp(weight),
                expected_without_topic,
            ),
            1e-3,
        )


def test_odds_for_topic_present_in_all_or_no_posts(spark):
    single_post_odds = odds.topic_complaint_odds(
        scored_posts(spark, {"topic_pricing": 1})
    ).collect()

    # Each of the post's five coefficients equals the negative of its predicted probability.
    probability = -np.log(single_post_odds[0].odds_ratio)
    assert probability == pytest.approx(1 / (1 + np.exp(5 * probability)), 1e-3)
    assert (
        tuple(single_post_odds[1])
        == rows(odds.topic_complaint_odds(scored_posts(spark)))[0]
        == ("TOPIC_CHATBOT", 0, 0, 1.0, 0.0)
    )


def test_odds_raise_when_max_factors_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(odds, "MAX_FACTORS", 4)

    with pytest.raises(ValueError, match="more than 4"):
        odds.topic_complaint_odds(
            scored_posts(spark, {"source": "forum"}, {"source": "feed"})
        )


def test_themes_recover_keyword_topics(spark, large_tables, history):
    posts = (
        learning.discover_themes(spark, large_tables)
        .toPandas()
        .join(history[TOPIC_COLUMNS].fillna(0), on="post_id")
    )

    assert sorted(posts.post_id) == sorted(history.index[history.terms.str.len() > 0])
    assert posts.weight.between(0.1, 1).all() and posts.theme.between(0, 9).all()
    shares = posts.theme.value_counts(normalize=True)
    lifts = (
        posts.groupby("theme")[TOPIC_COLUMNS].mean().loc[shares >= 0.03]
        / posts[TOPIC_COLUMNS].mean()
    )
    assert shares.max() <= 0.5 and (lifts.max() >= 3).sum() >= 3


def test_themes_on_small_corpus(spark):
    themes = Themes.learn(
        make_scored_posts_from_texts(spark, "a b", "b  c", " ", ""), count=2
    )

    assert rows(themes.assignments, "post_id") == [(1,), (2,)]
    top_terms = themes.leading_terms.toPandas()
    assert set(top_terms.term) == {"a", "b", "c"} and np.allclose(
        top_terms.groupby("theme").weight.sum(), 1
    )


def test_theme_inference_uses_arrow_batches_and_prunes_terms_column(spark):
    plan = executed_plan(
        Themes.learn(
            make_scored_posts_from_texts(spark, "a b", "b c"), count=2
        ).assignments
    )

    assert "MapInArrow" in plan and "UDF" not in plan and "terms" not in plan


@pytest.mark.parametrize("size", [300, 1], ids=["many chunks", "some draws are empty"])
def test_batched_lda_matches_spark_ml_topics_and_distributions(
    spark, monkeypatch, size
):
    monkeypatch.setattr(lda, "_TERMS_PER_CHUNK", 300)
    monkeypatch.setattr(lda, "_TERMS_PER_BLOCK", 100)
    rng = np.random.default_rng(0)
    term_ids = rng.permutation(500)[:150]
    term_weights = rng.uniform(0.01, 1, 150)
    lengths = rng.choice([1, 2, 5, 6, 7, 40, 45, 120], size)
    doc_rows = [
        (doc_id, rng.choice(term_ids, length, replace=False).tolist())
        for doc_id, length in enumerate(lengths)
    ]
    num_partitions = spark.sparkContext.defaultParallelism + 3
    documents = checkpoint(
        literal_table(spark, "id int, columns array<int>", doc_rows).repartition(
            num_partitions
        )
    )
    with_names = documents.withColumn("names", col("columns").cast("array<string>"))
    counts = CountVectorizerModel.from_vocabulary(
        list(map(str, term_ids)), "names", "present"
    ).transform(with_names)
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(term_weights), inputCol="present", outputCol="features"
    )
    vectors = scaler.transform(counts)
    priors = {
        "docConcentration": [0.4],
        "topicConcentration": 0.05,
        "optimizeDocConcentration": False,
    }
    reference_model = LDA(
        k=3, maxIter=5, subsamplingRate=1.0, learningOffset=1.0, seed=7, **priors
    ).fit(vectors)

    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        model = lda.ThemeModel.fit(
            documents, term_ids, term_weights, count=3, steps=5, seed=7
        )
        distributions = dict(model.shares(documents).collect())

    assert np.allclose(
        model.matrix, reference_model.topicsMatrix().toArray(), rtol=1e-8, atol=0
    )
    assert len(distributions) == size
    for row in reference_model.transform(vectors).collect():
        assert np.allclose(
            distributions[row.id], row.topicDistribution.toArray(), rtol=1e-8, atol=0
        )


def test_clusters_match_dense_reference_implementation(spark, large_tables, history):
    complaints = history[history.sentiment == "negative"]
    doc_freq = Counter(term for terms in complaints.terms for term in terms)
    term_index = {
        term: column
        for column, term in enumerate(
            term for term, count in doc_freq.items() if count >= 5
        )
    }
    vectors = np.zeros((len(complaints), len(term_index)))
    for row, terms in enumerate(complaints.terms):
        for term in term_index.keys() & terms:
            vectors[row, term_index[term]] = np.log(len(complaints) / doc_freq[term])
    norms = np.linalg.norm(vectors, axis=1)
    vectors = vectors[norms > 0] / norms[norms > 0, None]

    members = (
        learning.cluster_complaints(spark, large_tables).toPandas().set_index("post_id")
    )

    assert len(members) == len(vectors)
    members = members.loc[complaints.index[norms > 0]]
    centroids = np.array(
        [
            vectors[members.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(8)
        ]
    )
    distances = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
    assert np.allclose(
        members.distance, distances[np.arange(len(vectors)), members.cluster_no]
    )
    assert (distances.argmin(axis=1) == members.cluster_no).mean() >= 0.95
    assert (
        members.distance.sum() <= 0.995 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_clustering_with_fewer_distinct_vectors_than_clusters(spark):
    posts = make_scored_posts_from_texts(
        spark, *["курьер все курьер"] * 3, *["оплата все"] * 2, "все редкое"
    )

    clusters = Clusters.find(posts, min_posts=2)

    assert rows(clusters.members, "post_id", "distance") == [
        (post_id, 0.0) for post_id in range(1, 6)
    ]
    assert rows(clusters.leading_terms(), "posts", "term", "weight") == [
        (2, "оплата", 1.0),
        (3, "курьер", 1.0),
    ]


@pytest.mark.parametrize(
    "links_per_task", [graphs.EDGES_PER_TASK, 2], ids=["whole hubs", "split hubs"]
)
def test_centrality_matches_pagerank_power_iteration(spark, links_per_task):
    posts = make_scored_posts_from_texts(
        spark, "a b a a c", "d a  e", "b c", "lonely", ""
    )
    weights = np.array(
        [
            [0, 2, 1, 1, 1],
            [2, 0, 1, 0, 0],
            [1, 1, 0, 0, 0],
            [1, 0, 0, 0, 0],
            [1, 0, 0, 0, 0],
        ]
    )
    weighted_degree = weights.sum(axis=0)
    scores = np.full(5, 1 / 5)
    for _ in range(6):
        scores = 0.15 / 5 + 0.85 * weights @ (scores / weighted_degree)

    centrality = graphs.central_terms(
        posts.union(posts), steps=6, links_per_task=links_per_task
    )

    assert_same_rows(
        centrality.drop("brand").collect(),
        zip("abcde", weighted_degree.tolist(), scores.tolist()),
    )


def test_polarity_propagates_from_fixed_seed_terms(spark):
    slang = [("slang_pos", "топ"), ("slang_neg", "топ"), ("slang_neg", "мрак")]
    lexicon = literal_table(spark, SCHEMAS["lexicon"], slang)

    polarity = graphs.slang_polarity(
        make_scored_posts_from_texts(spark, "топ x топ x мрак топ", "y z"),
        lexicon,
        steps=2,
    )

    expected = [
        ("топ", True, 1.0),
        ("мрак", True, 0.0),
        ("x", False, 0.75),
        ("y", False, 0.5),
        ("z", False, 0.5),
    ]
    assert_same_rows(polarity.collect(), expected)
