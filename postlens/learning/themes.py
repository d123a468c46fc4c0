"""Unsupervised theme discovery in posts using latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    transform,
)

from postlens.insights.terms import post_terms
from postlens.learning.lda import ThemeModel
from postlens.operators.history import deduplicate_posts
from postlens.operators.ranking import top_per_group
from postlens.sources.folders import checkpoint
from postlens.sources.tables import literal_table

_STEPS = 20
# Soft document-frequency limits. Terms are progressively down-weighted above this fraction of posts (too generic to
# indicate a theme) and below this number of posts (too rare to be informative).
_COMMON_SHARE = 0.08
_RARE_POSTS = 10
_NUM_TOP_TERMS = 10


@dataclass(frozen=True)
class Themes:
    """Post assignments and top terms from a fitted theme model.

    ``assignments`` has ``(post_id, brand, theme, weight)`` for each distinct post with at least one term: its dominant
    theme and that theme's proportion. ``leading_terms`` has ``(theme, place, term, weight)``.
    """

    assignments: DataFrame
    leading_terms: DataFrame

    @classmethod
    def learn(
        cls, posts: DataFrame, count: int = 10, num_features: int = 2**16, seed: int = 0
    ) -> Themes:
        """Fit ``count`` themes to the posts' terms, ignoring stored topic flags.

        Terms are hashed into at most ``num_features`` buckets, which bounds the model size for any vocabulary without
        dropping terms. Each of the twenty training steps draws a sample as large as the dataset.
        """
        terms = deduplicate_posts(posts, "brand", "processed_text").select(
            "post_id", "brand", array_distinct(post_terms()).alias("terms")
        )
        corpus = checkpoint(
            terms.filter(size("terms") > 0).sortWithinPartitions("post_id")
        )
        num_posts = corpus.count()
        if num_posts == 0:
            empty_df = corpus.selectExpr(
                "post_id",
                "brand",
                "0 AS theme",
                "0 AS place",
                "'' AS term",
                "0D AS weight",
            )
            return cls(
                empty_df.drop("place", "term"), empty_df.drop("post_id", "brand")
            )
        hashed = array_distinct(
            transform("terms", lambda term: _feature_index(term, num_features))
        )
        documents = checkpoint(
            corpus.select("post_id", "brand", hashed.alias("columns"))
        )
        counts = (
            documents.select(explode("columns").alias("column"))
            .groupBy("column")
            .count()
        )
        active_features = (
            counts.withColumn("name", col("column").cast("string"))
            .toArrow()
            .sort_by("name")
        )
        doc_freq = active_features["count"].to_numpy()
        feature_weights = (
            1
            / (1 + (doc_freq / num_posts / _COMMON_SHARE) ** 4)
            / (1 + (_RARE_POSTS / doc_freq) ** 4)
        )
        model = ThemeModel.fit(
            documents,
            active_features["column"].to_numpy(),
            feature_weights,
            count,
            _STEPS,
            seed,
        )
        return cls(
            _assign_themes(model, documents), _top_terms(model, corpus, num_features)
        )


def _feature_index(term: Column, num_features: int) -> Column:
    return pmod(F.hash(term), lit(num_features))


def _assign_themes(model: ThemeModel, documents: DataFrame) -> DataFrame:
    distributions = model.shares(documents)
    max_share = array_max("shares")
    theme = (array_position("shares", max_share) - 1).cast("int")
    return distributions.select(
        "post_id", "brand", theme.alias("theme"), max_share.alias("weight")
    )


def _top_terms(model: ThemeModel, posts: DataFrame, num_features: int) -> DataFrame:
    """Return the top terms per theme. On a hash collision, the weight is split in proportion to document frequency."""
    weights = zip(
        model.columns.tolist(), (model.matrix / model.matrix.sum(axis=0)).tolist()
    )
    vocabulary = posts.select(explode("terms").alias("term")).groupBy("term").count()
    weighted = (
        vocabulary.withColumn("column", _feature_index(col("term"), num_features))
        .withColumn(
            "share", col("count") / F.sum("count").over(Window.partitionBy("column"))
        )
        .join(
            literal_table(
                posts.sparkSession, "column int, weights array<double>", weights
            ),
            "column",
        )
        .select("term", "share", posexplode("weights").alias("theme", "weight"))
        .withColumn("weight", col("weight") * col("share"))
    )
    top_terms = top_per_group(
        weighted, ["theme"], [desc("weight"), "term"], _NUM_TOP_TERMS
    )
    return top_terms.select("theme", "place", "term", "weight")
