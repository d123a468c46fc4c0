"""Train the negator head model on stored dependency trees and evaluate it against the next-word baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get, inline, when

from postlens.language import RUSSIAN, Language
from postlens.learning.negation import HeadModel, is_valid_tree
from postlens.sources.tables import store_table

_FOLDS = 5


def learn_heads(
    posts: DataFrame, parses: DataFrame, output_dir: str, language: Language = RUSSIAN
) -> DataFrame:
    """Train on the dependency trees of 80% of the posts, then predict every negator's head with the saved model.

    Writes the ``model``, its test-set ``accuracy`` and the ``predictions`` to ``output_dir``. Returns the predictions,
    where ``role`` is ``train``, ``test`` or ``unparsed`` (no valid tree) and ``tree_head`` is the head from the parse.
    """
    spark = posts.sparkSession
    is_test = col("post_id") % _FOLDS == 0
    HeadModel.train(posts, parses.filter(~is_test), language).save(
        spark, f"{output_dir}/model"
    )
    heads = HeadModel.load(spark, f"{output_dir}/model").heads(
        col("combined_text"), language
    )

    has_valid_tree = is_valid_tree(col("heads"), col("tokens"))
    comparison = (
        posts.select("post_id", inline(heads))
        .join(parses, "post_id", "left")
        .select(
            "post_id",
            "pos",
            when(~has_valid_tree, "unparsed")
            .when(is_test, "test")
            .otherwise("train")
            .alias("role"),
            "head_pos",
            "head_word",
            "probability",
            when(has_valid_tree, get("heads", col("pos"))).alias("tree_head"),
        )
    )
    predictions = store_table(comparison, f"{output_dir}/predictions")
    store_table(
        _accuracy(predictions.filter(col("role") == "test")), f"{output_dir}/accuracy"
    )
    return predictions


def _accuracy(predictions: DataFrame) -> DataFrame:
    predictors = {"accuracy": col("head_pos"), "next_word_accuracy": col("pos") + 1}
    metrics = (
        avg((head == col("tree_head")).cast("int")).alias(name)
        for name, head in predictors.items()
    )
    return predictions.agg(
        count("*").alias("negators"),
        *metrics,
        avg("probability").alias("mean_probability"),
    )
