"""Train candidate term weights on human labels and promote them only if they outperform the current model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from postlens.functions.files import PREPARED_NAMING, FileNaming
from postlens.functions.sentiment import DEFAULT_BLEND, Blend
from postlens.insights.quality import judged
from postlens.learning.sentiment import fit_token_weights
from postlens.models.linear import MODEL_INPUT_LIMIT, LinearModel
from postlens.operators.partitioning import repartition_by_brand, repartition_by_post
from postlens.operators.scoring import score
from postlens.sources.folders import require_no_path_overlap
from postlens.sources.store import read_prepared_posts, replace_table
from postlens.sources.tables import SCHEMAS, store_table


def run_promotion(
    spark: SparkSession,
    prepared_path: str,
    labels_path: str,
    weights_path: str,
    trial_dir: str,
    output_path: str,
    naming: FileNaming = PREPARED_NAMING,
    blend: Blend = DEFAULT_BLEND,
    max_terms: int | None = MODEL_INPUT_LIMIT,
) -> DataFrame:
    """Score all preprocessed posts with the better model, overwrite ``output_path``, and return the stored table.

    The candidate is promoted if it predicts strictly more held-out labels correctly than the model at
    ``weights_path``, which is never modified. The ``candidate_weights`` and the ``decision`` with both accuracies are
    written to ``trial_dir``. Posts keep their columns and gain both models' labels and ``promoted``. A failed run
    leaves ``output_path`` unchanged.
    """
    require_no_path_overlap(
        spark, output_path, prepared_path, labels_path, weights_path, trial_dir
    )
    require_no_path_overlap(spark, trial_dir, prepared_path, labels_path, weights_path)
    posts = read_prepared_posts(spark, prepared_path, naming)
    texts = posts.select("post_id", "processed_text", "tags")
    labels = spark.read.schema(SCHEMAS["sentiment_labels"]).parquet(labels_path)

    current_model = LinearModel.read(spark, weights_path, max_terms)
    candidate_weights = store_table(
        fit_token_weights(texts, labels, max_terms), f"{trial_dir}/candidate_weights"
    )
    models = {
        "current": current_model,
        "candidate": replace(current_model, weights=candidate_weights),
    }

    test_posts = repartition_by_post(judged(texts, labels.filter("held_out")))
    promoted = (
        store_table(
            _decide_promotion(_with_model_labels(models, test_posts, blend)),
            f"{trial_dir}/decision",
        )
        .first()
        .promoted
    )
    models_best_last = models if promoted else dict(reversed(models.items()))
    scored = _with_model_labels(
        models_best_last, repartition_by_brand(posts), blend
    ).withColumn("promoted", lit(promoted))
    return replace_table(scored, output_path)


def _with_model_labels(
    models: dict[str, LinearModel], posts: DataFrame, blend: Blend
) -> DataFrame:
    """Add a ``<name>_label`` column per model. The sentiment and confidence columns come from the last model."""
    for name, model in models.items():
        posts = score(posts, model, blend).withColumn(f"{name}_label", col("sentiment"))
    return posts


def _decide_promotion(test_posts: DataFrame) -> DataFrame:
    current_correct, candidate_correct = (
        count_if(col(f"{name}_label") == col("label"))
        for name in ("current", "candidate")
    )
    return test_posts.agg(
        count("*").alias("test_posts"),
        try_divide(current_correct, count("*")).alias("current_accuracy"),
        try_divide(candidate_correct, count("*")).alias("candidate_accuracy"),
        (candidate_correct > current_correct).alias("promoted"),
    )
