"""Run batch inference with a user-supplied sentiment model on the executors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.dataset as ds
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from pyspark.sql.types import ArrayType, DoubleType

from postlens.functions.sentiment import LABELS, LABEL_BY_SUFFIX
from postlens.functions.text import or_empty
from postlens.models.linear import DEFAULT_BIAS, MODEL_INPUT_LIMIT
from postlens.sources.folders import open_file_system

Predictor = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class BatchedModel:
    """Wraps any Python model that maps a list of texts to three logits per text.

    ``load`` returns the predictor and is called once per Python worker, so the model itself is never serialized.
    ``label_order`` gives the class of each output; it varies by model, and a wrong order would silently swap labels.
    ``sort_by_length`` batches texts of similar length together to reduce padding overhead.
    ``version`` should change whenever the artifacts read by ``load`` change, so that reruns can detect stale results.
    """

    load: Callable[[], Predictor]
    label_order: Sequence[str]
    batch_size: int = 32
    sort_by_length: bool = False
    version: str | None = None

    def __post_init__(self) -> None:
        if sorted(self.label_order) != sorted(LABELS):
            raise ValueError(
                f"label_order must name each of {', '.join(LABELS)} once, not {list(self.label_order)}"
            )
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")

    def with_logits(
        self,
        posts: DataFrame,
        text_column: str = "processed_text",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``logit_neg``, ``logit_neu`` and ``logit_pos`` without a shuffle. Null text is treated as empty."""
        load = self.load

        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            predict = load()
            return lambda texts: _validate_logits(predict(texts.tolist()), len(texts))

        infer = predict_batch_udf(
            make_predict_fn,
            return_type=ArrayType(DoubleType()),
            batch_size=self.batch_size,
        )
        text = or_empty(col(text_column))
        if self.sort_by_length:
            posts = posts.sortWithinPartitions(octet_length(text))
        logits = {
            f"logit_{suffix}": col("_logits")[self.label_order.index(label)]
            for suffix, label in LABEL_BY_SUFFIX.items()
        }
        scored = (
            posts.withColumn("_logits", infer(text)).withColumns(logits).drop("_logits")
        )
        return scored if keep is None else scored.select(*keep, *logits)


def _validate_logits(output: np.ndarray, num_texts: int) -> np.ndarray:
    logits = np.asarray(output, dtype=np.float64)
    if logits.shape != (num_texts, len(LABELS)) or not np.isfinite(logits).all():
        raise ValueError(
            f"The model must return three finite logits for each of {num_texts} texts, got {logits.shape}"
        )
    return logits


def load_weight_table(
    location: str, label_order: Sequence[str], max_rows: int = 1_000_000
) -> Predictor:
    """Load a table of term weights as a predictor. This is a minimal example loader for :class:`BatchedModel`.

    The predictor returns the same logits as :class:`~postlens.models.linear.LinearModel`, in ``label_order``. Each
    worker holds the whole table in memory, so tables with more than ``max_rows`` rows are rejected.
    """
    file_system, path = open_file_system(location)
    dataset = ds.dataset(path, filesystem=file_system)
    if dataset.count_rows() > max_rows:
        raise ValueError(
            f"{location} has more than {max_rows:,} weights; a LinearModel takes any number"
        )
    table = dataset.to_table()
    row_by_token = {token: row for row, token in enumerate(table["token"].to_pylist())}
    weights = np.column_stack([table[f"w_{suffix}"] for suffix in LABEL_BY_SUFFIX])
    label_idx = [list(LABEL_BY_SUFFIX.values()).index(label) for label in label_order]

    def sum_term_weights(text: str) -> np.ndarray:
        terms = [term for term in text.split(" ") if term][:MODEL_INPUT_LIMIT]
        return weights[
            [row_by_token[term] for term in terms if term in row_by_token]
        ].sum(axis=0)

    return lambda texts: (
        np.array([sum_term_weights(text) for text in texts]) + DEFAULT_BIAS
    )[:, label_idx]
