"""Sentiment models backed by pretrained three-class transformers.

ONNX Runtime is an optional dependency, imported lazily on the executors when a model is loaded.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import TaskContext

from postlens.models.batched import BatchedModel, Predictor
from postlens.sources.folders import open_file_system

# Maximum sequence length, in model tokens, supported by the position embeddings of BERT-sized encoders.
MAX_MODEL_TOKENS = 512


def onnx_transformer(
    folder: str, label_order: Sequence[str], batch_size: int = 32
) -> BatchedModel:
    """A classifier exported as ``model.onnx`` and ``tokenizer.json`` to a folder that all executors can read."""
    file_system, path = open_file_system(folder)
    files = file_system.get_file_info([f"{path}/model.onnx", f"{path}/tokenizer.json"])
    version = repr([(file.path, file.size, file.mtime_ns) for file in files])
    return BatchedModel(
        partial(_load_onnx, folder),
        label_order,
        batch_size,
        sort_by_length=True,
        version=version,
    )


def _load_onnx(folder: str) -> Predictor:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(_read_bytes(f"{folder}/tokenizer.json"))
    tokenizer.enable_truncation(MAX_MODEL_TOKENS)
    tokenizer.enable_padding(pad_id=(tokenizer.padding or {}).get("pad_id", 0))
    options = onnxruntime.SessionOptions()
    # Avoid CPU oversubscription: Spark already runs one task per core.
    options.intra_op_num_threads = TaskContext.get().cpus()
    session = onnxruntime.InferenceSession(_read_bytes(f"{folder}/model.onnx"), options)
    field_by_input = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }
    fields = {
        model_input.name: field_by_input[model_input.name]
        for model_input in session.get_inputs()
    }

    def predict(texts: list[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch(texts)
        feed = {
            name: np.array([getattr(enc, field) for enc in encodings], np.int64)
            for name, field in fields.items()
        }
        return session.run(None, feed)[0]

    return predict


def _read_bytes(location: str) -> bytes:
    file_system, path = open_file_system(location)
    with file_system.open_input_stream(path) as stream:
        return stream.read()
