"""Helpers for tokenizer files, which are read on the driver and broadcast to the executors."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_MODEL_BYTES = 64 * 2**20


def tokenizer_path(filename: str) -> str:
    """Return the path to ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def read_model(path: str) -> bytes:
    """Read a model file, raising ``ValueError`` if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is larger than {MAX_MODEL_BYTES:,} bytes")
    return Path(path).read_bytes()
