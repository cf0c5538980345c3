"""Locate and read tokenizer model files."""

import os

from pyspark.sql import SparkSession

from tempoboard.storage import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_model(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a file from any path Spark can open, or else ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise FileNotFoundError(
                f"Set {TOKENIZER_DIR_ENV_VAR} to the folder with {default_name}"
            )
        path = (
            f"file:{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{default_name}"
        )
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no tokenizer file at {path}")
    return files.read_bytes(spark, path)
