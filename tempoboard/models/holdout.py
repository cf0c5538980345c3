"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def split_by(id_column: str) -> Column:
    """Assign every fifth id to the test set, so the split is stable across training runs."""
    return F.when(F.col(id_column) % 5 == 0, TEST).otherwise(TRAIN)


def is_training() -> Column:
    """Return whether the ``split`` column assigns the row to the training set."""
    return F.col("split") == TRAIN
