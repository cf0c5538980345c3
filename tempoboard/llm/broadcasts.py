"""Broadcast a model of bounded size so that each executor receives it once."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledModel:
    """Wrapper that unpickles to its model, serialized with cloudpickle like Spark task closures."""

    def __init__(self, model: object):
        self._packed = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._packed,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model, even if its class is not importable on the executors."""
    return spark.sparkContext.broadcast(_PickledModel(model))
