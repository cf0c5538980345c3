"""Player segmentation using k-means on play volume, accuracy and game variant usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.plays import is_counting
from tempoboard.storage.scratch import materialize

NUM_SEGMENTS = 6

# A feature with a lower standard deviation is constant apart from floating-point noise.
_MIN_STDDEV = 1e-9


def segment_players(
    plays: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Compute four features and assign a ``segment`` for each player with a known accuracy.

    Features are scaled to unit variance so that none of them dominates the clustering.
    """
    features = {
        "log_plays": F.log(F.count("*")),
        "counting_share": F.count_if(is_counting()) / F.count("*"),
        "assisted_share": F.count_if(F.col("rx") != 0) / F.count("*"),
        "mean_accuracy": F.avg("accuracy"),
    }
    profiles = materialize(
        plays.groupBy("userid")
        .agg(*[feature.alias(name) for name, feature in features.items()])
        .dropna()
    )
    stddevs = profiles.agg(
        *[F.stddev_pop(name).alias(name) for name in features]
    ).first()
    scaled_features = [
        F.col(name) / stddev
        for name, stddev in stddevs.asDict().items()
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))
    feature_vectors = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(feature_vectors).transform(feature_vectors).drop("features")
