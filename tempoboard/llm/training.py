"""Sample a bounded training set for a classifier, and apply a classifier to a text column."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.llm import arrays
from tempoboard.llm.broadcasts import broadcast_model
from tempoboard.llm.columns import sanitize_utf8
from tempoboard.llm.networks import Classifier, TrainingExamples
from tempoboard.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample. Each of the two classes may use half of each limit."""

    documents: int = 8000
    text_bytes: int = 24_000_000


def sample_labelled_examples(
    documents_df: DataFrame, labels_df: DataFrame, limits: SampleLimits
) -> TrainingExamples:
    """Sample full texts and their labels deterministically by a hash of ``doc_id``.

    ``labels_df`` has ``doc_id`` and ``label``. Labels other than 0 and 1, and labels with no
    matching document, are ignored. Null text is treated as empty, and texts are deduplicated
    per label.
    """
    spark = documents_df.sparkSession
    matched_df = (
        labels_df.select("doc_id", "label")
        .distinct()
        .join(documents_df, "doc_id", "left_semi")
    )
    matched_df = matched_df.withColumn("lot", F.xxhash64("doc_id"))
    negatives_df, positives_df = (
        matched_df.where(F.col("label") == label)
        .orderBy("lot")
        .limit(limits.documents // 2)
        for label in (0, 1)
    )
    with scratch_scope(spark):
        candidates_df = materialize(
            documents_df.select("doc_id", sanitize_utf8("text").alias("text"))
            .join(F.broadcast(negatives_df.union(positives_df)), "doc_id")
            .groupBy("label", "lot")
            .agg(F.max("text").alias("text"))
            .select("label", "text", F.xxhash64("label", "text").alias("key"))
            .distinct()
        )
        remaining_bytes = [limits.text_bytes // 2] * 2
        selected_keys = []
        text_sizes = candidates_df.select(
            "key", "label", F.octet_length("text")
        ).collect()
        for key, label, size in sorted(text_sizes):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_keys.append(key)
        keys_df = spark.createDataFrame(
            pa.table({"key": pa.array(selected_keys, pa.int64())})
        )
        sample = (
            candidates_df.join(F.broadcast(keys_df), "key").orderBy("key").toArrow()
        )
    num_negatives, num_positives = labels_df.agg(
        *[F.count_if(F.col("label") == label) + 1 for label in (0, 1)]
    ).first()
    targets = sample["label"].to_numpy().astype(np.float32)
    return TrainingExamples(
        sample["text"].combine_chunks(),
        targets,
        math.log(num_positives / num_negatives),
    )


def probability(
    spark: SparkSession, model: Classifier, text_col: Column | str = "text"
) -> Column:
    """Return the model's probability for each full text, computed without a shuffle."""
    model_bc = broadcast_model(spark, model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.probabilities(texts), pa.float64())

    @F.arrow_udf("double")
    def classify(texts: pa.Array) -> pa.Array:
        return arrays.map_texts(predict_batch, texts)

    return classify(sanitize_utf8(text_col))
