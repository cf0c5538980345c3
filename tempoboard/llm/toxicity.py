"""Detect toxic words and phrases in texts of any length.

A ``WordNetwork`` scores each full text. The flagging threshold is then calibrated per language
on labelled rows held out from training.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.llm import networks, training
from tempoboard.llm.columns import pack_columns, unpack_columns
from tempoboard.llm.networks import Classifier
from tempoboard.llm.training import SampleLimits
from tempoboard.llm.word_network import WordNetwork
from tempoboard.operators.skew import join_lookup
from tempoboard.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.5

_SCORE_BINS = 100


def split_for_calibration(
    labels_df: DataFrame, num_folds: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split labels into training and calibration sets, holding out one ``doc_id`` hash fold."""
    is_holdout = (
        F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(num_folds)) == 0
    )
    return labels_df.where(~is_holdout), labels_df.where(is_holdout)


def train_toxicity_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 600,
    seed: int = 0,
) -> Classifier:
    """Train the network on a bounded sample of ``labels_df`` (``doc_id``, ``label``; 1 is toxic).

    If the sample has only one class, the classifier always predicts that class. If the sample is
    empty, it always predicts non-toxic.
    """
    examples = training.sample_labelled_examples(documents_df, labels_df, limits)
    if len(np.unique(examples.labels)) < 2:
        return networks.ConstantClassifier(float(examples.labels.max(initial=0)))
    return WordNetwork.fitted(examples, steps, seed)


def score_toxicity(documents_df: DataFrame, model: Classifier) -> DataFrame:
    """Add a ``score`` for each row's full ``text``, and ``predicted`` (1 if the score is >= 0.5).

    Null text is treated as empty. A score depends only on the row's text, so duplicate rows get
    the same score. Empty input gives an empty result. Existing columns with these names are
    overwritten.
    """
    scored_df = documents_df.withColumn(
        "score", training.probability(documents_df.sparkSession, model)
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def calibrate(labelled: DataFrame, least_examples: int = 20) -> DataFrame:
    """Return the best ``threshold`` per language from all ``lang``, ``score`` and ``label`` rows.

    Thresholds are searched in steps of 0.01 to maximize F1, with ties broken by distance to 0.5.
    A null ``lang`` is its own group. Languages with fewer than ``least_examples`` of either class
    are omitted, and empty input gives an empty result. Duplicate rows are counted separately, and
    rows without a score are ignored.
    """
    score_bin = F.least(F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1))
    scored_df = labelled.dropna(subset="score")
    histogram_df = scored_df.groupBy("lang", score_bin.alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("toxic"),
        F.count_if(F.col("label") == 0).alias("clean"),
    )
    is_flagged = (F.col("bin") >= F.col("cut")).cast("long")
    true_positives = F.sum(is_flagged * F.col("toxic"))
    false_positives = F.sum(is_flagged * F.col("clean"))
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("f1"), F.abs(F.col("cut") - TOXICITY_THRESHOLD * _SCORE_BINS), "cut"
    )
    return (
        histogram_df.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_SCORE_BINS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.try_divide(
                2 * true_positives, true_positives + false_positives + F.sum("toxic")
            ).alias("f1"),
            F.least(F.sum("toxic"), F.sum("clean")).alias("examples"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where((F.col("place") == 1) & (F.col("examples") >= least_examples))
        .select("lang", (F.col("cut") / _SCORE_BINS).alias("threshold"))
    )


def flag_toxic(scored_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang`` (default 0.5) and a boolean ``flagged``.

    The threshold is inclusive, and a null score gives a null flag. Duplicate rows are preserved,
    empty input gives an empty result, and existing columns with these names are overwritten.
    """
    join_key = F.struct("lang").alias("language")
    packed_df = scored_df.select(
        pack_columns(scored_df.columns), join_key, "score", "doc_id"
    )
    lookup_df = materialize(thresholds_df.select(join_key, "threshold"))
    flagged_df = (
        join_lookup(packed_df, lookup_df, ["language"], "left", spread_by="doc_id")
        .withColumn("threshold", F.coalesce("threshold", F.lit(TOXICITY_THRESHOLD)))
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )
    return unpack_columns(flagged_df, ["threshold", "flagged"])
