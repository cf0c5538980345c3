"""Model of a play's expected pp, used to impute missing values and detect anomalies.

pp is modeled as the product of mode, modifier, map and accuracy effects, which is an additive
model on a log scale. The player is deliberately excluded: the game's pp does not depend on who
plays, and a player effect would absorb the inflation caused by cheating.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.functions.plays import is_counting
from tempoboard.models.effects import Effects, Factor, fit_effects, with_fitted
from tempoboard.models.holdout import split_by
from tempoboard.operators.selections import union_by_name, with_mode
from tempoboard.storage.scratch import materialize

MISSING = "missing"

MODE = Factor("mode", ("mode",), prior=0, is_bounded=True)
MODS = Factor("mods", ("mode", "mods_key"), prior=1)
MAP = Factor("map", ("map_key",), prior=1)
ACCURACY = Factor("accuracy", ("accuracy_band",), prior=1, is_bounded=True)

MODEL_COLUMNS = "factor string, mode int, mods_key int, map_key string, accuracy_band int, effect double"

# Fit map before accuracy, or the high pp of hard maps would be attributed to their low accuracy.
_UPDATE_ORDER = (MODE, MAP, MODS, ACCURACY, MAP)
_BANDS_PER_PERCENT = 2


def prepare_counting_plays(plays: DataFrame) -> DataFrame:
    """Return counting plays with ``split`` and the factor keys, using sentinels for null keys."""
    is_valid_accuracy = F.col("accuracy").between(0, 100)
    accuracy_band = F.when(
        is_valid_accuracy, F.floor(F.col("accuracy") * _BANDS_PER_PERCENT)
    ).otherwise(-1)
    return (
        with_mode(plays)
        .where(is_counting())
        .withColumns(
            {
                "split": F.when(F.col("pp").isNull(), MISSING).otherwise(
                    split_by("id")
                ),
                "mods_key": F.coalesce("mods", F.lit(-1)),
                "map_key": F.coalesce("beatmap_md5", F.lit("")),
                "accuracy_band": accuracy_band.cast("int"),
                "log_pp": F.log1p(F.greatest("pp", F.lit(0.0))),
            }
        )
    )


def fit(training_plays: DataFrame) -> Effects:
    """Fit the model to rows from ``prepare_counting_plays`` that have non-null pp."""
    aggregates = training_plays.groupBy(
        "mode", "mods_key", "map_key", "accuracy_band"
    ).agg(
        F.min("id").alias("id"), F.count("*").alias("n"), F.sum("log_pp").alias("total")
    )
    return fit_effects(materialize(aggregates), _UPDATE_ORDER)


def model_to_table(model: Effects) -> DataFrame:
    """Serialize the model to a single table with the columns in ``MODEL_COLUMNS``."""
    return union_by_name(
        effect_df.withColumn("factor", F.lit(f.name)) for f, effect_df in model.items()
    )


def model_from_table(model_df: DataFrame) -> Effects:
    """Deserialize a model from the output of ``model_to_table``."""
    return {
        f: model_df.where(F.col("factor") == f.name)
        for f in (MAP, MODS, MODE, ACCURACY)
    }


def with_estimated_pp(plays: DataFrame, model: Effects) -> DataFrame:
    """Add ``estimated_pp`` and the log-scale ``fitted`` to rows from ``prepare_counting_plays``."""
    estimate = F.greatest(F.expm1("fitted"), F.lit(0.0))
    return with_fitted(plays, model).withColumn("estimated_pp", estimate)
