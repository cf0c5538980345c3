"""Model training and scoring jobs.

Jobs that persist their model can skip training: with ``reuse_model`` they load the model that a
previous run saved in ``out_dir``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tempoboard.models import (
    anomalies,
    inactivity,
    logistic,
    pp,
    recommendations,
    restriction,
    segments,
    skill,
)
from tempoboard.models.holdout import is_training
from tempoboard.rules import DAY
from tempoboard.settings import DEFAULT_AS_OF
from tempoboard.sources import Source, open_tables
from tempoboard.sources.tables import MissingTableError
from tempoboard.storage.scratch import materialize, scratch_scope
from tempoboard.storage.spec import TableSpec
from tempoboard.workspace import Workspace

INACTIVITY_MODEL = TableSpec("inactivity_model", logistic.MODEL_COLUMNS)
RESTRICTION_MODEL = TableSpec("restriction_model", logistic.MODEL_COLUMNS)
PP_MODEL = TableSpec("pp_model", pp.MODEL_COLUMNS, partition_by=("factor",))
RECOMMENDATIONS = TableSpec(
    "recommendations",
    "userid bigint, position int, beatmap_id bigint, score double",
    key=("userid", "position"),
)


def _load_or_fit_model(
    workspace: Workspace,
    spec: TableSpec,
    reuse_model: bool,
    fit_model: Callable[[], DataFrame],
) -> DataFrame:
    if not reuse_model:
        with scratch_scope(workspace.spark):
            workspace = workspace.replace(spec, fit_model()).publish()
    elif not workspace.holds(spec):
        raise MissingTableError(
            f"There is no {spec.name} in {workspace.folder} to reuse"
        )
    return workspace.read(spec)


def _with_risk_score(
    workspace: Workspace,
    spec: TableSpec,
    reuse_model: bool,
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
) -> DataFrame:
    df = materialize(df)
    training_df = df.where(is_training())
    model = _load_or_fit_model(
        workspace,
        spec,
        reuse_model,
        lambda: logistic.fit(training_df, feature_cols, label),
    )
    return df.withColumn("risk", logistic.probability(model)).drop(*feature_cols)


def predict_inactivity(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    reuse_model: bool = False,
) -> DataFrame:
    """Predict each active player's churn risk: the probability of no plays in the next 60 days."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    features_df = inactivity.build_inactivity_features(
        workspace.plays, workspace.users, as_of
    )
    return _with_risk_score(
        workspace,
        INACTIVITY_MODEL,
        reuse_model,
        features_df,
        inactivity.FEATURES,
        "lapsed",
    )


def restriction_risk(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Score how closely each account's play style resembles that of restricted accounts."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    features_df = restriction.build_play_style_features(
        workspace.plays, workspace.users
    )
    return _with_risk_score(
        workspace,
        RESTRICTION_MODEL,
        reuse_model,
        features_df,
        restriction.FEATURES,
        "restricted",
    )


def estimate_missing_pp(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    reuse_model: bool = False,
) -> DataFrame:
    """Estimate pp for every counting play, primarily to impute missing values."""
    workspace = Workspace.open(spark, data_dir, out_dir)
    plays = pp.prepare_counting_plays(workspace.plays)
    training_plays = plays.where(is_training())
    model = _load_or_fit_model(
        workspace,
        PP_MODEL,
        reuse_model,
        lambda: pp.model_to_table(pp.fit(training_plays)),
    )
    predictions = pp.with_estimated_pp(plays, pp.model_from_table(model))
    return predictions.select("mode", "id", "split", "pp", "estimated_pp")


def suspicious_plays(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Flag plays whose pp is an outlier for their beatmap and player."""
    tables = open_tables(spark, data_dir)
    return anomalies.suspicious_plays(tables.plays, tables.users, tables.beatmaps)


def skill_and_difficulty(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate each player's skill and each beatmap's difficulty on the accuracy scale."""
    tables = open_tables(spark, data_dir)
    return skill.skill_and_difficulty(tables.plays, tables.beatmaps)


def player_segments(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Cluster players into six segments."""
    return segments.segment_players(open_tables(spark, data_dir).plays)


def recommend_beatmaps(
    spark: SparkSession,
    data_dir: Source,
    *,
    out_dir: str | None = None,
    as_of: int = DEFAULT_AS_OF,
    holdout_days: int = 7,
) -> DataFrame:
    """Recommend ten unplayed ranked beatmaps to each public player and write the results.

    The last ``holdout_days`` are excluded from training so that the recommendations can be
    evaluated against the plays in that period. Pass 0 to train on all data.
    """
    workspace = Workspace.open(spark, data_dir, out_dir)
    training_cutoff = as_of - holdout_days * DAY
    with scratch_scope(spark):
        recs_df = recommendations.recommend_beatmaps(
            workspace.plays, workspace.users, workspace.beatmaps, training_cutoff
        )
        return (
            workspace.replace(RECOMMENDATIONS, recs_df).publish().read(RECOMMENDATIONS)
        )
