"""Additive models that predict a value as the sum of one effect per factor, such as mode or map."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.operators.skew import join_lookup
from tempoboard.storage.scratch import materialize


class Factor(NamedTuple):
    """A categorical factor with one effect per distinct value of its key columns.

    ``prior`` is a pseudo-count that shrinks the effects of rare values toward zero. ``is_bounded``
    means the factor's cardinality is fixed regardless of data size; only then are its effects
    broadcast without a size check.
    """

    name: str
    keys: tuple[str, ...]
    prior: float
    is_bounded: bool = False


Effects = Mapping[Factor, DataFrame]


def with_fitted(df: DataFrame, effects: Effects) -> DataFrame:
    """Add a ``fitted`` column with the sum of each row's effects. Unseen values contribute zero."""
    df = df.withColumn("fitted", F.lit(0.0))
    for factor, effect_df in effects.items():
        lookup = effect_df.select(*factor.keys, "effect")
        if factor.is_bounded:
            df = df.join(F.broadcast(lookup), list(factor.keys), "left")
        else:
            df = join_lookup(df, lookup, factor.keys, "left", spread_by="id")
        df = df.withColumn("fitted", F.col("fitted") + F.zeroifnull("effect")).drop(
            "effect"
        )
    return df


def fit_effects(aggregates: DataFrame, update_order: Sequence[Factor]) -> Effects:
    """Fit effects by backfitting, re-estimating each factor from the residuals of the others.

    ``aggregates`` holds the factor keys, an ``id``, the observation count ``n`` and their sum
    ``total``. It is scanned once per update, so it should be materialized. Each returned table
    has the factor's keys and an ``effect`` column.
    """
    effects: dict[Factor, DataFrame] = {}
    for factor in update_order:
        effects.pop(factor, None)
        residual_sum = F.sum(F.col("total") - F.col("n") * F.col("fitted"))
        effects[factor] = materialize(
            with_fitted(aggregates, effects)
            .groupBy(*factor.keys)
            .agg((residual_sum / (F.sum("n") + factor.prior)).alias("effect"))
        )
    return effects
