"""Predicates and ranking expressions for plays and maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tempoboard import rules
from tempoboard.functions.modes import get_mode_attribute, get_variant_attribute


def is_counting() -> Column:
    """Return whether the play passed and counts towards the player's rating."""
    return F.col("completed") == rules.COUNTING


def is_counting_with_pp() -> Column:
    """Return whether the play counts and has a non-null pp to rank by."""
    return is_counting() & F.col("pp").isNotNull()


def has_time() -> Column:
    """Return whether the play has a timestamp; 0 means unset."""
    return F.col("time") > 0


def is_outstanding() -> Column:
    """Return whether the play counts and its unrounded pp meets its mode's threshold."""
    # The variant's minimum threshold is logically redundant, but it enables predicate pushdown.
    min_threshold = get_variant_attribute(lambda variant: min(variant.high_pp))
    threshold = get_mode_attribute(lambda mode: mode.high_pp)
    return is_counting() & (F.col("pp") >= min_threshold) & (F.col("pp") >= threshold)


def awards_pp() -> Column:
    """Return whether the map is ranked or approved."""
    return F.col("ranked").isin(rules.RANKED, rules.APPROVED)


def best_play(*columns: str) -> Column:
    """Aggregate to a struct of ``pp``, ``id`` and ``columns`` from the play with the highest pp.

    Ties are broken by lowest id. Bitwise NOT reverses the id order and, unlike negation, cannot
    overflow.
    """
    return F.max(F.struct("pp", F.bitwise_not("id").alias("seniority"), "id", *columns))


def displayed_pp() -> Column:
    """Round pp to a whole number as displayed on the site, using half-even rounding."""
    return F.bround("pp")
