"""Column expressions for the attributes of rule variants and modes.

These use CASE expressions instead of lookup joins: ``rx`` is a constant in each branch of the
score table union, so Spark constant-folds them and pushes the result down to the scans.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tempoboard.rules import MODES, MODES_PER_VARIANT, VARIANTS, Mode, Variant


def _build_case_when(column: str, mapping: Mapping[int | str, object]) -> Column:
    (first_condition, first_value), *rest = [
        (F.expr(f"{column} = {k!r}"), v) for k, v in mapping.items()
    ]
    case_expr = F.when(first_condition, first_value)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr


def get_variant_attribute(getter: Callable[[Variant], object]) -> Column:
    """Return an attribute of the rule variant in column ``rx``, or null for an unknown variant."""
    return _build_case_when("rx", {variant.rx: getter(variant) for variant in VARIANTS})


def get_mode_attribute(getter: Callable[[Mode], object]) -> Column:
    """Return an attribute of the mode in column ``mode``, or null for an unknown mode."""
    return _build_case_when("mode", {mode.number: getter(mode) for mode in MODES})


def score_table_name() -> Column:
    """Return the score table name for column ``rx``, aliased as ``table_name``."""
    return get_variant_attribute(lambda variant: variant.table).alias("table_name")


def variant_from_table_name() -> Column:
    """Return the ``rx`` of the score table in column ``table_name``, or null for other tables."""
    return _build_case_when(
        "table_name", {variant.table: variant.rx for variant in VARIANTS}
    )


def is_known_mode() -> Column:
    """Return whether column ``mode`` is one of the eight modes."""
    return F.col("mode").isin([mode.number for mode in MODES])


def variant_supports_mode(play_mode: str) -> Column:
    """Return whether the rule variant in column ``rx`` supports the play mode."""
    return F.col(play_mode).between(
        0, get_variant_attribute(lambda variant: len(variant.high_pp) - 1)
    )


def combined_mode(play_mode: str) -> Column:
    """Return the mode number that combines the play mode with the rule variant in column ``rx``."""
    return F.col(play_mode) + F.col("rx") * MODES_PER_VARIANT
