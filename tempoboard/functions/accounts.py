"""Predicates and bitmask helpers for the ``users`` table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tempoboard import rules
from tempoboard.functions.modes import get_variant_attribute


def has_mask(column: str, mask: int | Column) -> Column:
    """Return whether every bit of ``mask`` is set."""
    return F.col(column).bitwiseAND(mask) == mask


def clear_mask(column: str, mask: int) -> Column:
    """Return the value with every bit of ``mask`` cleared."""
    return F.col(column).bitwiseAND(~mask)


def is_public() -> Column:
    """Return whether the account is unrestricted."""
    return has_mask("privileges", rules.PUBLIC)


def is_in_good_standing() -> Column:
    """Return whether the account is eligible to hold first places."""
    return has_mask("privileges", rules.PUBLIC | rules.NORMAL)


def is_supporter() -> Column:
    """Return whether the account has supporter privileges, regardless of its expiry date."""
    return has_mask("privileges", rules.SUPPORTER)


def is_vetted() -> Column:
    """Return whether moderators whitelisted the account for the rule variant in column ``rx``."""
    return has_mask(
        "whitelist", get_variant_attribute(lambda variant: variant.whitelist_mask)
    )


def is_support_expired(as_of: int) -> Column:
    """Return whether supporter status has expired. Accounts that never paid count as expired."""
    return F.col("donor_expire") < as_of


def has_freeze_deadline() -> Column:
    """Return whether ``frozen`` holds a timestamp rather than a sentinel value."""
    return ~F.col("frozen").isin(rules.NOT_FROZEN, rules.FROZEN_WITHOUT_DEADLINE)


def is_freeze_due(as_of: int) -> Column:
    """Return whether the freeze deadline has been reached."""
    return has_freeze_deadline() & (F.col("frozen") <= as_of)
