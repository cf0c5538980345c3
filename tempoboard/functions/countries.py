"""Normalization of ``users.country``: lenient for leaderboards, stricter for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tempoboard.rules import UNKNOWN_COUNTRY

UNKNOWN_BOARD_COUNTRY = UNKNOWN_COUNTRY.lower()


def board_country() -> Column:
    """Return the country leaderboard key: the unvalidated value lowercased, or ``xx`` for null."""
    return F.coalesce(F.lower("country"), F.lit(UNKNOWN_BOARD_COUNTRY))


def country_code() -> Column:
    """Return the uppercased country code, or ``XX`` if the value is not exactly two bytes."""
    return F.when(F.octet_length("country") == 2, F.upper("country")).otherwise(
        UNKNOWN_COUNTRY
    )
