"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(text))


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside a higher-order function for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack columns into a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct(
        *[F.col("`" + name.replace("`", "``") + "`") for name in columns]
    ).alias("row")


def unpack_columns(df: DataFrame, added_cols: Sequence[str]) -> DataFrame:
    """Expand the ``row`` struct and append ``added_cols``, which override same-named fields."""
    added_names = {name.lower() for name in added_cols}
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in original_cols], *added_cols
    )
