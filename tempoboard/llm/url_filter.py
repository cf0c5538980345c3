"""Match URLs against allow and block rules by joining on hashed host and path expressions.

A rule consists of a host, which also matches its subdomains, and a path prefix. Each URL is
expanded into one ``host suffix + path prefix`` expression per rule shape (host label count and
path length). Expressions are joined to the rules on the first four bytes of their SHA-256 digest,
and matches are verified against the full digest. The cost per URL therefore depends on the number
of distinct shapes, not on the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.llm.columns import pack_columns, text_or_empty, unpack_columns
from tempoboard.operators.skew import join_lookup
from tempoboard.storage.scratch import leaves_only_result, materialize

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = "action string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@leaves_only_result
def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matched ``rule`` and a ``verdict``.

    ``rules`` has the ``RULE_COLUMNS`` schema and can be any size. The longest matching rule takes
    precedence; ties are broken by block over allow, then by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. Duplicate rows are preserved and rules are deduplicated. A rule without a path matches
    all paths, and rules with a missing host or an unknown action are ignored. Empty ``pages`` gives
    an empty result, and empty ``rules`` gives every page the default verdict. Existing columns with
    any of the four output names are overwritten.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "The default is allow or block, and a hash prefix has 1 to 7 bytes"
        )
    url = text_or_empty("url")
    parsed_df = pages.select(
        pack_columns(pages.columns),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("scatter", F.col("row").cast("string"))
    compiled_rules_df = materialize(_compile_rules(rules, prefix_bytes))
    expressions_df = _expand_lookup_expressions(
        parsed_df.select("host", "path"), compiled_rules_df, prefix_bytes
    )
    best_matches_df = materialize(
        join_lookup(expressions_df, compiled_rules_df, ["prefix"], spread_by="location")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("location.host", "location.path")
        .agg(F.max("precedence").alias("winner"))
        .select("host", "path", "winner.rule", "winner.action")
    )
    result_df = join_lookup(
        parsed_df, best_matches_df, ["host", "path"], "left", spread_by="scatter"
    )
    result_df = result_df.withColumn("verdict", F.coalesce("action", F.lit(default)))
    return unpack_columns(result_df, ["host", "path", "rule", "verdict"])


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_hash_prefix(
    df: DataFrame, expression: Column, prefix_bytes: int
) -> DataFrame:
    prefix = F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    return df.withColumn("digest", F.unhex(F.sha2(expression, 256))).withColumn(
        "prefix", prefix
    )


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    path = F.when(path.startswith("/") | (path == ""), path).otherwise(
        F.concat(F.lit("/"), path)
    )
    rule = F.concat(host, path)
    valid_df = rules.where(F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    precedence = F.struct(
        F.length(rule).alias("length"),
        (F.col("action") == BLOCK).alias("blocks"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        "action",
    )
    return (
        _with_hash_prefix(valid_df, rule, prefix_bytes)
        .select(
            "prefix",
            F.col("digest").alias("rule_digest"),
            precedence.alias("precedence"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("characters"),
        )
        .distinct()
    )


def _expand_lookup_expressions(
    urls_df: DataFrame, compiled_rules_df: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Explode each URL into one row per rule shape that its host and path are long enough for.

    The number of shapes is bounded by the maximum host label count times the maximum path length.
    """
    shapes = compiled_rules_df.agg(
        F.collect_set(F.struct("labels", "characters"))
    ).scalar()
    url_lengths_df = urls_df.select(
        F.struct("host", "path").alias("location"),
        F.size(F.split("host", r"\.")).alias("depth"),
        F.length("path").alias("path_length"),
    )
    exploded_df = url_lengths_df.select("*", F.inline(shapes)).where(
        (F.col("labels") <= F.col("depth"))
        & (F.col("characters") <= F.col("path_length"))
    )
    host_suffix = F.expr("substring_index(location.host, '.', -labels)")
    expression = F.concat(host_suffix, F.left("location.path", "characters"))
    return _with_hash_prefix(exploded_df, expression, prefix_bytes).select(
        "location", "digest", "prefix"
    )
