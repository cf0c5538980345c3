"""Quality rules with adaptive thresholds per language and source, using only Spark SQL functions.

Typical word length and uppercase ratio vary by language and source. Each signal is therefore
summarized in a quantile sketch per peer group (language and source), and a document is rejected if
it falls far outside its group's quartiles (Tukey fences). Unlike a fixed percentile cutoff, these
fences reject nothing from a clean source.

The interquartile range (IQR) collapses when most documents in a group are duplicates or have a zero
count. Each language's merged sketch therefore sets a minimum spread: the length of its shorter tail
or the amount one occurrence adds to the median document's ratio, whichever is larger. There are no
per-signal cutoffs or margins.

The sketch is a histogram with logarithmic bins (DDSketch; Masson et al., VLDB 2019). Sketches merge
by summing counts, so they are independent of partitioning and row order, and sketches from multiple
crawls can be stored and combined.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.llm.columns import (
    WORD_PATTERN,
    bind_once,
    pack_columns,
    text_or_empty,
    unpack_columns,
    split_words,
)
from tempoboard.operators.skew import join_lookup
from tempoboard.storage.scratch import leaves_only_result, materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS, _GLIMPSED = 8, (0, 2, 4, 6)
# Quantiles have a relative error of about (_BIN_RATIO - 1) / 2. Values below _LEAST_VALUE are
# clamped to it.
_BIN_RATIO, _LEAST_VALUE = 1.02, 1e-4
_VALUE, _STEP = "value", "step"


class Signal(NamedTuple):
    """A ratio of two counts, checked for high outliers and, if ``two_sided``, low outliers."""

    name: str
    count: str
    per: str
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", two_sided=True),
    Signal("symbols", "n_symbols", "n_words"),
    Signal("capitals", "n_capitals", "word_chars"),
    Signal("duplicate_lines", "n_dup_lines", "n_lines"),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality rules.

    Attributes:
        min_words, max_repeat_percent: Fixed base thresholds, applied regardless of peer group.
        reach: IQR multiplier that sets the distance from a quartile to its fence.
        min_peers: Minimum document count for a group to get its own fences. Smaller groups fall
            back to their language's fences, and smaller languages to the corpus-wide fences.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 4.0
    min_peers: int = 50
    signals: tuple[Signal, ...] = SIGNALS


@leaves_only_result
def judge_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Evaluate each row's full ``text`` against its ``lang`` and ``source`` peer group.

    Returns the ``carry`` columns, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers``
    (the names of the signals outside their fences). Null text is treated as empty: its counts are
    0 and it fails the base rules. A null language or source is a regular grouping value. Duplicate
    rows are each counted and get the same result, and empty input gives empty output. Fences are
    inclusive, with a tolerance of one occurrence.
    """
    return unpack_columns(
        _apply_rules(documents, rules, carry),
        [*COUNT_COLUMNS, "base_failed", "kept", "outliers"],
    )


@leaves_only_result
def keep_by_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that pass ``judge_quality``, preserving all input columns."""
    return (
        _apply_rules(documents, rules, documents.columns).where("kept").select("row.*")
    )


def _apply_rules(
    documents: DataFrame, rules: QualityRules, carry: Sequence[str]
) -> DataFrame:
    text_counts = materialize(compute_text_counts(documents, carry))
    fences = materialize(
        compute_fences(materialize(sketch_signals(text_counts, rules)), rules)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )

    def flag_outlier(signal: Signal) -> Column:
        fence = F.col("fences")[signal.name]
        min_ratio, max_ratio = (
            F.try_divide(F.col(signal.count) + delta, signal.per) for delta in (-1, 1)
        )
        return F.when(
            (max_ratio < fence["low"]) | (min_ratio > fence["high"]), signal.name
        )

    return (
        join_lookup(text_counts, fences, ["peers"], "left", spread_by="scatter")
        .withColumn("base_failed", base_failed)
        .withColumn(
            "outliers", F.array_compact(F.array(*map(flag_outlier, rules.signals)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def compute_text_counts(
    documents: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the counts underlying the signals, alongside the ``row`` and ``peers`` structs."""
    text = text_or_empty("text")
    peer_group = F.struct(
        *[F.col(name).cast("string").alias(name) for name in ("lang", "source")]
    )
    tokenized = documents.select(
        pack_columns(carry),
        peer_group.alias("peers"),
        F.hash("doc_id").alias("scatter"),
        text.alias("text"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind_once(F.col("words"), _count_repeated_words),
    }
    return tokenized.select(
        "row",
        "peers",
        "scatter",
        *[expr.cast("long").alias(name) for name, expr in counts.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an 8-gram that occurs more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    ngrams = F.transform(
        starts, lambda pos: F.concat_ws(" ", F.slice(words, pos, _WINDOW_WORDS))
    )

    def count_words_in_duplicates(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda words, pos: F.struct(words.alias("w"), pos.alias("at"))
        )
        return bind_once(
            bind_once(F.sort_array(indexed), _find_repeat_positions),
            _count_covered_words,
        )

    # Fast path: hashing a few words per n-gram rules out duplicates in most texts, which avoids
    # building the n-gram strings.
    fingerprints = F.transform(
        starts, lambda pos: F.xxhash64(*[words[pos + offset] for offset in _GLIMPSED])
    )
    may_repeat = F.size(F.array_distinct(fingerprints)) <= F.size(words) - _WINDOW_WORDS
    has_multiple_ngrams = F.size(words) > _WINDOW_WORDS
    return F.when(
        has_multiple_ngrams & may_repeat, bind_once(ngrams, count_words_in_duplicates)
    ).otherwise(0)


def _find_repeat_positions(in_order: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(in_order, index - 1)
        next_ngram = F.get(in_order, index + 1)
        return (ngram["w"] == prev_ngram["w"]) | (ngram["w"] == next_ngram["w"])

    return F.sort_array(F.filter(in_order, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    span_lengths = F.transform(
        starts,
        lambda pos, index: F.least(
            F.get(starts, index + 1) - pos, F.lit(_WINDOW_WORDS)
        ),
    )
    return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)


def sketch_signals(
    text_counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build quantile sketches over all documents that have at least one word.

    Returns ``peers``, ``signal``, ``kind``, ``bin`` and ``n``. Each signal has two sketches: one
    for its value and one for its step, the amount that a single occurrence adds to the ratio.
    """

    def compute_bin(signal: Signal, kind: str) -> Column:
        ratio = F.try_divide(signal.count if kind == _VALUE else F.lit(1), signal.per)
        exponent = F.ln(F.greatest(ratio, F.lit(_LEAST_VALUE))) / math.log(_BIN_RATIO)
        key_columns = [F.lit(signal.name).alias("signal"), F.lit(kind).alias("kind")]
        return F.struct(*key_columns, F.rint(exponent).cast("int").alias("bin"))

    bins = F.array(
        *[
            compute_bin(signal, kind)
            for signal in rules.signals
            for kind in (_VALUE, _STEP)
        ]
    )
    non_empty = text_counts.where(F.col("n_words") > 0)
    return merge_sketches(
        non_empty.select("peers", F.inline(bins), F.lit(1).alias("n"))
    )


def merge_sketches(
    sketches: DataFrame, group_cols: Sequence[str] = ("peers",)
) -> DataFrame:
    """Merge sketches by ``group_cols``, e.g. after a union of sketches from multiple crawls."""
    return sketches.groupBy(*group_cols, "signal", "kind", "bin").agg(
        F.sum("n").alias("n")
    )


def compute_fences(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``fences`` per ``peers`` group: a map from signal to ``low`` and ``high`` bounds.

    If a group's IQR is below its language's minimum spread, the minimum spread is used instead,
    measured from the group's or the language's quartile, whichever gives the wider fence.
    """
    sketches = sketches.withColumn("language", F.struct("peers.lang"))
    corpus_summary = F.broadcast(_summarize_sketches(sketches, [], "corpus"))
    summaries = (
        _summarize_sketches(sketches, ["language", "peers"], "group")
        .join(
            _summarize_sketches(sketches, ["language"], "tongue"),
            ["language", "signal"],
        )
        .join(corpus_summary, "signal")
    )

    def summary_or_fallback(summary_col: str, fallback: Column) -> Column:
        has_min_peers = F.col(summary_col)["documents"] >= rules.min_peers
        return F.when(has_min_peers, F.col(summary_col)).otherwise(fallback)

    summaries = summaries.withColumn(
        "wider", summary_or_fallback("tongue", F.col("corpus"))
    )
    summaries = summaries.withColumn(
        "own", summary_or_fallback("group", F.col("wider"))
    )
    iqr = F.col("own.upper") - F.col("own.lower")
    min_spread = F.col("wider.least_spread")

    def compute_fence(quartile: str, outermost: Callable, sign: int) -> Column:
        group_q = F.col("own")[quartile]
        parent_q = F.col("wider")[quartile]
        multiplier = sign * rules.reach
        widened = outermost(group_q, parent_q) + multiplier * min_spread
        return F.when(iqr >= min_spread, group_q + multiplier * iqr).otherwise(widened)

    is_two_sided = F.col("signal").isin(
        [signal.name for signal in rules.signals if signal.two_sided]
    )
    low = F.when(is_two_sided, compute_fence("lower", F.least, -1))
    high = compute_fence("upper", F.greatest, 1)
    entry = F.struct("signal", F.struct(low.alias("low"), high.alias("high")))
    return summaries.groupBy("peers").agg(
        F.map_from_entries(F.collect_list(entry)).alias("fences")
    )


def _summarize_sketches(
    sketches: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return a struct of the quartiles, minimum spread and document count per group and signal."""
    sketch_window = Window.partitionBy(*group_cols, "signal", "kind")
    cdf = merge_sketches(sketches, group_cols).withColumn(
        "share",
        F.sum("n").over(sketch_window.orderBy("bin")) / F.sum("n").over(sketch_window),
    )

    def quantile(probability: float, kind: str = _VALUE) -> Column:
        at_or_above = (F.col("kind") == kind) & (F.col("share") >= probability)
        return F.pow(F.lit(_BIN_RATIO), F.min(F.when(at_or_above, F.col("bin"))))

    q1, q3 = quantile(0.25), quantile(0.75)
    # Use the shorter tail: low-quality documents can inflate one tail, but rarely both.
    shorter_tail = F.least(q1 - quantile(0.1), quantile(0.9) - q3)
    sketch_error = q3 * (_BIN_RATIO - 1) / 2
    summary = F.struct(
        q1.alias("lower"),
        q3.alias("upper"),
        F.greatest(shorter_tail, quantile(0.5, _STEP), sketch_error).alias(
            "least_spread"
        ),
        F.sum(F.when(F.col("kind") == _VALUE, F.col("n"))).alias("documents"),
    )
    return cdf.groupBy(*group_cols, "signal").agg(summary.alias(output_col))
