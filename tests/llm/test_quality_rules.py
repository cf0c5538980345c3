import math
import random
from collections import Counter

import pytest

from tempoboard.llm import jobs
from tempoboard.llm.quality_rules import (
    COUNT_COLUMNS,
    SIGNALS,
    compute_fences,
    judge_quality,
    keep_by_rules,
    compute_text_counts,
    merge_sketches,
    sketch_signals,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose, split_words
from tests.support import rows_of, collect_sorted_values


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "#<é>\t", "\n", " \n", "b\r\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(150)]
    boundary_text = f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}"
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        boundary_text,
        prose(3, 60_000) * 2,
        "a " * 100_000,
    ]
    quality_df = judge_quality(make_documents_df(spark, texts))
    expected = [(id, *reference_quality_metrics(text)) for id, text in enumerate(texts)]
    assert rows_of(quality_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    assert quality_df.where("kept AND base_failed").isEmpty()


def test_fences_are_per_source_with_fallback_for_small_sources(spark, as_if_large):
    def make_hashtag_text(seed):
        return " ".join(f"#{word}" for word in prose(seed).split())

    rows = (
        [(prose(n), "en", "web") for n in range(150)]
        + [(prose(0), "en", "web")] * 250
        + [(make_hashtag_text(n), "en", None) for n in range(60)]
        + [
            (make_hashtag_text(1), "en", "web"),
            (make_hashtag_text(2), "en", "tiny"),
            (make_hashtag_text(3), None, None),
        ]
        + [(prose(4), None, None)]
    )
    texts, langs, sources = zip(*rows)
    quality_df = judge_quality(
        make_documents_df(spark, texts, lang=langs, source=sources)
    )
    assert rows_of(quality_df.where("NOT kept"), "doc_id", "outliers") == [
        (460, ["word_length", "symbols"]),
        (461, ["symbols"]),
        (462, ["symbols"]),
    ]


def test_fences_match_sort_based_reference(spark, samples):
    def compute_quantile(values, probability):
        value = sorted(values)[math.ceil(probability * len(values) - 1e-9) - 1]
        return 1.02 ** round(math.log(max(value, 1e-4), 1.02))

    def compute_expected_fences(group_rows, fallback_rows, signal):
        group_values = [row[signal.count] / row[signal.per] for row in group_rows]
        fallback_values = [row[signal.count] / row[signal.per] for row in fallback_rows]
        low = compute_quantile(group_values, 0.25)
        high = compute_quantile(group_values, 0.75)
        p10, p25, p75, p90 = (
            compute_quantile(fallback_values, p) for p in (0.1, 0.25, 0.75, 0.9)
        )
        resolution = compute_quantile(
            [1 / row[signal.per] for row in fallback_rows], 0.5
        )
        iqr = high - low
        min_iqr = max(min(p25 - p10, p90 - p75), resolution, p75 / 100)
        if iqr < min_iqr:
            low = min(low, p25)
            high = max(high, p75)
            iqr = min_iqr
        return low - 4 * iqr if signal.two_sided else None, high + 4 * iqr

    documents_df = jobs.read_table(
        spark, str(samples / "sf0.01"), "documents"
    ).selectExpr(
        "doc_id",
        "text",
        "if(doc_id < 9, NULL, lang) AS lang",
        "string(doc_id % 3) AS source",
    )
    counts_df = compute_text_counts(documents_df).where("n_words > 0")
    corpus_rows = counts_df.collect()
    fence_rows = compute_fences(sketch_signals(counts_df)).collect()
    assert len(fence_rows) == 15
    for group_key, fences in fence_rows:
        language_rows = [row for row in corpus_rows if row.peers.lang == group_key.lang]
        group_rows = [row for row in language_rows if row.peers == group_key]
        fallback_rows = language_rows if len(language_rows) >= 50 else corpus_rows
        for signal in SIGNALS:
            expected = compute_expected_fences(
                group_rows if len(group_rows) >= 50 else fallback_rows,
                fallback_rows,
                signal,
            )
            assert tuple(fences[signal.name]) == pytest.approx(expected)


def test_sources_differing_only_in_spread_get_different_fences(spark):
    def make_text_with_symbols(seed, count):
        return "#" * count + prose(seed, 1000)

    narrow = [make_text_with_symbols(n, 18 + n % 5) for n in range(100)]
    wide = [make_text_with_symbols(n, 8 + n % 25) for n in range(100)]
    texts = [
        *narrow,
        make_text_with_symbols(0, 60),
        *wide,
        make_text_with_symbols(0, 60),
        make_text_with_symbols(0, 100),
    ]
    quality_df = judge_quality(
        make_documents_df(spark, texts, source=["narrow"] * 101 + ["wide"] * 102)
    )
    assert collect_sorted_values(
        quality_df.where("array_contains(outliers, 'symbols')"), "doc_id"
    ) == [100, 202]


def test_short_text_with_one_symbol_is_not_an_outlier_among_long_symbol_free_texts(
    spark,
):
    texts = [prose(n, 500) for n in range(60)] + [
        "#" * n + prose(0, 50) for n in (1, 3)
    ]
    assert collect_sorted_values(
        judge_quality(make_documents_df(spark, texts)).where("NOT kept"), "doc_id"
    ) == [61]


def test_merged_partial_sketches_match_full_sketch(spark):
    counts_df = compute_text_counts(
        make_documents_df(spark, [prose(n, 20 + n) for n in range(40)])
    )
    even_df, odd_df = (
        sketch_signals(counts_df.where(f"row.doc_id % 2 = {n}")) for n in (0, 1)
    )
    assert rows_of(merge_sketches(even_df.union(odd_df))) == rows_of(
        sketch_signals(counts_df)
    )


def test_filtering_preserves_duplicate_rows_and_conflicting_columns(spark):
    conflicting_columns = {
        name: ["mine"] * 4 for name in ("kept", "row", "peers", "words", "a.b")
    }
    texts = [prose(1), prose(1), None, prose(2)]
    documents_df = make_documents_df(
        spark, texts, doc_id=[1, 1, 2, None], **conflicting_columns
    )
    filtered_df = keep_by_rules(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert rows_of(filtered_df, "doc_id", "kept") == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert keep_by_rules(documents_df.limit(0)).isEmpty()


def test_fences_reject_low_quality_and_keep_high_quality_samples(spark, samples):
    data_dir = str(samples / "sf0.01")
    quality_df = jobs.rule_verdicts(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    good_kept_flags, bad_kept_flags = (
        collect_sorted_values(
            quality_df.where(f"quality = {n} AND NOT base_failed"), "kept"
        )
        for n in (1, 0)
    )
    assert sum(good_kept_flags) >= 0.99 * len(good_kept_flags) and sum(
        bad_kept_flags
    ) <= 0.05 * len(bad_kept_flags)
