import random
import re
from collections import Counter

import numpy as np
import pytest

from tempoboard.llm import collocations, jobs, phrase_counts, phrase_keys
from tempoboard.llm.collocations import CollocationConfig, mine_collocations
from tempoboard.llm.fm_index import SEPARATOR_ID, BidirectionalIndex, burrows_wheeler
from tempoboard.llm.phrase_counts import ShardingConfig, frequent_phrases
from tempoboard.llm.sql import load_sql
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, query_sorted_rows
from tests.support import rows_of

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def count_ngrams(texts, max_words):
    counts = Counter()
    for text in texts:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts[()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(zip(*[words[offset:] for offset in range(size)]))
    return counts


def reference_collocations(lang, texts, config):
    counts = count_ngrams(texts, config.max_words)
    candidates = {
        f" {' '.join(words)} ": words
        for words, count in counts.items()
        if len(words) > 1 and count >= config.min_count
    }
    rows, n = [], counts[()]
    for phrase, words in candidates.items():
        a = counts[words]
        superphrase_counts = [
            counts[ngram]
            for other, ngram in candidates.items()
            if phrase in other != phrase
        ]
        if 100 * max(superphrase_counts, default=0) < config.absorb_percent * a:
            splits = [
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            score, _, *split_counts = min(
                (1000 * a * n // (x * y), k, x, y) for k, x, y in splits
            )
            rows.append((phrase[1:-1], a, *split_counts, n, score))
    rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [
        (lang, rank, *row) for rank, row in enumerate(rows[: config.per_language], 1)
    ]


def generate_random_texts(seed, count):
    rng = random.Random(seed)
    fragments = [
        "a ",
        "A\t",
        "b ",
        "É ",
        "é ",
        "😀 ",
        "￮ ",
        "New York City ",
        "of  the ",
        ", ",
        "\r",
    ]
    fragments += ["one two three four five six.", "x y "]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


@pytest.mark.parametrize("highest_id", [3, 2**20])
def test_index_extensions_enumerate_each_phrase_once_in_any_direction(highest_id):
    rng = np.random.default_rng(0)
    text = np.append(
        rng.choice([SEPARATOR_ID, 1, 1, 1, 2, 2, highest_id], 3000), SEPARATOR_ID
    )
    index = BidirectionalIndex(burrows_wheeler(text, 6), burrows_wheeler(text[::-1], 6))
    left = index.left_extensions
    right = index.right_extensions
    for steps in ([left] * 5, [right] * 5, [left, right, right, left, index.overlaps]):
        phrases = index.single_words()
        for length, extend in enumerate(steps, 2):
            phrases = extend(phrases)
            windows = zip(*[text[offset:].tolist() for offset in range(length)])
            expected = Counter(
                window for window in windows if SEPARATOR_ID not in window
            )
            actual = zip(map(tuple, phrases.words.tolist()), phrases.counts)
            assert sorted(actual) == sorted(expected.items())


def test_overlaps_requires_both_prefix_and_suffix():
    text = np.array([1, 2, 3, 4, SEPARATOR_ID, 5, 2, 3, SEPARATOR_ID])
    index = BidirectionalIndex(burrows_wheeler(text, 3), burrows_wheeler(text[::-1], 3))
    bigrams = index.right_extensions(index.single_words())
    assert index.overlaps(bigrams.where(bigrams.words[:, 0] <= 2)).words.tolist() == [
        [1, 2, 3]
    ]


@pytest.mark.parametrize(
    "selection, sharding",
    [
        (CollocationConfig(6, 5, 100, 150), ShardingConfig(400)),
        (CollocationConfig(3, 3, 60, 2000), ShardingConfig(3000, 8)),
    ],
)
def test_collocations_match_reference_with_tiny_shards_or_saturated_filter(
    spark, as_if_large, selection, sharding
):
    english_texts = generate_random_texts(0, 150) * 2 + EDGE_CASE_TEXTS
    unknown_texts = [*generate_random_texts(1, 80), "la " * 50_000]
    langs = ["en"] * len(english_texts) + [None, "und"] * 40 + [None, "rare"]
    texts = [*english_texts, *unknown_texts, "new york city"]
    conflicting_columns = {
        name: ["mine"] * len(texts) for name in ("phrase", "count", "size")
    }
    documents_df = make_documents_df(spark, texts, lang=langs, **conflicting_columns)
    collocations_df = mine_collocations(documents_df, selection, sharding)
    expected = reference_collocations(
        "en", english_texts, selection
    ) + reference_collocations("und", unknown_texts, selection)
    assert rows_of(collocations_df, *COLUMNS) == expected


def test_phrase_below_min_count_per_shard_is_counted_globally(spark):
    texts = ["p q r s t"] * 7 + ["u v w"] * 6
    original_conf = spark.conf.getAll
    phrases_df = frequent_phrases(
        make_documents_df(spark, texts), 7, 5, ShardingConfig(text_bytes=1)
    )
    expected = [
        (" ".join(words), n) for words, n in count_ngrams(texts, 5).items() if n >= 7
    ]
    assert rows_of(phrases_df, "phrase", "count") == sorted(expected)
    assert spark.conf.getAll == original_conf


def test_shard_emits_each_frequent_phrase_once(spark, monkeypatch):
    original_from_each = phrase_counts._from_each
    row_counts = []

    def spy_from_each(*args):
        df = original_from_each(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(phrase_counts, "_from_each", spy_from_each)
    frequent_phrases(
        make_documents_df(spark, ["p q r s t"] * 7), 7, 5, ShardingConfig(text_bytes=1)
    )
    assert row_counts == [7 * num_phrases for num_phrases in (5, 4, 3, 2, 1)]


@pytest.mark.parametrize("vocabulary_bytes", [0, 300, 1 << 20])
def test_counts_are_exact_for_any_vocabulary_size(spark, vocabulary_bytes):
    corpus = {
        "en": generate_random_texts(2, 120),
        "a.b c": generate_random_texts(3, 40),
        "": generate_random_texts(4, 10) + ["a\x00 ÿ"] * 4,
    }
    langs, texts = zip(
        *[(lang, text) for lang, texts in corpus.items() for text in texts]
    )
    sharding = ShardingConfig(2000, vocabulary_bytes=vocabulary_bytes)
    phrases_df = frequent_phrases(
        make_documents_df(spark, texts, lang=langs), 4, 4, sharding
    )
    expected = [
        (lang, " ".join(words), count, len(words))
        for lang, texts in corpus.items()
        for words, count in count_ngrams(texts, 4).items()
        if count >= 4
    ]
    assert rows_of(phrases_df) == sorted(expected)


@pytest.mark.parametrize(
    "budget, taken", [(7, ""), (8, "a"), (23, "a"), (24, "abc"), (32, "abcd")]
)
def test_vocabulary_keeps_most_frequent_words_within_budget(spark, budget, taken):
    words_df = spark.createDataFrame(
        [("en", "d", 1), ("en", "b", 9), ("en", "a", 100), ("en", "c", 10)],
        "lang string, phrase string, count long",
    )
    vocabulary = phrase_keys.build_vocabulary(words_df, budget)
    assert sorted(vocabulary.to_pylist()) == [f"{word}.en" for word in taken]


@pytest.mark.parametrize("texts", [[], [None, "", " ,. "]])
def test_input_without_words_returns_no_collocations(spark, texts):
    assert (
        mine_collocations(
            make_documents_df(spark, texts), CollocationConfig(min_count=1)
        ).collect()
        == []
    )


def test_scores_are_exact_when_products_overflow_long(spark, monkeypatch):
    a = 10**15 + 1
    left = 10**15 + 2
    right = 10**17
    n = 10**18
    counts_df = spark.createDataFrame(
        [
            ("en", "x y", a, 2),
            ("en", "x", left, 1),
            ("en", "y", right, 1),
            ("en", "", n, 0),
        ],
        "lang string, phrase string, count long, length int",
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert rows_of(mine_collocations(counts_df), "score") == [(9999,)]


def test_job_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    expected = query_sorted_rows(data_dir, load_sql("top_collocations"))
    assert expected and rows_of(jobs.top_collocations(spark, data_dir)) == expected
