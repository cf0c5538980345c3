import math
import re
from collections import Counter
from functools import cache
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from tempoboard.llm import arrays, jobs
from tempoboard.llm.language_id import identify_languages, train_language_model, viterbi
from tests.llm.support import SYLLABLES, make_documents_df, prose
from tests.support import rows_of


@pytest.fixture(scope="module")
def model(spark):
    languages = ["north", *list(SYLLABLES) * 10]
    texts = [prose(seed, 200, language) for seed, language in enumerate(languages)]
    training_df = make_documents_df(
        spark, [*texts, None, "que"], lang=[*languages, "north", None]
    )
    return train_language_model(training_df)


def test_viterbi_finds_optimal_path_for_each_sequence():
    rng = np.random.default_rng(0)
    offsets = arrays.lengths_to_offsets(rng.integers(0, 7, 60))
    scores = rng.integers(-6, 1, (offsets[-1], 3)).astype(np.float32)
    labels = viterbi(scores, offsets, 2.0)
    for start, end in zip(offsets, offsets[1:]):

        def score_path(path):
            emission_score = sum(
                scores[start + n, label] for n, label in enumerate(path)
            )
            return emission_score - 2 * np.count_nonzero(np.diff(path))

        assert score_path(labels[start:end]) == max(
            map(score_path, product(range(3), repeat=end - start))
        )


@cache
def gram_hashes(word):
    """Hash the character 1- to 4-grams ending at each letter and at the end-of-word marker."""
    padded = [1, 1, 1, *map(ord, word.lower()), 1]
    hashes = []
    for end in range(3, len(padded)):
        state = np.zeros(1, np.uint64)
        for offset in range(4):
            state = arrays.splitmix64(state + padded[end - offset])
            hashes.append(int(state[0]) >> 48)
    return hashes


def reference_language_spans(text, counts_by_lang, switch_penalty):
    words = list(re.finditer(r"[^\W\d]+", text))
    paths = dict.fromkeys(counts_by_lang, (0, []))
    for word in words:
        best_total, best_path = max(paths.values())
        for lang, ngram_counts in counts_by_lang.items():
            num_ngrams = ngram_counts.total()
            probabilities = [
                0.98 * ngram_counts[gram] / num_ngrams + 0.02 / 2**16
                for gram in gram_hashes(word[0])
            ]
            in_script = (word[0] >= "Ѐ") == (lang == "east")
            score = sum(map(math.log, probabilities)) / 4 if in_script else -math.inf
            total, path = max(paths[lang], (best_total - switch_penalty, best_path))
            paths[lang] = total + score, [*path, lang]
    labelled_words = zip(max(paths.values())[1], words)
    runs = [list(run) for _, run in groupby(labelled_words, key=lambda pair: pair[0])]
    return [(run[0][1].start(), run[-1][1].end(), run[0][0]) for run in runs]


def test_trained_model_spans_match_reference_for_any_batch_size(spark):
    training_texts = {lang: prose(0, 2000, lang) for lang in SYLLABLES}
    model = train_language_model(
        make_documents_df(spark, training_texts.values(), lang=training_texts)
    )
    counts_by_lang = {
        lang: Counter(gram for word in text.split() for gram in gram_hashes(word))
        for lang, text in training_texts.items()
    }
    rng = np.random.default_rng(1)
    segments = [
        prose(n, rng.integers(9), rng.choice(list(SYLLABLES))) for n in range(120)
    ]
    texts = [", ".join(segments[n : n + n % 7]).title() for n in range(0, 120, 3)]
    expected = [reference_language_spans(text, counts_by_lang, 20.0) for text in texts]
    for batch_size in (1, 300, 10**6):
        predictions = arrays.map_texts(
            lambda batch: model.label(batch, 20.0), pa.array(texts), batch_size
        )
        spans = predictions.field("spans").to_pylist()
        assert [
            [tuple(span.values()) for span in text_spans] for text_spans in spans
        ] == expected


def test_training_enforces_max_languages(spark):
    training_df = make_documents_df(spark, ["a", "b", "c"], lang=["x", "y", "z"])
    assert len(train_language_model(training_df, max_languages=3).languages) == 3
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(training_df, max_languages=2)


def test_splits_multilingual_text_into_spans_but_ignores_single_loanword(spark, model):
    north = prose(50, 40)
    south = prose(51, 15, "south")
    east = prose(52, 1, "east")
    texts = [f"😀 {north}. {south.upper()} {east}", f"{north} que {north}"]
    mixed_row, loanword_row = rows_of(
        identify_languages(make_documents_df(spark, texts), model), "doc_id", "spans"
    )
    south_start = len(north) + 4
    assert mixed_row[1] == [
        (2, south_start - 2, "north"),
        (south_start, south_start + len(south), "south"),
        (len(texts[0]) - len(east), len(texts[0]), "east"),
    ]
    assert loanword_row[1] == [(0, len(texts[1]), "north")]


def test_handles_edge_case_texts_empty_input_and_untrained_model(spark, model):
    long_text = f"{prose(1, 5000)} {prose(2, 30_000, 'south')}"
    texts = [
        None,
        "",
        "12 ... 😀",
        "\u0301\u0301",
        "漢字",
        prose(3),
        prose(3),
        long_text,
    ]
    documents_df = make_documents_df(spark, texts, score=["clash"] * 8, found=range(8))
    actual = rows_of(
        identify_languages(documents_df, model), "found", "lang_pred", "score"
    )
    assert [row[1:] for row in actual] == [
        *[("und", 0)] * 4,
        ("north", 0),
        *[("north", 1)] * 2,
        ("south", pytest.approx(0.87, abs=0.02)),
    ]
    assert identify_languages(documents_df.limit(0), model).collect() == []
    untrained_model = train_language_model(documents_df.limit(0))
    assert set(
        rows_of(identify_languages(documents_df, untrained_model), "lang_pred")
    ) == {("und",)}


def test_job_is_accurate_on_held_out_samples(spark, samples):
    data_dir = str(samples / "sf0.01")
    ground_truth_df = jobs.read_table(spark, data_dir, "documents")
    predictions_df = (
        jobs.document_languages(spark, data_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    pairs = rows_of(predictions_df, "lang", "lang_pred")
    assert sum(lang == predicted for lang, predicted in pairs) >= 0.99 * len(pairs) > 0
