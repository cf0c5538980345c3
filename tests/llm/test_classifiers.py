import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tempoboard.llm import jobs, toxicity, word_network
from tempoboard.llm.networks import ConstantClassifier, TrainingExamples, sigmoid
from tempoboard.llm.quality_classifier import (
    ByteNetwork,
    keep_by_classifier,
    score_quality,
    train_quality_classifier,
)
from tempoboard.llm.training import SampleLimits, sample_labelled_examples
from tempoboard.llm.word_network import FILTERS_PER_WIDTH, WIDTHS, WordNetwork
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, junk, prose, table
from tests.support import rows_of, collect_sorted_values

# Invented words used as toxic terms.
INSULTS = ["grumblewort", "snarfle", "blatherskite"]


def insulting(seed, words=80):
    return f"{prose(seed, words // 2)} {INSULTS[seed % 3]} {prose(-seed - 1000, words // 2)}"


def cross_entropy(probabilities, labels):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def f1_score(y_true, y_pred):
    return 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())


def reference_word_probability(network, vectors, pool_fn):
    """Run the forward pass with explicit loops; ``pool_fn`` reduces each filter's activations."""
    weights = network.weights
    logit = network.weights["output_bias"][0]
    for filter_idx, width in enumerate(np.repeat(WIDTHS, FILTERS_PER_WIDTH)):
        kernel, bias = (
            weights["filters"][:width, :, filter_idx],
            weights["filter_bias"][filter_idx],
        )
        activations = [
            sum(map(np.dot, kernel, vectors[pos:]), bias) for pos in range(len(vectors))
        ]
        logit += weights["output"][filter_idx] * pool_fn(activations)
    return 1 / (1 + np.exp(-logit))


def reference_byte_probability(weights, text):
    byte_ids = list(text.encode())
    byte_ids += [256] * (128 - len(byte_ids))
    chunk_logits = []
    for start in [*range(0, len(byte_ids) - 128, 124), len(byte_ids) - 128]:
        windows = [
            weights["embedding"][byte_ids[pos : pos + 5]]
            for pos in range(start, start + 124)
        ]
        pooled = np.max([window.ravel() @ weights["filters"] for window in windows], 0)
        hidden = (pooled + weights["filter_bias"]) @ weights["hidden"] + weights[
            "hidden_bias"
        ]
        chunk_logits.append(np.tanh(hidden) @ weights["output"])
    return 1 / (1 + np.exp(-np.mean(chunk_logits) - weights["output_bias"][0]))


def assert_gradient_matches_numerical(gradient, params, loss_fn, mask=1):
    direction = np.random.default_rng(1).normal(size=params.shape) * mask
    base_loss = loss_fn()
    params += 1e-7 * direction
    assert (loss_fn() - base_loss) / 1e-7 == pytest.approx(
        (gradient * direction).sum(), rel=1e-3
    )
    params -= 1e-7 * direction


def test_byte_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(rng)
    byte_ids = rng.integers(0, 257, (6, 128))
    labels = np.array([0, 1])
    network.weights = weights = {
        name: w.astype(float) for name, w in network.weights.items()
    }

    def compute_loss():
        features = network._describe(
            network._responses(network._windows(byte_ids)).max(0)
        )
        logits = (
            features.reshape(2, 3, -1).mean(1) @ weights["output"]
            + weights["output_bias"]
        )
        return cross_entropy(sigmoid(logits), labels)

    for name, gradient in network.gradients(byte_ids, labels).items():
        assert_gradient_matches_numerical(gradient, weights[name], compute_loss)


def test_byte_network_matches_reference_across_chunks_and_batches():
    network = ByteNetwork(np.random.default_rng(0))
    long_text = prose(0, 1500, "south")
    texts = [prose(n, 90)[:n] for n in (0, 1, 127, 128, 129, 252, 253)] + [
        long_text,
        "😀",
        long_text[:5000],
    ]
    expected = [reference_byte_probability(network.weights, text) for text in texts]
    assert network.probabilities(pa.array(texts)) == pytest.approx(expected, abs=1e-5)


def test_word_network_matches_reference_across_batch_and_text_boundaries(monkeypatch):
    monkeypatch.setattr(word_network, "_WORDS_AT_ONCE", 7)
    network = WordNetwork(np.random.default_rng(0))
    texts = [prose(n, n).replace(" th", ", Th") for n in (3, 0, 1, 40, 2, 7, 5)] + [
        "12 😀"
    ]

    def embed_words(text):
        indices_per_word = [
            network.rows_of(pa.array([word]))
            for word in re.findall("[a-z]+", text.lower())
        ]
        return [
            network.embedding[np.ravel(indices)].sum(0) for indices in indices_per_word
        ]

    expected = [
        reference_word_probability(network, embed_words(t), lambda x: max([0, *x]))
        for t in texts
    ]
    assert network.probabilities(pa.array(texts)) == pytest.approx(expected, abs=1e-5)


def test_word_network_gradients_match_finite_differences_of_reference():
    rng, temperature = np.random.default_rng(0), 0.1
    network = WordNetwork(rng)
    network.weights = weights = {
        name: w.astype(float) for name, w in network.weights.items()
    }
    network.embedding = rng.normal(0, 0.1, (50, network.embedding.shape[1]))
    network.embedding[0] = 0
    examples = [rng.integers(1, 50, (n, 3)) for n in (9, 1, 0, 20)]
    labels = np.array([0, 1, 0, 1])

    def log_mean_exp_pool(activations):
        return temperature * np.log(
            np.exp(np.array([0, 0, *activations]) / temperature).mean()
        )

    def compute_loss():
        embedded_texts = [network.embedding[indices].sum(1) for indices in examples]
        scores = [
            reference_word_probability(network, vectors, log_mean_exp_pool)
            for vectors in embedded_texts
        ]
        return cross_entropy(np.array(scores), labels)

    dense_gradients, indices, d_vectors = network.gradients(
        examples, labels, temperature
    )
    for name, gradient in dense_gradients.items():
        assert_gradient_matches_numerical(gradient, weights[name], compute_loss)
    d_embedding = np.zeros_like(network.embedding)
    np.add.at(d_embedding, indices, d_vectors[:, None] * (indices > 0)[:, :, None])
    assert_gradient_matches_numerical(d_embedding, network.embedding, compute_loss)


@pytest.mark.parametrize("seed", range(3))
def test_learns_toxic_bigram_whose_words_are_equally_common_in_clean_texts(seed):
    # The toxic phrase is two harmless words, which also occur in clean texts but never adjacently.
    rng = random.Random(seed)
    texts = []
    labels = np.arange(2000) % 4 == 0
    for i, is_toxic in enumerate(labels):
        words, (first_pos, second_pos) = prose(i, 60).split(), rng.sample(
            range(0, 56, 4), 2
        )
        words[first_pos], words[first_pos + 1 if is_toxic else second_pos] = (
            "soggy",
            "turnip",
        )
        texts.append(" ".join(words))
    examples = TrainingExamples(
        pa.array(texts[:1500]), labels[:1500].astype(np.float32), np.log(1 / 3)
    )

    def held_out_f1(steps):
        scores = WordNetwork.fitted(examples, steps, seed).probabilities(
            pa.array(texts[1500:])
        )
        return f1_score(labels[1500:], scores >= 0.5)

    assert held_out_f1(steps=0) < 0.5 and held_out_f1(steps=600) >= 0.9


def test_training_sample_is_bounded_deterministic_and_untruncated(spark):
    texts = [prose(n, 20) for n in range(200)] + [prose(0, 5000), None]
    documents_df = make_documents_df(spark, texts)
    labels_df = table(
        spark, doc_id=range(205), label=[n % 2 for n in range(202)] + [None, 7, 1]
    )
    sample, targets, _ = sample_labelled_examples(
        documents_df.union(documents_df), labels_df, SampleLimits(40, 10**6)
    )
    assert (
        len(sample) == 40
        and targets.sum() == 20
        and set(sample.to_pylist()) <= {*texts, ""}
    )
    repartitioned_sample = sample_labelled_examples(
        documents_df.repartition(7), labels_df, SampleLimits(40, 10**6)
    ).texts
    assert repartitioned_sample == sample
    size_limited_sample = sample_labelled_examples(
        documents_df, labels_df, SampleLimits(1000, 3000)
    ).texts
    assert 2500 < sum(map(len, size_limited_sample.to_pylist())) <= 3000


def test_quality_score_uses_the_full_text(spark):
    texts = [(junk if n % 4 == 0 else prose)(n, 20 + n % 90) for n in range(400)]
    labels_df = table(
        spark, doc_id=range(400), label=[int(n % 4 > 0) for n in range(400)]
    )
    model = train_quality_classifier(
        make_documents_df(spark, texts), labels_df, steps=150
    )
    unseen_texts = [prose(900), prose(900), f"{junk(901, 40)} {prose(902, 200_000)}"]
    unseen_texts += [
        *map(junk, (903, 904, 905)),
        f"{prose(906, 2000)} {junk(907, 100_000)}",
    ]
    documents_df = make_documents_df(spark, unseen_texts, score=["mine"] * 7)
    filtered_df = keep_by_classifier(documents_df, model)
    assert rows_of(filtered_df, "doc_id", "score") == [
        (0, "mine"),
        (1, "mine"),
        (2, "mine"),
    ]

    edge_case_scores = dict(
        rows_of(
            score_quality(make_documents_df(spark, EDGE_CASE_TEXTS), model),
            "doc_id",
            "score",
        )
    )
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score <= 1 for score in edge_case_scores.values()
    )
    assert score_quality(documents_df.limit(0), model).collect() == []


def test_detects_single_insult_in_long_text_without_leaking_to_adjacent_texts():
    texts = [(insulting if n % 4 == 0 else prose)(n) for n in range(300)] + ["", "12"]
    labels = np.array([n % 4 == 0 for n in range(300)] + [0, 0], np.float32)
    network = WordNetwork.fitted(TrainingExamples(pa.array(texts), labels), 200, 0)
    long_text = prose(900, 100_000)
    unseen_texts = [
        long_text,
        "SNARFLE!",
        "",
        f"{long_text} grumbleworts",
        prose(901),
        f"blatherskite, {long_text}",
        "😀",
    ]
    scores = network.probabilities(pa.array(unseen_texts))
    assert (scores >= 0.5).tolist() == [False, True, False, True, False, True, False]
    unbatched_scores = [
        network.probabilities(pa.array([text]))[0] for text in unseen_texts
    ]
    assert scores == pytest.approx(unbatched_scores, abs=1e-5)


def test_toxicity_scoring_handles_edge_case_rows(spark):
    documents_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, score=["clash"] * 16, predicted=["clash"] * 16
    )
    labels_df = table(spark, doc_id=range(4), label=[0, 1, None, 1])
    model = toxicity.train_toxicity_classifier(documents_df, labels_df, steps=5)
    scores = [
        score
        for _, score in rows_of(
            toxicity.score_toxicity(documents_df, model), "doc_id", "score"
        )
    ]
    assert scores[:8] == pytest.approx(scores[8:]) and all(
        0 <= score <= 1 for score in scores
    )
    assert toxicity.score_toxicity(documents_df.limit(0), model).collect() == []


def test_classifiers_trained_without_labels_reject_nothing(spark):
    documents_df = make_documents_df(spark, ["text", None])
    labels_df = table(spark, doc_id=[], label=[])
    quality_df = score_quality(
        documents_df, train_quality_classifier(documents_df.limit(0), labels_df)
    )
    toxicity_df = toxicity.score_toxicity(
        documents_df, toxicity.train_toxicity_classifier(documents_df, labels_df)
    )
    assert collect_sorted_values(quality_df, "predicted") == [
        1,
        1,
    ] and collect_sorted_values(toxicity_df, "predicted") == [0, 0]


def test_calibrates_threshold_per_language(spark):
    clean_and_toxic_scores = {
        "low": (0.105, 0.305),
        "high": (0.705, 1.0),
        None: (0.0, 0.405),
    }
    rows = [
        (lang, pair[y], y)
        for lang, pair in clean_and_toxic_scores.items()
        for y in (0, 1)
    ] * 20
    langs, scores, labels = zip(*rows, ("rare", 0.305, 1))
    scored_df = table(spark, doc_id=range(121), lang=langs, score=scores, label=labels)
    flagged_df = toxicity.flag_toxic(scored_df, toxicity.calibrate(scored_df))
    expected_thresholds = {("low", 0.3), ("high", 0.71), (None, 0.4), ("rare", 0.5)}
    assert set(rows_of(flagged_df, "lang", "threshold")) == expected_thresholds
    assert rows_of(flagged_df.where("int(flagged) != label"), "lang") == [("rare",)]


def test_thresholds_are_inclusive_and_column_conflicts_and_empty_input_are_handled(
    spark,
):
    conflicting_columns = {
        name: ["mine"] for name in ("threshold", "flagged", "bin", "cut", "language")
    }
    documents_df = make_documents_df(spark, ["text"], label=[1], **conflicting_columns)
    assert collect_sorted_values(
        score_quality(documents_df, ConstantClassifier(0.7)), "predicted"
    ) == [1]
    assert keep_by_classifier(documents_df, ConstantClassifier(0.7)).count() == 1
    scored_df = toxicity.score_toxicity(documents_df, ConstantClassifier(0.5))
    flagged_df = toxicity.flag_toxic(scored_df, toxicity.calibrate(scored_df))
    assert rows_of(flagged_df, "predicted", "threshold", "flagged", "cut") == [
        (1, 0.5, True, "mine")
    ]
    assert toxicity.flag_toxic(
        scored_df.limit(0), toxicity.calibrate(scored_df.limit(0))
    ).isEmpty()


def test_training_calibration_and_held_out_splits_are_disjoint(
    spark, samples, monkeypatch
):
    doc_ids_by_split = {}
    original_calibrate = toxicity.calibrate

    def fake_train(documents_df, labels_df):
        doc_ids_by_split["fitted"] = set(collect_sorted_values(labels_df, "doc_id"))
        return ConstantClassifier(0.0)

    def spy_calibrate(labelled_df):
        doc_ids_by_split["calibrated"] = set(
            collect_sorted_values(labelled_df, "doc_id")
        )
        return original_calibrate(labelled_df)

    monkeypatch.setattr(toxicity, "train_toxicity_classifier", fake_train)
    monkeypatch.setattr(toxicity, "calibrate", spy_calibrate)
    scored_df = jobs.toxicity_scores(spark, str(samples / "sf0.001"))
    splits = [
        *doc_ids_by_split.values(),
        set(collect_sorted_values(scored_df.where("held_out"), "doc_id")),
    ]
    assert (
        len(splits) == 3
        and all(splits)
        and len(set().union(*splits)) == sum(map(len, splits))
    )


@pytest.mark.parametrize(
    "job, label, rare, least_f1",
    [
        (jobs.quality_scores, "quality", 0, 0.95),
        (jobs.toxicity_scores, "toxic", 1, 0.9),
    ],
)
def test_minority_class_meets_minimum_f1_on_held_out_samples(
    spark, samples, job, label, rare, least_f1
):
    folder = str(samples / "sf0.1")
    scored_df = (
        job(spark, folder)
        .where("held_out")
        .join(jobs.read_table(spark, folder, "labels"), "doc_id")
    )
    y_true, y_pred = (np.array(rows_of(scored_df, label, "predicted")) == rare).T
    assert f1_score(y_true, y_pred) >= least_f1
