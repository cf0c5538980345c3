"""Word-level language identification, which splits mixed-language text into language spans.

A word's candidate languages are those written in its script. Each candidate is scored with naive
Bayes over the word's hashed character n-grams. Viterbi decoding then finds the highest-scoring
label sequence for the whole text, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.llm import arrays
from tempoboard.llm.broadcasts import broadcast_model
from tempoboard.llm.columns import pack_columns, unpack_columns, sanitize_utf8
from tempoboard.llm.letters import NUM_SCRIPT_CODES, Alphabet, WordBatch

UNDETERMINED = "und"

_LONGEST_GRAM, _GRAM_BITS = 4, 16
_NGRAM_BUCKETS = 1 << _GRAM_BITS
# Probability mass spread uniformly over all buckets, so unseen n-grams get a nonzero probability.
_SMOOTHING = 0.02
# Minimum fraction of a language's words in a script for it to be a candidate for that script.
_MIN_SCRIPT_SHARE = 0.01
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Model trained by ``train_language_model``, with ``languages`` in descending frequency order.

    Attributes:
        gram_scores: Log probabilities, indexed by n-gram hash and language.
        is_written_in: Mask of candidate languages, indexed by script and language.
    """

    alphabet: Alphabet
    languages: list[str]
    gram_scores: np.ndarray
    is_written_in: np.ndarray

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        """Return one struct per text with the columns described in ``identify_languages``."""
        words = self.alphabet.words(texts)
        labels = viterbi(
            self._scores(words)[words.spelling], words.offsets, switch_penalty
        )
        matches_script = self.is_written_in[words.scripts[words.spelling], labels]
        word_lengths = words.ends - words.starts
        shape = (len(texts), len(self.languages))
        text_lang_idx = words.text * shape[1] + labels
        letter_counts = np.bincount(
            text_lang_idx, word_lengths * matches_script, shape[0] * shape[1]
        ).reshape(shape)
        total_letters = np.bincount(words.text, word_lengths, len(texts))
        lang_names = pa.array([*self.languages, UNDETERMINED])
        lang_pred = lang_names.take(
            np.where(total_letters > 0, letter_counts.argmax(1), len(self.languages))
        )

        first_word = np.flatnonzero(np.diff(text_lang_idx, prepend=-1))
        last_word = np.flatnonzero(np.diff(text_lang_idx, append=-1))
        spans = pa.StructArray.from_arrays(
            [
                words.starts[first_word],
                words.ends[last_word],
                lang_names.take(labels[first_word]),
            ],
            ["start", "end", "lang"],
        )
        score = letter_counts.max(1) / np.maximum(total_letters, 1)
        spans_by_text = arrays.to_list_array(
            spans, first_word.searchsorted(words.offsets)
        )
        return pa.StructArray.from_arrays(
            [lang_pred, score, spans_by_text], ["lang_pred", "score", "spans"]
        )

    def _scores(self, words: WordBatch) -> np.ndarray:
        """Return log likelihoods by distinct word and language, relative to each word's maximum.

        Non-candidate languages score -inf, unless the word has no candidates; then all score 0.
        """
        ngrams, offsets = _hash_ngrams(words)
        letter_scores = (
            sum(self.gram_scores.take(row, axis=0) for row in ngrams) / _LONGEST_GRAM
        )
        scores = arrays.reduce_lists(np.add, letter_scores, offsets)
        is_candidate = self.is_written_in[words.scripts]
        scores[~is_candidate] = -np.inf
        scores[~is_candidate.any(1)] = 0
        return scores - scores.max(1, keepdims=True)


def _hash_ngrams(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = words.gram_hashes(_LONGEST_GRAM)
    return (hashes >> (64 - _GRAM_BITS)).view(np.int64), offsets


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximise each sequence's total score minus a penalty per switch.

    All sequences are decoded as one batch. Rows are packed in time-major order, longest sequence
    first, so each step is a contiguous slice. Ties prefer not switching, then the lower label.
    """
    lengths = np.diff(offsets)
    length_order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    batch_idx = arrays.concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    row_idx = offsets[length_order][batch_idx] + arrays.parent_indices(batch_sizes)
    step_offsets = arrays.lengths_to_offsets(batch_sizes).tolist()
    steps = list(zip(step_offsets, step_offsets[1:]))

    # After the forward pass, holds the best path score for each label relative to the step's maximum.
    path_scores = np.ascontiguousarray(scores[row_idx].T)
    prev_scores = np.zeros((len(path_scores), len(lengths)), path_scores.dtype)
    for start, end in steps:
        step_scores = path_scores[:, start:end]
        step_scores += np.maximum(prev_scores[:, : end - start], -switch_penalty)
        step_scores -= step_scores.max(0)
        prev_scores = step_scores

    packed_labels = path_scores.argmax(0)
    keeps_label = path_scores >= -switch_penalty
    next_labels = batch_idx[:0]
    for start, end in reversed(steps):
        indices = np.arange(start, start + len(next_labels))
        packed_labels[indices] = np.where(
            keeps_label[next_labels, indices], next_labels, packed_labels[indices]
        )
        next_labels = packed_labels[start:end]
    labels = np.empty_like(packed_labels)
    labels[row_idx] = packed_labels
    return labels


def train_language_model(
    examples: DataFrame, max_languages: int = 1000
) -> LanguageModel:
    """Train a model from the n-gram and script counts of every ``text`` with a non-null ``lang``.

    Tasks emit only aggregated counts, so the model size is independent of the corpus size. It uses
    256 kB per language on every worker; exceeding ``max_languages`` raises a ``ValueError``.
    With no training examples, the model predicts ``und`` for every text.
    """
    examples = examples.select("text", F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    lang_counts = examples.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in lang_counts.limit(max_languages + 1).collect()]
    if len(languages) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")
    alphabet = Alphabet()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            lang_ids = batch["language"].to_numpy()
            for lang_id in np.unique(lang_ids):
                for texts in arrays.iter_text_slices(
                    batch["text"].filter(lang_ids == lang_id)
                ):
                    totals[lang_id] = totals.get(
                        lang_id, 0
                    ) + _count_ngrams_and_scripts(alphabet.words(texts))
        for lang_id, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            lang_ids = np.full(len(feature_ids), lang_id)
            yield pa.record_batch(
                {"language": lang_ids, "feature": feature_ids, "n": counts[feature_ids]}
            )

    lang_id_col = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    feature_counts = (
        examples.select(
            sanitize_utf8("text").alias("text"), lang_id_col.alias("language")
        )
        .mapInArrow(count_features, "language long, feature long, n long")
        .groupBy("feature", "language")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = languages or [UNDETERMINED]
    counts = np.zeros((_NGRAM_BUCKETS + NUM_SCRIPT_CODES, len(languages)))
    counts[
        feature_counts["feature"].to_numpy(), feature_counts["language"].to_numpy()
    ] = feature_counts["n"].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(0), 1) for part in np.split(counts, [_NGRAM_BUCKETS])
    )
    log_probs = np.log(
        (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _NGRAM_BUCKETS
    ).astype(np.float32)
    return LanguageModel(
        alphabet, languages, log_probs, script_freqs >= _MIN_SCRIPT_SHARE
    )


def _count_ngrams_and_scripts(words: WordBatch) -> np.ndarray:
    """Return the count for each n-gram hash, followed by the word count for each script."""
    word_counts = np.bincount(words.spelling, minlength=len(words.scripts))
    ngrams, offsets = _hash_ngrams(words)
    weights = np.repeat(word_counts, np.diff(offsets))
    ngram_counts = sum(np.bincount(row, weights, _NGRAM_BUCKETS) for row in ngrams)
    return np.append(
        ngram_counts, np.bincount(words.scripts, word_counts, NUM_SCRIPT_CODES)
    ).astype(np.int64)


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns computed from each row's full ``text``.

    A span has a ``start`` and an ``end``, as zero-based code point offsets, and a ``lang``.
    ``lang_pred`` is the language with the most letters, with ties going to the more frequent
    language, and ``score`` is its fraction of the letters. Words in a script that no language uses
    are merged into a neighbouring span but do not count towards any language. A text that is null
    or has no letters gets ``und``, a score of 0 and no spans. Each row is classified independently
    from its text, so an empty input gives an empty output. Existing columns with any of the three
    names are overwritten.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    slice_bytes = min(
        arrays.SLICE_BYTES, 8 * arrays.SLICE_BYTES // len(model.languages)
    )

    @F.arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        return arrays.map_texts(
            lambda text_slice: model_broadcast.value.label(text_slice, switch_penalty),
            texts,
            slice_bytes,
        )

    predictions = documents.select(
        pack_columns(documents.columns), identify(sanitize_utf8("text")).alias("found")
    )
    return unpack_columns(
        predictions.select("row", "found.*"), ["lang_pred", "score", "spans"]
    )
