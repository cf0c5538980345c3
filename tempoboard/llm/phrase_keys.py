"""Compact, collision-free keys for a phrase and its language.

The most frequent words of a corpus form a vocabulary. A phrase made up of in-vocabulary words is
keyed by its word IDs, and any other phrase is keyed by its text. This keeps the vocabulary small
enough to broadcast while guaranteeing that keys are unique.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempoboard.llm import arrays

_NUMBER_BYTES, _OFFSET_BYTES = 3, 4
# Sentinel ID for out-of-vocabulary (OOV) words; also used as the prefix of text keys.
OOV_ID = 256**_NUMBER_BYTES - 1
_TEXT_KEY_PREFIX = OOV_ID.to_bytes(_NUMBER_BYTES, "little")
# Phrases never contain a period, so the first one always separates the phrase from its language.
_SEPARATOR = "."


def build_vocabulary(word_counts: DataFrame, max_bytes: int) -> pa.Array:
    """Return ``phrase.lang`` entries for the most frequent words.

    ``word_counts`` has the columns ``lang``, ``phrase`` and ``count``. Words are bucketed by
    floor(log2(count)), and whole buckets are added, most frequent first, up to ``max_bytes``.
    """
    entry = F.concat_ws(_SEPARATOR, "phrase", "lang")
    word_counts = word_counts.select(
        entry.alias("name"), F.floor(F.log2("count")).alias("power")
    )
    bucket_sizes = (
        word_counts.groupBy("power")
        .agg(F.sum(F.octet_length("name") + _OFFSET_BYTES))
        .collect()
    )
    bucket_sizes.sort(reverse=True)
    cumulative_sizes = accumulate(size for _, size in bucket_sizes)
    selected_powers = [
        power
        for (power, _), total in zip(bucket_sizes, cumulative_sizes)
        if total <= max_bytes
    ]
    entries = (
        word_counts.where(F.col("power").isin(selected_powers))
        .select("name")
        .toArrow()["name"]
    )
    return entries[:OOV_ID].combine_chunks()


def lookup_word_ids(
    langs: pa.Array, words: pa.Array, vocabulary: pa.Array
) -> np.ndarray:
    """Return each word's vocabulary ID, or ``OOV_ID``. Language-word pairs must be distinct."""
    word_indices = pc.index_in(vocabulary, _join_lang_and_phrase(langs, words))
    word_ids = np.full(len(words), OOV_ID, np.uint32)
    word_ids[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        word_indices.is_valid()
    ).to_numpy()
    return word_ids


def encode_id_keys(word_ids: np.ndarray) -> pa.Array:
    """Encode in-vocabulary phrases as binary keys, given one row of word IDs per phrase."""
    num_phrases, phrase_length = word_ids.shape
    data = (
        word_ids.astype("<u4").reshape(-1, 1).view(np.uint8)[:, :_NUMBER_BYTES].ravel()
    )
    offsets = np.arange(num_phrases + 1) * phrase_length * _NUMBER_BYTES
    return arrays.to_binary_array(data, offsets).cast(pa.binary())


def encode_text_keys(langs: pa.Array, phrases: pa.Array) -> pa.Array:
    """Encode phrases that contain an out-of-vocabulary word as prefixed text keys."""
    return pc.binary_replace_slice(
        _join_lang_and_phrase(langs, phrases).cast(pa.binary()), 0, 0, _TEXT_KEY_PREFIX
    )


def decode_keys(
    counts: pa.RecordBatch, phrase_length: int, vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Decode ``key`` into ``lang`` and ``phrase`` for counts of ``phrase_length``-word phrases."""
    is_text_key = pc.starts_with(counts["key"], _TEXT_KEY_PREFIX)

    rows = counts.filter(is_text_key)
    entries = pc.binary_replace_slice(rows["key"], 0, len(_TEXT_KEY_PREFIX), b"")
    langs, phrases = _split_lang_and_phrase(entries.cast(pa.string()))
    yield pa.record_batch({"lang": langs, "phrase": phrases, "count": rows["count"]})

    rows = counts.filter(pc.invert(is_text_key))
    data, _ = arrays.to_bytes_and_offsets(rows["key"])
    word_ids = data.reshape(-1, phrase_length, _NUMBER_BYTES) @ 256 ** np.arange(
        _NUMBER_BYTES
    )
    langs, words = zip(
        *[_split_lang_and_phrase(vocabulary.take(column)) for column in word_ids.T]
    )
    phrases = pc.binary_join_element_wise(*words, " ")
    yield pa.record_batch({"lang": langs[0], "phrase": phrases, "count": rows["count"]})


def _join_lang_and_phrase(langs: pa.Array, phrases: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(phrases, langs, _SEPARATOR)


def _split_lang_and_phrase(entries: pa.Array) -> tuple[pa.Array, pa.Array]:
    parts = pc.split_pattern(entries, _SEPARATOR, max_splits=1)
    return pc.list_element(parts, 1), pc.list_element(parts, 0)
