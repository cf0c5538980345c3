"""Count all frequent phrases exactly, using one FM-index per shard of the corpus.

Texts are indexed once, without a shuffle, in shards of a few megabytes. Each index then emits its
distinct phrases with their counts, and Spark sums them. A shard emits one row per phrase, however
common the phrase or its language is.

Most longer phrases occur only once, and emitting them all would shuffle several times the corpus
size. However, the prefix and suffix of a frequent phrase must also be frequent. Phrases are
therefore counted one length at a time, and a Bloom filter of the frequent ones tells the shards
which to extend. Words are grouped by their text, and longer phrases by the compact, lossless keys
of ``phrase_keys``. The first aggregation is thus final, and each frequent phrase is decoded once
rather than by every shard that contains it. Only the filters use fingerprints, so a hash collision
or a saturated filter adds shuffle rows but never changes a count.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempoboard.llm import arrays, phrase_keys
from tempoboard.llm.columns import sanitize_utf8
from tempoboard.llm.fm_index import (
    SEPARATOR_ID,
    BidirectionalIndex,
    Phrases,
    burrows_wheeler,
)
from tempoboard.storage.scratch import leaves_only_result, materialize

UNKNOWN_LANGUAGE = "und"
# Word delimiters, and the delimiters that also end a phrase.
_BLANKS, _STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"
_IN_WORD, _BLANK, _STOP = range(3)

_INDEX_COLUMNS = (
    "size long, transforms binary, hashes binary, "
    "spellings string, lang_numbers binary, langs array<string>"
)
_SPELLED = "lang string, phrase string, count long"
_KEYED = "key binary, count long"
# A fingerprint sets three bits in one 64-bit Bloom filter slot, sized for three entries per slot.
_BIT_SHIFTS, _ENTRIES_PER_SLOT = (14, 20, 26), 3


@dataclass(frozen=True)
class ShardingConfig:
    """Size limits that affect speed and memory usage, but never the result.

    Attributes:
        text_bytes: The maximum text size of a shard, unless a single document is larger.
        filter_bytes: The maximum size of the Bloom filter broadcast for each phrase length.
        vocabulary_bytes: The maximum size of the broadcast vocabulary that maps common words to
            compact ids.
    """

    text_bytes: int = 3 << 20
    filter_bytes: int = 32 << 20
    vocabulary_bytes: int = 16 << 20


@leaves_only_result
def frequent_phrases(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return each ``phrase`` that occurs at least ``min_count`` times in the texts of a ``lang``.

    Also returns its ``count`` and its ``length``, which is at most ``max_words``. The empty phrase
    holds the language's total word count. ASCII letters are lowercased, words are split on spaces
    and tabs, and no phrase spans a line break or any of ``.,;:!?``. Overlapping occurrences and
    duplicate rows are all counted. A null text is treated as empty and a null language as ``und``.
    Other columns are ignored.
    """
    with _low_memory_settings(documents.sparkSession, sharding):
        return _count_shard_phrases(
            _build_shards(documents, max_words, sharding),
            min_count,
            max_words,
            sharding,
        )


@contextmanager
def _low_memory_settings(
    spark: SparkSession, sharding: ShardingConfig
) -> Iterator[None]:
    """Temporarily apply session settings that limit the memory and disk usage of each pass.

    Arrow batches and Parquet pages are limited to one shard, since the JVM copies both into
    off-heap buffers. Shuffle files are deleted when a pass ends, not at a later garbage collection.
    """
    settings = {
        # A batch is flushed only after a row reaches the limit, so leave headroom for that row.
        "spark.sql.execution.arrow.maxBytesPerBatch": max(
            sharding.text_bytes * 7 // 8, 1 << 20
        ),
        "parquet.page.size.row.check.min": 1,
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            if (previous_value := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


def _build_shards(
    documents: DataFrame, max_words: int, sharding: ShardingConfig
) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + 1
            for shard_slice in arrays.slice_by_size(sizes, sharding.text_bytes):
                yield _build_shard_index(
                    batch["lang"][shard_slice], batch["text"][shard_slice], max_words
                )
                arrays.release_memory()

    texts_df = documents.select(
        sanitize_utf8(lang).alias("lang"), sanitize_utf8("text").alias("text")
    )
    return materialize(texts_df.mapInArrow(index_shards, _INDEX_COLUMNS))


def _count_shard_phrases(
    shards: DataFrame, min_count: int, max_words: int, sharding: ShardingConfig
) -> DataFrame:
    def aggregate_counts(rows_of: Callable, schema: str) -> DataFrame:
        shard_counts_df = _from_each(shards, rows_of, schema)
        return shard_counts_df.groupBy(shard_counts_df.drop("count").columns).agg(
            F.sum("count").alias("count")
        )

    is_frequent = F.col("count") >= min_count
    broadcast = shards.sparkSession.sparkContext.broadcast
    word_counts_df = materialize(aggregate_counts(_Shard.words, _SPELLED))
    lang_totals_df = word_counts_df.groupBy("lang", F.lit("")).agg(
        F.sum("count").alias("count")
    )
    frequent_df = _decode_and_fingerprint(word_counts_df.where(is_frequent), 1)
    filters = ()
    vocabulary = broadcast(
        phrase_keys.build_vocabulary(frequent_df, sharding.vocabulary_bytes)
    )
    counts_df = frequent_df.drop("fingerprint").union(lang_totals_df.where(is_frequent))
    for length in range(2, max_words + 1):
        filters += (broadcast(_build_bloom_filter(frequent_df, sharding)),)
        key_counts_df = aggregate_counts(
            partial(_Shard.extensions, filters=filters, vocabulary=vocabulary), _KEYED
        )
        frequent_df = _decode_and_fingerprint(
            key_counts_df.where(is_frequent), length, vocabulary
        )
        counts_df = counts_df.union(frequent_df.drop("fingerprint"))
    phrase_words = F.array_remove(F.split("phrase", " "), "")
    return materialize(counts_df.withColumn("length", F.size(phrase_words)))


def _decode_and_fingerprint(
    counts_df: DataFrame, length: int, vocabulary: Broadcast | None = None
) -> DataFrame:
    """Fingerprint phrases of one length, first decoding their keys if ``vocabulary`` is given."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded_batches = (
                phrase_keys.decode_keys(batch, length, vocabulary.value)
                if vocabulary
                else [batch]
            )
            for decoded in decoded_batches:
                word_hashes = _hashes(
                    pc.split_pattern(decoded["phrase"], " ").flatten()
                ).reshape(-1, length)
                hashes = (_hash_langs(decoded["lang"])[:, None] + word_hashes).astype(
                    "<u4"
                )
                yield decoded.append_column(
                    "fingerprint", pa.array(_compute_fingerprints(hashes))
                )

    return materialize(
        counts_df.mapInArrow(add_fingerprints, f"{_SPELLED}, fingerprint int")
    )


def _from_each(shards: DataFrame, rows_of: Callable, schema: str) -> DataFrame:
    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from rows_of(_Shard(row))
                arrays.release_memory()

    return shards.mapInArrow(read_shards, schema)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words, each word's text index, and whether a phrase boundary follows each word."""
    data, offsets = arrays.to_bytes_and_offsets(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], _STOPS[0])
    char_classes = np.full(256, _IN_WORD, np.uint8)
    char_classes[list(_BLANKS)], char_classes[list(_STOPS)] = _BLANK, _STOP
    char_classes = np.frombuffer(data.tobytes().translate(char_classes), np.uint8)
    in_word = char_classes == _IN_WORD
    is_stop = char_classes == _STOP
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    words = arrays.to_binary_array(
        data[in_word], arrays.lengths_to_offsets(ends - starts)
    )
    words_per_text = np.diff(starts.searchsorted(offsets + np.arange(len(offsets))))
    follows_stop = np.zeros(len(starts) + 1, bool)
    follows_stop[starts.searchsorted(np.flatnonzero(is_stop))] = True
    return words, arrays.parent_indices(words_per_text), follows_stop[1:]


def _hashes(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(strings)
    )


def _hash_langs(langs: pa.Array) -> np.ndarray:
    return arrays.splitmix64(_hashes(langs))


def _compute_fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Combine each row of word hashes into one phrase fingerprint."""
    fingerprints = np.zeros(len(hashes), np.uint64)
    for column in hashes.T:
        fingerprints = arrays.splitmix64(fingerprints + column)
    return fingerprints.astype(np.int32)


def _build_shard_index(langs: pa.Array, texts: pa.Array, depth: int) -> pa.RecordBatch:
    """Index one shard as a single row. Word ids start at 1 and identify a (language, word) pair."""
    words, text_indices, ends_segment = _tokenize(texts)
    words = words.dictionary_encode()
    langs = langs.dictionary_encode()
    lang_word_pairs = (
        langs.indices.to_numpy().astype(np.int64)[text_indices] << 32
        | words.indices.to_numpy()
    )
    ids = pa.array(lang_word_pairs).dictionary_encode()
    tokens = np.insert(
        ids.indices.to_numpy() + 1, np.flatnonzero(ends_segment[:-1]) + 1, SEPARATOR_ID
    )
    tokens = np.append(tokens, SEPARATOR_ID).astype("<i4")
    transforms = np.concatenate(
        [burrows_wheeler(tokens, depth), burrows_wheeler(tokens[::-1], depth)]
    )
    # Byte planes compress well, since common words have low ids.
    byte_planes = transforms.view(np.uint8).reshape(-1, 4).T.tobytes()

    lang_indices, word_indices = np.divmod(ids.dictionary.to_numpy(), 1 << 32)
    hashes = (
        _hash_langs(langs.dictionary)[lang_indices]
        + _hashes(words.dictionary)[word_indices]
    )
    word_strings = arrays.to_list_array(
        words.dictionary.take(word_indices).cast(pa.string()), [0, len(lang_indices)]
    )
    return pa.record_batch(
        {
            "size": [len(tokens)],
            "transforms": [pa.compress(byte_planes, "zstd", asbytes=True)],
            "hashes": [hashes.astype("<u4").tobytes()],
            "spellings": pc.binary_join(word_strings, " "),
            "lang_numbers": [lang_indices.astype("<i4").tobytes()],
            "langs": arrays.to_list_array(langs.dictionary, [0, len(langs.dictionary)]),
        }
    )


class _Shard:
    """A deserialized shard index that lists the phrases passing each length's Bloom filter."""

    def __init__(self, row: pa.StructScalar):
        self._hashes = np.frombuffer(row["hashes"].as_buffer(), "<u4")
        self._spellings = pc.split_pattern(row["spellings"], " ").values
        self._lang_numbers = np.frombuffer(row["lang_numbers"].as_buffer(), "<i4")
        self._langs = row["langs"].values
        byte_planes = pa.decompress(
            row["transforms"].as_buffer(), 8 * row["size"].as_py(), "zstd"
        )
        transforms = (
            np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.copy().view("<i4")
        )
        self._index = BidirectionalIndex(*transforms.reshape(2, -1))

    def words(self) -> Iterator[pa.RecordBatch]:
        """Yield the language, text and count of every distinct word."""
        words = self._index.single_words()
        lang, phrase = self._spelled(words.words)
        yield pa.record_batch({"lang": lang, "phrase": phrase, "count": words.counts})

    def extensions(
        self, filters: Sequence[Broadcast], vocabulary: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        """Yield the keys and counts of candidate phrases of length ``len(filters) + 1``."""
        phrases = self._index.single_words()
        for bloom_filter in filters:
            maybe_frequent = _might_contain(
                _compute_fingerprints(self._hashes[phrases.words - 1]),
                bloom_filter.value,
            )
            phrases = self._index.overlaps(phrases.where(maybe_frequent))
        vocabulary_ids = self._numbers(phrases.words, vocabulary.value)
        in_vocabulary = (vocabulary_ids != phrase_keys.OOV_ID).all(axis=1)
        keys = phrase_keys.encode_id_keys(vocabulary_ids[in_vocabulary])
        yield pa.record_batch({"key": keys, "count": phrases.counts[in_vocabulary]})
        keys = phrase_keys.encode_text_keys(
            *self._spelled(phrases.words[~in_vocabulary])
        )
        yield pa.record_batch({"key": keys, "count": phrases.counts[~in_vocabulary]})

    def _numbers(self, ids: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
        """Map shard-local word ids to vocabulary ids."""
        used_ids = np.flatnonzero(np.bincount(ids.ravel()))
        vocabulary_ids = np.zeros(len(self._hashes) + 1, np.uint32)
        vocabulary_ids[used_ids] = phrase_keys.lookup_word_ids(
            *self._spelled(used_ids[:, None]), vocabulary
        )
        return vocabulary_ids[ids]

    def _spelled(self, ids: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Decode each row of word ids into its language and phrase text."""
        words = [self._spellings.take(column - 1) for column in ids.T]
        lang = self._langs.take(self._lang_numbers[ids[:, 0] - 1])
        return lang, pc.binary_join_element_wise(*words, " ")


def _build_bloom_filter(frequent_df: DataFrame, sharding: ShardingConfig) -> np.ndarray:
    # An odd number of slots makes the slot depend on all bits of a fingerprint.
    num_slots = (
        min(frequent_df.count() // _ENTRIES_PER_SLOT, sharding.filter_bytes // 8 - 1)
        | 1
    )
    mask = " | ".join(
        f"shiftleft(1L, shiftright(fingerprint, {n}) & 63)" for n in _BIT_SHIFTS
    )
    nonempty_slots = (
        frequent_df.groupBy(F.pmod("fingerprint", num_slots))
        .agg(F.bit_or(F.expr(mask)))
        .toArrow()
    )
    bits = np.zeros(num_slots, np.int64)
    bits[nonempty_slots[0].to_numpy()] = nonempty_slots[1].to_numpy()
    return bits


def _might_contain(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    mask = np.bitwise_or.reduce(
        [np.int64(1) << (fingerprints >> n & 63) for n in _BIT_SHIFTS]
    )
    return bits[fingerprints % len(bits)] & mask == mask
