"""Word shingling, b-bit MinHash signatures, and an index for finding similar signatures."""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempoboard.llm import arrays

_LONG_BITS = 64
# Small enough for a slice's shingles to stay in the CPU cache across all permutations.
_SLICE_BYTES = 1 << 20


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    text_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_counts = np.bincount(text_idx, minlength=len(texts))

    # Zero-pad between texts so that a short text still forms a full shingle.
    padded = np.zeros(len(text_idx) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(text_idx)) + width * text_idx] = hashes[
        words.indices.to_numpy()
    ]
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = arrays.splitmix64(shingles + padded[offset : offset + len(shingles)])
    starts = arrays.lengths_to_offsets(word_counts + width)[:-1]
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [arrays.distinct(shingles[start:end]) for start, end in zip(starts, ends)]


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of ``symbols`` hash values, each truncated to its lowest ``bits`` bits.

    Two sets match on a symbol with a probability of at least their Jaccard similarity (Li and
    König, WWW 2010). Signatures are stored as bit planes, where each long holds one bit from each
    of 64 symbols, so that Spark can compare 64 symbols at a time.
    """

    shingle_words: int = 5
    symbols: int = 128
    bits: int = 12
    seed: int = 0

    def __post_init__(self):
        if self.symbols % _LONG_BITS or not 1 <= self.bits <= 32:
            raise ValueError(
                "Signatures take a multiple of 64 symbols, of 1 to 32 bits each"
            )

    def sketch(self, text: Column, with_shingles: bool = False) -> Column:
        """Return a struct with the shingle set's ``size``, 128-bit ``digest`` and ``signature``.

        If ``with_shingles`` is true, the struct also includes the ``shingles``.
        """
        schema = "size long, digest binary, signature array<long>"

        @F.arrow_udf(f"{schema}, shingles array<long>" if with_shingles else schema)
        def sketch(texts: pa.Array) -> pa.Array:
            return arrays.map_texts(
                partial(self._sketches, with_shingles), texts, _SLICE_BYTES
            )

        return sketch(text)

    def _sketches(self, with_shingles: bool, texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        offsets = arrays.lengths_to_offsets(sizes)
        hash_seeds = (
            np.arange(1, self.symbols + 1, dtype=np.uint64) + self.seed * self.symbols
        )
        min_hashes = np.column_stack(
            [
                arrays.reduce_lists(np.minimum, shingles * odd_multiplier, offsets)
                for odd_multiplier in arrays.splitmix64(hash_seeds).astype(np.uint32)
                | 1
            ]
        )
        planes = np.hstack(
            [
                np.packbits(min_hashes & (1 << bit) > 0, 1, bitorder="little")
                for bit in range(self.bits)
            ]
        ).view("<i8")
        signature_offsets = np.arange(len(shingle_sets) + 1) * planes.shape[1]
        fields = {
            "size": pa.array(sizes),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": arrays.to_list_array(planes.ravel(), signature_offsets),
        }
        if with_shingles:
            fields["shingles"] = arrays.to_list_array(
                np.concatenate(shingle_sets).view(np.int64), offsets
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def distance(self, signature: Column, other: Column) -> Column:
        """Return the Hamming distance: the number of symbols in which two signatures differ."""
        longs_per_plane = self.symbols // _LONG_BITS

        def count_mismatches(offset: int) -> Column:
            planes = range(offset, longs_per_plane * self.bits, longs_per_plane)
            diff_bits = [signature[plane].bitwiseXOR(other[plane]) for plane in planes]
            return F.bit_count(reduce(lambda acc, x: acc.bitwiseOR(x), diff_bits))

        return sum(count_mismatches(offset) for offset in range(longs_per_plane))

    def distances(self, signatures: np.ndarray, query_idx: int) -> np.ndarray:
        """Return the ``distance`` from column ``query_idx`` to every column of a signature matrix."""
        diff_bits = (signatures ^ signatures[:, [query_idx]]).view(np.uint64)
        planes = diff_bits.reshape(self.bits, -1, signatures.shape[1])
        return np.bitwise_count(np.bitwise_or.reduce(planes)).sum(0)

    def radius(self, similarity: float, miss_rate: float) -> int:
        """Return the distance that sets of this similarity exceed with probability <= ``miss_rate``."""
        num_symbols, tail_prob = self.symbols, 0.0
        for distance in range(num_symbols, 0, -1):
            prob = (1 - similarity) ** distance * similarity ** (num_symbols - distance)
            tail_prob += math.comb(num_symbols, distance) * prob
            if tail_prob > miss_rate:
                return distance
        return 0

    def probes(self, radius: int, chunk_errors: int = 1) -> list[tuple[int, ...]]:
        """Return position sets such that signatures within ``radius`` fully match on at least one.

        By the pigeonhole principle, with ``radius`` mismatches across ``radius // (e + 1) + 1``
        chunks, some chunk has at most e of them (multi-index hashing; Norouzi et al., CVPR 2012).
        Each choice of e mismatches in a chunk gives one probe: the chunk's remaining positions.
        """
        chunks = np.array_split(
            np.arange(self.symbols), radius // (chunk_errors + 1) + 1
        )
        if len(chunks[-1]) <= chunk_errors:
            raise ValueError("The similarity is too low for signatures of this length")
        return [
            positions
            for chunk in chunks
            for positions in combinations(chunk.tolist(), len(chunk) - chunk_errors)
        ]

    def index(self, sketches: DataFrame, radius: int) -> DataFrame:
        """Return (``bucket``, ``id``) rows where any two signatures within ``radius`` share a bucket."""
        longs_per_plane = self.symbols // _LONG_BITS
        probes = self.probes(radius)
        is_selected = np.array(
            [np.isin(np.arange(self.symbols), positions) for positions in probes]
        )
        masks = np.packbits(is_selected, 1, bitorder="little").view("<i8")
        masks_col = F.from_json(F.lit(str(masks.tolist())), "array<array<long>>")
        exploded = sketches.select(
            "id", "signature", F.posexplode(masks_col).alias("probe", "mask")
        )
        masked_planes = [
            F.col("signature")[plane].bitwiseAND(F.col("mask")[plane % longs_per_plane])
            for plane in range(longs_per_plane * self.bits)
        ]
        return exploded.select(
            F.xxhash64("probe", *masked_planes).alias("bucket"), "id"
        )
