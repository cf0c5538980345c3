"""A bidirectional FM-index over word ids that extends all phrases of the same length in one batch.

The occurrences of a phrase form one interval in the sorted rotations of the text, and an interval
of the same size in those of the reversed text (Lam et al., BIBM 2009). The Burrows-Wheeler
transform (BWT) holds the words preceding these occurrences, which gives the phrase's left
extensions and their intervals; the BWT of the reversed text gives the right extensions. Each step
also narrows the other interval, so a phrase can be extended in either direction in any order.

Rotations are sorted by their first ``depth`` words only. This is exact for phrases up to that
length, and the running time does not depend on how repetitive the text is.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tempoboard.llm import arrays

# Sentinel id that separates text segments and terminates the text. No phrase contains it.
SEPARATOR_ID = 0


@dataclass(frozen=True)
class Phrases:
    """A batch of equal-length phrases with their ``words``, ``counts`` and interval starts."""

    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    mirrored_starts: np.ndarray

    def where(self, mask: np.ndarray) -> "Phrases":
        """Return the phrases selected by a boolean mask."""
        return Phrases(*(values[mask] for values in vars(self).values()))

    def mirrored(self) -> "Phrases":
        """Return the same phrases as they appear in the reversed text."""
        return Phrases(
            self.words[:, ::-1], self.counts, self.mirrored_starts, self.starts
        )


def burrows_wheeler(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the id preceding each rotation, with rotations sorted by their first ``depth`` ids."""
    order = np.arange(len(text), dtype=np.int32)
    id_bits = max(1, int(text.max()).bit_length())
    row_bits = len(text).bit_length()
    # LSD radix sort. Each pass packs as many ids into the key as fit alongside the row index.
    ids_per_pass = (63 - row_bits) // id_bits
    for pass_start in reversed(range(0, depth, ids_per_pass)):
        keys = np.zeros(len(text), np.int64)
        for offset in range(pass_start, min(pass_start + ids_per_pass, depth)):
            keys = keys << id_bits | np.roll(text, -offset)
        keys = np.sort(keys[order] << row_bits | np.arange(len(text)))
        order = order[keys & (1 << row_bits) - 1]
    return np.roll(text, 1)[order]


class _BurrowsWheelerTransform:
    """A Burrows-Wheeler transform with its last-to-first (LF) mapping."""

    def __init__(self, last_column: np.ndarray):
        sorted_keys = np.sort(
            last_column.astype(np.int64) << 32 | np.arange(len(last_column))
        )
        self._first_column = (sorted_keys >> 32).astype(np.int32)
        self._to_first = np.empty(len(sorted_keys), np.int32)
        self._to_first[sorted_keys & 0xFFFFFFFF] = np.arange(
            len(sorted_keys), dtype=np.int32
        )

    def extended(self, phrases: Phrases) -> Phrases:
        """Extend each phrase to the left with every distinct word that precedes it."""
        parents = arrays.parent_indices(phrases.counts)
        offsets = arrays.lengths_to_offsets(phrases.counts)
        rows = self._to_first[arrays.concat_ranges(phrases.starts, phrases.counts)]
        rows = np.sort(parents << 32 | rows) & 0xFFFFFFFF
        prev_words = self._first_column[rows]
        is_run_start = prev_words != np.roll(prev_words, 1)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        is_word = prev_words[run_starts] != SEPARATOR_ID
        run_starts, counts = (
            run_starts[is_word],
            np.diff(run_starts, append=len(rows))[is_word],
        )
        run_parents = parents[run_starts]
        words = np.column_stack(
            [prev_words[run_starts], phrases.words.take(run_parents, 0)]
        )
        offsets_in_parent = run_starts - offsets[run_parents]
        return Phrases(
            words,
            counts,
            rows[run_starts],
            phrases.mirrored_starts[run_parents] + offsets_in_parent,
        )


class BidirectionalIndex:
    """An FM-index built from the ``burrows_wheeler`` transforms of a text and its reverse."""

    def __init__(self, forward_bwt: np.ndarray, reverse_bwt: np.ndarray):
        self._transforms = forward_bwt, reverse_bwt

    @cached_property
    def _plain(self) -> _BurrowsWheelerTransform:
        return _BurrowsWheelerTransform(self._transforms[0])

    @cached_property
    def _mirrored(self) -> _BurrowsWheelerTransform:
        return _BurrowsWheelerTransform(self._transforms[1])

    def single_words(self) -> Phrases:
        """Return all unigrams."""
        counts = np.bincount(self._transforms[0])
        words = np.arange(len(counts), dtype=np.int32)
        starts = arrays.lengths_to_offsets(counts)[:-1]
        is_present = (words != SEPARATOR_ID) & (counts > 0)
        return Phrases(words[:, None], counts, starts, starts).where(is_present)

    def left_extensions(self, phrases: Phrases) -> Phrases:
        """Return the phrases that extend one of ``phrases`` by one word on the left."""
        return self._plain.extended(phrases)

    def right_extensions(self, phrases: Phrases) -> Phrases:
        """Return the phrases that extend one of ``phrases`` by one word on the right."""
        return self._mirrored.extended(phrases.mirrored()).mirrored()

    def overlaps(self, phrases: Phrases) -> Phrases:
        """Return the phrases that are both a left and a right extension of ``phrases``."""
        right_extended = self.right_extensions(phrases)
        if phrases.words.shape[1] == 1:
            return right_extended.where(
                np.isin(right_extended.words[:, 1], phrases.words)
            )
        left_extended = self.left_extensions(phrases)
        return right_extended.where(
            np.isin(right_extended.starts, left_extended.starts, kind="table")
        )
