"""Tokenize batches of text into lowercase single-script words, and hash their prefixes and n-grams."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tempoboard.llm import arrays

# Unicode scripts with their own script code. Letters of all other scripts share one extra code.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil "
    "Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer "
    "Hiragana Katakana Han"
).split()
NUM_SCRIPT_CODES = len(SCRIPTS) + 2

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPTS) + 1
_MARK = 255
# All letters are in the first four Unicode planes.
_NUM_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch of texts. Features are computed once per distinct word.

    Attributes:
        offsets: Offsets that delimit the words of each text.
        starts, ends: Each word's position in its text, in code points.
        spelling: Each word's index in the dictionary of distinct words.
        letters, letter_offsets: The code points of the distinct words, and their offsets.
        scripts: The script code of each distinct word.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spelling: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray
    scripts: np.ndarray

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return arrays.parent_indices(np.diff(self.offsets))

    def prefix_hashes(self, lengths: tuple[int, ...]) -> np.ndarray:
        """Hash each distinct word and its prefixes; a prefix longer than the word hashes to 0."""
        starts = self.letter_offsets[:-1, None]
        word_lengths = np.diff(self.letter_offsets)[:, None]
        positions = arrays.concat_ranges(
            np.zeros(len(word_lengths), np.int64), word_lengths[:, 0]
        ).astype(np.uint64)
        hash_sums = np.append(
            np.uint64(0), np.cumsum(arrays.splitmix64(positions << 32 | self.letters))
        )
        word_hashes = arrays.splitmix64(
            hash_sums[starts + word_lengths] - hash_sums[starts]
        )
        prefix_hashes = (
            hash_sums[starts + np.minimum(word_lengths, np.array(lengths, np.int64))]
            - hash_sums[starts]
        )
        return np.hstack([word_hashes, prefix_hashes * (word_lengths >= lengths)])

    def gram_hashes(self, max_n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the n-grams of 1 to ``max_n`` characters ending at each letter and end of word.

        Returns a matrix with one row per n-gram length, and each distinct word's column offsets.
        """
        word_lengths = np.diff(self.letter_offsets)
        starts = arrays.lengths_to_offsets(word_lengths + max_n)[:-1] + max_n
        padded = np.ones(len(self.letters) + max_n * (len(word_lengths) + 1), np.uint64)
        padded[arrays.concat_ranges(starts, word_lengths)] = self.letters
        ends = arrays.concat_ranges(starts, word_lengths + 1)
        hashes = np.zeros((max_n + 1, len(ends)), np.uint64)
        for lag in range(max_n):
            hashes[lag + 1] = arrays.splitmix64(hashes[lag] + padded[ends - lag])
        return hashes[1:], arrays.lengths_to_offsets(word_lengths + 1)


class Alphabet:
    """Lookup tables from each code point to its script and lowercase form.

    The alphabet is stored with the model, so all executors tokenize text the same way as in training.
    """

    def __init__(self):
        all_chars = "".join(map(chr, range(_NUM_CODE_POINTS)))
        patterns = {_OTHER_SCRIPT: r"\p{L}+", _MARK: r"\p{M}+"} | {
            code: rf"[\p{{Script={name}}}&&\p{{L}}]+"
            for code, name in enumerate(SCRIPTS, 1)
        }
        self._script = np.full(_NUM_CODE_POINTS, _NO_LETTER, np.uint8)
        for code, pattern in patterns.items():
            for match in regex.finditer(pattern, all_chars, regex.V1):
                self._script[match.start() : match.end()] = code
        self._lower = np.arange(_NUM_CODE_POINTS, dtype=np.uint32)
        for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
            self._lower[ord(upper_char)] = ord(upper_char.lower()[0])

    def words(self, texts: pa.Array) -> WordBatch:
        """Split texts into runs of same-script letters and combining marks. Texts must be non-null."""
        code_points = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
        )
        text_starts = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_starts] = True
        scripts = self._script.take(code_points, mode="clip")
        if (is_mark := scripts == _MARK).any():
            scripts[is_mark & is_boundary[:-1]] = _NO_LETTER
            scripts = scripts[
                np.maximum.accumulate(np.arange(len(code_points)) * (scripts != _MARK))
            ]
        is_boundary[1:-1] |= scripts[1:] != scripts[:-1]

        boundaries = np.flatnonzero(is_boundary)
        is_word = scripts[boundaries[:-1]] != _NO_LETTER
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        lowercased = self._lower.take(code_points[scripts != _NO_LETTER])
        encoded = arrays.to_binary_array(
            lowercased, arrays.lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        data, byte_offsets = arrays.to_bytes_and_offsets(encoded.dictionary)
        letters = data.view(np.uint32)
        letter_offsets = byte_offsets // 4
        offsets = starts.searchsorted(text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
        return WordBatch(
            offsets=offsets,
            starts=starts - base_offsets,
            ends=ends - base_offsets,
            spelling=encoded.indices.to_numpy(),
            letters=letters,
            letter_offsets=letter_offsets,
            scripts=self._script[letters[letter_offsets[:-1]]],
        )
