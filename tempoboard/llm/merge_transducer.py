"""BPE merges as a deterministic byte-level transducer whose transitions emit token counts.

A token sequence is the BPE encoding of its text if and only if BPE leaves every adjacent pair
unmerged (Berglund et al., CIAA 2024). An NFA can therefore track tokenization hypotheses as it
reads, and exactly one is accepted. After determinisation, a state is the set of active hypotheses,
and a transition emits the number of tokens that all of them have completed. The full transducer
would have many millions of states, so transitions are compiled lazily on first use.

Words are split into chunks of bounded length, which are processed as one batch. Each chunk maps
its possible entry states to an exit state and a token count, and a scan composes each word's maps.
"""

import math
from array import array
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from tempoboard.llm import arrays

# Token ids below 256 are raw bytes; any other id n is the result of merge n - 256.
NUM_BYTE_TOKENS = 256

_START = 0
_ROOT = 0
_NO_TOKEN = -1
_END_OF_WORD = 256
_SYMBOL_BITS, _COUNT_BITS = 9, 16
_CHUNK_BYTES = 32
# Compiled transitions take about 200 bytes each. Above this limit the cache is cleared, and
# transitions are recompiled on demand.
_KEPT_TRANSITIONS = 1 << 20


class _TokenNfa:
    """The NFA before determinisation: a token trie and a check for which tokens can be adjacent."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        self._parts = [None] * NUM_BYTE_TOKENS + list(merges)
        self._merged = {
            pair: token for token, pair in enumerate(merges, NUM_BYTE_TOKENS)
        }
        self.children, self.token_at = {}, [_NO_TOKEN]
        vocab = {byte: bytes([byte]) for byte in range(NUM_BYTE_TOKENS)}
        for token, (left, right) in enumerate(merges, NUM_BYTE_TOKENS):
            if left in vocab and right in vocab and self.stay_apart(left, right, token):
                vocab[token] = vocab[left] + vocab[right]
        for token, token_bytes in vocab.items():
            node = _ROOT
            for byte in token_bytes:
                node = self.children.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(_NO_TOKEN)
            self.token_at[node] = token
        self.inner_nodes = {edge >> 8 for edge in self.children}

    def stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge before ``until`` crosses the boundary between the two tokens.

        Undoes the tokens' own merges in reverse order. At each step, the two subtokens at the
        boundary must not merge before either is consumed by its own merge. Among merges of equal
        rank, the leftmost applies first.
        """
        while self._merged.get((left, right), math.inf) >= until:
            if left < NUM_BYTE_TOKENS and right < NUM_BYTE_TOKENS:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                until, right = right + 1, self._parts[right][0]
        return False


class _TransitionTable(dict):
    """Lazy map from (state, symbol) to (next state, emitted count), each pair packed into an int.

    A hypothesis is a tuple of its last complete token, its trie node, and its count of tokens
    completed but not yet emitted. A state's last hypothesis is the one that has just ended a token.
    """

    def __init__(self, nfa: _TokenNfa):
        self._guesses = nfa
        self._states = []
        self._numbers = {}
        self._number([(_NO_TOKEN, _ROOT, 0)])

    def __missing__(self, key: int) -> int:
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        values = array("i", self._states[state])
        hypotheses = list(zip(values[::3], values[1::3], values[2::3]))
        if symbol == _END_OF_WORD:
            next_state, emitted = _START, hypotheses[-1][2]
        else:
            hypotheses = self._advanced(hypotheses, symbol)
            emitted = min(pending for _, _, pending in hypotheses)
            next_state = self._number(
                [
                    (last_token, node, pending - emitted)
                    for last_token, node, pending in hypotheses
                ]
            )
        self[key] = transition = next_state << _COUNT_BITS | emitted
        return transition

    def _advanced(self, hypotheses: list[tuple], byte: int) -> list[tuple]:
        nfa = self._guesses
        in_progress = []
        completed = []
        for last_token, node, pending in hypotheses:
            if child := nfa.children.get(node << 8 | byte):
                token = nfa.token_at[child]
                if child in nfa.inner_nodes:
                    in_progress.append((last_token, child, pending))
                if (
                    not completed
                    and token != _NO_TOKEN
                    and nfa.stay_apart(last_token, token)
                ):
                    completed.append((token, _ROOT, pending + 1))
        return in_progress + completed

    def _number(self, hypotheses: list[tuple]) -> int:
        packed = array("i", chain.from_iterable(hypotheses)).tobytes()
        if packed not in self._numbers:
            self._numbers[packed] = len(self._states)
            self._states.append(packed)
        return self._numbers[packed]


def _pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    return first.astype(np.int64) << 32 | second


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _lookup_pairs(
    keys: np.ndarray, sorted_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join ``keys`` to packed (key, value) pairs; return each match's index in ``keys`` and value."""
    pair_keys, values = _unpack_pairs(sorted_pairs)
    counts = np.bincount(pair_keys, minlength=keys.max() + 1)
    starts = arrays.lengths_to_offsets(counts)[keys]
    counts = counts[keys]
    return arrays.parent_indices(counts), values[arrays.concat_ranges(starts, counts)]


class MergeTransducer:
    """Counts BPE tokens per word. Each merge must reference only tokens defined before it."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        self._guesses = _TokenNfa(merges)
        self._transitions = _TransitionTable(self._guesses)

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each word. Requires at least one word and no empty words."""
        if len(self._transitions) > _KEPT_TRANSITIONS:
            self._transitions = _TransitionTable(self._guesses)
        data, offsets = arrays.to_bytes_and_offsets(words)
        chunks_per_word = -(-np.diff(offsets) // _CHUNK_BYTES)
        pos_in_word = arrays.concat_ranges(
            np.zeros_like(chunks_per_word), chunks_per_word
        )
        starts = np.repeat(offsets[:-1], chunks_per_word) + pos_in_word * _CHUNK_BYTES
        encoded = arrays.to_binary_array(
            data, np.append(starts, len(data))
        ).dictionary_encode()
        chunk_ids = encoded.indices.to_numpy()
        sentinel_id = len(encoded.dictionary)
        prev_chunk_ids = np.where(pos_in_word == 0, sentinel_id, np.roll(chunk_ids, 1))
        adjacent_pairs = arrays.distinct(
            _pairs(prev_chunk_ids, chunk_ids)[pos_in_word > 0]
        )
        entry_pairs, exit_states, counts = self._state_maps(
            encoded.dictionary, adjacent_pairs
        )

        # Expand to one row per chunk occurrence and possible exit state of the previous chunk.
        exit_pairs = np.append(
            _pairs(entry_pairs >> 32, exit_states), sentinel_id << 32 | _START
        )
        chunk_pos, entry_states = _lookup_pairs(
            prev_chunk_ids, arrays.distinct(exit_pairs)
        )
        map_idx = entry_pairs.searchsorted(_pairs(chunk_ids[chunk_pos], entry_states))
        exit_states = exit_states[map_idx]
        counts = counts[map_idx]
        is_last = np.roll(pos_in_word == 0, -1)[chunk_pos]
        counts[is_last] += self._step(exit_states[is_last], _END_OF_WORD)[1]
        next_idx = np.where(
            is_last,
            -1,
            _pairs(chunk_pos, entry_states).searchsorted(
                _pairs(chunk_pos + 1, exit_states)
            ),
        )
        while len(active := np.flatnonzero(next_idx >= 0)):
            counts[active] += counts[next_idx[active]]
            next_idx[active] = next_idx[next_idx[active]]
        return counts[pos_in_word[chunk_pos] == 0]

    def _state_maps(self, chunks: pa.Array, adjacent_pairs: np.ndarray) -> np.ndarray:
        """Return three rows: sorted (chunk, entry state) pairs, exit states and token counts.

        Each chunk is run from the start state, then from every exit state of a preceding chunk.
        Runs from different entry states converge quickly, so only a few states are reached.
        """
        data, offsets = arrays.to_bytes_and_offsets(chunks)
        maps = np.empty((3, 0), np.int64)
        frontier = _pairs(np.arange(len(chunks)), _START)
        while len(frontier):
            chunk_ids, states = _unpack_pairs(frontier)
            counts = np.zeros_like(states)
            active = np.arange(len(chunk_ids))
            positions = offsets[chunk_ids]
            while len(active):
                states[active], emitted = self._step(states[active], data[positions])
                counts[active] += emitted
                has_next = positions + 1 < offsets[chunk_ids[active] + 1]
                active = active[has_next]
                positions = positions[has_next] + 1
            maps = np.hstack([maps, [frontier, states, counts]])
            source_idx, next_chunk_ids = _lookup_pairs(chunk_ids, adjacent_pairs)
            frontier = arrays.distinct(_pairs(next_chunk_ids, states[source_idx]))
            frontier = frontier[~np.isin(frontier, maps[0], assume_unique=True)]
        return maps[:, maps[0].argsort(kind="stable")]

    def _step(
        self, states: np.ndarray, symbols: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (states << _SYMBOL_BITS | symbols).tolist()
        transitions = np.fromiter(
            map(self._transitions.__getitem__, keys), np.int64, len(keys)
        )
        return transitions >> _COUNT_BITS, transitions & (1 << _COUNT_BITS) - 1
