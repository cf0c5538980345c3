"""A SentencePiece model as a cascade of weighted transducers over the tropical semiring.

    text  o  normaliser  o  lexicon with byte fallback  o  grammar   ->   shortest path

The lexicon maps bytes to pieces. For a unigram model, a piece's weight is its negative log
probability and the grammar accepts everything. A BPE model has no such weights, since its scores
only order the merges. However, a piece sequence is the BPE encoding if and only if every adjacent
pair is the encoding of its own text (Berglund et al., CIAA 2024). The BPE grammar therefore tracks
the previous piece and gives invalid successors infinite weight, which makes the shortest path the
BPE encoding.

User-defined pieces, such as chat markers, pass through the normaliser unchanged. They have
near-zero weight in a unigram model, and replace all overlapping arcs in a BPE model.

Composition is lazy and vectorized across all texts in a batch.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tempoboard.llm import arrays
from tempoboard.llm.piece_model import SPACE_MARK, Kind, PieceModel

_SPACE = ord(" ")
_NO_MERGE_RANK = np.iinfo(np.int32).max
# A unigram model scores an unknown character this far below its least likely piece.
_UNKNOWN_PENALTY = 10.0
_USER_DEFINED_WEIGHT = 0.1
_UNKNOWN_SURFACE = " ⁇ ".encode()
_CACHE_BITS = 21
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class Arcs(NamedTuple):
    """The arcs of a lattice whose states are byte positions."""

    starts: np.ndarray
    ends: np.ndarray
    labels: np.ndarray

    def take(self, selector: np.ndarray) -> "Arcs":
        """Select arcs by index array or boolean mask."""
        return Arcs(*(column[selector] for column in self))

    def union(self, other: "Arcs") -> "Arcs":
        """Concatenate these arcs with ``other``."""
        return Arcs(*map(np.concatenate, zip(self, other)))

    def without_overlaps(self, is_preferred: np.ndarray | bool = False) -> "Arcs":
        """Remove overlaps by leftmost-longest matching; preferred arcs win at the same start."""
        is_low_priority = ~np.broadcast_to(is_preferred, self.starts.shape)
        sorted_arcs = self.take(np.lexsort((-self.ends, is_low_priority, self.starts)))
        is_selected = np.zeros(len(self.starts), bool)
        last_end = 0
        for i, (start, end) in enumerate(
            zip(sorted_arcs.starts.tolist(), sorted_arcs.ends.tolist())
        ):
            if start >= last_end:
                is_selected[i], last_end = True, end
        return sorted_arcs.take(is_selected)


class Trie:
    """A deterministic transducer that maps a set of byte strings to their labels."""

    def __init__(self, labels: Mapping[bytes, int]):
        children: list[dict[int, int]] = [{}]
        final_labels = {}
        for string, label in labels.items():
            state = 0
            for byte in string:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            final_labels[state] = label
        self._label = np.full(len(children), -1, np.int32)
        self._label[list(final_labels)] = list(final_labels.values())

        # Transition table rows are packed contiguously, without leading or trailing empty slots.
        # An out-of-range lookup can hit another state's child, which a parent check detects.
        min_bytes = np.array([min(row, default=0) for row in children])
        row_starts = arrays.lengths_to_offsets(
            [max(row, default=-1) + 1 for row in children] - min_bytes
        )
        self._row = (256 + row_starts[:-1] - min_bytes).astype(np.int32)
        self._target = np.zeros(row_starts[-1] + 512, np.int32)
        self._parent = np.full(len(children), -1, np.int32)
        for state, row in enumerate(children):
            for byte, child in row.items():
                self._target[self._row[state] + byte], self._parent[child] = (
                    child,
                    state,
                )

    def compose(self, data: np.ndarray, offsets: np.ndarray) -> Arcs:
        """Return an arc for every match that lies within a single text, shortest first."""
        starts = np.flatnonzero(_is_char_start(data)).astype(np.int32)
        max_lengths = (
            np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))[starts] - starts
        )
        states, depth = np.zeros(len(starts), np.int32), 0
        matches = [(starts[:0], starts[:0], starts[:0])]
        while len(starts):
            next_states = self._target.take(
                self._row.take(states) + data.take(starts + depth)
            )
            is_valid = self._parent.take(next_states) == states
            labels = self._label.take(next_states)
            depth += 1
            final_idx = np.flatnonzero(is_valid & (labels >= 0))
            matches.append(
                (starts[final_idx], starts[final_idx] + depth, labels[final_idx])
            )
            active_idx = np.flatnonzero(is_valid & (max_lengths > depth))
            starts = starts[active_idx]
            states = next_states[active_idx]
            max_lengths = max_lengths[active_idx]
        return Arcs(*map(np.concatenate, zip(*matches)))


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class Normaliser:
    """Applies the model's rewrite and whitespace rules. Space marks are output as plain spaces."""

    def __init__(self, model: PieceModel):
        protected = {
            model.pieces[piece_id]: model.pieces[piece_id]
            for piece_id in model.ids_of(Kind.USER_DEFINED)
        }
        rewrites = model.rewrites and model.rewrites | protected
        self._sources = Trie({source: label for label, source in enumerate(rewrites)})
        self._targets = list(rewrites.values())
        self._is_spared = np.array([source in protected for source in rewrites], bool)
        self._prefix = b" " if model.adds_space else b""
        self._trims_spaces = model.trims_spaces

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Normalise the texts and return their bytes and offsets."""
        rewritten = (
            self._rewritten(texts)
            if self._targets
            else texts.cast("binary").to_pylist()
        )
        return arrays.to_bytes_and_offsets(
            pa.array(map(self._spaced, rewritten), pa.large_binary())
        )

    def _rewritten(self, texts: pa.Array) -> list[bytes]:
        data, offsets = arrays.to_bytes_and_offsets(texts)
        arcs = self._sources.compose(data, offsets)
        source = data.tobytes()
        arcs = arcs.without_overlaps(self._is_spared[arcs.labels])
        matches = np.column_stack(arcs)
        match_offsets = arcs.starts.searchsorted(offsets)
        results = []
        for i, (cursor, text_end) in enumerate(zip(offsets, offsets[1:])):
            parts = []
            for start, end, label in matches[
                match_offsets[i] : match_offsets[i + 1]
            ].tolist():
                parts += [source[cursor:start], self._targets[label]]
                cursor = end
            results.append(b"".join([*parts, source[cursor:text_end]]))
        return results

    def _spaced(self, text: bytes) -> bytes:
        if self._trims_spaces:
            text = (
                b" ".join(filter(None, text.split(b" ")))
                .replace(SPACE_MARK, b" ")
                .rstrip(b" ")
            )
        return text and self._prefix + text.replace(SPACE_MARK, b" ")


class MergeGrammar:
    """Accepts a pair of adjacent pieces if BPE would encode their text as the same two pieces.

    Stores each piece's merge history: the rank of each merge, and the first and last symbol before
    that merge. Replaying two histories together shows whether a merge across the piece boundary
    would take priority. Transitions are computed lazily and cached.
    """

    def __init__(self, ids: Mapping[bytes, int], scores: np.ndarray):
        self._size = len(scores)
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        id_by_text = {piece.decode(): label for piece, label in ids.items()}
        merges = {
            id_by_text[text[:split]] * self._size
            + id_by_text[text[split:]]: ranks[label]
            for text, label in id_by_text.items()
            for split in range(1, len(text))
            if text[:split] in id_by_text and text[split:] in id_by_text
        } | {self._size**2: _NO_MERGE_RANK}
        self._pairs, self._pair_ranks = np.array(sorted(merges.items())).T.copy()

        rank_by_text = {text: ranks[label] for text, label in id_by_text.items()}
        max_length = max(map(len, id_by_text), default=1)
        self._rank = np.full((self._size, max_length), _NO_MERGE_RANK, np.int32)
        self._first = np.repeat(
            np.arange(self._size, dtype=np.int32)[:, None], max_length, 1
        )
        self._last = self._first.copy()
        self.reachable = np.zeros(self._size, bool)
        for text, label in id_by_text.items():
            if any(character not in id_by_text for character in text):
                raise ValueError(
                    f"The piece {text!r} has a character that is no piece itself"
                )
            symbols = list(text)
            for step in range(len(text)):
                self._first[label, step] = id_by_text[symbols[0]]
                self._last[label, step] = id_by_text[symbols[-1]]
                pair_ranks = [
                    rank_by_text.get(a + b, _NO_MERGE_RANK)
                    for a, b in zip(symbols, symbols[1:])
                ]
                if (rank := min(pair_ranks, default=_NO_MERGE_RANK)) == _NO_MERGE_RANK:
                    break
                self._rank[label, step], pos = rank, pair_ranks.index(rank)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self.reachable[label] = len(symbols) == 1
        self._cache: np.ndarray | None = None

    def accepts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each right piece may follow the corresponding left piece."""
        if self._cache is None:
            self._cache = np.full(1 << _CACHE_BITS, -1, np.int64)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = (pair_keys * 0x9E3779B1 >> 16) & (len(self._cache) - 1)
        entries = self._cache[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                new_keys << 1 | self._replay(*np.divmod(new_keys, self._size))
            )[inverse]
            self._cache[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        accepted, pending = np.zeros(len(left), bool), np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            boundary_key = self._last[left, left_step] * np.int64(self._size)
            boundary_key += self._first[right, right_step]
            pair_idx = np.searchsorted(self._pairs, boundary_key)
            boundary_rank = np.where(
                self._pairs[pair_idx] == boundary_key,
                self._pair_ranks[pair_idx],
                _NO_MERGE_RANK,
            )
            left_rank = self._rank[left, left_step]
            right_rank = self._rank[right, right_step]
            # Among merges of equal rank, the leftmost is applied first.
            is_unmerged = (boundary_rank >= left_rank) | (boundary_rank > right_rank)
            is_finished = (left_rank == _NO_MERGE_RANK) & (right_rank == _NO_MERGE_RANK)
            accepted[pending[is_unmerged & is_finished]] = True
            left_step += left_rank <= right_rank
            right_step += left_rank > right_rank
            pending, left, right, left_step, right_step = (
                values[is_unmerged & ~is_finished]
                for values in (pending, left, right, left_step, right_step)
            )
        return accepted


class PieceTransducer:
    """The compiled transducer cascade, which encodes text to piece ids and decodes them back."""

    def __init__(self, model: PieceModel):
        kinds = np.array(model.kinds)
        scores = np.array(model.scores)
        surfaces = [
            _get_surface_form(piece, kind)
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        ids, user_defined = (
            {surfaces[label]: label for label in model.ids_of(kind)}
            for kind in (Kind.NORMAL, Kind.USER_DEFINED)
        )
        self._unknown = model.kinds.index(Kind.UNKNOWN)
        self._normaliser = Normaliser(model)
        self._grammar = MergeGrammar(ids, scores) if model.is_bpe else None
        if self._grammar:
            ids = {
                piece: label
                for piece, label in ids.items()
                if self._grammar.reachable[label]
            }
            self._weights = np.ones(len(scores))
        else:
            ids |= user_defined
            self._weights = np.where(
                kinds == Kind.USER_DEFINED, _USER_DEFINED_WEIGHT, -scores
            )
            self._weights[self._unknown] = (
                _UNKNOWN_PENALTY - scores[kinds == Kind.NORMAL].min()
            )
        self._lexicon = Trie(ids)
        self._indivisible = (
            Trie(user_defined) if self._grammar and user_defined else None
        )
        pieces = ids | user_defined
        self._splits_at_words = b" " in pieces and all(
            b" " not in p.lstrip(b" ") for p in pieces
        )
        byte_pieces = model.ids_of(Kind.BYTE)
        self._byte_ids = np.array(
            sorted(byte_pieces, key=surfaces.__getitem__), np.int32
        )

        self._surfaces, self._surface_offsets = arrays.to_bytes_and_offsets(
            pa.array(surfaces, pa.binary())
        )
        strips_leading_space = model.adds_space or model.trims_spaces
        self._opens_text = np.array(
            [strips_leading_space and p.startswith(SPACE_MARK) for p in model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        data, offsets = self._normaliser.apply(texts)
        # If no piece spans two words, split into words and encode each distinct word only once.
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()
        paths = self._transduce(*arrays.to_bytes_and_offsets(words.dictionary)).take(
            words.indices
        )
        return arrays.to_list_array(
            paths.values, paths.offsets.to_numpy()[boundaries.searchsorted(offsets)]
        )

    def _transduce(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        arcs = _add_fallback_arcs(
            self._lexicon.compose(data, offsets), data, self._unknown
        )
        if self._indivisible:
            forced_arcs = self._indivisible.compose(data, offsets).without_overlaps()
            arcs = _add_forced_arcs(arcs, forced_arcs, len(data))
        path = self._shortest_path(arcs, len(data))
        is_unknown = path.labels == self._unknown
        if len(self._byte_ids):
            counts = np.where(is_unknown, path.ends - path.starts, 1)
            ids = np.repeat(path.labels, counts)
            fallback_bytes = data[
                arrays.concat_ranges(path.starts[is_unknown], counts[is_unknown])
            ]
            ids[ids == self._unknown] = self._byte_ids[fallback_bytes]
        else:
            counts = ~(is_unknown & np.roll(is_unknown, 1)) | np.isin(
                path.starts, offsets
            )
            ids = path.labels[counts]
        return arrays.to_list_array(
            ids, arrays.lengths_to_offsets(counts)[path.starts.searchsorted(offsets)]
        )

    def _shortest_path(self, arcs: Arcs, num_bytes: int) -> Arcs:
        """Return the minimum-weight path from position 0 to ``num_bytes``.

        The lattice splits into independent segments at positions that no arc crosses. All segments
        are relaxed together in topological order, one step per offset from the segment start.
        """
        start_counts = np.bincount(arcs.starts + 1, minlength=num_bytes + 1)
        is_boundary = (
            np.cumsum(start_counts - np.bincount(arcs.ends, minlength=num_bytes + 1))
            == 0
        )
        boundaries = np.flatnonzero(is_boundary)
        depths = np.arange(num_bytes) - np.repeat(boundaries[:-1], np.diff(boundaries))
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0))).take(
            arcs.starts
        )
        order = np.argsort(depths, kind="stable")
        layer_ends = np.unique(np.cumsum(np.bincount(depths)))

        distance = np.full(num_bytes + 1, np.inf)
        last_piece, backpointers = np.zeros((2, num_bytes + 1), np.int32)
        for layer_start, layer_end in zip([0, *layer_ends], layer_ends):
            starts, ends, labels = (
                column.take(order[layer_start:layer_end]) for column in arcs
            )
            if layer_start and self._grammar:
                allowed = np.flatnonzero(
                    self._grammar.accepts(last_piece.take(starts), labels)
                )
                starts = starts[allowed]
                ends = ends[allowed]
                labels = labels[allowed]
            new_distance = self._weights[labels] + (
                distance[starts] if layer_start else 0
            )
            is_shorter = new_distance < distance[ends]
            ends = ends[is_shorter]
            distance[ends] = new_distance[is_shorter]
            last_piece[ends], backpointers[ends] = (
                labels[is_shorter],
                starts[is_shorter],
            )

        on_path = is_boundary.copy()
        frontier = boundaries[1:]
        while len(frontier):
            frontier = backpointers[frontier]
            frontier = frontier[~is_boundary[frontier]]
            on_path[frontier] = True
        states = np.flatnonzero(on_path)
        return Arcs(states[:-1], states[1:], last_piece[states[1:]])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._opens_text)), ids, self._unknown)
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        surfaces = arrays.to_binary_array(self._surfaces, self._surface_offsets)
        data, starts = arrays.to_bytes_and_offsets(surfaces.take(ids))
        first_nonempty = starts.searchsorted(starts[offsets[:-1]], "right") - 1
        texts = []
        for start, end, first_idx in zip(
            starts[offsets[:-1]], starts[offsets[1:]], first_nonempty
        ):
            has_prefix = start < end and self._opens_text[ids[first_idx]]
            texts.append(_decode_utf8(data[start + has_prefix : end].tobytes()))
        return pa.array(texts, pa.string())


def _get_surface_form(piece: bytes, kind: Kind) -> bytes:
    if kind == Kind.BYTE:
        return bytes([int(piece[1:-1], 16)])
    special_surfaces = {Kind.CONTROL: b"", Kind.UNKNOWN: _UNKNOWN_SURFACE}
    return special_surfaces.get(kind, piece.replace(SPACE_MARK, b" "))


def _add_fallback_arcs(arcs: Arcs, data: np.ndarray, label: int) -> Arcs:
    """Add an arc for each character that is not a piece, so that a path always exists."""
    char_offsets = np.append(np.flatnonzero(_is_char_start(data)), len(data)).astype(
        np.int32
    )
    char_ends = np.zeros(len(data), np.int32)
    char_ends[char_offsets[:-1]] = char_offsets[1:]
    char_ends[arcs.starts[char_ends.take(arcs.starts) == arcs.ends]] = 0
    starts = np.flatnonzero(char_ends).astype(np.int32)
    return arcs.union(
        Arcs(starts, char_ends[starts], np.full(len(starts), label, np.int32))
    )


def _add_forced_arcs(arcs: Arcs, forced_arcs: Arcs, num_bytes: int) -> Arcs:
    """Add ``forced_arcs``, which must be disjoint, and drop every arc that overlaps them."""
    is_covered = np.zeros(num_bytes, bool)
    is_covered[
        arrays.concat_ranges(forced_arcs.starts, forced_arcs.ends - forced_arcs.starts)
    ] = True
    covered_before = arrays.lengths_to_offsets(is_covered)
    return arcs.take(covered_before[arcs.starts] == covered_before[arcs.ends]).union(
        forced_arcs
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
