r"""The byte-level BPE pre-tokenization regex as a deterministic transducer, run by a prefix scan.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Nine states and a one-character delay replace regex backtracking. Each chunk of text defines a
transition map from its start state to its end state. There are few enough distinct maps that
composing two is a single table lookup, so a prefix scan (Ladner and Fischer, JACM 1980) computes
the state at every character in a logarithmic number of vectorized steps.
"""

from collections.abc import Iterator
from enum import IntEnum

import numpy as np
import tokenizers

# Sentinel bytes that never occur in UTF-8. Each forms its own word and resets the transducer.
ADDED_TOKEN, END_OF_TEXT = 0xFE, 0xFF

State = IntEnum(
    "State", "START LETTERS DIGITS OTHERS SPACE BLANK QUOTE QUOTE_RV QUOTE_L", start=0
)
CharKind = IntEnum(
    "Kind", "OTHER LETTER DIGIT BLANK SPACE QUOTE STMD RV E L BREAK", start=0
)

# Boundary flags emitted by a transition: a word starts at the current or the previous character.
_HERE, _BEFORE = 1, 2
_INITIAL_STATES = dict.fromkeys(
    [CharKind.LETTER, CharKind.STMD, CharKind.RV, CharKind.E, CharKind.L], State.LETTERS
) | {
    CharKind.OTHER: State.OTHERS,
    CharKind.DIGIT: State.DIGITS,
    CharKind.BLANK: State.BLANK,
    CharKind.SPACE: State.SPACE,
    CharKind.QUOTE: State.QUOTE,
    CharKind.BREAK: State.START,
}
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, CharKind.STMD): State.START,
    (State.QUOTE, CharKind.RV): State.QUOTE_RV,
    (State.QUOTE, CharKind.L): State.QUOTE_L,
    (State.QUOTE_RV, CharKind.E): State.START,
    (State.QUOTE_L, CharKind.L): State.START,
}
_CHAR_CLASS_PATTERNS = {
    CharKind.LETTER: r"\p{L}+",
    CharKind.DIGIT: r"\p{N}+",
    CharKind.BLANK: r"\s+",
}
_LITERAL_CHARS = {
    CharKind.SPACE: " ",
    CharKind.QUOTE: "'",
    CharKind.STMD: "stmd",
    CharKind.RV: "rv",
    CharKind.E: "e",
    CharKind.L: "l",
}
# All letters, digits and whitespace are in the first four Unicode planes.
_NUM_CODE_POINTS = 0x40000


def _transition(state: State, kind: CharKind) -> tuple[State, int]:
    if (state, kind) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, kind], 0
    if state == State.QUOTE:
        return _transition(State.OTHERS, kind)
    if state in (State.QUOTE_RV, State.QUOTE_L):
        next_state, boundary_flags = _transition(State.LETTERS, kind)
        return next_state, boundary_flags | _BEFORE

    initial_state = _INITIAL_STATES[kind]
    whitespace_states = (State.SPACE, State.BLANK)
    run_state = State.OTHERS if initial_state == State.QUOTE else initial_state
    if kind == CharKind.BREAK:
        return initial_state, _HERE
    if state == run_state or (
        state in whitespace_states and initial_state in whitespace_states
    ):
        return run_state, 0
    if state == State.SPACE:
        return run_state, _BEFORE
    return initial_state, _HERE | _BEFORE if state == State.BLANK else _HERE


def _classify_code_points() -> np.ndarray:
    """Classify code points with the tokenizer's regex engine, as Unicode versions add letters."""
    all_chars = (
        "".join(map(chr, range(_NUM_CODE_POINTS))).encode(errors="replace").decode()
    )
    kinds = np.full(_NUM_CODE_POINTS, CharKind.OTHER, np.uint16)
    for kind, pattern in _CHAR_CLASS_PATTERNS.items():
        matcher = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        for _, (start, end) in matcher.pre_tokenize_str(all_chars):
            kinds[start:end] = kind
    for kind, characters in _LITERAL_CHARS.items():
        kinds[list(characters.encode())] = kind
    return kinds


def prefix_scan(map_ids: np.ndarray, compositions: np.ndarray) -> np.ndarray:
    """Compute the inclusive prefix composition of transition maps by recursive pairing."""
    if len(map_ids) < 2:
        return map_ids
    num_maps = len(compositions)
    scanned = map_ids.copy()
    pairs = prefix_scan(
        compositions.take(map_ids[:-1:2] * num_maps + map_ids[1::2]), compositions
    )
    scanned[1::2] = pairs
    scanned[2::2] = compositions.take(
        pairs[: (len(map_ids) - 1) // 2] * num_maps + map_ids[2::2]
    )
    return scanned


class WordSplitter:
    """The compiled transducer. Transition map k is that of one character of ``CharKind`` k."""

    def __init__(self):
        transitions = np.array(
            [[_transition(state, kind) for state in State] for kind in CharKind]
        )
        state_maps = [tuple(targets) for targets in transitions[:, :, 0].tolist()]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        # Extend the list during iteration until it is closed under composition.
        for state_map in state_maps:
            state_maps += sorted(
                {compose(state_map, state_maps[kind]) for kind in CharKind}
                - set(state_maps)
            )
        table = [
            [state_maps.index(compose(first, second)) for second in state_maps]
            for first in state_maps
        ]
        self._compositions = np.array(table, np.uint16)
        self._cuts_after = np.array(
            [transitions[:, state_map[State.START], 1] for state_map in state_maps],
            np.uint8,
        )
        self._kinds = _classify_code_points()

    def words(self, data: np.ndarray, window_size: int) -> Iterator[np.ndarray]:
        """Yield word offsets, one window at a time, for UTF-8 data ending in ``END_OF_TEXT``."""
        start, size = 0, window_size
        while start < len(data):
            end = min(start + size, len(data))
            while end < len(data) and data[end] & 0xC0 == 0x80:
                end += 1
            offsets = start + self._word_starts(data[start:end])
            offsets = np.append(offsets, end) if end == len(data) else offsets
            if len(offsets) > 1:
                yield offsets
                start, size = offsets[-1], window_size
            else:
                size *= 2

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        lead_bytes = data[char_starts]
        multibyte_utf32 = (
            data[(data >= 0x80) & (data < ADDED_TOKEN)]
            .tobytes()
            .decode()
            .encode("utf-32-le")
        )
        kinds = self._kinds.take(lead_bytes)
        is_multibyte = (lead_bytes >= 0x80) & (lead_bytes < ADDED_TOKEN)
        kinds[is_multibyte] = self._kinds.take(
            np.frombuffer(multibyte_utf32, "<u4"), mode="clip"
        )
        kinds[lead_bytes >= ADDED_TOKEN] = CharKind.BREAK

        prefix_maps = prefix_scan(kinds[:-1], self._compositions)
        boundary_flags = self._cuts_after.take(
            prefix_maps * self._cuts_after.shape[1] + kinds[1:]
        )
        is_start = np.append(True, boundary_flags & _HERE > 0)
        is_start[:-1] |= boundary_flags & _BEFORE > 0
        return char_starts[is_start]
