"""Parser for the vocabulary and normalizer settings in a SentencePiece model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

# The meta symbol that represents a space inside pieces.
SPACE_MARK = "▁".encode()


class Kind(IntEnum):
    """Piece type. Values match the enum in the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. Piece IDs index into ``pieces``, ``scores`` and ``kinds``.

    Attributes:
        is_bpe: Whether scores are BPE merge priorities rather than unigram log probabilities.
        rewrites: Normalization rules, applied by longest match.
        adds_space: Whether a space is prepended to each text.
        trims_spaces: Whether leading and trailing spaces are stripped and repeated ones collapsed.
    """

    pieces: list[bytes]
    scores: list[float]
    kinds: list[Kind]
    is_bpe: bool
    rewrites: dict[bytes, bytes]
    adds_space: bool
    trims_spaces: bool

    def ids_of(self, kind: Kind) -> list[int]:
        """Return the IDs of all pieces of the given kind."""
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized unigram or BPE model. Raise ``ValueError`` on unsupported features."""
        model = _parse_protobuf_fields(content)
        entries = [_parse_protobuf_fields(entry) for entry in model[1]]
        trainer, normalizer = (
            _parse_protobuf_fields(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        kinds = [Kind(_last(entry, 3, Kind.NORMAL)) for entry in entries]
        algorithm = {1: "unigram", 2: "bpe"}.get(_last(trainer, 3, 1))
        unsupported = {
            "word or character pieces": algorithm is None,
            "unused pieces": Kind.UNUSED in kinds,
            "spaces at the end of pieces": _last(trainer, 24, False),
            "unescaped spaces": not _last(normalizer, 5, True),
        }
        for feature, is_used in unsupported.items():
            if is_used:
                raise ValueError(f"Models with {feature} are not supported")
        return cls(
            pieces=[_last(entry, 1, b"") for entry in entries],
            scores=[
                struct.unpack("<f", _last(entry, 2, bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            is_bpe=algorithm == "bpe",
            rewrites=_parse_character_map(_last(normalizer, 2, b"")),
            adds_space=bool(_last(normalizer, 3, True)),
            trims_spaces=bool(_last(normalizer, 4, True)),
        )


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers or raw bytes, keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
        if message[pos - 1] < 0x80:
            return value, pos


def _last(fields: dict[int, list], field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default


def _parse_character_map(character_map: bytes) -> dict[bytes, bytes]:
    """Parse a character map: a double-array trie whose leaves point to replacement strings."""
    if not character_map:
        return {}
    (trie_size,) = struct.unpack_from("<I", character_map)
    units = np.frombuffer(character_map, "<u4", trie_size // 4, 4).astype(np.int64)
    replacements = character_map[4 + trie_size :]
    indices = np.arange(len(units))
    labels = units & 0x800000FF
    child_base = (indices ^ (units >> 10) << ((units & 0x200) >> 6)).tolist()
    children = defaultdict(list)
    for index in indices[(labels > 0) & (labels < 256)].tolist():
        children[index ^ int(labels[index])].append(index)

    rewrites = {}
    stack = [(b"", 0)]
    units = units.tolist()
    while stack:
        prefix, node = stack.pop()
        for child in children[child_base[node]]:
            source = prefix + bytes([units[child] & 0xFF])
            if units[child] & 0x100:
                start = units[child_base[child]] & 0x7FFFFFFF
                rewrites[source] = replacements[start : replacements.index(0, start)]
            stack.append((source, child))
    return rewrites
