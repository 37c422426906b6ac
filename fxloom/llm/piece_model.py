"""Parse a SentencePiece model file into its pieces, scores and normalization settings."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

SPACE_MARKER = "▁"

# Protobuf field numbers, enum values and wire types used in the model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_VARINT, _FIXED_SIZES = 0, {1: 8, 5: 4}


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float = 0.0
    kind: PieceType = PieceType.NORMAL


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by token id. Scores are log probabilities, or BPE merge priorities if ``merges`` is set.

    ``normalizer`` holds the serialized model if it has a character map, which only ``sentencepiece`` can apply.
    """

    pieces: tuple[Piece, ...]
    merges: bool = False
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    unknown_surface: str = " ⁇ "
    normalizer: bytes | None = None

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a unigram or BPE model from a local file on the driver."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        model = _fields(data)
        trainer = _parse_settings(model[_TRAINER])
        normalizer = _parse_settings(model[_NORMALIZER])
        pieces = tuple(
            _parse_piece(_parse_settings([entry])) for entry in model[_PIECES]
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        unsupported = {
            "word and character models": model_type not in (_UNIGRAM, _BPE),
            "user-defined and unused pieces": any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
        }
        if detected := [name for name, present in unsupported.items() if present]:
            raise ValueError(f"not supported: {', '.join(detected)}")
        return cls(
            pieces,
            merges=model_type == _BPE,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, cls.unknown_surface.encode()
            ).decode(),
            normalizer=data if normalizer.get(_CHARACTER_MAP) else None,
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _parse_settings(messages: list[bytes]) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _fields(b"".join(messages)).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Decode a protobuf message into lists of values by field number: ints for varints, otherwise bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            (_FIXED_SIZES[wire_type], offset)
            if wire_type in _FIXED_SIZES
            else _read_varint(message, offset)
        )
        if wire_type != _VARINT:
            value, offset = message[offset : offset + value], offset + value
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
