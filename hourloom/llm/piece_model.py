"""Parse the pieces, scores and normaliser settings from a SentencePiece model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Enum values for piece types and model types, as stored in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) & 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into a mapping from field number to values."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[number].append(_read_varint(stream))
        else:
            fields[number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            )
    return fields


def _parse_settings(*messages: bytes) -> dict:
    return {
        number: values[-1] for number, values in _fields(b"".join(messages)).items()
    }


@dataclass(frozen=True)
class SentencePieceModel:
    """A vocabulary indexed by token id, with its tokenizer settings.

    The word boundary marker U+2581 is replaced by a space in `pieces`.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_space: bool
    squeezes_spaces: bool
    unknown_text: str


def read_sentencepiece_model(path: str) -> SentencePieceModel:
    """Read a BPE or unigram model with byte fallback. Raise ValueError on unsupported features."""
    # Field numbers follow the published sentencepiece_model.proto.
    model = _fields(Path(path).read_bytes())
    entries = [_parse_settings(entry) for entry in model[1]]
    trainer = _parse_settings(*model[2])
    normaliser = _parse_settings(*model[3])
    piece_types = [entry.get(3, NORMAL) for entry in entries]
    unsupported_features = {
        "is neither BPE nor unigram": trainer.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE),
        "has no byte fallback": piece_types.count(BYTE) != 256,
        "has a character map": normaliser.get(2) or _parse_settings(*model[5]).get(2),
        "does not mark the starts of words": trainer.get(24)
        or not normaliser.get(5, True),
        "has user-defined or unused pieces": USER_DEFINED in piece_types
        or UNUSED in piece_types,
    }
    if errors := [
        reason for reason, applies in unsupported_features.items() if applies
    ]:
        raise ValueError(f"cannot compile {path}: it {' and '.join(errors)}")
    return SentencePieceModel(
        pieces=[entry[1].decode().replace("▁", " ") for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=piece_types,
        is_bpe=trainer.get(3) == _BPE,
        adds_space=bool(normaliser.get(3, True)),
        squeezes_spaces=bool(normaliser.get(4, True)),
        unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
    )
