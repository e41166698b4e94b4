"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model compiles to three transducers. The normaliser rewrites spaces. The lexicon is a trie that
consumes a piece, emits its id and returns to its root. The byte fallback consumes an
out-of-vocabulary character and emits the ids of its bytes. The input text is composed with them on
the fly, and its encoding is the shortest path in the tropical semiring, i.e. the path with the
minimum total weight.

In a unigram model, a piece's weight is its negated score. BPE scores are merge ranks, which cannot
be meaningfully summed. However, a sequence of pieces is the BPE encoding if and only if every
adjacent pair is the encoding of its own text (see Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). For BPE, the state therefore tracks the previous piece, and an arc has weight
1 if the pair is valid and infinity otherwise.
"""

import codecs
import math
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce

from hourloom.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, SentencePieceModel
from hourloom.llm.texts import make_batch_udf, text_or_empty
from hourloom.llm.vocabularies import TOKEN_DTYPE, WordCache, encode_by_word

_MAX_CACHED_ARCS = 500_000
_MAX_SHARED_PREFIX = 32
# A trie state maps characters to next states. This non-character sentinel key holds its output.
_OUTPUT = ""
_DECODE_ERROR_HANDLER = "hourloom.replace_each_byte"


class _ArcWeights(dict):
    """A lazily populated cache of arc weights, keyed by (previous piece, piece)."""

    def __init__(self, scores: dict[str, float], is_bpe: bool):
        self._scores, self._is_bpe = scores, is_bpe

    def _can_follow(self, prev_piece: str, piece: str) -> bool:
        symbols = list(prev_piece + piece)
        while ranks := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
        ]:
            if (best_rank := max(ranks)) == -math.inf:
                break
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])

    def __missing__(self, arc: tuple[str, str]) -> float:
        if len(self) > _MAX_CACHED_ARCS:
            self.clear()
        if self._is_bpe:
            self[arc] = 1.0 if self._can_follow(*arc) else math.inf
        else:
            self[arc] = -self._scores.get(arc[1], 0.0)
        return self[arc]


class Transducer:
    """A compiled SentencePiece model that encodes text as token ids."""

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._root = {}
        self._byte_ids = {}
        scores = {}
        for token_id, (piece, kind) in enumerate(zip(model.pieces, model.kinds)):
            output = token_id.to_bytes(TOKEN_DTYPE.itemsize, "little")
            if kind == BYTE:
                self._byte_ids[int(piece[1:-1], 16)] = output
            elif kind == NORMAL:
                state = self._root
                for character in piece:
                    state = state.setdefault(character, {})
                state[_OUTPUT], scores[piece] = (piece, output), model.scores[token_id]
        self._weights = _ArcWeights(scores, model.is_bpe)
        # If no piece spans a word boundary, paths converge there and words encode independently.
        self._words_stand_alone = not any(" " in piece.lstrip(" ") for piece in scores)
        self._cache = WordCache(self._shortest_paths)

    def _normalise(self, text: str) -> str:
        if self._model.squeezes_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        text = (" " if text and self._model.adds_space else "") + text.replace("▁", " ")
        return text.rstrip(" ") if self._model.squeezes_spaces else text

    def _add_fallbacks(self, characters: set[str]) -> None:
        for character in characters:
            output = b"".join(self._byte_ids[byte] for byte in character.encode())
            self._root.setdefault(character, {}).setdefault(
                _OUTPUT, (character, output)
            )

    def _shortest_paths(self, words: list[str]) -> Iterator[bytes]:
        """Encode sorted words, reusing search state for the prefix shared with the previous word.

        A frontier lists the states reachable from the input so far, each with the cost and last
        piece of its best path. `backpointers` holds the last arc of the best path to each position.
        """
        self._add_fallbacks(set("".join(words)))
        root, weights = self._root, self._weights
        frontiers = [[(root, 0.0, "")]]
        backpointers = []
        prefix = ""
        for word in words:
            while not word.startswith(prefix):
                prefix = prefix[:-1]
            del frontiers[len(prefix) + 1 :], backpointers[len(prefix) :]
            frontier = frontiers[-1]
            for character in word[len(prefix) :]:
                next_states = []
                min_cost = math.inf
                best_arc = None
                for state, cost, prev_piece in frontier:
                    if state := state.get(character):
                        next_states.append((state, cost, prev_piece))
                        arc = state.get(_OUTPUT)
                        if (
                            arc
                            and (total_cost := cost + weights[prev_piece, arc[0]])
                            < min_cost
                        ):
                            min_cost, best_arc = total_cost, arc
                frontier = [*next_states, (root, min_cost, best_arc[0])]
                backpointers.append(best_arc)
                if len(frontiers) <= _MAX_SHARED_PREFIX:
                    frontiers.append(frontier)
            prefix = word[:_MAX_SHARED_PREFIX]
            end = len(word)
            outputs = []
            while end:
                piece, output = backpointers[end - 1]
                outputs.append(output)
                end -= len(piece)
            yield b"".join(reversed(outputs))

    def _words(self, texts: list[bytes]) -> pa.ListArray:
        """Split normalised texts before each run of spaces, if words encode independently."""
        data = b"".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1] & self._words_stand_alone
        is_start[offsets] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (starts, data))
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), words)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode texts as arrays of token ids."""
        words = self._words(
            [self._normalise(text).encode() for text in texts.to_pylist()]
        )
        return [
            np.frombuffer(ids, "<i4")
            for ids in encode_by_word(words, self._cache).to_pylist()
        ]


class InverseTransducer:
    """The inverse of `Transducer`, which decodes token ids to text."""

    def __init__(self, model: SentencePieceModel):
        codecs.register_error(
            _DECODE_ERROR_HANDLER, lambda error: ("\ufffd", error.start + 1)
        )
        self._model = model
        self._unknown = model.kinds.index(UNKNOWN)
        self._surfaces = pa.array(
            map(self._surface, model.pieces, model.kinds), pa.binary()
        )

    def _surface(self, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {NORMAL: piece, UNKNOWN: self._model.unknown_text, CONTROL: ""}[
            kind
        ].encode()

    def __call__(self, ids: np.ndarray) -> str:
        """Decode an array of token ids."""
        kinds = self._model.kinds
        ids = np.where((ids >= 0) & (ids < len(kinds)), ids, self._unknown)
        piece_bytes = pa.ListArray.from_arrays([0, len(ids)], self._surfaces.take(ids))
        text = (
            pc.binary_join(piece_bytes, b"")[0]
            .as_py()
            .decode(errors=_DECODE_ERROR_HANDLER)
        )
        first_kind = next(
            (kinds[token_id] for token_id in ids if kinds[token_id] != CONTROL), None
        )
        return (
            text.removeprefix(" ")
            if self._model.adds_space and first_kind == NORMAL
            else text
        )


def encode(text: Column | str, model: SentencePieceModel) -> Column:
    """Encode the full text as token ids, without control tokens.

    Null or empty text yields an empty array. Ties between equal-rank merges go to the leftmost, and
    ties between equal-weight paths go to the one with the longer last piece. The result does not
    depend on any other row or column.
    """
    return make_batch_udf(lambda: Transducer(model), "array<int>")(text_or_empty(text))


def decode(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode an array of token ids to text.

    This inverts `encode`, except that U+2581 decodes to a space and spaces removed by normalisation
    are not restored. Null arrays and control tokens decode to an empty string. Null or out-of-range
    ids are treated as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = InverseTransducer(model)
        for batch in batches:
            rows = (row.values.fill_null(-1).to_numpy() for row in batch)
            yield pa.array(map(decoder, rows), pa.string())

    return decode_batches(coalesce(ids, array()))


def round_trip(text: Column | str, model: SentencePieceModel) -> Column:
    """Encode and decode text in a single pass, returning a struct of `ids` and `decoded`."""

    def make_batch_func() -> Callable[[pa.Array], list[tuple]]:
        encoder = Transducer(model)
        decoder = InverseTransducer(model)
        return lambda texts: [(ids, decoder(ids)) for ids in encoder(texts)]

    return make_batch_udf(make_batch_func, "struct<ids: array<int>, decoded: string>")(
        text_or_empty(text)
    )
