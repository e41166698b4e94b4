"""Utilities shared by both tokenizers: file lookup and word-level caching of token ids."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourloom.errors import MissingInputError

# Token id sequences are serialised to bytes with this dtype.
TOKEN_DTYPE = np.dtype("<u4")
MAX_CACHED_CHARACTERS = 5_000_000


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder or not Path(folder, name).is_file():
        raise MissingInputError(
            f"{name} not found: give its folder, or set TOKENIZER_DIR"
        )
    return str(Path(folder, name))


def encode_by_word(
    texts: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode texts already split into words, passing each distinct word to `encode` only once."""
    words = texts.values.dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pc.binary_join(pa.ListArray.from_arrays(texts.offsets, ids), b"")


class WordCache:
    """Caches token ids by word. Cache misses are passed to `encode_words` as one sorted batch."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]]):
        self._encode_words = encode_words
        self._ids, self._n_characters = {}, 0

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word."""
        if self._n_characters > MAX_CACHED_CHARACTERS:
            self._ids, self._n_characters = {}, 0
        ids = pa.array(
            map(self._ids.get, words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        misses = words.filter(ids.is_null()).unique().sort()
        new_words = misses.to_numpy(zero_copy_only=False).tolist()
        new_ids = list(self._encode_words(new_words))
        self._ids.update(zip(new_words, new_ids, strict=True))
        self._n_characters += sum(map(len, new_words))
        return pc.coalesce(
            ids, pa.array(new_ids, pa.binary()).take(pc.index_in(words, misses))
        )
