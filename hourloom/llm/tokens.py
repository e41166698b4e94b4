"""Text encoding with the tokenizers library, cached per word when that gives identical ids."""

import os
import struct
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hourloom.llm.vocabularies import TOKEN_DTYPE, WordCache, encode_by_word

# Latin-1 letters (unchanged by NFC), followed by ASCII punctuation other than the apostrophe.
_PLAIN_WORD_PATTERN = r"\A(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!-&(-/:-@]*)\z"
_PROBE_TEXT = " One TWO,  3\t.\nÉté?!\r\n'five\x0bIt's (six)\x0c! "


class Encoder:
    """Encodes texts as token ids, without special tokens.

    Most tokenizers with an end-of-word suffix ignore whitespace and case, and split trailing
    punctuation from words. If a probe text confirms this behaviour, texts are encoded word by word
    using a cache. Otherwise, each text is passed to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letters, self._others = WordCache(self._encode_letters), WordCache(
            self._encode_whole
        )
        self._by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
            probe = pa.array([_PROBE_TEXT])
            self._by_word = self(probe) == self._encode_by_word(probe)

    def _encode_whole(self, texts: Iterable[str]) -> Iterator[bytes]:
        for text in texts:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            yield struct.pack(f"<{len(encoding)}I", *encoding.ids)

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        """Encode alphabetic words in batches, splitting the ids at end-of-word tokens."""
        for batch in batched(words, 256):
            (ids,) = self._encode_whole([" ".join(batch)])
            ends = (
                np.flatnonzero(self._ends_word[np.frombuffer(ids, TOKEN_DTYPE)]) + 1
            ) * TOKEN_DTYPE.itemsize
            if len(ends) == len(batch) and all(batch):
                yield from (
                    ids[start:end] for start, end in pairwise([0, *ends.tolist()])
                )
            else:
                yield from self._encode_whole(batch)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters, punct = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        letter_ids = self._letters(pc.utf8_lower(letters).fill_null(""))
        return pc.binary_join_element_wise(
            letter_ids, self._others(pc.coalesce(punct, words)), b""
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        return encode_by_word(pc.ascii_split_whitespace(texts), self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as packed bytes."""
        if self._by_word:
            return self._encode_by_word(texts)
        return pa.array(self._encode_whole(texts.to_pylist()), pa.binary())
