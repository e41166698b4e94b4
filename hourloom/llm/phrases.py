"""Content-defined chunking of texts into phrases, so identical passages split the same way.

A marker is a byte range whose middle 8-gram has a lower hash than all its other 8-grams. A phrase
runs from the start of one marker to the end of the next; both ends of the text count as markers.
This is the prefix-free parsing of Boucher et al., "Prefix-free Parsing for Building Big BWTs"
(2019), with local minima as triggers, which keeps markers spaced apart even in periodic text.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import xxhash

_NGRAM_BYTES = 8
_BYTES_PER_BATCH = 1 << 20
_TEXT_TERMINATOR = b"\xff"


class PhraseParser:
    """Prefix-free parser that produces about five phrases per `window` bytes.

    The window at offset p contains the markers starting between p and p + `reach`, and overlaps at
    most `depth` phrases. Its core is the phrases between those markers, which it fully contains.
    """

    def __init__(self, window: int):
        if window < 20:
            raise ValueError("a window must have at least 20 bytes")
        self.window = window
        self._radius = window // 10 - 1
        self._marker = 2 * self._radius + _NGRAM_BYTES
        self.reach = window - self._marker
        self.depth = self.reach // (self._radius + 1) + 2

    def _markers(self, text: bytes) -> Iterator[int]:
        radius = self._radius
        for start in range(0, len(text) - self._marker + 1, _BYTES_PER_BATCH):
            batch = text[start : start + _BYTES_PER_BATCH + self._marker - 1]
            ngrams = np.ndarray(len(batch) - _NGRAM_BYTES + 1, "<u8", batch, strides=1)
            hashes = (ngrams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(
                np.uint32
            )
            rolling_min, span = hashes, 1
            while step := min(span, radius - span):
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                span = span + step
            neighbour_min = np.minimum(
                rolling_min[: -radius - 1], rolling_min[radius + 1 :]
            )
            yield from (
                start + np.flatnonzero(hashes[radius:-radius] < neighbour_min)
            ).tolist()

    def __call__(self, text: bytes) -> tuple[list[int], np.ndarray]:
        """Return the marker start offsets and the hash of each phrase between adjacent markers."""
        boundaries = [-1, *self._markers(text), len(text) - self._marker + 1]
        padded = _TEXT_TERMINATOR + text + _TEXT_TERMINATOR
        phrases = (
            padded[start + 1 : end + 1 + self._marker]
            for start, end in pairwise(boundaries)
        )
        return boundaries, np.fromiter(
            map(xxhash.xxh3_64_intdigest, phrases), np.uint64
        ).view(np.int64)
