"""Find repeated passages that meet the minimum word count but are shorter than the byte window.

Almost any word can start such a passage, so candidates are pruned first, with no false negatives:

1. A passage's anchor is its minimizer: the leftmost lowest-hashing word n-gram, where n is about a
   quarter of the passage's word count. Passages around the same anchor occurrence form a block.
   Identical passages have identical anchors, in different blocks.
2. Blocks with a duplicate anchor are compared in full.
3. Individual passages are compared only where distinct blocks share an anchor.

A range is new if it is not contained in a known repeat. Matches without a new range are dropped at
every step. Blocks and passages are compared by 128-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hourloom.llm.texts import runtime_bloom_filter, limit_arrow_batch_size
from hourloom.session import (
    Store,
    configured,
    materialize,
    use_adaptive_broadcasts,
    workspace,
)

_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_BYTE_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)
_DIGEST = ["high", "low"]
# Most hashes are unique, so Parquet would build dictionaries only to fall back to plain encoding.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in [*_DIGEST, "anchor"]
}

Ranges = dict[str, np.ndarray]


def _find_word_boundaries(text: bytes) -> np.ndarray:
    """Return the interleaved start and end offsets of all words."""
    is_space = np.frombuffer((b" " + text + b" ").translate(_IS_SPACE), bool)
    return np.flatnonzero(is_space[1:] != is_space[:-1])


def _word_ngram_ranges(
    boundaries: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of every n-gram of `n_words` words."""
    ends = boundaries[2 * n_words - 1 :: 2]
    return boundaries[::2][: len(ends)], ends


def _is_within_spans(
    starts: np.ndarray, ends: np.ndarray, spans: list[dict] | None
) -> np.ndarray:
    """Return a mask of the ranges contained in a span. Span starts and ends must both be sorted."""
    if not spans:
        return np.zeros(len(starts), bool)
    span_starts, span_ends = np.array(
        [(0, 0), *((span["start"], span["end"]) for span in spans)]
    ).T
    return ends <= span_ends[span_starts.searchsorted(starts, "right") - 1]


def _build_anchor_blocks(row: dict, n_words: int, window: int) -> Ranges:
    """Group all short passages of a text into blocks, each with its anchor hash."""
    boundaries = _find_word_boundaries(row["bytes"])
    n_anchor_words = n_words // 4 + 1
    starts, ends = _word_ngram_ranges(boundaries, n_words)
    if not len(short_idx := np.flatnonzero(ends - starts < window)):
        return {"start": short_idx, "end": short_idx, "anchor": short_idx}
    ngram_starts, ngram_ends = _word_ngram_ranges(boundaries, n_anchor_words)
    sums = (
        _BYTE_HASHES.take(np.frombuffer(b" " + row["bytes"], np.uint8))
        .cumsum()
        .view(np.int64)
    )
    hashes = sums[ngram_ends] - sums[ngram_starts]
    rolling_min = hashes << 32 | np.arange(len(hashes))
    width = 1
    while step := min(width, n_words - n_anchor_words + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    anchor_idx = rolling_min[short_idx] & 0xFFFFFFFF
    is_block_boundary = np.ones(len(short_idx) + 1, bool)
    is_block_boundary[1:-1] = anchor_idx[1:] != anchor_idx[:-1]
    is_first = is_block_boundary[:-1]
    is_last = is_block_boundary[1:]
    return {
        "start": starts[short_idx[is_first]],
        "end": ends[short_idx[is_last]],
        "anchor": hashes[anchor_idx[is_first]],
    }


def _extract_passages(row: dict, n_words: int, window: int) -> Ranges:
    """Return the ranges of the short passages within a text's `blocks`."""
    starts, ends = _word_ngram_ranges(_find_word_boundaries(row["bytes"]), n_words)
    is_candidate = (ends - starts < window) & _is_within_spans(
        starts, ends, row["blocks"]
    )
    return {"start": starts[is_candidate], "end": ends[is_candidate]}


def _hash_ranges(
    texts: DataFrame, extract_ranges: Callable[[dict], Ranges], *extra_fields: str
) -> DataFrame:
    """Return one row per range found by `extract_ranges`, with its hash and an `is_new` flag."""

    def hash_row_ranges(row: dict) -> Ranges:
        ranges = extract_ranges(row)
        text = row["bytes"]
        hash_fn = xxhash.xxh3_128_digest
        starts = np.int32(ranges.pop("start"))
        ends = np.int32(ranges.pop("end"))
        digests = [
            hash_fn(text[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        is_new = ~_is_within_spans(starts, ends, row["spans"])
        return {
            "start": starts,
            "end": ends,
            "is_new": is_new,
            "high": high,
            "low": low,
        } | ranges

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashed = list(map(hash_row_ranges, batch.drop_columns("key").to_pylist()))
            row_idx = np.repeat(
                np.arange(len(hashed)), [len(ranges["start"]) for ranges in hashed]
            )
            columns = {
                name: np.concatenate([item[name] for item in hashed])
                for name in hashed[0]
            }
            yield pa.record_batch({"key": batch["key"].take(row_idx)} | columns)

    limit_arrow_batch_size(texts.sparkSession)
    fields = (
        "start int",
        "end int",
        "is_new boolean",
        "high long",
        "low long",
        *extra_fields,
    )
    return texts.mapInArrow(
        hash_batches, ", ".join([f"key {dict(texts.dtypes)['key']}", *fields])
    )


def _filter_duplicate_ranges(
    ranges: DataFrame, keys: list[str], store: Store
) -> DataFrame:
    """Keep ranges that are duplicated on `keys`, provided at least one in the group is new."""
    groups = ranges.groupBy(*keys).agg(
        count("*").alias("n"), F.max("is_new").alias("has_new")
    )
    # Materialize the groups first to force a new shuffle, so Spark can split the skewed join
    # partitions caused by very common passages.
    duplicate_keys = store(groups.filter("n > 1 AND has_new")).filter("n > 1")
    with runtime_bloom_filter(duplicate_keys):
        return store(ranges.join(duplicate_keys, keys, "left_semi"))


def find_short_repeats(
    texts: DataFrame, known_spans: DataFrame, n_words: int, window: int
) -> DataFrame:
    """Find repeats of `n_words` words shorter than `window` bytes, in addition to `known_spans`.

    `texts` has columns `key` and `bytes`; `known_spans` has `key` and sorted `spans`. The output
    has `key`, `start` and `end`. Its ranges may overlap each other and the known spans.
    """
    spark = texts.sparkSession
    sizes = {"n_words": n_words, "window": window}
    with workspace(spark) as store, use_adaptive_broadcasts(spark), configured(
        spark, _NO_DICTIONARY_OPTIONS
    ):
        annotated = texts.join(known_spans, "key", "left")
        blocks = store(
            _hash_ranges(
                annotated, partial(_build_anchor_blocks, **sizes), "anchor long"
            )
        )
        blocks = _filter_duplicate_ranges(blocks, ["anchor"], store)
        candidates = store(
            _filter_duplicate_ranges(
                store(blocks.dropDuplicates(_DIGEST)), ["anchor"], store
            )
            .groupBy("key")
            .agg(expr("sort_array(collect_list(struct(start, end))) AS blocks"))
            .join(known_spans, "key", "left")
        ).filter("size(blocks) > 0")
        with runtime_bloom_filter(candidates):
            passages = store(
                _hash_ranges(
                    texts.join(candidates, "key"), partial(_extract_passages, **sizes)
                )
            )
        duplicate_blocks, duplicate_passages = (
            _filter_duplicate_ranges(ranges, _DIGEST, store).select(
                "key", "start", "end"
            )
            for ranges in (blocks, passages)
        )
        return materialize(duplicate_blocks.unionByName(duplicate_passages))
