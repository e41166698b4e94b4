"""Exact substring deduplication: find and remove long repeated passages with a suffix array.

A window is a substring of `min_bytes` bytes, identified by its start offset. The suffix array is
built over phrases instead of bytes, which makes it `min_bytes` / 5 times smaller without missing
any repeats:

1. Parse texts into phrases. A unique phrase cannot be part of a repeat, so only the runs of phrases
   between unique ones need sorting.
2. Compare adjacent entries in the suffix array. Windows inside a common prefix are confirmed
   repeats.
3. A window is a candidate if its core matches but an outer phrase differs, or if it has no core.
   Suffixes with the same core are adjacent, so each combination of outer phrases has an occurrence
   next to a different combination. Any repeated window missed by step 2 therefore has a duplicate
   among the candidates. Comparing the candidates with each other gives byte-exact boundaries for
   each repeat.

Phrases are compared by 64-bit hashes, candidate windows (the `doubtful` column) by 128-bit hashes.

A passage can also qualify by word count. Passages that have enough words but are shorter than a
window are added afterwards by `find_short_repeats`.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from hourloom.llm.phrases import PhraseParser
from hourloom.llm.short_repeats import find_short_repeats
from hourloom.llm.suffix_array import find_adjacent_matches
from hourloom.llm.texts import document_key, runtime_bloom_filter, make_text_udf
from hourloom.session import Store, materialize, workspace

_WINDOWS_PER_BATCH = 1 << 16
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes. Null is treated as empty."""
    return coalesce(text, lit("")).cast("binary")


def _find_unique_offsets(items: DataFrame, *hash_columns: str) -> DataFrame:
    """Collect the offsets (`at`) of unique items per `text`. A null offset marks a duplicate."""
    unique_items = (
        items.groupBy(*hash_columns)
        .agg(
            count("*").alias("n"), F.min("text").alias("text"), F.min("at").alias("at")
        )
        .filter("n = 1 AND at IS NOT NULL")
    )
    return unique_items.groupBy("text").agg(collect_list("at").alias("lone"))


def _subtract_unique_offsets(
    texts: DataFrame, unique_offsets: DataFrame, starts: str, ends: str
) -> DataFrame:
    """Remove unique offsets from each text's disjoint ranges; return a row per remaining range."""
    offsets = "coalesce(lone, array())"
    starts = f"sort_array(concat({starts}, transform({offsets}, at -> at + 1)))"
    ends = f"sort_array(concat({ends}, {offsets}))"
    ranges = f"filter(arrays_zip({starts}, {ends}), range -> range['0'] < range['1'])"
    return (
        texts.join(unique_offsets, "text", "left")
        .withColumn("ranges", expr(ranges))
        .selectExpr(*texts.columns, "inline_outer(ranges) AS (start, end)")
        .filter("start < end")
    )


def _merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ranges per group into one `range` each (gaps and islands)."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        ranges.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("island", count_if("after_gap").over(running_window))
        .groupBy(*keys, "island")
        .agg(expr("struct(min(start) AS start, max(end) AS end) AS range"))
    )


def _find_repeated_phrase_runs(parsed: DataFrame, parser: PhraseParser) -> DataFrame:
    """Find runs of repeated phrases that can form the core of a window.

    Phrase i of a run lies between entries i + 1 and i + 2 of its `cuts`.
    """
    unique_offsets = _find_unique_offsets(
        parsed.selectExpr("text", "posexplode(symbols) AS (at, symbol)"), "symbol"
    )
    padded = parsed.selectExpr(
        "text", "symbols", "concat(slice(cuts, 1, 1), cuts, slice(cuts, -1, 1)) AS cuts"
    )
    return (
        _subtract_unique_offsets(
            padded, unique_offsets, "array(0)", "array(size(symbols))"
        )
        .filter(f"get(cuts, end + 2) - {parser.reach} > get(cuts, start) + 1")
        .selectExpr(
            "monotonically_increasing_id() AS string",
            "text",
            "slice(symbols, start + 1, end - start) AS symbols",
            "slice(cuts, start + 1, end - start + 3) AS cuts",
        )
    )


def _classify_windows(
    parsed: DataFrame, parser: PhraseParser, store: Store
) -> DataFrame:
    """Return confirmed (`repeated`) and candidate (`doubtful`) window ranges per document.

    Documents with neither are omitted.
    """
    runs = store(_find_repeated_phrase_runs(parsed, parser))
    match_end = f"cuts[at + common + 1] - {parser.reach}"
    extended_end = f"cuts[at + common + 2] - {parser.reach}"
    confirmed_sql = f"true, cuts[at + 1] + 1, {match_end}"
    candidate_sql = (
        f"false, greatest(cuts[at] + 1, IF(extends_left, {match_end}, 0)),"
        f" least(cuts[at + 1] + 1, {extended_end})"
    )
    matched = (
        find_adjacent_matches(runs, parser.depth, store)
        .join(runs, "string")
        .selectExpr(
            "text",
            f"stack(2, {confirmed_sql}, {candidate_sql}) AS (is_sure, start, end)",
        )
    )
    without_core = parsed.selectExpr(
        "text", "cuts", "posexplode(cuts) AS (at, cut)"
    ).selectExpr(
        "text",
        "false AS is_sure",
        "cut + 1 AS start",
        f"cuts[least(at + 2, size(cuts) - 1)] - {parser.reach} AS end",
    )
    ranges = matched.unionByName(without_core).filter("start < end")
    return (
        _merge_ranges(ranges.repartition("text"), "text", "is_sure")
        .groupBy("text")
        .agg(
            expr("collect_list(range) FILTER (WHERE is_sure) AS repeated"),
            expr("collect_list(range) FILTER (WHERE NOT is_sure) AS doubtful"),
        )
        .join(parsed.select("text", "key"), "text")
        .dropDuplicates(["key"])
    )


def _hash_candidate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[list, ...]]:
    """Yield the hashes, text ids and offsets of candidate windows in batches of bounded size."""
    hash_fn = xxhash.xxh3_128_digest
    digests = []
    text_ids = []
    offsets = []
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        data, ranges = row["bytes"], (
            range(span["start"], span["end"]) for span in row["doubtful"]
        )
        for offset_batch in batched(chain.from_iterable(ranges), _WINDOWS_PER_BATCH):
            digests += [
                hash_fn(data[offset : offset + window]) for offset in offset_batch
            ]
            text_ids += [row["text"]] * len(offset_batch)
            offsets += offset_batch
            if len(offsets) >= _WINDOWS_PER_BATCH:
                yield digests, text_ids, offsets
                digests, text_ids, offsets = [], [], []
    if offsets:
        yield digests, text_ids, offsets


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Hash candidate windows. Duplicates within a batch are emitted once, with a null offset."""
    for digests, text_ids, offsets in _hash_candidate_windows(batches, window):
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        order = np.argsort(high)
        equals_next = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)
        is_first = np.append(True, ~equals_next)
        idx = order[is_first]
        is_duplicate = np.append(equals_next, False)[is_first]
        starts = pa.array(np.int32(offsets)[idx], mask=is_duplicate)
        yield pa.record_batch(
            [high[idx], low[idx], np.int64(text_ids)[idx], starts],
            ["high", "low", "text", "at"],
        )


def _collect_merged_ranges(ranges: DataFrame, output_column: str) -> DataFrame:
    """Collect the merged ranges for each `key` into a sorted array named `output_column`."""
    sorted_ranges = sort_array(collect_list("range"))
    return (
        _merge_ranges(ranges, "key")
        .groupBy("key")
        .agg(sorted_ranges.alias(output_column))
    )


def _find_repeated_spans(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Find the `spans` of repeated bytes for each `key`. Keys without repeats are omitted."""
    spark = texts.sparkSession
    parse_udf = make_text_udf(parser, "struct<cuts: array<int>, symbols: array<long>>")
    with workspace(spark) as store:
        parsed = texts.select("key", parse_udf("bytes").alias("parsed")).select(
            "key", "parsed.*"
        )
        parsed = store(parsed.withColumn("text", monotonically_increasing_id()))
        with workspace(spark) as temp_store:
            windows = store(_classify_windows(parsed, parser, temp_store))
        candidates = windows.filter("size(doubtful) > 0")
        fingerprints = (
            texts.join(candidates, "key")
            .select("text", "bytes", "doubtful")
            .mapInArrow(
                partial(_fingerprint_windows, window=parser.window),
                "high long, low long, text long, at int",
            )
        )
        unique_offsets = _find_unique_offsets(fingerprints, "high", "low")
        confirmed = _subtract_unique_offsets(
            windows, unique_offsets, "doubtful.start", "doubtful.end"
        )
        byte_ranges = (
            windows.selectExpr("key", "inline(repeated)")
            .unionByName(confirmed.select("key", "start", "end"))
            .withColumn("end", col("end") + parser.window - 1)
        )
        with runtime_bloom_filter(candidates):
            return materialize(_collect_merged_ranges(byte_ranges, "spans"))


def _with_spans(
    docs: DataFrame,
    min_bytes: int,
    id_column: str,
    text_column: str,
    min_words: int | None = None,
) -> DataFrame:
    """Return each row as a `doc` struct with its `spans`, plus `passages` if `min_words` is set."""
    key = document_key(docs, id_column, text_column)
    eligible_docs = docs.filter(octet_length(text_column) >= min_bytes)
    data = to_utf8_bytes(text_column).alias("bytes")
    repeats = _find_repeated_spans(
        eligible_docs.select(key, data), PhraseParser(min_bytes)
    )
    if min_words:
        short_repeats = find_short_repeats(
            docs.select(key, data), repeats, min_words, min_bytes
        )
        passages = _collect_merged_ranges(
            repeats.selectExpr("key", "inline(spans)").unionByName(short_repeats),
            "passages",
        )
        repeats = materialize(passages.join(repeats, "key", "left"))
    span_exprs = (
        f"coalesce({name}, {_EMPTY_SPANS_SQL}) AS {name}"
        for name in repeats.drop("key").columns
    )
    return (
        docs.select(key, struct("*").alias("doc"))
        .join(repeats, "key", "left")
        .selectExpr("doc", *span_exprs)
    )


def with_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Add a `repeats` column with the byte ranges covered by repeated substrings of `min_bytes`.

    Ranges are maximal and sorted, with a `start` and an exclusive `end`. Every occurrence is
    marked, including overlapping occurrences and those within one document, so no tie-breaking is
    needed. Matches never cross document boundaries.

    Null and short texts have no ranges, and long texts are searched without truncation. Duplicate
    rows count as repeated text; ids may be null or non-unique. An existing `repeats` column is
    overwritten and all other columns are preserved. Empty input produces no rows.

    If `min_words` is set, a `passages` column is also added or overwritten. It holds the union of
    `repeats` and every repeated passage of that many whole words, regardless of byte length.
    """
    doc = col("doc").withField("repeats", col("spans"))
    if min_words:
        doc = doc.withField("passages", col("passages"))
    annotated = _with_spans(docs, min_bytes, id_column, text_column, min_words)
    return annotated.select(doc.alias("doc")).select("doc.*")


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted `spans` from `data` and concatenate the remaining bytes."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(data)))

    def concat_segments(value: Column) -> Column:
        segments = zip_with(
            starts, ends, lambda a, b: value.substr(a + 1, b - a).cast("string")
        )
        return array_join(segments, "").cast("binary")

    # Bind `data` to a lambda argument so it is evaluated once rather than once per segment.
    return transform(array(data), concat_segments)[0]


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand byte ranges to UTF-8 character boundaries."""

    def expand_spans(value: Column) -> Column:
        def align(offset: Column, step: int) -> Column:
            candidates = array(*(offset + step * distance for distance in range(4)))
            boundaries = F.filter(
                candidates,
                lambda pos: ~value.substr(pos + 1, lit(1)).between(b"\x80", b"\xbf"),
            )
            return coalesce(get(boundaries, 0), offset)

        return transform(
            spans,
            lambda span: struct(
                align(span["start"], -1).alias("start"),
                align(span["end"], 1).alias("end"),
            ),
        )

    return transform(array(data), expand_spans)[0]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Remove the ranges found by `with_repeats` from each text, keeping all rows and other columns.

    A character that is partially covered by a range is removed entirely. Null texts stay null.

    If `min_words` is set, every repeated passage of that many whole words is also removed,
    regardless of byte length. Words are split on ASCII whitespace, and passages must match byte for
    byte.
    """
    data = col("doc")[text_column].cast("binary")
    spans = col("passages" if min_words else "spans")
    text = remove_spans(data, _expand_to_char_boundaries(data, spans)).cast("string")
    doc = when(size(spans) > 0, col("doc").withField(text_column, text))
    annotated = _with_spans(docs, min_bytes, id_column, text_column, min_words)
    return annotated.select(doc.otherwise(col("doc")).alias("doc")).select("doc.*")
