"""Document tokenization and sequence packing to reduce padding in training data.

Packing follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Let N(g) be
the number of open sequences with g tokens of free space. Each chunk is placed to minimize the sum
of squares of all N(g). This keeps a wide range of gap sizes available, so later chunks can find an
exact fit. Only chunk lengths are shuffled to the packing tasks.
"""

import math
import struct
from collections import defaultdict
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    xxhash64,
)

from hourloom.llm.texts import make_batch_udf, text_or_empty
from hourloom.llm.tokens import Encoder
from hourloom.llm.vocabularies import TOKEN_DTYPE
from hourloom.session import materialize

# Per-shard budget for repacking bins, measured in item placements.
_REPACKING_BUDGET = 30_000


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it only if it exceeds `capacity` tokens.

    The output columns are the id, `piece` (0-based chunk index), `start` (token offset in the
    document), `length` and `ids` (little-endian uint32). A null or empty text yields only `end_id`.
    Each row is a separate document, even if its id is null or duplicated. Other columns are
    ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_token = struct.pack("<I", end_id)
    chunk_bytes = capacity * TOKEN_DTYPE.itemsize

    def split_chunks(ids: bytes) -> list[bytes]:
        return [
            ids[start : start + chunk_bytes]
            for start in range(0, len(ids), chunk_bytes)
        ]

    def make_tokenizer() -> Callable[[pa.Array], list[list[bytes]]]:
        encode = Encoder(tokenizer_json)
        return lambda texts: [
            split_chunks(ids + end_token) for ids in encode(texts).to_pylist()
        ]

    chunks = make_batch_udf(make_tokenizer, "array<binary>")(text_or_empty(text_column))
    # Arrays are never empty. The outer explode avoids an emptiness check that would tokenize twice.
    return docs.select(
        id_column, posexplode_outer(chunks).alias("piece", "ids")
    ).select(
        id_column,
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"length(ids) DIV {TOKEN_DTYPE.itemsize} AS length"),
        "ids",
    )


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items in input order and return each item's bin. Ties go to the tightest fit."""
    n_open = np.zeros(capacity + 1, np.int64)
    bins_by_gap = defaultdict(list)
    bins = np.empty(len(lengths), np.int64)
    n_bins = 0
    for item, length in enumerate(lengths.tolist()):
        gaps = np.append(np.flatnonzero(n_open[length:capacity] > 0) + length, capacity)
        # Full and empty bins are excluded from the sum of squares.
        cost_increase = (2 * n_open[gaps - length] + 1) * (gaps > length)
        cost_decrease = (2 * n_open[gaps] - 1) * (gaps < capacity)
        gap = int(gaps[np.argmin(cost_increase - cost_decrease)])
        if gap == capacity:
            bins[item], n_bins = n_bins, n_bins + 1
        else:
            bins[item] = bins_by_gap[gap].pop()
            n_open[gap] -= 1
        bins_by_gap[gap - length].append(bins[item])
        n_open[gap - length] += 1
    return bins


def _pack_and_merge_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items longest first, then recursively pack the bins as items until none can merge."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), np.int64)
    bins[order] = pack_sum_of_squares(lengths[order], capacity)
    loads = np.bincount(bins, lengths).astype(np.int64)
    return (
        bins
        if len(loads) == len(lengths)
        else _pack_and_merge_bins(loads, capacity)[bins]
    )


def _pack_and_refine_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items, then repack small samples of bins whenever that consolidates free space.

    The sum-of-squares heuristic keeps bins open for future items, which wastes space at the end of
    the input. Sampling favours bins with more free space, but also includes full bins because
    their small items can fill gaps elsewhere.
    """
    bins = _pack_and_merge_bins(lengths, capacity)
    rng = np.random.default_rng(0)
    loads = np.bincount(bins, lengths)
    n_placements = 0
    while n_placements < _REPACKING_BUDGET:
        used_bins = np.flatnonzero(loads)
        gaps = capacity - loads[used_bins]
        if gaps.sum() < capacity:
            break
        n_sampled = min(len(used_bins), rng.choice([8, 16, 48]))
        weights = gaps + gaps.mean()
        sampled = rng.choice(
            used_bins, n_sampled, replace=False, p=weights / weights.sum()
        )
        items = np.flatnonzero(np.isin(bins, sampled))
        new_bins = _pack_and_merge_bins(lengths[items], capacity)
        n_placements = n_placements + len(items)
        new_loads = np.bincount(new_bins, lengths[items], n_sampled)
        if (
            len(new_loads) == n_sampled
            and new_loads @ new_loads > loads[sampled] @ loads[sampled]
        ):
            bins[items], loads[sampled] = sampled[new_bins], new_loads
    return bins


def pack_chunks(
    chunks: DataFrame, capacity: int = 4096, shard_rows: int = 32_768
) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and a contiguous, 0-based `offset` within it.

    Rows are distributed evenly into shards of about `shard_rows`, regardless of content. Each shard
    is packed longest first, with ties in input order. Duplicate rows are all packed. Raises
    ValueError if a length is null or not between 1 and `capacity`. Existing `sequence_id` and
    `offset` columns are overwritten and all others are preserved. Empty input returns no rows.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        row_ids = shard["row"].to_numpy()
        lengths = shard["length"].to_numpy()
        bins = _pack_and_refine_bins(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        row_ids = row_ids[order]
        lengths = lengths[order]
        bins = bins[order]
        offsets = np.cumsum(lengths) - lengths
        first_idx = np.searchsorted(bins, bins)
        return pa.table(
            {
                "row": row_ids,
                "sequence_id": row_ids[first_idx],
                "offset": offsets - offsets[first_idx],
            }
        )

    with_row_ids = materialize(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            col("length").cast("long").alias("length"),
            monotonically_increasing_id().alias("row"),
        )
    )
    is_valid_length = col("length").between(1, capacity)
    n_rows, n_valid = with_row_ids.agg(count("*"), count_if(is_valid_length)).first()
    if n_valid < n_rows:
        raise ValueError(f"{n_rows - n_valid} rows have no length from 1 to {capacity}")
    shard = pmod(xxhash64("row"), lit(max(1, math.ceil(n_rows / shard_rows))))
    assignments = (
        with_row_ids.select(shard.alias("shard"), "row", "length")
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    return with_row_ids.join(assignments, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id`, with `ids` and chunk `offsets`."""
    return (
        packed.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.offset AS offsets",
        )
    )
