"""Tiled pairwise comparison within arbitrarily large groups, with bounded task size.

The members of a group, such as a hash bucket or a grid cell, are either residents or guests. Guests
are only compared with residents. Both sets are hash-partitioned into shards, and each tile combines
two shards, so every pair is compared in exactly one tile. Pairs are never materialised as rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from hourloom.operators.lookup import join_summary


@dataclass(frozen=True)
class Tile:
    """The rows of two shards, covering pairs (a, b) with a in `left`, b in `right` and a < b."""

    rows: pa.Table
    left: np.ndarray
    right: np.ndarray

    def key(self, name: str):
        """Return this tile's value for the grouping column `name`."""
        return self.rows[name][0].as_py()


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(dtype, copy=False)


def _assign_tiles(
    members: DataFrame, keys: Sequence[str], among_residents: bool
) -> DataFrame:
    """Assign each member to a shard and replicate it per tile. Resident shard ids come first."""
    groups = members.groupBy(*keys).agg(
        expr("bigint(ceil(sum(load) FILTER (WHERE NOT guest))) AS n_home"),
        expr("bigint(ceil(sum(load) FILTER (WHERE guest))) AS n_away"),
        expr("count(*) AS n_members"),
    )
    has_pairs = "n_members > 1" if among_residents else "n_away > 0"
    groups = groups.filter(f"n_home > 0 AND {has_pairs}").selectExpr(
        *keys, "n_home", "coalesce(n_away, 1) AS n_away"
    )
    shard = (
        "IF(guest, n_home + pmod(xxhash64(node), n_away), pmod(xxhash64(node), n_home))"
    )
    start = "0L" if among_residents else "n_home"
    paired_shards = (
        f"IF(guest, sequence(0L, n_home - 1), sequence({start}, n_home + n_away - 1))"
    )
    return (
        join_summary(members, groups, keys)
        .withColumn("share", expr(shard))
        .withColumn("other", expr(f"explode(array_remove({paired_shards}, share))"))
        .selectExpr(
            *members.drop("guest", "load").columns,
            "least(share, other) AS low",
            "greatest(share, other) AS high",
            "share > other AS is_high",
            f"{among_residents} AND greatest(share, other) = n_home AS low_meets_itself",
            "n_home",
        )
    )


def compare_in_tiles(
    members: DataFrame,
    keys: Sequence[str],
    payloads: DataFrame,
    compare: Callable[[Tile], pa.Table],
    schema: str,
    among_residents: bool = True,
) -> DataFrame:
    """Apply `compare` to every tile of every group and return the combined results.

    `members` has the grouping columns in `keys`, plus `node`, `guest` and `load`, the fraction of a
    shard's capacity that the member uses. `payloads` has one row per node and is joined on the
    columns it shares with `members`. It is joined last, so each payload is shuffled only once per
    tile. If `among_residents` is false, residents are not compared with each other.
    """

    def compare_rows(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("is_high", "ascending"), ("node", "ascending")])
        n_low = len(rows) - np.count_nonzero(rows["is_high"])
        right_start = 0 if rows["low_meets_itself"][0].as_py() else n_low
        return compare(Tile(rows, np.arange(n_low), np.arange(right_start, len(rows))))

    # Decimal sums are order-independent, so shard assignment is deterministic across task retries.
    members = members.withColumn("load", col("load").cast("decimal(8, 7)"))
    join_keys = [name for name in members.columns if name in payloads.columns]
    tiled_df = _assign_tiles(members, keys, among_residents).join(payloads, join_keys)
    # Tiles are few and expensive, so assign each group's round-robin to avoid hash collisions.
    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_offset = "least(high, n_home) * (2 * high - least(high, n_home) - 1) DIV 2"
    task_id = pmod(F.hash(*keys) + expr(f"{tile_offset} + low"), lit(n_tasks)).cast(
        "int"
    )
    partitioned_df = tiled_df.withColumn("task", task_id).repartitionById(
        n_tasks, "task"
    )
    return partitioned_df.groupBy("task", *keys, "low", "high").applyInArrow(
        compare_rows, schema
    )
