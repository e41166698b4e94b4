"""Joining a large, skewed table to a lookup table whose size is not known in advance."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod

from hourloom.operators.columns import quote_identifier

_NUM_SALT_BUCKETS = 16
_BYTES_PER_FIELD = 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Measure a table of plain values and arrays against spark.sql.autoBroadcastJoinThreshold."""
    threshold_bytes = _get_broadcast_threshold(lookup_df.sparkSession)
    if threshold_bytes <= 0:
        return False
    string_cols = [
        quote_identifier(name) for name, dtype in lookup_df.dtypes if dtype == "string"
    ]
    size_exprs = [f"coalesce(octet_length({name}), 0)" for name in string_cols]
    array_cols = [
        quote_identifier(name)
        for name, dtype in lookup_df.dtypes
        if dtype.startswith("array")
    ]
    size_exprs += [
        f"{_BYTES_PER_FIELD} * coalesce(array_size({name}) + 2, 0)"
        for name in array_cols
    ]
    row_size_expr = " + ".join(
        [f"{_BYTES_PER_FIELD * (len(lookup_df.columns) + 1)}L", *size_exprs]
    )
    return (
        lookup_df.selectExpr(f"sum({row_size_expr})").first()[0] or 0
    ) <= threshold_bytes


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a shuffle join, salting each key with a hash of `spread_by` to spread it across tasks.

    `how` must not keep unmatched lookup rows. Downstream stages cannot reuse the salted
    partitioning, which also lets AQE split any partition that is still too large.
    """
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(*spread_by), lit(_NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1}))")
    )
    # Spark's size estimate ignores the replication, so force a sort-merge join over a broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = ("location_id",),
    spread_by: Sequence[str] = ("datetime",),
) -> DataFrame:
    """Join `lookup_df` to `rows`, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how, spread_by)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to its rows when it is too large to replicate for salting.

    AQE only splits a hot key if both join inputs come directly from a shuffle. The aggregate is
    already partitioned by `keys` and would skip that shuffle, so a rebalance hint forces one.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def attach_coordinates(rows: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Add the station's `lat` and `lon` to each row; both are null for unknown stations."""
    return join_lookup(rows, stations_df.select("location_id", "lat", "lon"), "left")


def attach_lifetime(
    rows: DataFrame, stations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the station's `start_date` and `end_date` to each row."""
    return join_lookup(
        rows, stations_df.select("location_id", "start_date", "end_date"), how
    )


def filter_within_lifetime(rows: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Keep rows of known stations between the station's `start_date` and `end_date`, inclusive."""
    return (
        attach_lifetime(rows, stations_df)
        .filter("datetime BETWEEN start_date AND end_date")
        .drop("start_date", "end_date")
    )
