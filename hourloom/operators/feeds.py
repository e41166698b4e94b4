"""Joining the air and weather feeds on station and hour, and computing the join cardinality."""

from collections.abc import Sequence
from datetime import timezone
from itertools import compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
)

from hourloom.functions.times import UTC, parse_timestamp
from hourloom.operators.columns import stack
from hourloom.operators.lookup import join_lookup
from hourloom.schemas import HOUR_KEY
from hourloom.session import materialize

# A key that produces more joined rows than this is salted into _NUM_SALT_BUCKETS ** 2 buckets.
MAX_ROWS_PER_KEY = 1_000_000
_NUM_SALT_BUCKETS = 8


class KeepUnmatched(NamedTuple):
    """Whether a join keeps each feed's unmatched rows."""

    air: bool
    weather: bool


MERGE_MODES = {
    "inner": KeepUnmatched(air=False, weather=False),
    "left": KeepUnmatched(air=True, weather=False),
    "right": KeepUnmatched(air=False, weather=True),
    "outer": KeepUnmatched(air=True, weather=True),
}


def parse_timestamps(rows: DataFrame, default_tz: timezone = UTC) -> DataFrame:
    """Parse the `datetime` strings into timestamps. Unparseable values become null."""
    # Wrapping the expression in a generator ensures it is evaluated once. Otherwise Spark would
    # inline the parsing into every `datetime` filter that it pushes down.
    return rows.withColumn(
        "datetime", explode(array(parse_timestamp("datetime", default_tz)))
    )


def readable(rows: DataFrame, default_tz: timezone = UTC) -> DataFrame:
    """Parse `datetime` as an ISO timestamp and drop the rows where it is null or unparseable."""
    return parse_timestamps(rows, default_tz).filter("datetime IS NOT NULL")


def filter_unparseable_timestamps(rows: DataFrame) -> DataFrame:
    """Return the original rows whose `datetime` string is null or not a valid ISO timestamp."""
    return rows.filter(parse_timestamp("datetime").isNull())


def _drop_overlapping_columns(weather: DataFrame, air: DataFrame) -> DataFrame:
    air_value_cols = {name.lower() for name in air.columns} - set(HOUR_KEY)
    return weather.drop(
        *[name for name in weather.columns if name.lower() in air_value_cols]
    )


def join_feeds(air: DataFrame, weather: DataFrame, mode: str = "outer") -> DataFrame:
    """Join the feeds on station and timestamp. Duplicate keys produce one row per matching pair.

    For non-key columns present in both feeds, the air feed's value is kept even when it is null.
    """
    if mode not in MERGE_MODES:
        raise ValueError(
            f"the merge mode must be one of {list(MERGE_MODES)}, not {mode!r}"
        )
    return air.join(_drop_overlapping_columns(weather, air), HOUR_KEY, mode)


def key_census(
    air: DataFrame, weather: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`n_air`, `n_weather`) and non-null measure values per station and timestamp.

    These counts determine the join cardinality without running the join.
    """
    count_exprs = [
        f"count_if(feed = '{name}') AS n_{name}" for name in ("air", "weather")
    ]
    count_exprs += [f"count({name}) AS {name}" for name in measures]
    union_df = stack({"air": air, "weather": weather}, "feed")
    return union_df.groupBy(*HOUR_KEY).agg(*map(expr, count_exprs))


def merged_row_count(mode: str) -> Column:
    """Return the number of rows that each `key_census` key produces in a join of type `mode`."""
    keeps_air, keeps_weather = MERGE_MODES[mode]
    return expr(
        f"greatest(n_air, {keeps_weather:d}) * greatest(n_weather, {keeps_air:d})"
    )


def _split_off_crowded(
    rows: DataFrame, crowded: DataFrame, own: str, other: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a feed into non-skewed rows, matched skewed rows (salted) and unmatched skewed rows."""
    # Duplicate rows differ only by row ID. Materialize it so task retries assign the same salt.
    indexed_df = materialize(rows.withColumn("_copy", monotonically_increasing_id()))
    with_counts_df = join_lookup(indexed_df, crowded, "left", HOUR_KEY, ["_copy"])
    own_salt = pmod(F.hash("_copy"), lit(_NUM_SALT_BUCKETS)).alias(f"_{own}_share")
    other_salts = explode(lit(list(range(_NUM_SALT_BUCKETS)))).alias(f"_{other}_share")
    return (
        with_counts_df.filter(f"n_{other} IS NULL").select(*rows.columns),
        with_counts_df.filter(f"n_{other} > 0").select(
            *rows.columns, own_salt, other_salts
        ),
        with_counts_df.filter(f"n_{other} = 0").select(*rows.columns),
    )


def align_evenly(
    air: DataFrame,
    weather: DataFrame,
    mode: str = "outer",
    max_rows: int = MAX_ROWS_PER_KEY,
    largest_key: int | None = None,
) -> DataFrame:
    """Join batch feeds like `join_feeds`, salting skewed keys to spread them across tasks.

    Spark cannot split a skewed outer join, so skewed keys are handled separately. Their unmatched
    rows bypass the join. Their matched rows are salted on both sides, and each pair of salt buckets
    is joined independently. Callers that already have key counts can skip a count by passing
    `largest_key`: the maximum outer-join row count of any key, or an upper bound on it.
    """
    if largest_key is not None and largest_key <= max_rows:
        return join_feeds(air, weather, mode)
    skewed_keys_df = key_census(air, weather).filter(
        merged_row_count("outer") > max_rows
    )
    if largest_key is None and not skewed_keys_df.count():
        return join_feeds(air, weather, mode)
    skewed_keys_df = materialize(skewed_keys_df)
    weather = _drop_overlapping_columns(weather, air)
    non_skewed_dfs, salted_dfs, unmatched_dfs = zip(
        _split_off_crowded(air, skewed_keys_df, "air", "weather"),
        _split_off_crowded(weather, skewed_keys_df, "weather", "air"),
    )
    merged_df = join_feeds(*non_skewed_dfs, mode)
    salted_join_df = salted_dfs[0].join(
        salted_dfs[1].hint("merge"), [*HOUR_KEY, "_air_share", "_weather_share"]
    )
    for part_df in (
        salted_join_df.select(*merged_df.columns),
        *compress(unmatched_dfs, MERGE_MODES[mode]),
    ):
        merged_df = merged_df.unionByName(part_df, allowMissingColumns=True)
    return merged_df
