"""Time series operators: consecutive points, runs, trailing windows and as-of joins.

Series can be heavily skewed, so no operator sorts a whole series in one task. Each series is
partitioned into time buckets, and bucket boundaries are reconciled using at most two rows per
bucket. The per-series partition size therefore scales with the time range, not the row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    lag,
    lead,
    least,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from hourloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    hours_between,
    time_bucket_index,
)

_LOOKBACKS_PER_BLOCK = 4


def pair_consecutive_points(
    points: DataFrame, series_keys: Sequence[str], value_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair of consecutive points in a series, as `before` and `after` structs.

    Each struct holds `datetime` and `value_columns`. Timestamps must be unique within a series.
    """
    bucketed = points.select(
        *series_keys,
        time_bucket_index("datetime", SECONDS_PER_DAY).alias("_slot"),
        struct("datetime", *value_columns).alias("after"),
    )
    bucket_window = Window.partitionBy(*series_keys, "_slot").orderBy("after.datetime")
    lagged = bucketed.withColumns(
        {
            "before": lag("after").over(bucket_window),
            "_ends_slot": lead("after.datetime").over(bucket_window).isNull(),
        }
    )
    series_window = Window.partitionBy(*series_keys).orderBy("after.datetime")
    boundary_pairs = lagged.filter("before IS NULL OR _ends_slot").withColumn(
        "before", when(col("before").isNull(), lag("after").over(series_window))
    )
    return (
        lagged.union(boundary_pairs)
        .filter("before IS NOT NULL")
        .select(*series_keys, "before", "after")
    )


def find_runs(
    points: DataFrame,
    series_keys: Sequence[str],
    label: Column,
    max_step_hours: float,
    run_filter: Column,
) -> DataFrame:
    """Find maximal runs of consecutive points with the same non-null `label` (gaps and islands).

    `points` must have `datetime` (unique within a series) and `value`. A gap of more than
    `max_step_hours` ends a run. Each run has `label`, `run_start`, `run_end`, `n_points`, `total`,
    `peak` and `peak_time` (the first occurrence of the peak). Only runs matching `run_filter` are
    returned; the filter may reference the first four of these columns.
    """

    def continues_run(window: WindowSpec, end_column: str, start_column: str) -> Column:
        gap_hours = hours_between(lag(end_column).over(window), start_column)
        return (lag("label").over(window) == col("label")) & (
            gap_hours <= max_step_hours
        )

    def assign_run_ids(window: WindowSpec) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return count_if(~col("_follows").eqNullSafe(True)).over(cumulative_window)

    bucket_window = Window.partitionBy(*series_keys, "_slot").orderBy("datetime")
    partial_runs = (
        points.withColumns(
            {"label": label, "_slot": time_bucket_index("datetime", SECONDS_PER_DAY)}
        )
        .withColumns(
            {
                "_follows": continues_run(bucket_window, "datetime", "datetime"),
                "_ends_slot": lead("datetime").over(bucket_window).isNull(),
            }
        )
        .withColumn("_run", assign_run_ids(bucket_window))
        .groupBy(*series_keys, "_slot", "_run", "label")
        .agg(
            F.min("datetime").alias("run_start"),
            F.max("datetime").alias("run_end"),
            count("*").alias("n_points"),
            F.sum("value").alias("total"),
            expr("min(struct(-value AS depth, datetime)) AS _top"),
            F.max("_ends_slot").alias("_ends_slot"),
        )
        .withColumn("_starts_slot", col("_run") == 1)
    )

    # Runs in the interior of a bucket are already complete and stay partitioned by bucket. Only
    # runs at a bucket boundary go to a per-series partition, where adjacent ones can be merged.
    at_boundary = col("_starts_slot") | col("_ends_slot")
    merge_window = Window.partitionBy(*series_keys, "_slot").orderBy("run_start")
    crosses_boundary = col("_starts_slot") & lag("_ends_slot").over(merge_window)
    return (
        partial_runs.filter(at_boundary | run_filter)
        .withColumn("_slot", when(~at_boundary, col("_slot")))
        .withColumn(
            "_follows",
            crosses_boundary & continues_run(merge_window, "run_end", "run_start"),
        )
        .withColumn("_run", assign_run_ids(merge_window))
        .groupBy(*series_keys, "_slot", "_run", "label")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_points").alias("n_points"),
            F.sum("total").alias("total"),
            expr("-min(_top).depth AS peak"),
            expr("min(_top).datetime AS peak_time"),
        )
        .filter(run_filter & isnotnull("label"))
        .drop("_slot", "_run")
    )


def with_trailing_means(
    df: DataFrame, series_keys: Sequence[str], window_hours: Mapping[str, int]
) -> DataFrame:
    """Add `<column>_n` and `<column>_mean` over a trailing window of `window_hours[column]` hours.

    Each window excludes its start and includes the row's own `datetime`. Series are partitioned
    into time blocks, and rows near the end of a block are replicated into the next one. Each
    window is summed independently, so large values outside it cannot affect its precision.
    """
    lookback_seconds = max(window_hours.values()) * SECONDS_PER_HOUR
    block_seconds = lookback_seconds * _LOOKBACKS_PER_BLOCK
    source_block = time_bucket_index("datetime", block_seconds)
    last_block = floor((unix_seconds("datetime") + lookback_seconds) / block_seconds)
    block_window = Window.partitionBy(*series_keys, "_block").orderBy("_micros")
    columns = {}
    for name, hours in window_hours.items():
        window = block_window.rangeBetween(
            1 - hours * SECONDS_PER_HOUR * MICROS_PER_SECOND, Window.currentRow
        )
        columns[f"{name}_n"] = count(name).over(window)
        columns[f"{name}_mean"] = avg(name).over(window)
    return (
        df.withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumn("_micros", unix_micros("datetime"))
        .withColumns(columns)
        .filter(col("_block") == source_block)
        .drop("_block", "_micros")
    )


def join_as_of(
    df: DataFrame, reports: DataFrame, key: str, report_time: str, max_age_hours: int
) -> DataFrame:
    """Left join each row to its key's latest report at most `max_age_hours` before `datetime`.

    Reports are deduplicated by key and time. Each report's validity interval is then exploded
    into hourly buckets, which turns the range join into an equi-join on key and hour where each
    row matches at most one report.
    """
    valid_from = unix_micros(report_time)
    expiry = valid_from + max_age_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    day_window = Window.partitionBy(key, "_day").orderBy(report_time)

    def explode_buckets(start: Column, end: Column, bucket_seconds: int) -> Column:
        bucket_micros = bucket_seconds * MICROS_PER_SECOND
        return explode(
            sequence(floor(start / bucket_micros), floor(end / bucket_micros))
        )

    intervals = (
        reports.dropDuplicates([key, report_time])
        .withColumn("_day", explode_buckets(valid_from, expiry, SECONDS_PER_DAY))
        .withColumn("_until", least(expiry, lead(valid_from).over(day_window) - 1))
        .withColumn(
            "_hour", explode_buckets(valid_from, col("_until"), SECONDS_PER_HOUR)
        )
        .filter(floor(col("_hour") / 24) == col("_day"))
        .withColumnRenamed(key, "_key")
    )
    join_condition = (
        (col(key) == col("_key"))
        & (time_bucket_index("datetime", SECONDS_PER_HOUR) == col("_hour"))
        & unix_micros("datetime").between(valid_from, col("_until"))
    )
    return df.join(intervals, join_condition, "left").drop(
        "_key", "_day", "_until", "_hour"
    )
