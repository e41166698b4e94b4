"""Sensor archive audits covering file contents, arrival delays and data quality."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, trunc, unix_micros, when

from hourloom import defaults
from hourloom.functions.times import UTC, hours_between, truncate_to_month
from hourloom.functions.values import MISSING_VALUE_SENTINEL
from hourloom.operators.lookup import attach_lifetime
from hourloom.operators.readings import to_wide, filter_valid_readings
from hourloom.sources.tables import load, load_valid_measurements

# Each size class includes the previous one, so its concentration cannot be lower.
PARTICLE_SIZES = ("pm1", "pm25", "pm10")
# Allowed difference between two working instruments, in micrograms per cubic metre.
SIZE_TOLERANCE = 2


def invalid_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentinel, negative and null values dropped by cleaning, per station and parameter."""
    readings = load(spark, data_dir, "measurements").fillna({"parameter": "(none)"})
    return readings.groupBy("location_id", "parameter").agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if(value = {MISSING_VALUE_SENTINEL}) AS n_sentinel"),
        expr(
            f"count_if(value < 0 AND value <> {MISSING_VALUE_SENTINEL}) AS n_other_negative"
        ),
        expr("count_if(value IS NULL) AS n_missing"),
        expr("count_if(value >= 0) AS n_valid"),
    )


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, duplicates, time range and out-of-range rows for each daily file.

    `n_other_month` counts rows outside the file's month. `n_outside` counts rows outside the
    station's lifetime, and is null for stations missing from the station list.
    """
    file_key = ["location_id", "file_day"]
    readings = load(spark, data_dir, "measurements")
    reading_counts = readings.groupBy(
        *file_key, "sensors_id", "parameter", "datetime"
    ).agg(count("*").alias("n"))
    is_other_month = truncate_to_month("datetime", UTC) != trunc("file_day", "month")
    n_outside_expr = "IF(datetime < start_date OR datetime > end_date, n, 0)"
    return (
        attach_lifetime(reading_counts, load(spark, data_dir, "stations"), "left")
        .groupBy(*file_key)
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(n - 1) AS n_repeats"),
            expr("min(datetime) AS first_time"),
            expr("max(datetime) AS last_time"),
            F.sum(when(is_other_month, col("n")).otherwise(0)).alias("n_other_month"),
            expr(
                f"sum({n_outside_expr}) FILTER (WHERE start_date IS NOT NULL) AS n_outside"
            ),
        )
    )


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each station's readings by arrival delay to show what the streaming horizon excludes.

    The four buckets sum to `n_rows`. Readings timestamped after their arrival suggest clock skew.
    """
    horizon_hours = defaults.HORIZON_DAYS * 24
    return (
        load(spark, data_dir, "measurements")
        .filter("datetime IS NOT NULL")
        .withColumn("delay", hours_between("datetime", "landed_at"))
        .groupBy("location_id")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(delay < 0) AS n_ahead_of_time"),
            expr("count_if(delay >= 0 AND delay <= 24) AS n_within_day"),
            expr(
                f"count_if(delay > 24 AND delay <= {horizon_hours}) AS n_within_horizon"
            ),
            expr(f"count_if(delay > {horizon_hours}) AS n_beyond_horizon"),
            expr("max(delay) AS longest_delay_hours"),
        )
    )


def corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that a later file redelivered with a different value.

    The wide datasets average all duplicates of a reading, so for these readings they mix the
    correction with the value it was meant to replace. Ties on `landed_at` are broken by the
    highest value.
    """
    sort_keys = {
        "first_value": -unix_micros("landed_at"),
        "last_value": col("landed_at"),
    }
    return (
        load(spark, data_dir, "measurements")
        .filter("sensors_id IS NOT NULL AND datetime IS NOT NULL")
        .groupBy("location_id", "sensors_id", "datetime")
        .agg(
            *[
                F.max(struct(sort_key, "value")).value.alias(name)
                for name, sort_key in sort_keys.items()
            ],
            F.max("landed_at").alias("corrected_at"),
        )
        .filter("first_value IS DISTINCT FROM last_value")
    )


def particle_size_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per station how often fine PM exceeds coarse PM, which may indicate swapped sensors."""
    pair_exprs = [
        f"'{fine}', '{coarse}', {fine} - {coarse}"
        for fine, coarse in combinations(PARTICLE_SIZES, 2)
    ]
    return (
        to_wide(
            filter_valid_readings(load_valid_measurements(spark, data_dir)),
            PARTICLE_SIZES,
        )
        .selectExpr("location_id", f"stack({len(pair_exprs)}, {', '.join(pair_exprs)})")
        .toDF("location_id", "finer", "coarser", "excess")
        .filter("excess IS NOT NULL")
        .groupBy("location_id", "finer", "coarser")
        .agg(
            expr("count(*) AS n_times"),
            expr(f"count_if(round(excess, 6) > {SIZE_TOLERANCE}) AS n_conflicts"),
            expr("max(excess) AS greatest_excess"),
        )
    )
