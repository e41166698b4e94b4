"""Split station lifetimes into monthly windows for requesting readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    least,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from hourloom import defaults
from hourloom.functions.times import (
    UTC,
    to_local_date,
    truncate_to_month,
    replace_utc_date,
)
from hourloom.sources.tables import load

_DAYS_INTO_NEXT_MONTH = 32


def split_into_month_windows(stations: DataFrame, min_start: datetime) -> DataFrame:
    """Split each station's lifetime from `min_start` into contiguous, non-overlapping windows.

    A window's end is its start plus 32 days, moved back to the first of that month with the time
    of day preserved. Only the first window can start mid-month, so later boundaries are one month
    apart.
    """
    lifetimes = stations.select(
        "location_id", greatest("start_date", lit(min_start)).alias("start"), "end_date"
    ).withColumn(
        "first_border",
        trunc(to_local_date("start", UTC) + _DAYS_INTO_NEXT_MONTH, "month"),
    )
    remaining_months = months_between(
        truncate_to_month("end_date", UTC), "first_border"
    ).cast("int")
    window_numbers = sequence(lit(1), greatest(remaining_months + 2, lit(1)))
    window_no = col("window_no")

    def get_window_end(window_number: Column) -> Column:
        return replace_utc_date("start", add_months("first_border", window_number - 1))

    return (
        lifetimes.withColumn("window_no", explode(window_numbers))
        .select(
            "location_id",
            "window_no",
            when(window_no == 1, col("start"))
            .otherwise(get_window_end(window_no - 1))
            .alias("window_start"),
            least(get_window_end(window_no), "end_date").alias("window_end"),
        )
        .filter("window_start < window_end")
    )


def crawl_month_windows(
    spark: SparkSession, data_dir: str, min_start: datetime = defaults.CRAWL_START
) -> DataFrame:
    """Return each station's consecutive monthly request windows from `min_start` onward."""
    return split_into_month_windows(load(spark, data_dir, "stations"), min_start)
