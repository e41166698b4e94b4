"""Per-station PM2.5 time series analysis: gaps, interpolation, rolling means and episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
)

from hourloom import defaults
from hourloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    hours_between,
    time_bucket_index,
)
from hourloom.functions.values import integers
from hourloom.operators.series import (
    pair_consecutive_points,
    find_runs,
    with_trailing_means,
)
from hourloom.schemas import HOUR_KEY
from hourloom.sources.tables import load

_STATION_KEY = ["location_id"]
MAX_FILLED_HOURS = 3
MIN_EPISODE_HOURS = 6


def find_gaps(station_hours: DataFrame) -> DataFrame:
    """Find gaps where consecutive non-null PM2.5 values are more than an hour apart.

    `n_null_rows` counts existing rows with null PM2.5 in each gap. Insert-only loads can backfill
    the missing rows but never update these.
    """
    gaps = (
        pair_consecutive_points(
            station_hours.filter("pm2_5_cams IS NOT NULL"), _STATION_KEY
        )
        .selectExpr(
            "location_id",
            "before.datetime AS last_before",
            "after.datetime AS first_after",
        )
        .withColumn(
            "missing_hours", ceil(hours_between("last_before", "first_after")) - 1
        )
        .filter("missing_hours > 0")
    )
    day_buckets = sequence(
        time_bucket_index("last_before", SECONDS_PER_DAY),
        time_bucket_index("first_after", SECONDS_PER_DAY),
    )
    null_rows = station_hours.filter("pm2_5_cams IS NULL").select(
        col("location_id").alias("station"),
        time_bucket_index("datetime", SECONDS_PER_DAY).alias("day"),
        "datetime",
    )
    join_condition = """
        station = location_id AND day = gap_day
        AND datetime > last_before AND datetime < first_after
    """
    return (
        gaps.withColumn("gap_day", explode(day_buckets))
        .join(null_rows, expr(join_condition), "left")
        .groupBy(*gaps.columns)
        .agg(count("datetime").alias("n_null_rows"))
    )


def fill_short_gaps(
    station_hours: DataFrame, max_hours: int = MAX_FILLED_HOURS
) -> DataFrame:
    """Return non-null PM2.5 values, with gaps of up to `max_hours` linearly interpolated."""
    observed = station_hours.filter("pm2_5_cams IS NOT NULL").selectExpr(
        *HOUR_KEY, "double(pm2_5_cams) AS pm2_5"
    )
    interval_hours = hours_between("before.datetime", "after.datetime")
    missing_hours = integers(
        time_bucket_index("before.datetime", SECONDS_PER_HOUR) + 1,
        floor(
            (unix_micros("after.datetime") - 1) / (SECONDS_PER_HOUR * MICROS_PER_SECOND)
        ),
    )
    fraction = hours_between("before.datetime", "datetime") / interval_hours
    interpolated = (
        pair_consecutive_points(observed, _STATION_KEY, ["pm2_5"])
        .filter(interval_hours <= max_hours + 1)
        .withColumn("hour", explode(missing_hours))
        .withColumn("datetime", timestamp_seconds(col("hour") * SECONDS_PER_HOUR))
        .select(
            *HOUR_KEY,
            col("before.pm2_5") + expr("after.pm2_5 - before.pm2_5") * fraction,
        )
    )
    return observed.withColumn("is_filled", lit(False)).union(
        interpolated.select("*", lit(True))
    )


def add_rolling_means(station_hours: DataFrame) -> DataFrame:
    """Compute trailing counts and means for each row: 24 hours for PM2.5 and 8 hours for ozone.

    A mean is null unless at least 75% of the hours in its window have a value.
    """
    means = with_trailing_means(
        station_hours, _STATION_KEY, {"pm2_5_cams": 24, "ozone_cams": 8}
    )
    return means.selectExpr(
        *HOUR_KEY,
        "pm2_5_cams_n AS pm2_5_n",
        "IF(pm2_5_cams_n >= 18, pm2_5_cams_mean, NULL) AS pm2_5_24h",
        "ozone_cams_n AS ozone_n",
        "IF(ozone_cams_n >= 6, ozone_cams_mean, NULL) AS ozone_8h",
    )


def find_episodes(
    station_hours: DataFrame, threshold: float, min_hours: int = MIN_EPISODE_HOURS
) -> DataFrame:
    """Find runs of at least `min_hours` consecutive hourly rows with PM2.5 above `threshold`."""
    points = station_hours.selectExpr(*HOUR_KEY, "double(pm2_5_cams) AS value")
    is_episode = col("label") & (col("n_points") >= min_hours)
    return find_runs(
        points, _STATION_KEY, col("value") > threshold, 1, is_episode
    ).selectExpr(
        "location_id",
        "run_start AS episode_start",
        "run_end AS episode_end",
        "n_points AS n_hours",
        "total / n_points AS pm2_5_mean",
        "peak AS pm2_5_peak",
        "peak_time",
    )


def hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PM2.5 gaps in the hourly table, distinguishing missing rows from null values."""
    return find_gaps(load(spark, data_dir, "station_hours"))


def short_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PM2.5 series, with gaps of up to three hours interpolated."""
    return fill_short_gaps(load(spark, data_dir, "station_hours"))


def rolling_air_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trailing 24-hour PM2.5 mean and 8-hour ozone mean for each station-hour."""
    return add_rolling_means(load(spark, data_dir, "station_hours"))


def pollution_episodes(
    spark: SparkSession, data_dir: str, above: float = defaults.POLLUTION_THRESHOLD
) -> DataFrame:
    """Find each station's episodes of high PM2.5 lasting at least six hours."""
    return find_episodes(load(spark, data_dir, "station_hours"), above)
