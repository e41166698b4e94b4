"""Imputation of missing PM2.5 from neighbouring stations, modelled air quality and weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hourloom.functions.times import SECONDS_PER_HOUR, add_seconds, hours_between
from hourloom.models.expectation import estimate_expected_levels
from hourloom.operators.lookup import filter_within_lifetime
from hourloom.operators.readings import aggregate_hourly_pm25
from hourloom.operators.series import pair_consecutive_points
from hourloom.schemas import HOUR_KEY
from hourloom.session import materialize
from hourloom.sources.tables import load


def _find_unfilled_gaps(imputed_df: DataFrame) -> DataFrame:
    gap_hours = hours_between("before.datetime", "after.datetime").cast("long") - 1
    return (
        pair_consecutive_points(imputed_df, ["location_id"])
        .filter(gap_hours > 0)
        .select(
            "location_id",
            add_seconds("before.datetime", SECONDS_PER_HOUR).alias("datetime"),
            lit(False).alias("is_imputed"),
            lit("unfilled").alias("source"),
            gap_hours.alias("n_hours"),
        )
    )


def impute_pm25(
    readings_df: DataFrame, stations_df: DataFrame, hourly_df: DataFrame
) -> DataFrame:
    """Return hourly PM2.5 from each station's first to last measurement, imputing missing hours.

    `source` is 'measured' or the basis of the estimate. Hours with neither a modelled value nor a
    neighbour's value are not imputed. Each such gap becomes one row with a null value, the source
    'unfilled', its start hour and its length in `n_hours`. All other rows have `n_hours` = 1.
    """
    observed_df = aggregate_hourly_pm25(readings_df).withColumn(
        "parameter", lit("pm25")
    )
    expected_df = estimate_expected_levels(observed_df, stations_df, hourly_df)
    observed_ranges_df = (
        expected_df.filter("observed IS NOT NULL")
        .groupBy("location_id")
        .agg(F.min("datetime").alias("start_date"), F.max("datetime").alias("end_date"))
    )
    imputed_df = (
        filter_within_lifetime(expected_df, materialize(observed_ranges_df))
        .selectExpr(
            *HOUR_KEY,
            "coalesce(observed, expected) AS pm2_5",
            "observed IS NULL AS is_imputed",
            "IF(observed IS NULL, basis, 'measured') AS source",
            "1L AS n_hours",
        )
        .filter("pm2_5 IS NOT NULL")
    )
    return imputed_df.unionByName(
        _find_unfilled_gaps(imputed_df), allowMissingColumns=True
    )


def sensor_gap_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PM2.5, imputed where possible, plus one row per unfilled gap."""
    table_names = "measurements", "stations", "station_hours"
    return impute_pm25(*[load(spark, data_dir, name) for name in table_names])
