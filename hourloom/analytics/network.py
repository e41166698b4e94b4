"""Sensor network size, coverage and pollutant statistics, computed from archived readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from hourloom.functions.times import (
    SECONDS_PER_HOUR,
    LOCAL_TZ,
    UTC,
    truncate_to_month,
    format_month,
    time_bucket_index,
)
from hourloom.functions.values import is_valid_concentration
from hourloom.operators.lookup import filter_within_lifetime
from hourloom.operators.readings import filter_valid_readings
from hourloom.sources.tables import load, load_valid_measurements

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = (50, 90, 98)


def compute_station_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the fraction of hourly buckets in each station's lifetime with a valid reading."""
    observed = (
        filter_within_lifetime(filter_valid_readings(readings), stations)
        .groupBy("location_id", time_bucket_index("datetime", SECONDS_PER_HOUR))
        .agg(
            expr("any(parameter = 'pm25') AS has_pm25"),
            F.min("datetime").alias("first_reading"),
            F.max("datetime").alias("last_reading"),
        )
        .groupBy("location_id")
        .agg(
            count("*").alias("observed_hours"),
            count_if("has_pm25").alias("pm25_hours"),
            F.min("first_reading").alias("first_reading"),
            F.max("last_reading").alias("last_reading"),
        )
    )
    lifetime_hours = (
        time_bucket_index("end_date", SECONDS_PER_HOUR)
        - time_bucket_index("start_date", SECONDS_PER_HOUR)
        + 1
    )
    expected_hours = when(expr("start_date <= end_date"), lifetime_hours)
    return (
        stations.select("location_id", expected_hours.alias("expected_hours"))
        .join(observed, "location_id", "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (first_reading, last_reading)",
            "try_divide(observed_hours, expected_hours) AS coverage",
            "first_reading",
            "last_reading",
        )
    )


def compute_monthly_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings per station and local month, per station, per month and overall.

    The four grouping sets are expanded from station-month aggregates rather than raw readings.
    """
    pollutant_keys = ["parameter", "units"]
    station_months = (
        filter_valid_readings(readings)
        .dropna(subset=pollutant_keys)
        .groupBy(
            *pollutant_keys,
            "location_id",
            truncate_to_month("datetime", LOCAL_TZ).alias("month"),
        )
        .agg(
            count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
    )
    grouping_sets = [
        [*pollutant_keys, *keys]
        for keys in (["location_id", "month"], ["location_id"], ["month"], [])
    ]
    level_names = lit(["station_month", "station", "month", "all"])
    return (
        station_months.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level_names[grouping_id().cast("int")].alias("level"),
            F.sum("n").alias("n_readings"),
            count_distinct("location_id").alias("n_stations"),
            expr("sum(total) / sum(n) AS mean_value"),
            F.max("peak").alias("max_value"),
        )
        .select(
            "level",
            *pollutant_keys,
            "location_id",
            format_month("month").alias("local_month"),
            "n_readings",
            "n_stations",
            "mean_value",
            "max_value",
        )
    )


def network_size(readings: DataFrame) -> DataFrame:
    """Estimate distinct station, sensor and station-hour counts per UTC month and overall.

    The overall row merges the monthly sketches, so the readings are scanned and shuffled once.
    """
    sketch_inputs = {
        "approx_stations": F.col("location_id"),
        "approx_sensors": F.col("sensors_id"),
        "approx_station_hours": xxhash64(
            "location_id", time_bucket_index("datetime", SECONDS_PER_HOUR)
        ),
    }
    monthly_sketches = (
        readings.filter("datetime IS NOT NULL")
        .groupBy(truncate_to_month("datetime", UTC).alias("month"))
        .agg(
            count("*").alias("n_rows"),
            *[
                hll_sketch_agg(col, _SKETCH_BITS).alias(name)
                for name, col in sketch_inputs.items()
            ],
        )
    )
    period_sketches = monthly_sketches.withColumn(
        "period", explode(array(format_month("month"), lit("all")))
    )
    default_total_row = readings.sparkSession.sql("SELECT 'all' AS period")
    return (
        period_sketches.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ],
        )
        .fillna(0)
    )


def percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of valid values per station and pollutant."""
    group_keys = ["location_id", "parameter", "units"]
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        readings.filter(is_valid_concentration())
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_readings"),
            percentile_approx("value", quantiles, _PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .selectExpr(
            *group_keys,
            "n_readings",
            *[
                f"estimates[{index}] AS p{percentile}"
                for index, percentile in enumerate(_PERCENTILES)
            ],
        )
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's lifetime data coverage, to assess whether its history is usable."""
    return compute_station_coverage(
        load_valid_measurements(spark, data_dir), load(spark, data_dir, "stations")
    )


def monthly_pollutant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid readings by station and month, with totals per station, per month and overall."""
    return compute_monthly_rollup(load_valid_measurements(spark, data_dir))


def approx_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's station, sensor and station-hour counts, per month and overall."""
    return network_size(load(spark, data_dir, "measurements"))


def approx_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 98th percentiles for each station and pollutant."""
    return percentiles(load_valid_measurements(spark, data_dir))
