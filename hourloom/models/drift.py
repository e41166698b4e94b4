"""Detection of sensor drift and failure periods for any pollutant."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    median,
    size,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from hourloom.analytics.sensors import MAX_STEP_HOURS
from hourloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    LOCAL_TZ,
    add_seconds,
    hour_of_day,
    time_bucket_start,
)
from hourloom.functions.values import is_valid_concentration
from hourloom.models.expectation import (
    MAX_LOG_ERROR,
    SERIES_KEY,
    collect_aligned_arrays,
    estimate_expected_levels,
)
from hourloom.models.linear import finite_or_null, fit_per_group
from hourloom.operators.lookup import join_lookup
from hourloom.operators.readings import convert_to_mass_units
from hourloom.operators.series import find_runs
from hourloom.session import materialize
from hourloom.sizing import sized_for
from hourloom.sources.tables import load

SENSOR_KEY = ["location_id", "sensors_id", "parameter", "units"]
# Weather variables whose effect on readings can differ between sensors.
WEATHER_COVARIATES = ("relative_humidity_2m", "temperature_2m")
# Minimum hours of invalid or constant values to flag a sensor failure.
MIN_FAILED_HOURS = 6
# Minimum hours with a residual for a day to be evaluated for drift.
MIN_COMPARED_HOURS = 8
# Minimum evaluated days to establish a sensor's baseline, and hours to fit its weather coefficients.
MIN_TRAINING_DAYS = 5
MIN_WEATHER_HOURS = 96
# To count as drift, a day must deviate by both this factor and this many of the sensor's daily sigmas.
MIN_DRIFT_FACTOR = 1.3
DRIFT_THRESHOLD_SIGMAS = 4
# Drift must persist, since a single anomalous day may be a real change in air quality.
MIN_DRIFT_DAYS = 2

# Median absolute difference between two draws from a standard normal distribution.
_MEDIAN_STEP_IN_SIGMAS = 0.954
_NO_VALID_VALUE = -1
# Keep this many days per sensor colocated and sorted so they compress well in downstream stages.
_DAYS_PER_GROUP = 32


def _aggregate_sensor_hours(readings: DataFrame) -> DataFrame:
    """Return each sensor's hourly mean `value` (in µg/m³ if `is_mass`), `low` and `high`."""
    valid_value = when(is_valid_concentration(), finite_or_null("value"))
    sensor_hours = (
        readings.filter("sensors_id IS NOT NULL AND datetime IS NOT NULL")
        .withColumn("parameter", lower("parameter"))
        .fillna("unknown", ["parameter", "units"])
        .withColumn(
            "stretch",
            time_bucket_start("datetime", _DAYS_PER_GROUP * SECONDS_PER_DAY, LOCAL_TZ),
        )
        .repartition(*SENSOR_KEY, "stretch")
        .groupBy(
            *SENSOR_KEY,
            "stretch",
            time_bucket_start("datetime", SECONDS_PER_HOUR).alias("datetime"),
        )
        .agg(
            avg(valid_value).alias("value"),
            F.min(valid_value).alias("low"),
            F.max(valid_value).alias("high"),
        )
    )
    converted = convert_to_mass_units(
        sensor_hours.selectExpr("*", "units AS given_units", "value AS given_value")
    )
    return converted.withColumns(
        {
            "units": col("given_units"),
            "value": coalesce("value", "given_value"),
            "is_mass": isnotnull("value"),
        }
    ).drop("given_units", "given_value")


def _pack_sensor_days(sensor_hours: DataFrame) -> DataFrame:
    """Pack hourly rows into one row per sensor and local day, which takes far less space.

    `hours` lists the hours of the day with valid `values`. `steady` lists candidate failure hours
    with their constant `value`, plus the hour after each run with a null `value`.
    """
    time_window = Window.partitionBy(*SENSOR_KEY, "stretch").orderBy("datetime")
    constant_value = expr(
        f"CASE WHEN value IS NULL THEN {_NO_VALID_VALUE} WHEN low = high THEN low END"
    )
    may_match_prev, may_match_next = (
        isnull(offset_fn("datetime").over(time_window))
        | (offset_fn(constant_value).over(time_window) == constant_value)
        for offset_fn in (lag, lead)
    )
    is_steady = col("is_steady")
    point = struct("datetime", when(is_steady, constant_value).alias("value"))
    return (
        sensor_hours.withColumn("is_steady", may_match_prev | may_match_next)
        .withColumn("point", when(is_steady | lag(is_steady).over(time_window), point))
        .groupBy(
            *SENSOR_KEY,
            "stretch",
            time_bucket_start("datetime", SECONDS_PER_DAY, LOCAL_TZ).alias("day"),
        )
        .agg(
            collect_list(when(isnotnull("value"), _local_hour())).alias("hours"),
            collect_list("value").alias("values"),
            F.max("is_mass").alias("is_mass"),
            collect_list("point").alias("steady"),
        )
        .drop("stretch")
    )


def _local_hour() -> Column:
    return hour_of_day("datetime", LOCAL_TZ).cast("tinyint")


def _explode_valid_hours(sensor_days: DataFrame) -> DataFrame:
    """Explode each sensor day into one row per `hour` with a valid `value`."""
    return sensor_days.select(
        "*", inline(arrays_zip("hours", "values")).alias("hour", "value")
    )


def _aggregate_series_hours(sensor_days: DataFrame) -> DataFrame:
    """Return each series' hourly mean across its sensors in µg/m³, as `observed`."""
    hour_start = timestamp_seconds(unix_seconds("day") + col("hour") * SECONDS_PER_HOUR)
    return (
        _explode_valid_hours(sensor_days.repartition(*SERIES_KEY, "day"))
        .groupBy(*SERIES_KEY, "day", "hour")
        .agg(expr("avg(value) FILTER (WHERE is_mass) AS observed"))
        .select(*SERIES_KEY, hour_start.alias("datetime"), "observed")
    )


def _detect_failures(sensor_days: DataFrame) -> DataFrame:
    candidate_hours = sensor_days.select(*SENSOR_KEY, inline("steady"))
    meets_min_duration = col("n_points") >= MIN_FAILED_HOURS
    return find_runs(
        candidate_hours, SENSOR_KEY, col("value"), MAX_STEP_HOURS, meets_min_duration
    ).select(
        *SENSOR_KEY,
        expr(f"IF(label = {_NO_VALID_VALUE}, 'invalid', 'stuck') AS finding"),
        col("run_start").alias("period_start"),
        add_seconds("run_end", SECONDS_PER_HOUR).alias("period_end"),
    )


def _compute_hourly_residuals(sensor_days: DataFrame, expected: DataFrame) -> DataFrame:
    """Return hourly residuals and weather, centred per day, for days when the sensor was working.

    `shift` is the log ratio of observed to expected. The `day_<name>` columns hold the daily median
    shift and mean weather.
    """
    day_window = Window.partitionBy(*SENSOR_KEY, "day")
    daily_aggs = {"shift": median("shift")} | {
        name: avg(name) for name in WEATHER_COVARIATES
    }
    has_enough_hours = count("*").over(day_window) >= MIN_COMPARED_HOURS
    has_variation = (
        size(collect_set("value").over(day_window)) > count("*").over(day_window) / 4
    )
    # Joining by day colocates each sensor's hours, so the daily windows need no extra shuffle.
    value_cols = "expected", *WEATHER_COVARIATES
    expected_days = (
        expected.filter("expected > 0")
        .groupBy(
            *SERIES_KEY,
            time_bucket_start("datetime", SECONDS_PER_DAY, LOCAL_TZ).alias("day"),
        )
        .agg(
            collect_list(_local_hour()).alias("expected_hours"),
            *collect_aligned_arrays(*value_cols),
        )
    )
    hourly_exprs = (f"nanvl(get({name}, place), NULL) AS {name}" for name in value_cols)
    return (
        _explode_valid_hours(
            sensor_days.join(expected_days.hint("merge"), [*SERIES_KEY, "day"])
        )
        .withColumn("place", expr("int(array_position(expected_hours, hour)) - 1"))
        .selectExpr(*SENSOR_KEY, "day", "value", *hourly_exprs)
        .withColumn("shift", finite_or_null(expr("ln(value) - ln(expected)")))
        .filter("shift IS NOT NULL")
        .select(
            *SENSOR_KEY,
            "day",
            (has_enough_hours & has_variation).alias("worked"),
            *(
                agg.over(day_window).alias(f"day_{name}")
                for name, agg in daily_aggs.items()
            ),
            *(
                F.round(col(name) - agg.over(day_window), 9).alias(name)
                for name, agg in daily_aggs.items()
            ),
        )
        .filter("worked")
    )


def _compute_adjusted_daily_shifts(residuals: DataFrame) -> DataFrame:
    """Return each day's `shift` with the sensor-specific weather effect removed.

    The effect is fitted on within-day variation, which is unaffected by slow drift.
    """
    inliers = residuals.fillna(0, WEATHER_COVARIATES).filter(
        F.abs("shift") <= MAX_LOG_ERROR
    )
    fits = fit_per_group(inliers, SENSOR_KEY, WEATHER_COVARIATES, col("shift"))
    slopes = fits.filter(fits.n >= MIN_WEATHER_HOURS).select(
        *SENSOR_KEY, *(f"{name}_slope" for name in WEATHER_COVARIATES)
    )
    daily_stats = residuals.drop("shift", *WEATHER_COVARIATES).distinct()
    sensor_window = Window.partitionBy(*SENSOR_KEY)
    weather_effects = (
        col(f"{name}_slope")
        * (col(f"day_{name}") - avg(f"day_{name}").over(sensor_window))
        for name in WEATHER_COVARIATES
    )
    return join_lookup(
        daily_stats, materialize(slopes), "left", SENSOR_KEY, ["day"]
    ).select(
        *SENSOR_KEY,
        col("day").alias("datetime"),
        (col("day_shift") - sum(map(zeroifnull, weather_effects))).alias("shift"),
    )


def _detect_drift(daily_shifts: DataFrame) -> DataFrame:
    """Find runs of days whose shift deviates from the sensor's overall median beyond the tolerance.

    Sigma is estimated from day-to-day differences, which are robust to drift. Each sensor has at
    most one row per day, so its window partition fits in a single task.
    """
    sensor_window = Window.partitionBy(*SENSOR_KEY)
    abs_diff = F.abs(
        col("shift") - lag("shift").over(sensor_window.orderBy("datetime"))
    )
    sigma = median("step").over(sensor_window) / _MEDIAN_STEP_IN_SIGMAS
    deviations = daily_shifts.withColumn("step", abs_diff).withColumns(
        {
            "value": col("shift") - median("shift").over(sensor_window),
            "tolerance": greatest(
                DRIFT_THRESHOLD_SIGMAS * sigma, lit(math.log(MIN_DRIFT_FACTOR))
            ),
            "n_days": count("*").over(sensor_window),
        }
    )
    deviations = materialize(deviations.filter(col("n_days") >= MIN_TRAINING_DAYS))
    direction = expr(
        "IF(abs(value) > tolerance, IF(value > 0, 'reads_high', 'reads_low'), NULL)"
    )
    return find_runs(
        deviations, SENSOR_KEY, direction, 24, col("n_points") >= MIN_DRIFT_DAYS
    ).select(
        *SENSOR_KEY,
        col("label").alias("finding"),
        col("run_start").alias("period_start"),
        add_seconds("run_end", SECONDS_PER_DAY).alias("period_end"),
        expr("exp(total / n_points) AS drift_factor"),
    )


def find_faulty_periods(
    readings: DataFrame, stations: DataFrame, station_hours: DataFrame
) -> DataFrame:
    """Return one row per sensor and contiguous period (end exclusive) with the same `finding`.

    Failures are 'invalid' (no valid values) or 'stuck' (constant value). Drift is 'reads_high' or
    'reads_low', flagged on local days when the observed-to-expected ratio is outside the sensor's
    baseline range. Expected values come from neighbours, the model and the weather. `drift_factor`
    is that ratio divided by the baseline ratio, which is the median over the sensor's history.
    """
    with sized_for(readings):
        sensor_days = materialize(_pack_sensor_days(_aggregate_sensor_hours(readings)))
        expected = estimate_expected_levels(
            _aggregate_series_hours(sensor_days),
            stations,
            station_hours,
            absent_hours=False,
        )
        drift_periods = _detect_drift(
            _compute_adjusted_daily_shifts(
                materialize(_compute_hourly_residuals(sensor_days, expected))
            )
        )
        return materialize(
            drift_periods.unionByName(
                _detect_failures(sensor_days), allowMissingColumns=True
            )
        )


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a sensor reads high or low, is stuck or reports invalid values."""
    table_names = "measurements", "stations", "station_hours"
    return find_faulty_periods(*[load(spark, data_dir, name) for name in table_names])


def lowcost_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a low-cost sensor drifts, is stuck or reports no valid value."""
    table_names = "lowcost_readings", "stations", "station_hours"
    return find_faulty_periods(*[load(spark, data_dir, name) for name in table_names])
