"""Sensor health checks: stuck-value detection and sigma-clipped baselines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, isnotnull, struct

from hourloom.functions.times import hours_between
from hourloom.functions.values import is_valid_concentration
from hourloom.operators.lookup import join_lookup
from hourloom.operators.readings import filter_valid_readings
from hourloom.operators.series import find_runs
from hourloom.session import materialize
from hourloom.sources.tables import load_valid_measurements

SENSOR_KEY = ["location_id", "sensors_id"]
MIN_STUCK_HOURS = 6
MAX_STEP_HOURS = 2

CLIP_SIGMAS = 3
_CLIP_MARGIN = 1e-9
# Sensors with at most this many distinct values (3 MB) are sigma-clipped within a single task.
MAX_VALUES_IN_TASK = 200_000
_BASELINE_SCHEMA = """
    location_id BIGINT, sensors_id BIGINT, n_values BIGINT, n_kept BIGINT, n_rounds INT,
    baseline DOUBLE, min_kept DOUBLE, max_kept DOUBLE
"""


def find_stuck_runs(readings: DataFrame) -> DataFrame:
    """Find runs where a sensor reports the same valid value for at least six hours.

    A gap of more than `MAX_STEP_HOURS` between readings ends a run.
    """
    points = (
        filter_valid_readings(readings)
        .filter("sensors_id IS NOT NULL")
        .groupBy(*SENSOR_KEY, "datetime")
        .agg(F.max("value").alias("value"))
    )
    meets_min_duration = hours_between("run_start", "run_end") >= MIN_STUCK_HOURS
    runs = find_runs(
        points, SENSOR_KEY, col("value"), MAX_STEP_HOURS, meets_min_duration
    )
    return runs.selectExpr(
        *SENSOR_KEY, "run_start", "run_end", "n_points", "label AS value"
    )


def _clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply vectorized sigma clipping to batches of per-sensor `values` and `counts` arrays."""
    for batch in batches:
        values, counts = (
            batch[name].flatten().to_numpy() for name in ("values", "counts")
        )
        lengths = batch["values"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        sensor_index = np.repeat(np.arange(len(batch)), lengths)
        inlier_counts = counts
        n_rounds = np.zeros(len(batch), np.int32)
        with np.errstate(invalid="ignore", over="ignore"):
            while True:
                n_inliers = np.add.reduceat(inlier_counts, offsets)
                mean = np.add.reduceat(inlier_counts * values, offsets) / n_inliers
                deviation = np.where(
                    inlier_counts > 0, np.abs(values - mean[sensor_index]), 0
                )
                variance = np.add.reduceat(
                    inlier_counts * deviation**2, offsets
                ) / np.maximum(n_inliers - 1, 1)
                is_outlier = (
                    deviation
                    > (CLIP_SIGMAS * np.sqrt(variance) + _CLIP_MARGIN)[sensor_index]
                )
                if not is_outlier.any():
                    break
                n_rounds += np.logical_or.reduceat(is_outlier, offsets)
                inlier_counts = np.where(is_outlier, 0, inlier_counts)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in SENSOR_KEY},
                "n_values": np.add.reduceat(counts, offsets),
                "n_kept": n_inliers,
                "n_rounds": n_rounds,
                "baseline": mean,
                "min_kept": np.minimum.reduceat(
                    np.where(inlier_counts > 0, values, np.inf), offsets
                ),
                "max_kept": np.maximum.reduceat(
                    np.where(inlier_counts > 0, values, -np.inf), offsets
                ),
            }
        )


def _clip_in_tasks(histograms: DataFrame) -> DataFrame:
    sensor_arrays = histograms.groupBy(*SENSOR_KEY).agg(
        collect_list(struct("value", "n")).alias("bars")
    )
    sensor_arrays = sensor_arrays.selectExpr(
        *SENSOR_KEY, "bars.value AS values", "bars.n AS counts"
    )
    return sensor_arrays.mapInArrow(_clip_batches, _BASELINE_SCHEMA)


def _clip_distributed(sensor_values: DataFrame) -> DataFrame:
    """Apply sigma clipping with one distributed aggregation per iteration.

    A sensor's inliers always form a contiguous value range, so the state carried between
    iterations is only one row per sensor.
    """
    agg_exprs = (
        "count(*) AS n_kept",
        "avg(value) AS baseline",
        "min(value) AS min_kept",
        "max(value) AS max_kept",
        f"{CLIP_SIGMAS} * stddev_samp(value) + {_CLIP_MARGIN} AS reach",
    )
    has_outliers = "greatest(max_kept - baseline, baseline - min_kept) > reach"
    is_inlier = "value BETWEEN min_kept AND max_kept AND abs(value - baseline) <= reach"

    def compute_stats(df: DataFrame, *counter_exprs: str) -> DataFrame:
        return materialize(
            df.groupBy(*SENSOR_KEY).agg(*map(expr, counter_exprs + agg_exprs))
        )

    sensor_stats = compute_stats(sensor_values, "count(*) AS n_values", "0 AS n_rounds")
    while not sensor_stats.filter(has_outliers).isEmpty():
        inliers = join_lookup(
            sensor_values, sensor_stats, keys=SENSOR_KEY, spread_by=["value"]
        ).filter(is_inlier)
        counter_exprs = (
            "max(n_values) AS n_values",
            f"max(n_rounds + int({has_outliers})) AS n_rounds",
        )
        sensor_stats = compute_stats(inliers, *counter_exprs)
    return sensor_stats.drop("reach")


def compute_clipped_baselines(
    readings: DataFrame, max_values_in_task: int = MAX_VALUES_IN_TASK
) -> DataFrame:
    """Compute each sensor's baseline by repeating 3-sigma clipping until no outliers remain.

    Readings are first aggregated into a histogram per sensor. Small histograms are clipped in a
    single pass over the data. Sensors with larger ones use iterative distributed aggregation,
    which gives the same result.
    """
    sensor_values = readings.filter(
        is_valid_concentration() & isnotnull("sensors_id")
    ).select(*SENSOR_KEY, "value")
    histograms = materialize(
        sensor_values.groupBy(*SENSOR_KEY, "value").agg(count("*").alias("n"))
    )
    high_cardinality_sensors = (
        histograms.groupBy(*SENSOR_KEY)
        .count()
        .filter(col("count") > max_values_in_task)
    )
    if high_cardinality_sensors.isEmpty():
        return _clip_in_tasks(histograms)
    high_cardinality_sensors = materialize(high_cardinality_sensors)
    small_histograms = join_lookup(
        histograms, high_cardinality_sensors, "left_anti", SENSOR_KEY, ["value"]
    )
    high_cardinality_values = join_lookup(
        sensor_values, high_cardinality_sensors, "left_semi", SENSOR_KEY, ["value"]
    )
    return _clip_in_tasks(small_histograms).unionByName(
        _clip_distributed(materialize(high_cardinality_values))
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor reported a constant value for at least six hours."""
    return find_stuck_runs(load_valid_measurements(spark, data_dir))


def sensor_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's baseline and value range after iterative outlier removal."""
    return compute_clipped_baselines(load_valid_measurements(spark, data_dir))
