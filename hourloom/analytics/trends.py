"""Pollutant trend estimation using statistics that are robust to outliers.

Each series' trend is the Theil-Sen slope of its daily medians, and Kendall's tau measures its
monotonicity. The daily aggregation is distributed. Only a series' daily medians, which scale with
the date range rather than data volume, are collected into one task. Pairs of days are never
materialized as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, size, unix_date

from hourloom.functions.times import LOCAL_TZ, to_local_date
from hourloom.operators.ranks import mean_and_median
from hourloom.operators.readings import filter_valid_readings
from hourloom.sources.tables import load_valid_measurements

SERIES_KEY = ["location_id", "parameter", "units"]
MIN_DAYS = 10
DAYS_PER_YEAR = 365.25
# Limit on slopes held in memory per task. Longer series recompute their slopes over multiple passes.
MAX_SLOPES_IN_TASK = 4_000_000


def _iter_pairwise_slopes(days: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
    for lag in range(1, len(days)):
        yield (values[lag:] - values[:-lag]) / (days[lag:] - days[:-lag])


def _select_kth_slope(days: np.ndarray, values: np.ndarray, rank: int) -> float:
    """Select the slope at zero-based `rank` by iteratively narrowing an open interval around it."""
    low, high, start_rank, end_rank = (
        -np.inf,
        np.inf,
        0,
        len(days) * (len(days) - 1) // 2,
    )
    while True:
        stride = -(-(end_rank - start_rank) // MAX_SLOPES_IN_TASK)
        candidates = (
            slopes[(low < slopes) & (slopes < high)]
            for slopes in _iter_pairwise_slopes(days, values)
        )
        sample = np.concatenate([slopes[::stride].copy() for slopes in candidates])
        pivot_index = (rank - start_rank) * len(sample) // (end_rank - start_rank)
        pivot = np.partition(sample, pivot_index)[pivot_index]
        if stride == 1:
            return pivot
        counts = [
            ((x < pivot).sum(), (x <= pivot).sum())
            for x in _iter_pairwise_slopes(days, values)
        ]
        n_less, n_less_equal = np.sum(counts, axis=0).tolist()
        if rank < n_less:
            high, end_rank = pivot, n_less
        elif rank >= n_less_equal:
            low, start_rank = pivot, n_less_equal
        else:
            return pivot


def theil_sen(days: np.ndarray, values: np.ndarray) -> tuple[float, float]:
    """Return the exact median pairwise slope per day and Kendall's tau. `days` must be sorted."""
    n_pairs = len(days) * (len(days) - 1) // 2
    middle_slopes = [
        _select_kth_slope(days, values, rank)
        for rank in {(n_pairs - 1) // 2, n_pairs // 2}
    ]
    kendall_s = sum(
        np.sign(slopes).sum() for slopes in _iter_pairwise_slopes(days, values)
    )
    return float(np.mean(middle_slopes)), float(kendall_s / n_pairs)


def compute_trends(readings: DataFrame) -> DataFrame:
    """Compute the trend for each station, parameter and unit with at least ten days of valid data."""

    @arrow_udf("struct<slope: double, tau: double>")
    def fit_trend(days: pa.Array, values: pa.Array) -> pa.Array:
        fits = [
            theil_sen(x.values.to_numpy(), y.values.to_numpy())
            for x, y in zip(days, values)
        ]
        return pa.array(fits, pa.struct({"slope": pa.float64(), "tau": pa.float64()}))

    valid_readings = (
        filter_valid_readings(readings)
        .dropna(subset=SERIES_KEY)
        .filter(col("value") < float("inf"))
    )
    readings_with_day = valid_readings.withColumn(
        "day", unix_date(to_local_date("datetime", LOCAL_TZ))
    )
    return (
        mean_and_median(readings_with_day, [*SERIES_KEY, "day"], "value", lower=True)
        .groupBy(*SERIES_KEY)
        .agg(expr("sort_array(collect_list(struct(day, median))) AS days"))
        .filter(size("days") >= MIN_DAYS)
        .withColumn("fit", fit_trend("days.day", "days.median"))
        .selectExpr(
            *SERIES_KEY,
            "bigint(size(days)) AS n_days",
            "date_from_unix_date(array_min(days.day)) AS first_day",
            "date_from_unix_date(array_max(days.day)) AS last_day",
            f"{DAYS_PER_YEAR}D * fit.slope AS slope_per_year",
            "fit.tau AS kendall_tau",
        )
    )


def pollutant_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the annual trend slope and Kendall's tau for each station and pollutant."""
    return compute_trends(load_valid_measurements(spark, data_dir))
