"""Expected hourly concentrations per station, estimated without that hour's own readings.

Differences between sensors and sites are multiplicative, so estimation is done in log space. Two
reference sources are each corrected for their mean bias against the station: the air quality model,
and the median of the nearest stations measuring the same pollutant. A single network-wide
regression then fits their weights and the weather effects.

A series has one value per hour, so its size is bounded by the time range. It is therefore shuffled
as one row of arrays, once per series that references it, and hours are aligned without a join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expm1,
    expr,
    isnotnull,
    log1p,
    sort_array,
    unix_micros,
    when,
)

from hourloom import defaults
from hourloom.analytics.validation import PARAMETER_TO_MODEL_COLUMN
from hourloom.models.linear import finite_or_null, fit_least_squares
from hourloom.operators.columns import stack
from hourloom.operators.spatial import nearest, find_nearest_neighbours
from hourloom.schemas import BIGINT, DOUBLE, struct
from hourloom.session import configured, materialize, run_concurrently

SERIES_KEY = ["location_id", "parameter"]
# Number of nearest stations measuring the same pollutant to compare each series with.
_NUM_NEIGHBOURS = 4
# Minimum overlapping hours for a reliable estimate of a reference's bias against a station.
_MIN_SHARED_HOURS = 12
# Hours with a larger log error (a factor of 2.7) are outliers and are excluded from training.
MAX_LOG_ERROR = 1.0
# Typical weather values, used to centre the weather features.
BASELINE_WEATHER = {
    "relative_humidity_2m": 70,
    "temperature_2m": 20,
    "wind_speed_10m": 10,
    "precipitation": 0,
}
# PM1 is not modelled but correlates with PM2.5, which serves as its proxy.
_MODEL_COLUMN_BY_POLLUTANT = PARAMETER_TO_MODEL_COLUMN | {
    "pm1": PARAMETER_TO_MODEL_COLUMN["pm25"]
}
_FEATURE_COLUMNS = ["observed", *BASELINE_WEATHER, "by_model", "by_neighbours"]
# A row with ten years of data exceeds 1 MB, and the vectorized reader batches thousands of rows.
_DISABLE_NESTED_VECTORIZED_READER = {
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false"
}


def collect_aligned_arrays(*col_names: str) -> list[Column]:
    """Return aggregates that collect each column into an array, all in the same row order.

    Nulls become NaN to keep the arrays aligned. Arrays take far less space than rows or structs.
    """
    return [
        expr(f"collect_list(coalesce({name}, float('NaN'))) AS {name}")
        for name in col_names
    ]


def _collect_histories(
    df: DataFrame, keys: list[str], value_cols: list[str]
) -> DataFrame:
    """Return one row per key, with each of `value_cols` as an array sorted by time.

    `steps` holds delta-encoded epoch microseconds. Unlike timestamps, deltas repeat and compress well.
    """
    deltas_sql = "transform(hours, (hour, i) -> hour.micros - coalesce(get(hours, i - 1).micros, 0))"
    return (
        df.where("datetime IS NOT NULL")
        .groupBy(*keys)
        .agg(
            collect_list(unix_micros("datetime")).alias("micros"),
            *collect_aligned_arrays(*value_cols),
        )
        .select(*keys, sort_array(arrays_zip("micros", *value_cols)).alias("hours"))
        .selectExpr(
            *keys,
            f"{deltas_sql} AS steps",
            *(f"hours.{name} AS {name}" for name in value_cols),
        )
    )


def _find_nearest_modelled_stations(
    series_keys: DataFrame, stations: DataFrame, station_hours: DataFrame
) -> DataFrame:
    """Map each series' station (`borrower`) to the nearest modelled station, which may be itself."""
    modelled_hours = station_hours.dropna(
        "all", subset=list(PARAMETER_TO_MODEL_COLUMN.values())
    )
    modelled_ids = materialize(modelled_hours.select("location_id").distinct())
    observed_stations = stations.join(series_keys, "location_id", "left_semi")
    unmodelled_stations, modelled_stations = (
        candidates.join(modelled_ids, "location_id", how).selectExpr(
            "location_id AS id", "lat", "lon"
        )
        for candidates, how in (
            (observed_stations, "left_anti"),
            (stations, "left_semi"),
        )
    )
    matches = nearest(
        unmodelled_stations, materialize(modelled_stations), defaults.NEARBY_RADIUS_KM
    )
    sources = series_keys.withColumnRenamed("location_id", "id").join(
        matches, "id", "left"
    )
    return materialize(
        sources.selectExpr(
            "coalesce(neighbour, id) AS location_id", "id AS borrower", "parameter"
        )
    )


def _build_model_histories(
    series_keys: DataFrame, stations: DataFrame, station_hours: DataFrame
) -> DataFrame:
    """Return each series' modelled concentrations (`amounts`), if any, and weather history."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {column}"
        for name, column in _MODEL_COLUMN_BY_POLLUTANT.items()
    )
    model_histories = _collect_histories(
        station_hours,
        ["location_id"],
        [*PARAMETER_TO_MODEL_COLUMN.values(), *BASELINE_WEATHER],
    )
    joined = model_histories.hint("merge").join(
        _find_nearest_modelled_stations(series_keys, stations, station_hours),
        "location_id",
    )
    return joined.selectExpr(
        "borrower AS location_id",
        "parameter",
        "steps",
        f"CASE parameter {when_clauses} END AS amounts",
        *BASELINE_WEATHER,
    )


def _find_neighbours(series_keys: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each series' nearest other stations within 30 km that measure the same pollutant."""
    locations = series_keys.join(stations, "location_id").selectExpr(
        "location_id AS id", "parameter AS layer", "lat", "lon"
    )
    neighbours = find_nearest_neighbours(
        materialize(locations), defaults.NEARBY_RADIUS_KM, _NUM_NEIGHBOURS
    )
    return materialize(
        neighbours.selectExpr(
            "id AS location_id", "layer AS parameter", "neighbour AS neighbour_id"
        )
    )


def _build_neighbour_histories(
    observed_histories: DataFrame, series_keys: DataFrame, stations: DataFrame
) -> DataFrame:
    # Force a sort-merge join: arrays are far larger in memory than on disk, so a broadcast is unsafe.
    neighbour_histories = observed_histories.withColumnRenamed(
        "location_id", "neighbour_id"
    ).hint("merge")
    joined = neighbour_histories.join(
        _find_neighbours(series_keys, stations), ["neighbour_id", "parameter"]
    )
    return joined.select(*observed_histories.columns)


def _finite_or_nan(values: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(values), values, np.nan)


def _safe_log1p(values: np.ndarray) -> np.ndarray:
    return np.log1p(np.where(values > -1, values, np.nan))


def _estimate_log_bias(log_diffs: np.ndarray) -> float:
    """Return the mean log difference between station and reference, or NaN if too few hours overlap."""
    valid_diffs = log_diffs[~np.isnan(log_diffs)]
    return valid_diffs.mean() if len(valid_diffs) >= _MIN_SHARED_HOURS else np.nan


def _median_per_hour(estimates: list[np.ndarray]) -> np.ndarray:
    """Return the median estimate for each hour, ignoring NaNs."""
    ordered = np.sort(estimates, axis=0)
    n_valid = np.count_nonzero(~np.isnan(ordered), axis=0)
    hour_indices = np.arange(ordered.shape[1])
    return (
        ordered[(n_valid - 1) // 2, hour_indices] + ordered[n_valid // 2, hour_indices]
    ) / 2


def _align_histories(histories: pa.Table, absent_hours: bool) -> pa.Table:
    """Align the histories of a series and its references into one feature row per hour."""
    sources = histories["witness"].to_pylist()
    source_timestamps = [
        deltas.values.to_numpy().cumsum() for deltas in histories["steps"]
    ]
    hours = np.unique(np.concatenate(source_timestamps))
    hour_indices = [
        np.searchsorted(hours, timestamps) for timestamps in source_timestamps
    ]

    def get_values(row: int, name: str = "amounts") -> np.ndarray:
        if (array := histories[name][row].values) is None:
            return np.full(len(source_timestamps[row]), np.nan)
        return _finite_or_nan(array.to_numpy(zero_copy_only=False).astype(np.float64))

    def align_to_hours(row: int, values: np.ndarray) -> np.ndarray:
        hourly_max = np.full(len(hours), np.nan)
        np.fmax.at(hourly_max, hour_indices[row], values)
        return hourly_max

    observed_row = sources.index("own")
    all_nan = np.full(len(hours), np.nan)
    features = dict.fromkeys(_FEATURE_COLUMNS, all_nan) | {
        "observed": align_to_hours(observed_row, get_values(observed_row))
    }
    log_observed = _safe_log1p(features["observed"])
    neighbour_estimates = [all_nan]
    for row, source in enumerate(sources):
        log_values = _safe_log1p(get_values(row))
        bias = _estimate_log_bias(log_observed[hour_indices[row]] - log_values)
        if source == "neighbour":
            neighbour_estimates.append(align_to_hours(row, log_values + bias))
        elif source == "model":
            features |= {
                name: align_to_hours(row, get_values(row, name))
                for name in BASELINE_WEATHER
            }
            features["by_model"] = align_to_hours(row, log_values + np.nan_to_num(bias))
    features["by_neighbours"] = _median_per_hour(neighbour_estimates)

    output_indices = (
        np.arange(len(hours)) if absent_hours else hour_indices[observed_row]
    )
    return pa.table(
        {
            name: pa.repeat(histories[name][observed_row], len(output_indices))
            for name in SERIES_KEY
        }
        | {"micros": hours[output_indices]}
        | {
            name: pa.array(column[output_indices], from_pandas=True)
            for name, column in features.items()
        }
    )


def _build_features(
    series: DataFrame, stations: DataFrame, station_hours: DataFrame, absent_hours: bool
) -> DataFrame:
    def align_group(histories: pa.Table) -> pa.Table:
        return _align_histories(histories, absent_hours)

    series = series.withColumn("amounts", finite_or_null("observed"))
    observations = series.where("amounts IS NOT NULL") if absent_hours else series
    observed_histories = materialize(
        _collect_histories(observations, SERIES_KEY, ["amounts"]).where(
            "NOT isnan(array_min(amounts))"
        )
    )
    series_keys = materialize(observed_histories.select(*SERIES_KEY))
    model_histories, neighbour_histories = run_concurrently(
        series.sparkSession,
        lambda: _build_model_histories(series_keys, stations, station_hours),
        lambda: _build_neighbour_histories(observed_histories, series_keys, stations),
    )
    histories = stack(
        {
            "own": observed_histories,
            "model": model_histories,
            "neighbour": neighbour_histories,
        },
        "witness",
    )
    schema = struct(
        series_keys.schema, micros=BIGINT, **dict.fromkeys(_FEATURE_COLUMNS, DOUBLE)
    )
    # Partition by station: its series share the same weather, which compresses well when colocated.
    aligned = (
        histories.repartition("location_id")
        .groupBy(*SERIES_KEY)
        .applyInArrow(align_group, schema)
    )
    return materialize(
        aligned.selectExpr(
            *SERIES_KEY, "timestamp_micros(micros) AS datetime", *_FEATURE_COLUMNS
        )
    )


def estimate_expected_levels(
    series: DataFrame,
    stations: DataFrame,
    station_hours: DataFrame,
    absent_hours: bool = True,
) -> DataFrame:
    """Add `expected` to the hourly `observed` per station and parameter, including missing hours.

    `basis` names the sources of the estimate: 'model', 'neighbours' or 'model+neighbours'. The
    result also includes the log-scale estimates `by_model` and `by_neighbours`, and hourly weather.
    If `absent_hours` is False, only hours in `series` are returned, including those with null values.
    """
    with configured(series.sparkSession, _DISABLE_NESTED_VECTORIZED_READER):
        features = _build_features(series, stations, station_hours, absent_hours)
    initial_estimate = coalesce("by_model", "by_neighbours")
    residual = log1p("observed") - initial_estimate
    predictors = [
        expr("by_neighbours - by_model"),
        *[col(name) - baseline for name, baseline in BASELINE_WEATHER.items()],
    ]
    correction = fit_least_squares(
        features.where(F.abs(residual) <= MAX_LOG_ERROR), predictors, residual
    )
    source_labels = [
        when(isnotnull(f"by_{name}"), name) for name in ("model", "neighbours")
    ]
    expected = expm1(initial_estimate + correction)
    return features.withColumns(
        {
            "expected": when(expected < 0, 0.0).otherwise(expected),
            "basis": concat_ws("+", *source_labels),
        }
    )
