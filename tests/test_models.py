"""Models and estimates, validated against held-out data or exact results."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from hourloom.analytics import network, sensors
from hourloom.analytics.daily import compute_daily_pm25
from hourloom.models import clusters, drift, forecast, imputation
from hourloom.models.bias import fit_bias_correction
from hourloom.models.expectation import estimate_expected_levels
from hourloom.models.linear import fit_per_group
from hourloom.schemas import MASS_UNITS
from hourloom.sources.tables import load, table_path
from hourloom.statements import read_sql_statement
from tests.awkward import write_edge_case_tables
from tests.support import make_df, hour, run_sql, station, collect_tuples, write_tables

LOCAL_MIDNIGHT = -7
DAYS = 16


def pm25(
    location_id: int, offset: float, value: float | None, sensors_id: int = 11
) -> dict:
    key_fields = {
        "location_id": location_id,
        "sensors_id": sensors_id,
        "parameter": "pm25",
    }
    return {
        **key_fields,
        "datetime": hour(LOCAL_MIDNIGHT + offset),
        "units": MASS_UNITS,
        "value": value,
    }


def make_modelled_row(location_id: int, offset: float, value: float | None) -> dict:
    return {
        "location_id": location_id,
        "datetime": hour(LOCAL_MIDNIGHT + offset),
        "pm2_5_cams": value,
    }


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


class SyntheticNetwork:
    """Synthetic stations sharing a pollution signal that the modelled data only approximates.

    Each sensor has its own scale factor. Station 4 relies on a neighbour's modelled data,
    station 5 has no neighbours, and stations 6 to 9 form a cluster with no model coverage.
    """

    def __init__(self, spark):
        rng, self.spark = random.Random(8), spark
        daily_cycle = [
            40 + 15 * math.sin(offset * math.pi / 12) for offset in range(DAYS * 24)
        ]
        regional_factors = [
            math.exp(0.4 * math.sin(offset / 17)) for offset in range(DAYS * 24)
        ]
        self.truth = {
            (site, offset): (0.7 + site / 5)
            * level
            * (regional_factors[offset] if site != 5 else 1)
            * rng.lognormvariate(0, 0.04)
            for site in range(10)
            for offset, level in enumerate(daily_cycle)
        }
        latitudes = [21] * 5 + [50] + [-30] * 4
        station_rows = [
            station(site, lat=lat + site / 100) for site, lat in enumerate(latitudes)
        ]
        self.stations = make_df(spark, "stations", station_rows)
        modelled_rows = [
            make_modelled_row(site, *point)
            for site in (0, 1, 2, 3, 5)
            for point in enumerate(daily_cycle)
        ]
        self.hours = make_df(spark, "station_hours", modelled_rows)

    def inputs(self, values: dict) -> tuple:
        readings = [
            pm25(site, offset, value) for (site, offset), value in values.items()
        ]
        return make_df(self.spark, "measurements", readings), self.stations, self.hours


@pytest.fixture(scope="module")
def town(spark):
    return SyntheticNetwork(spark)


def test_imputation_recovers_held_out_hours_from_available_sources(town):
    gaps = {
        0: range(100, 172),
        4: range(200, 272),
        5: range(50, 122),
        6: range(9, 81),
        1: range(5),
    }
    observed = {
        (site, offset): value
        for (site, offset), value in town.truth.items()
        if offset not in gaps.get(site, ())
    }
    imputed_df = imputation.impute_pm25(
        *town.inputs(observed | {(2, 120): 9000.0, (0, 130): -999.0})
    )
    assert imputed_df.filter("NOT is_imputed").count() == len(observed)
    relative_errors = defaultdict(list)
    for site, time, value, _, source, _ in collect_tuples(
        imputed_df.filter("is_imputed")
    ):
        offset = (time - hour(LOCAL_MIDNIGHT)).total_seconds() // 3600
        relative_errors[site, source].append(abs(value / town.truth[site, offset] - 1))
    both_sources = "model+neighbours"
    assert list(relative_errors) == [
        (0, both_sources),
        (4, both_sources),
        (5, "model"),
        (6, "neighbours"),
    ]
    for errors in relative_errors.values():
        assert (
            len(errors) == 72 and statistics.mean(errors) < 0.05 and max(errors) < 0.2
        )


def test_gap_without_model_or_neighbour_data_yields_one_unfilled_row(town):
    unmodelled_values = {key: value for key, value in town.truth.items() if key[0] > 5}
    observed = {
        key: value
        for key, value in unmodelled_values.items()
        if key[1] not in range(100, 160)
    }
    imputed_df = imputation.impute_pm25(*town.inputs(observed))
    assert collect_tuples(imputed_df.filter("source <> 'measured'")) == [
        (site, hour(LOCAL_MIDNIGHT + 100), None, False, "unfilled", 60)
        for site in range(6, 10)
    ]


def test_fault_detection_uses_full_history_and_local_weather_for_all_pollutants(town):
    humidity = [
        60 + 10 * math.sin(offset / 3) + 30 * (offset // 24 in (3, 4, 5))
        for offset in range(DAYS * 24)
    ]
    modelled_rows = [
        make_modelled_row(site, offset, None)
        | {"relative_humidity_2m": value, "ozone_cams": 1.0}
        for site in range(5)
        for offset, value in enumerate(humidity)
    ]
    sensor_specs = {
        21: ("pm10", MASS_UNITS, 2),
        22: ("no2", "ppm", 0.001),
        23: ("so2", MASS_UNITS, 1),
    }
    faults = {
        (0, 21): lambda offset, value: value * (2 if offset < 7 * 24 else 1),
        (1, 21): lambda offset, value: value * math.exp(0.02 * humidity[offset]),
        (2, 22): lambda offset, value: value * (0.5 if offset >= 12 * 24 else 1),
        (3, 22): lambda offset, value: 0.04 if 30 <= offset < 40 else value,
        (4, 23): lambda offset, value: -999.0 if 60 <= offset < 70 else value,
    }
    readings = []
    for sensor, (parameter, units, scale) in sensor_specs.items():
        for (site, offset), value in town.truth.items():
            value = faults.get((site, sensor), lambda _, value: value)(
                offset, scale * value
            )
            overrides = {"parameter": parameter, "units": units}
            readings.append(pm25(site, offset, value, sensor) | overrides)
    faults_df = drift.find_faulty_periods(
        make_df(town.spark, "measurements", readings),
        town.stations,
        make_df(town.spark, "station_hours", modelled_rows),
    )
    expected_periods = [
        (0, "pm10", "reads_high", 0, 168),
        (2, "no2", "reads_low", 288, 384),
        (3, "no2", "stuck", 30, 40),
        (4, "so2", "invalid", 60, 70),
    ]
    assert collect_tuples(
        faults_df, "location_id", "parameter", "finding", "period_start", "period_end"
    ) == [
        (*fields, hour(LOCAL_MIDNIGHT + start), hour(LOCAL_MIDNIGHT + end))
        for *fields, start, end in expected_periods
    ]


def test_fault_detection_flags_drift_and_failures_without_false_positives(town):
    values = dict(town.truth)
    values |= {
        (0, offset): 1.8 * values[0, offset] for offset in range(10 * 24, DAYS * 24)
    }
    values |= {
        (5, offset): 0.5 * values[5, offset] for offset in range(9 * 24, 12 * 24)
    }
    values |= {(1, offset): 33.0 for offset in range(30, 40)}
    values |= {(2, offset): -999.0 for offset in range(60, 70)}
    values |= {(3, 100): 9000.0, (3, 101): None}
    faults_df = drift.find_faulty_periods(*town.inputs(values))
    expected_periods = [
        (0, "reads_high", 240, 384),
        (1, "stuck", 30, 40),
        (2, "invalid", 60, 70),
        (5, "reads_low", 216, 288),
    ]
    rows = collect_tuples(
        faults_df,
        "location_id",
        "finding",
        "period_start",
        "period_end",
        "drift_factor",
    )
    assert [row[:4] for row in rows] == [
        (site, finding, hour(LOCAL_MIDNIGHT + start), hour(LOCAL_MIDNIGHT + end))
        for site, finding, start, end in expected_periods
    ]
    assert [row[4] for row in rows] == [
        pytest.approx(1.8, rel=0.1),
        None,
        None,
        pytest.approx(0.5, rel=0.1),
    ]


def test_neighbour_search_skips_stations_that_do_not_measure_the_pollutant(spark):
    station_rows = [(site, 21 + site / 1000, 105.8) for site in range(40)] + [
        (40, 22.0, 105.8)
    ]
    series_keys = [
        (site, "so2" if site in (0, 39, 40) else "pm25") for site, _, _ in station_rows
    ]
    rows = [
        (*key, hour(offset), 10.0 + offset)
        for key in series_keys
        for offset in range(24)
    ]
    schema = "location_id long, parameter string, datetime timestamp, observed double"
    estimates_df = estimate_expected_levels(
        make_df(spark, schema, rows),
        make_df(spark, "location_id long, lat double, lon double", station_rows),
        make_df(spark, "station_hours", []),
    )
    so2_df = estimates_df.filter("parameter = 'so2' AND expected IS NOT NULL")
    assert collect_tuples(so2_df, "location_id", "datetime", "basis", "expected") == [
        (site, hour(offset), "neighbours", pytest.approx(10 + offset))
        for site in (0, 39)
        for offset in range(24)
    ]


@pytest.mark.parametrize(
    "query",
    [
        clusters.station_profile_clusters,
        drift.lowcost_sensor_drift,
        drift.sensor_drift_detection,
        forecast.pm25_day_ahead_forecast,
        forecast.pm25_exceedance_warning,
        imputation.sensor_gap_imputation,
        network.approx_pollutant_percentiles,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()


class TestForecasts:
    def test_hourly_forecast_beats_persistence_baseline(
        self, spark, sample_dir, tmp_path
    ):
        hourly_path = table_path(sample_dir, "station_hours")
        metrics = forecast.forecast_pm25(
            spark, hourly_path, str(tmp_path), forecast.TRAINING_END
        ).figures
        assert metrics["forecasts_checked"] > 1000
        assert metrics["rmse"] < 0.85 * metrics["rmse_of_no_change"]

    def test_every_value_after_training_cutoff_has_finite_forecast(
        self, spark, awkward_dir
    ):
        statement = read_sql_statement(forecast.day_ahead, "forecast_cases")
        expected = [
            tuple(row.values()) for row in run_sql(awkward_dir, statement).to_pylist()
        ]
        forecasts_df = forecast.pm25_day_ahead_forecast(spark, awkward_dir)
        rows = collect_tuples(
            forecasts_df, "location_id", "issued_at", "actual_pm2_5", "predicted_pm2_5"
        )
        assert [row[:3] for row in rows] == expected
        assert all(0 <= row[3] < math.inf for row in rows)

    def test_exceedance_warning_beats_base_rate(self, spark, sample_dir):
        daily_df = compute_daily_pm25(load(spark, sample_dir, "station_hours"))
        base_rate = (
            daily_df.filter("local_day < '2025-01-05'")
            .selectExpr("avg(int(level > 55))")
            .first()[0]
        )
        warnings_df = forecast.pm25_exceedance_warning(spark, sample_dir)
        rows = collect_tuples(warnings_df, "probability", "exceeded_next_day")
        assert len(rows) == daily_df.filter("local_day >= '2025-01-05'").count()
        assert all(0 <= probability <= 1 for probability, _ in rows)
        labelled = [
            (probability, outcome)
            for probability, outcome in rows
            if outcome is not None
        ]
        brier = statistics.mean(
            (probability - outcome) ** 2 for probability, outcome in labelled
        )
        assert brier < 0.7 * statistics.mean(
            (base_rate - outcome) ** 2 for _, outcome in labelled
        )

    def test_forecasts_do_not_leak_future_data(self, spark, sample_dir):
        hourly_df = load(spark, sample_dir, "station_hours")
        cutoff = forecast.TRAINING_END
        midnight = hour(137)
        factor = when(col("datetime") >= midnight, 3).otherwise(1)
        perturbed_df = hourly_df.withColumns(
            {name: col(name) * factor for name in ("pm2_5_cams", "wind_speed_10m")}
        )

        def collect_early_forecasts(df):
            hourly_forecast_df = forecast.day_ahead(df, cutoff).filter(
                col("issued_at") < midnight
            )
            daily_forecast_df = forecast.predict_exceedance_probabilities(
                df, cutoff, 55
            ).filter("local_day < '2025-01-07'")
            return [
                row[-1]
                for forecast_df in (hourly_forecast_df, daily_forecast_df)
                for row in collect_tuples(forecast_df)
            ]

        assert collect_early_forecasts(perturbed_df) == pytest.approx(
            collect_early_forecasts(hourly_df)
        )

    def test_falls_back_to_persistence_and_even_odds_without_training_data(self, spark):
        hourly_df = make_df(
            spark,
            "station_hours",
            [make_modelled_row(1, offset, offset - 1.0) for offset in range(24)],
        )
        predicted = collect_tuples(
            forecast.day_ahead(hourly_df, hour(-999)), "predicted_pm2_5"
        )
        assert predicted == [(max(0, offset - 1),) for offset in range(24)]
        assert collect_tuples(
            forecast.predict_exceedance_probabilities(hourly_df, hour(-999), 55),
            "probability",
        ) == [(0.5,)]


class TestClusters:
    def test_assigns_each_station_to_nearest_centroid(self, spark, sample_dir):
        statement = read_sql_statement(clusters.station_types, "daily_cycle_means")
        cycles = run_sql(sample_dir, statement)
        means = np.array(cycles["means"].to_pylist())
        profiles = means / means.mean(axis=1, keepdims=True)
        ids, peaks, labels, distances = zip(
            *collect_tuples(clusters.station_profile_clusters(spark, sample_dir))
        )
        centroids = np.array(
            [profiles[np.equal(labels, label)].mean(axis=0) for label in range(4)]
        )
        centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert list(ids) == cycles["location_id"].to_pylist()
        assert list(peaks) == list(means.argmax(axis=1))
        assert list(labels) == list(centroid_distances.argmin(axis=1))
        assert distances == pytest.approx(centroid_distances.min(axis=1))

    def test_groups_equal_normalized_profiles_and_excludes_incomplete_stations(
        self, spark
    ):
        levels = {1: 1.0, 2: 8.0, 3: 0.0}
        rows = [
            make_modelled_row(site, offset, level)
            for site, level in levels.items()
            for offset in range(24)
        ]
        rows += [make_modelled_row(4, offset, 5.0) for offset in range(23)]
        assert collect_tuples(
            clusters.station_types(make_df(spark, "station_hours", rows))
        ) == [
            (1, 0, 0, 0),
            (2, 0, 0, 0),
        ]


def test_bias_correction_recovers_exact_coefficients_and_skips_constant_predictor(
    spark,
):
    readings = [
        pm25(site, offset, 3 + 2.0 * offset) for site in (1, 2) for offset in range(48)
    ]
    modelled_rows = [
        make_modelled_row(site, offset, offset if site == 1 else 0.1)
        for site in (1, 2)
        for offset in range(48)
    ]
    fits_df = fit_bias_correction(
        make_df(spark, "measurements", readings),
        make_df(spark, "station_hours", modelled_rows),
    )
    assert collect_tuples(
        fits_df, "location_id", "intercept", "slope", "rmse_after"
    ) == [pytest.approx((1, 3, 2, 0), abs=1e-6)]


def test_constant_feature_has_zero_slope_regardless_of_partitioning(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr(
        "id % 97 AS g", "0.3D + id % 97 AS c", "id AS x"
    )
    fits_df = fit_per_group(df, ["g"], ["c", "x"], expr("sqrt(x)"))
    assert set(collect_tuples(fits_df, "c_slope")) == {(0,)}


def test_distributed_clipping_matches_single_task_clipping(spark):
    rng = random.Random(9)
    values = {
        11: [rng.gauss(1e6, 1) for _ in range(60)] + [1e6 + 30, 1e6 + 900, 0.0],
        12: [float(number) for number in range(30)],
        13: [5.0] * 40 + [80.0],
        14: [7.0],
    }
    rows = [
        pm25(1, 0, value, sensors_id)
        for sensors_id, series in values.items()
        for value in series
    ]
    readings_df = make_df(spark, "measurements", rows)
    single_task_rows = collect_tuples(sensors.compute_clipped_baselines(readings_df))
    assert [row[2:5] for row in single_task_rows] == [
        (63, 60, 3),
        (30, 30, 0),
        (41, 40, 1),
        (1, 1, 0),
    ]
    assert collect_tuples(
        sensors.compute_clipped_baselines(readings_df, max_values_in_task=10)
    ) == list(map(pytest.approx, single_task_rows))


def test_estimated_network_sizes_are_within_five_percent(spark, data_dir):
    statement = read_sql_statement(network.network_size, "exact_network_size")
    exact = [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]
    estimated = collect_tuples(network.approx_network_size(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.05) for row in exact
    ]


def test_network_size_is_zero_for_empty_archive(spark):
    assert collect_tuples(network.network_size(make_df(spark, "measurements", []))) == [
        ("all", 0, 0, 0, 0)
    ]


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    statement = read_sql_statement(network.percentiles, "sorted_pollutant_values")
    groups = {
        tuple(row.values())[:3]: row["sorted"]
        for row in run_sql(data_dir, statement).to_pylist()
    }
    estimates = collect_tuples(network.approx_pollutant_percentiles(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(groups)
    for row in estimates:
        values = groups[row[:3]]
        assert row[3] == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.98), row[4:]):
            min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
            max_rank = min(len(values), math.ceil((quantile + 0.005) * len(values)))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
