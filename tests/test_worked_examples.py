"""Test query boundary conditions on small synthetic inputs against hand-computed results."""

import json
import math
from datetime import date
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from hourloom import catalogue
from hourloom.analytics import trends
from hourloom.defaults import Box
from hourloom.plans.archive.consolidate import consolidate_readings
from hourloom.plans.stations.city import build_city_dataset
from hourloom.schemas import MASS_UNITS
from tests.support import (
    read_csv_lines,
    hour,
    make_payload,
    station,
    collect_tuples,
    write_tables,
)

LOCAL_MIDNIGHT = -7
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on given rows and collects the space-separated columns."""

    def run_query(query_name: str, columns: str, **tables) -> list[tuple]:
        result_df = catalogue.discover_queries()[query_name](
            spark, write_tables(tmp_path, **tables)
        )
        return collect_tuples(result_df, *columns.split())

    return run_query


def stored(
    number: float, pm2_5: float | None, location_id: int = 1, **overrides
) -> dict:
    """Build a `station_hours` row `number` hours after local midnight on 2025-01-01."""
    key = {"location_id": location_id, "datetime": hour(LOCAL_MIDNIGHT + number)}
    return {**key, "pm2_5_cams": pm2_5, **overrides}


def day(
    pm2_5: float, location_id: int = 1, number: int = 0, n_hours: int = 18
) -> list[dict]:
    return [
        stored(24 * number + offset, pm2_5, location_id) for offset in range(n_hours)
    ]


def reading(number: float, value: float, parameter: str = "pm25", **overrides) -> dict:
    event_time = hour(LOCAL_MIDNIGHT + number)
    sensor_fields = {
        "location_id": 1,
        "sensors_id": 11,
        "parameter": parameter,
        "units": MASS_UNITS,
    }
    times = {
        "datetime": event_time,
        "landed_at": event_time,
        "file_day": event_time.date(),
    }
    return {**sensor_fields, **times, "value": value, **overrides}


def make_station_north_of_equator(location_id: int, km: float) -> dict:
    return station(location_id, lat=km / KM_PER_DEGREE, lon=0.0)


def test_band_upper_bounds_are_inclusive_and_ties_share_rank(result):
    levels = [
        9.0,
        9.0,
        9.25,
        35.25,
        35.5,
        55.25,
        55.5,
        125.25,
        125.5,
        225.25,
        225.5,
        400.0,
    ]
    rows = [
        row
        for location_id, level in enumerate(levels)
        for row in day(level, location_id)
    ]
    rows += day(500.0, 99, n_hours=17)
    actual = result(
        "daily_air_index", "location_id band day_rank air_index", station_hours=rows
    )
    _, bands, ranks, indexes = zip(*actual)
    assert bands == (1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6) and ranks == (
        11,
        *range(11, 0, -1),
    )
    assert (indexes[0], indexes[2], indexes[-1]) == approx(
        (50, 50 + 0.25 * 50 / 26.4, 500)
    )


def test_daily_summary_groups_by_local_day_and_picks_earliest_peak(result):
    rows = [stored(1, 8.0, precipitation=0.5), stored(2, math.nan), stored(23, 8.0)]
    rows.append(stored(24, None))
    columns = "local_day n_hours pm2_5_hours peak_time precipitation_sum"
    assert result("daily_station_summary", columns, station_hours=rows) == [
        (date(2025, 1, 1), 3, 2, hour(LOCAL_MIDNIGHT + 1), 0.5),
        (date(2025, 1, 2), 1, 0, None, None),
    ]


def test_north_sector_spans_337_5_to_22_5_degrees_and_calm_threshold_is_exclusive(
    result,
):
    winds = [
        (2, direction) for direction in (337.5, 360, 22.25, 22.5, 337.25, -90, None)
    ]
    winds.append((1.75, 0))
    rows = [
        stored(offset, 1.0, wind_speed_10m=speed, wind_direction_10m=direction)
        for offset, (speed, direction) in enumerate(winds)
    ]
    actual = result("pollution_by_wind", "sector hour_share", station_hours=rows)
    assert actual == [
        ("N", 3 / 7),
        ("NE", 1 / 7),
        ("NW", 1 / 7),
        ("W", 1 / 7),
        ("calm", 1 / 7),
    ]


def test_correlation_requires_24_hours_and_nonzero_variance(result):
    rows = [
        stored(
            n,
            float(n),
            temperature_2m=-2.0 * n,
            rain=0.1,
            pressure_msl=float(n) or None,
        )
        for n in range(24)
    ]
    columns = "pollutant weather_variable n_hours correlation"
    actual = result("weather_pollutant_correlation", columns, station_hours=rows)
    assert len(actual) == 42 and [row[1:] for row in actual if row[2]] == [
        ("pressure_msl", 23, None),
        ("rain", 24, None),
        ("temperature_2m", 24, approx(-1)),
    ]


def test_grid_wraps_at_antimeridian(result):
    stations = [station(1, lat=0.0, lon=180.0), station(2, lat=0.0, lon=179.9)]
    columns = "lat_index lon_index pm2_5"
    rows = day(10.0, 1) + day(40.0, 2)
    actual = result("daily_pm25_grid", columns, stations=stations, station_hours=rows)
    far_weight = (1 / KM_PER_DEGREE) ** 2
    assert [row[1:] for row in actual if row[0] == 0] == [
        (-1800, approx((10 + 40 * far_weight) / (1 + far_weight))),
        (-1799, approx(10)),
        (1798, approx(40)),
        (1799, approx((40 + 10 * far_weight) / (1 + far_weight))),
    ]


def test_detects_gaps_over_one_hour_and_counts_their_null_rows(result):
    rows = [
        stored(*point)
        for point in [(-1, None), (0, 1.0), (1, 1.0), (2, None), (4.5, 1.0)]
    ]
    actual = result(
        "hourly_gaps", "last_before missing_hours n_null_rows", station_hours=rows
    )
    assert actual == [(hour(LOCAL_MIDNIGHT + 1), 3, 1)]


def test_interpolates_between_points_at_most_four_hours_apart(result):
    rows = [stored(0, 0.0), stored(2, None), stored(4, 8.0), stored(9, 18.0)]
    actual = result("short_gap_fill", "pm2_5 is_filled", station_hours=rows)
    assert actual == [
        (0, False),
        (2, True),
        (4, True),
        (6, True),
        (8, False),
        (18, False),
    ]


RUN_PAYLOADS = [
    make_payload(1, 1, "air", hour(0), [1.0, 1.0, 9.0], run_at=hour(1)),
    make_payload(2, 1, "air", hour(0), [7.0, 7.0, 2.0], run_at=hour(2)),
    make_payload(3, 1, "air", hour(0), [1.0, 4.0, 2.0], run_at=hour(3)),
]


def test_revision_drift_is_last_minus_first_value_and_excludes_forecasts(result):
    columns = "n_hours n_revised mean_abs_change max_abs_change"
    assert (
        result("revision_drift", columns, recent_payloads=RUN_PAYLOADS)
        == [(3, 1, 1, 3)] * 6
    )


def test_smog_events_link_levels_above_55_within_30_km_and_on_consecutive_days(result):
    stations = [
        make_station_north_of_equator(location_id, km)
        for location_id, km in enumerate([0, 29.9, 60.0])
    ]
    rows = (
        day(56.0, 0) + day(56.0, 1) + day(56.0, 2) + day(70.0, 1, 1) + day(55.0, 1, 2)
    )
    columns = "first_location_id last_day n_station_days peak_level"
    actual = result(
        "regional_smog_events", columns, stations=stations, station_hours=rows
    )
    assert actual == [(0, date(2025, 1, 2), 3, 70), (2, date(2025, 1, 1), 1, 56)]


def test_readings_are_averaged_per_clock_hour_before_model_comparison(result):
    readings = [
        reading(0, 1.0),
        reading(0.99, 3.0),
        reading(1, 0.0),
        reading(1, 9.0, units="ppm"),
    ]
    tables = {
        "measurements": readings,
        "station_hours": [stored(0, 5.0), stored(1, 4.0)],
    }
    actual = result("observed_vs_modelled", "n_hours mean_observed mae rmse", **tables)
    assert actual == [(2, 1, 3.5, approx(math.sqrt(12.5)))]


def test_wind_direction_error_uses_shortest_angle_and_180_degrees_is_negative(result):
    observations = [
        {"station_id": "w", "time": hour(LOCAL_MIDNIGHT + n), "wdir": 350.0}
        for n in (0, 0, 1)
    ]
    actual = result(
        "weather_model_vs_reference",
        "n_hours bias mae",
        stations=[station(1)],
        weather_stations=[("w", "Pier", "XA", 21.0, 105.8, 0.0, True)],
        weather_observations=observations,
        station_hours=[
            stored(n, None, wind_direction_10m=d) for n, d in enumerate([10.0, 170.0])
        ],
    )
    assert actual == [(2, (20 - 180) / 2, (20 + 180) / 2)]


def test_equidistant_neighbours_are_ranked_by_ascending_id(result):
    stations = [
        make_station_north_of_equator(location_id, km)
        for location_id, km in enumerate([0, 5, 5, 5, 5, 35.1])
    ]
    readings = [
        reading(location_id == 2, float(location_id), location_id=location_id)
        for location_id in range(6)
    ]
    columns = "location_id neighbour_rank neighbour_id n_hours mae"
    actual = result(
        "neighbour_agreement", columns, stations=stations, measurements=readings
    )
    assert actual[:4] == [
        (0, 1, 1, 1, 1),
        (0, 2, 2, 0, None),
        (0, 3, 3, 1, 3),
        (1, 1, 2, 0, None),
    ]
    assert actual[-1][0] == 4


def test_rollup_aggregates_individual_readings_and_uses_local_months(result):
    readings = [reading(-0.01, 9.0), reading(0, 0.0), reading(0, -1.0)]
    readings.append(reading(0, 3.0, location_id=2))
    columns = "level local_month n_stations mean_value"
    actual = result("monthly_pollutant_rollup", columns, measurements=readings)
    assert actual[0] == ("all", None, 2, 4)
    assert actual[1:3] == [("month", "2024-12", 1, 9), ("month", "2025-01", 2, 1.5)]


def test_daily_mean_equal_to_guideline_is_not_an_exceedance(result):
    rows = day(15.0) + day(15.25, number=1) + day(99.0, number=2, n_hours=17)
    actual = result(
        "guideline_exceedances", "pollutant n_days n_days_above", station_hours=rows
    )
    assert actual == [("pm2_5_cams", 2, 1)]


def test_day_and_week_delay_buckets_have_inclusive_upper_bounds(result):
    delays = [-0.1, 0, 24, 24.1, 168, 168, 168.1]
    readings = [
        reading(0, 1.0, landed_at=hour(LOCAL_MIDNIGHT + delay)) for delay in delays
    ]
    columns = "n_ahead_of_time n_within_day n_within_horizon n_beyond_horizon"
    assert result("arrival_delay_report", columns, measurements=readings) == [
        (1, 2, 3, 1)
    ]


def test_reading_reverted_to_first_value_is_not_reported_as_corrected(result):
    readings = [
        reading(offset, value, landed_at=hour(arrival_hour))
        for offset, values in enumerate([[1.0, 2.0, 1.0], [5.0, 5.0, 4.0]])
        for arrival_hour, value in enumerate(values)
    ]
    assert result(
        "corrected_readings", "first_value last_value", measurements=readings
    ) == [(5, 4)]


def test_pm1_above_pm10_is_a_conflict_even_without_pm25(result):
    readings = [reading(0, 12.0, "pm1"), reading(1, 12.5, "pm1")]
    readings += [reading(offset, 10.0, "pm10") for offset in (0, 1)]
    columns = "finer coarser n_times n_conflicts"
    actual = result("particle_size_conflicts", columns, measurements=readings)
    assert actual == [("pm1", "pm10", 2, 1)]


def test_trend_requires_ten_days_and_is_robust_to_outliers(result):
    readings = [
        reading(24 * n, value)
        for n in range(10)
        for value in (2.0 * n, 900.0, math.inf)
    ]
    readings += [reading(24 * n, 1.0, "o3") for n in range(9)] + [reading(0, 800.0)]
    columns = "parameter n_days slope_per_year kendall_tau"
    actual = result("pollutant_trends", columns, measurements=readings)
    assert actual == [("pm25", 10, 2 * 365.25, (36 - 9) / 45)]


@pytest.mark.parametrize("n_days", [40, 42])
@pytest.mark.parametrize("n_levels", [2, 1000])
def test_median_slope_is_exact_when_slope_count_exceeds_task_limit(
    monkeypatch, n_days, n_levels
):
    monkeypatch.setattr(trends, "MAX_SLOPES_IN_TASK", 20)
    rng = np.random.default_rng(n_days)
    days = np.cumsum(rng.integers(1, 9, n_days))
    levels = rng.integers(n_levels, size=n_days)
    slopes = [
        (y1 - y0) / (x1 - x0)
        for (x0, y0), (x1, y1) in combinations(zip(days, levels), 2)
    ]
    assert trends.theil_sen(days, levels) == (np.median(slopes), np.sign(slopes).mean())


def test_perfect_weather_fit_gives_constant_adjusted_means_with_collinear_predictors(
    result,
):
    def make_hourly_rows(location_id: int, n_hours: int, base: float) -> list[dict]:
        constant_weather = {
            "precipitation": 0.0,
            "wind_speed_10m": 0.1,
            "pressure_msl": 1013.3,
        }
        return [
            stored(
                n,
                base ** (n % 3),
                location_id,
                temperature_2m=n % 3,
                **constant_weather,
            )
            | {"relative_humidity_2m": 50 + 4 * (n % 3)}
            for n in range(n_hours)
        ]

    rows = (
        make_hourly_rows(1, 168, 4.0)
        + make_hourly_rows(2, 168, 1.0)
        + make_hourly_rows(3, 167, 4.0)
    )
    columns = "location_id pm2_5_mean adjusted_mean r_squared"
    actual = result("weather_adjusted_pm25", columns, station_hours=rows)
    assert actual == [(1, 7, approx(4), approx(1))] * 7 + [(2, 1, 1, None)] * 7


def test_consolidation_keeps_latest_valid_reading_per_source_and_prefers_archive(
    spark, tmp_path
):
    def make_page(page_id: int, status_code: int, *points: tuple[int, float]) -> tuple:
        sensor = {"sensorsId": 11, "parameter": {"name": "pm25", "units": MASS_UNITS}}
        results = [
            {
                **sensor,
                "datetime": {"utc": hour(LOCAL_MIDNIGHT + offset).isoformat()},
                "value": value,
            }
            for offset, value in points
        ]
        return (
            page_id,
            1,
            hour(0),
            hour(9),
            1,
            status_code,
            json.dumps({"results": results}),
        )

    corrections = [
        reading(0, value, landed_at=hour(n)) for n, value in enumerate([2.0, -999.0])
    ]
    pages = [
        make_page(1, 200, (0, 9.0), (0, 2.0), (1, 5.0), (3, 6.0)),
        make_page(2, 500, (1, 3.0)),
    ]
    data_dir = write_tables(
        tmp_path,
        measurements=[reading(0, 7.0), *corrections, reading(1, 3.0), reading(2, 4.0)],
        measurement_pages=pages,
    )
    inputs = f"{data_dir}/measurements.parquet", f"{data_dir}/measurement_pages.parquet"
    report = consolidate_readings(spark, *inputs, str(tmp_path / "out"))
    history = collect_tuples(
        spark.read.parquet(report.output), "value", "status", "n_deliveries"
    )
    assert history[:2] == [(2, "agree", 4), (3, "differ", 2)]
    assert history[2:] == [(4, "archive_only", 1), (6, "service_only", 1)]
    assert report.figures == {
        "failed_pages": 1,
        "deliveries_set_aside": [
            {"source": "archive", "reason": "invalid_value", "count": 1}
        ],
        "rows_by_status": {status: 1 for _, status, _ in history},
    }


class TestCityDataset:
    @pytest.fixture
    def inputs(self, tmp_path) -> list[str]:
        coordinates = {"latitude": 21.0, "longitude": 105.7}
        entry = {
            "id": 1,
            "coordinates": coordinates,
            "datetimeFirst": {"utc": "2024-01-01T00:00:00Z"},
        }
        tables = {
            "location_pages": [
                (1, hour(-999), json.dumps({"results": [entry, {"id": 2}]}))
            ],
            "measurements": [
                reading(*point) for point in [(1, 2), (0.5, 4), (0, -1), (1.5, 8)]
            ],
            "weather_stations": [
                ("near", "Pier", "XA", 21.0, 105.7, 0.0, True),
                ("far", "Roof", "XA", 21.1, 105.7, 0.0, False),
            ],
            "weather_observations": [("far", hour(LOCAL_MIDNIGHT), 20.5)] * 2,
        }
        data_dir = write_tables(tmp_path / "tables", **tables)
        return [f"{data_dir}/{name}.parquet" for name in tables]

    def test_applies_approved_and_as_of_options_and_writes_utf8_bom(
        self, spark, tmp_path, inputs
    ):
        output = tmp_path / "out"
        options = {"approved": ["far"], "as_of": hour(LOCAL_MIDNIGHT + 1)}
        report = build_city_dataset(spark, *inputs, str(output), **options)
        assert (
            report.figures["skipped_entries"],
            report.figures["invalid_readings"],
        ) == (1, 1)
        assert read_csv_lines(output / "hours")[1:] == [
            "1,2024-12-31 17:00:00+00:00,21.0,105.7,,,,,,4.0,,far,20.5,,,,,",
            "1,2024-12-31 18:00:00+00:00,21.0,105.7,,,,,,2.0,,far,,,,,,",
        ]
        header_prefixes = [path.read_bytes()[:14] for path in output.rglob("*.csv")]
        assert header_prefixes == ["\ufefflocation_id".encode()] * 3

    def test_reports_empty_bounding_box_and_writes_nothing(
        self, spark, tmp_path, inputs
    ):
        report = build_city_dataset(
            spark, *inputs, str(tmp_path / "out"), Box(0, 0, 1, 1)
        )
        assert (
            "no station" in report.figures["problem"]
            and not Path(report.output).exists()
        )
