"""Test the station list and reference weather jobs. Directory pages are synthetic, some malformed."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hourloom.cli import instant
from hourloom.defaults import Box
from hourloom.plans.stations import directory
from hourloom.plans.stations.windows import split_into_month_windows
from hourloom.plans.weather.export import export_weather
from hourloom.plans.weather.stations import map_weather_stations
from hourloom.sources.stations import read_stations
from tests.support import (
    read_csv_lines,
    snapshot_files,
    make_df,
    hour,
    station,
    collect_tuples,
    write_table,
    write_tables,
    write_text,
)


def entry(location_id: int, lon: float | None = 105.8, **overrides) -> dict:
    times = dict.fromkeys(
        ["datetimeFirst", "datetimeLast"], {"utc": "2024-01-01T00:00:00Z"}
    )
    return {
        "id": location_id,
        "coordinates": {"latitude": 21, "longitude": lon},
        **times,
        **overrides,
    }


def page(page_id: int, *entries: dict) -> tuple:
    return page_id, hour(page_id), json.dumps({"results": entries})


@pytest.fixture
def pages(tmp_path):
    return lambda *rows: write_table(tmp_path / "pages.parquet", "location_pages", rows)


def test_reports_invalid_pages_and_entries_with_reason(spark, tmp_path, pages):
    complete = page(1, *[entry(location_id) for location_id in range(7, 0, -1)])
    incomplete = page(
        2, entry(1, None, name="Later"), entry(None), entry(8, datetimeFirst=None)
    )
    pages_path = pages(
        complete,
        incomplete,
        (3, hour(3), None),
        (4, hour(4), "<html>"),
        (5, hour(5), "{}"),
    )
    report = directory.build_station_table(spark, pages_path, str(tmp_path / "out"))
    assert collect_tuples(report.tables["unreadable_pages"], "page_id", "reason") == [
        (3, "no_body"),
        (4, "invalid_json"),
        (5, "no_results"),
    ]
    reasons = collect_tuples(report.tables["skipped_entries"], "location_id", "reason")
    assert reasons == [(None, "no_id"), (1, "no_coordinates"), (8, "no_first_time")]
    preview = [(row["location_id"], row["name"]) for row in report.figures["preview"]]
    assert preview == [(location_id, "Unknown") for location_id in range(1, 6)]


def test_reads_pages_from_json_files_and_prefers_latest(spark, tmp_path):
    for file_name, name, mtime_hour in (("a.json", "New", 2), ("b.json", "Old", 1)):
        body = json.dumps(
            {"results": [entry(1, name=name, datetimeLast=None)]}, indent=2
        )
        os.utime(
            write_text(tmp_path / "pages" / file_name, body),
            (hour(mtime_hour).timestamp(),) * 2,
        )
    report = directory.build_station_table(
        spark, str(tmp_path / "pages"), str(tmp_path / "out")
    )
    assert collect_tuples(read_stations(spark, report.output), "name", "end_date") == [
        ("New", hour(2))
    ]


def test_coordinates_can_be_optional(spark):
    pages_df = make_df(
        spark, "location_pages", [page(1, entry(1, None, datetimeLast={"utc": ""}))]
    )
    stations_df = directory.build_stations_from_pages(
        pages_df, require_coordinates=False
    )
    assert collect_tuples(stations_df, "location_id", "lon", "end_date") == [
        (1, None, hour(1))
    ]


def test_in_place_station_list_refresh_preserves_previous_version(
    spark, tmp_path, pages
):
    stations_path = str(tmp_path / "stations")
    name = ' Mill,\n"roof" '
    directory.build_station_table(
        spark, pages(page(1, entry(1, name=name), entry(2), entry(3))), stations_path
    )
    files_before = snapshot_files(stations_path)
    new_pages_path = pages(page(2, entry(1, name=name), entry(2, 105.9), entry(4)))
    report = directory.refresh_station_list(
        spark, new_pages_path, stations_path, stations_path
    )
    statuses = ["unchanged", "changed", "not_seen", "added"]
    assert collect_tuples(
        read_stations(spark, stations_path), "location_id", "status"
    ) == list(enumerate(statuses, 1))
    assert report.figures["by_status"] == dict.fromkeys(statuses, 1)
    assert files_before.items() <= snapshot_files(stations_path).items()


def test_bounding_box_can_cross_antimeridian(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        location_pages=[page(1, entry(1, 179.5), entry(2, -179.5), entry(3, 0))],
    )
    stations_df = directory.active_stations_in_box(
        spark, data_dir, Box(179, 20, -179, 22)
    )
    assert collect_tuples(stations_df, "location_id") == [(1,), (2,)]


def test_late_january_start_extends_first_window_to_march(spark):
    date_range = {
        "start_date": instant("2023-01-30 05:30"),
        "end_date": instant("2023-04-01 05:30"),
    }
    windows_df = split_into_month_windows(
        make_df(spark, "stations", [station(1, **date_range)]), instant("2023-01-01")
    )
    march = instant("2023-03-01 05:30")
    assert collect_tuples(windows_df) == [
        (1, 1, date_range["start_date"], march),
        (1, 2, march, date_range["end_date"]),
    ]


@pytest.fixture
def catalogue(tmp_path):
    address = {"suburb": "Cầu Ward", "country_code": "XA"}
    rows = [
        ("007", "Pier", "XA", 21.1, 105.8, 5.0, True, address),
        ("8", "Roof", "XA", 21.0, 105.8, 5.0, None, None),
    ]
    return write_table(tmp_path / "catalogue.parquet", "weather_stations", rows)


def test_mapping_file_contains_both_ids_and_preserves_leading_zeros(
    spark, tmp_path, catalogue
):
    stations_path = write_table(
        tmp_path / "stations.parquet", "stations", [station(1), station(2, lat=22.0)]
    )
    map_weather_stations(spark, stations_path, catalogue, str(tmp_path / "out"))
    assert read_csv_lines(tmp_path / "out") == [
        "aq_station_id,assigned_weather_station_id",
        "1,007",
    ]


def test_weather_export_allows_missing_columns_and_skips_exported_stations(
    spark, tmp_path, catalogue
):
    observations_path = str(tmp_path / "observations.parquet")
    output = tmp_path / "out"

    def run_export(*station_ids):
        rows = [
            {"station_id": station_id, "time": hour(0), "temp": 20.5}
            for station_id in station_ids
        ]
        pq.write_table(pa.Table.from_pylist(rows), observations_path)
        return export_weather(spark, observations_path, catalogue, str(output)).figures[
            "rows_written"
        ]

    assert run_export("007", "007", "8") == 1
    files_before = snapshot_files(output / "station=007")
    assert run_export("007", "7") == 1
    assert snapshot_files(output / "station=007") == files_before
    labels = sorted(path.name for path in output.glob("*/label=*"))
    assert labels == ["label=weather_007_cầu_ward_xa", "label=weather_7_7"]
    assert (
        read_csv_lines(output / "station=7")[1]
        == "7,2025-01-01 00:00:00+00:00,weather_7_7,20.5,,,,,"
    )


def test_truncates_and_reports_only_labels_exceeding_directory_name_limit(
    spark, tmp_path
):
    cities = {"1": "ầ" * 78 + "ab", "2": "ầ" * 80}
    rows = [
        (station_id, "", "", 0.0, 0.0, 0.0, True, {"city": city})
        for station_id, city in cities.items()
    ]
    data_dir = write_tables(
        tmp_path,
        weather_stations=rows,
        weather_observations=[(station_id, hour(0)) for station_id in cities],
    )
    inputs = (
        f"{data_dir}/weather_observations.parquet",
        f"{data_dir}/weather_stations.parquet",
    )
    report = export_weather(spark, *inputs, str(tmp_path / "out"))
    labels = sorted(path.name for path in tmp_path.glob("out/*/label=*"))
    assert labels == [
        f"label=weather_1_{cities['1']}_un",
        f"label=weather_2_{'ầ' * 79}",
    ]
    assert len(labels[0].encode()) == 255
    assert collect_tuples(
        report.tables["labels_too_long_for_a_folder"], "station_id"
    ) == [("2",)]


def test_station_table_supports_bounding_box_filter_and_utf8_bom(spark, tmp_path):
    rows = [page(1, entry(1, 179.5), entry(2, 0))]
    pages_path = write_table(tmp_path / "pages.parquet", "location_pages", rows)
    output = str(tmp_path / "out")
    directory.build_station_table(
        spark, pages_path, output, box=Box(-1, 0, 1, 90), byte_order_mark=True
    )
    assert read_csv_lines(output)[0].startswith("\ufefflocation_id")
    assert collect_tuples(read_stations(spark, output), "location_id") == [(2,)]
