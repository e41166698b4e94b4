"""Tests for fetching, landing, combining and merging feeds. Files and responses are synthetic."""

import json
import time
from unittest.mock import Mock
from urllib.error import HTTPError, URLError

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hourloom.cli import instant
from hourloom.errors import ColumnError, JobError, MissingInputError
from hourloom.operators.feeds import key_census
from hourloom.plans.feeds import fetch, files, landing
from hourloom.plans.feeds.audits import quarantine_payloads
from hourloom.plans.feeds.merge import merge_feeds
from hourloom.schemas import AIR, AIR_WITH_DUST, WEATHER
from hourloom.sources import feed_files
from hourloom.sources.service import ServiceClient, http_get
from hourloom.statements import read_sql_statement
from hourloom.streaming.files import stream_files_once
from tests.awkward import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    snapshot_files,
    hour,
    make_payload,
    run_sql,
    station,
    collect_tuples,
    write_table,
    write_text,
)


@pytest.fixture
def stations(tmp_path):
    inactive = station(3, end_date=instant("2021-06-01"))
    return write_table(
        tmp_path / "stations.parquet", "stations", [station(1), station(2), inactive]
    )


@pytest.fixture
def history(tmp_path):
    return lambda *rows: write_table(
        tmp_path / "history.parquet", "history_payloads", rows
    )


class TestLanding:
    def test_rerun_lands_only_missing_stations(
        self, spark, tmp_path, stations, history
    ):
        output = tmp_path / "air"
        invalid_payload = make_payload(2, 2, "air", hour(0), [1.0], hourly=None)
        payloads = history(make_payload(1, 1, "air", hour(0), [1.5]), invalid_payload)
        first_report = landing.land_history(
            spark, "air", payloads, stations, str(output)
        )
        assert collect_tuples(
            first_report.tables["rejected_payloads"], "payload_id", "reason"
        ) == [(2, "missing_list")]
        assert read_csv_lines(output / "location_id=1") == [
            ",".join(["datetime", *AIR.measures]),
            "2025-01-01 07:00:00+07:00" + ",1.5" * 6,
        ]

        snapshot = snapshot_files(output / "location_id=1")
        write_text(
            output / ".spark-staging-1" / "location_id=2" / "part-0.csv", "half written"
        )
        payloads = history(
            make_payload(0, 1, "air", hour(0), [9.0]),
            make_payload(3, 2, "air", hour(0), [2.0, 2.0]),
        )
        second_report = landing.land_history(
            spark, "air", payloads, stations, str(output)
        )
        assert collect_tuples(second_report.tables["stations_written"]) == [(2, 2)]
        assert snapshot_files(output / "location_id=1") == snapshot

    def test_lifetime_job_rerun_overwrites_station_partition(
        self, spark, tmp_path, stations, history
    ):
        output = tmp_path / "air"
        for values in ([1.0, 1.0], [2.0]):
            payloads = history(
                make_payload(1, 1, "air", hour(0), values, lists={"dust": values})
            )
            report = landing.land_air_lifetimes(spark, payloads, stations, str(output))
        assert collect_tuples(
            report.tables["stations_out_of_range"], "location_id"
        ) == [(3,)]
        assert read_csv_lines(output) == [
            ",".join(["datetime", *AIR_WITH_DUST.measures]),
            "2025-01-01 00:00:00+00:00" + ",2.0" * 7,
        ]

    def test_missing_station_list_fails_before_writing(self, spark, tmp_path, history):
        with pytest.raises(MissingInputError, match="stations"):
            landing.land_weather_lifetimes(
                spark, history(), str(tmp_path / "no.csv"), str(tmp_path / "out")
            )
        assert not (tmp_path / "out").exists()

    def test_quarantine_preserves_full_rejected_payloads(
        self, spark, tmp_path, history
    ):
        short_payload = make_payload(
            1, 1, "air", hour(0), [1.0, 2.0], lists={"ozone": [3.0]}
        )
        recent = write_table(tmp_path / "recent.parquet", "recent_payloads", [])
        report = quarantine_payloads(
            spark, history(short_payload), recent, str(tmp_path / "out")
        )
        quarantined_df = spark.read.parquet(report.paths["rejected_payloads"])
        assert collect_tuples(
            quarantined_df, "hourly.pm10", "hourly.ozone", "reason"
        ) == [([1.0, 2.0], [3.0], "short_list")]


class TestCombining:
    @pytest.fixture
    def folder(self, tmp_path):
        folder = tmp_path / "landing zone"
        write_text(
            folder / "weather/weather_10.csv",
            "\ufeffRAIN,Time\r\n1,2025-01-01 00:00:00\r\n2,soon\r\n",
        )
        write_text(
            folder / "weather/location_id=2/part-0.csv",
            "datetime,rain\n2025-01-01 09:00:00+07:00,x",
        )
        write_text(folder / "weather/weather_meteo_1.csv", "")
        write_text(
            folder / "weather/weather_2 (1).csv",
            "datetime,rain\n2025-01-01 00:00:00,3\n",
        )
        return str(folder)

    def test_combines_files_in_order_and_reports_rejected_input(
        self, spark, tmp_path, folder
    ):
        report = files.combine_feed(spark, "weather", folder, str(tmp_path / "out"))
        assert read_csv_lines(tmp_path / "out") == [
            ",".join(["location_id", "datetime", *WEATHER.measures]),
            "2,2025-01-01 09:00:00+07:00,,,,,,,,",
            "10,2025-01-01 07:00:00+07:00,,,,1.0,,,,",
        ]
        assert collect_tuples(report.tables["files_without_id"]) == [
            ("weather/weather_2 (1).csv",)
        ]
        assert collect_tuples(report.tables["unreadable_lines"]) == [
            ("weather/weather_10.csv", "2,soon")
        ]
        assert (report.figures["files_read"], report.figures["rows_written"]) == (2, 2)

    @pytest.mark.parametrize("query", [files.air_files_combine, stream_files_once])
    def test_chunked_read_of_large_files_matches_sql(
        self, spark, tmp_path, configure, monkeypatch, query
    ):
        monkeypatch.setattr(feed_files, "MAX_WHOLE_FILE_BYTES", 10)
        monkeypatch.setattr(feed_files, "LINES_PER_PIECE", 2)
        monkeypatch.setattr(feed_files, "LARGE_FILES_PER_SCAN", 3)
        configure("spark.sql.files.maxPartitionBytes", "300")
        data_dir = write_edge_case_tables(tmp_path)
        assert_same_rows(
            query(spark, data_dir).toArrow(),
            run_sql(data_dir, read_sql_statement(query)),
        )

    def test_strict_mode_fails_on_file_without_station_id(
        self, spark, tmp_path, folder
    ):
        with pytest.raises(JobError, match="no station id"):
            files.combine_feed(
                spark, "weather", folder, str(tmp_path / "out"), strict=True
            )
        assert not list((tmp_path / "out").rglob("*.csv"))

    def test_reports_missing_folder_and_counts_empty_file(
        self, spark, folder, stations, monkeypatch
    ):
        monkeypatch.setattr(feed_files, "ENTRIES_PER_PAGE", 3)
        metrics = files.check_landing(spark, folder, stations).figures
        assert metrics["missing_folders"] == ["air"]
        assert metrics["air"] == dict(
            n_files=0, n_stations=3, n_landed=0, n_missing=3, n_stray=0
        )
        assert metrics["weather"] == dict(
            n_files=4, n_stations=3, n_landed=2, n_missing=1, n_stray=2
        )

    def test_landed_files_are_listed_on_executors(self, spark, tmp_path, monkeypatch):
        visible_files = [f"air/air_quality_cams_{i}.csv" for i in range(7)]
        visible_files += [
            "weather/trạm 100%.csv",
            "weather/location_id=1/deeper/part-0.csv",
        ]
        for name in [
            *visible_files,
            "air/_SUCCESS",
            "weather/.hidden/part-0.csv",
            "other/weather_1.csv",
        ]:
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).touch()
        monkeypatch.setattr(feed_files, "ENTRIES_PER_PAGE", 3)
        monkeypatch.setattr(
            spark, "createDataFrame", create_df_spy := Mock(wraps=spark.createDataFrame)
        )
        assert collect_tuples(feed_files.list_files(spark, str(tmp_path))) == sorted(
            zip(visible_files)
        )
        create_df_spy.assert_not_called()


class TestMerging:
    @pytest.fixture
    def inputs(self, tmp_path):
        air_lines = [
            "\ufeffTime,Station_ID,PM10_cams",
            "2025-01-01 00:00:00,1,5",
            "NaT,1,6",
            "2025-01-01 01:00:00Z,7,NaN",
        ]
        weather_lines = [
            "id,rain,datetime",
            "1,0.5,2025-01-01 07:00:00+07:00",
            "1,0,2025-01-01 06:00:00+07:00",
        ]
        station_lines = ["\ufeffID,name,lat,LAT,long", '1,"Mill,\nroof",0,21.5,105.5']
        lines_by_input = {
            "air": air_lines,
            "weather": weather_lines,
            "stations": station_lines,
        }
        return {
            name: write_text(tmp_path / f"{name}.csv", "\r\n".join(lines))
            for name, lines in lines_by_input.items()
        }

    def test_join_keys_are_counted_once(self, spark, tmp_path, inputs, monkeypatch):
        key_count_spy = Mock(wraps=key_census)
        for module in ("feeds", "quality"):
            monkeypatch.setattr(
                f"hourloom.operators.{module}.key_census", key_count_spy
            )
        merge_feeds(spark, **inputs, output=str(tmp_path / "out"))
        key_count_spy.assert_called_once()

    def test_resolves_column_aliases_and_sorts_by_local_time(
        self, spark, tmp_path, inputs
    ):
        report = merge_feeds(spark, **inputs, output=str(tmp_path / "out"))
        assert read_csv_lines(tmp_path / "out") == [
            "datetime,pm10_cams,location_id,rain,lat,lon",
            "2025-01-01 06:00:00+07:00,,1,0.0,21.5,105.5",
            "2025-01-01 07:00:00+07:00,5.0,1,0.5,21.5,105.5",
            "2025-01-01 08:00:00+07:00,,7,,,",
        ]
        assert collect_tuples(
            report.tables["unreadable_rows"], "feed", "time_text"
        ) == [("air", "NaT")]
        assert collect_tuples(report.tables["stations_without_coordinates"]) == [(7, 1)]
        row_counts = {
            row["dataset"]: (row["n_rows"], row["n_bad_times"])
            for row in report.figures["datasets"]
        }
        assert row_counts == {"air": (3, 1), "weather": (2, 0), "merged": (3, 0)}
        rain_null_stats = dict(
            dataset="merged", column_name="rain", n_missing=1, missing_pct=33.33
        )
        assert rain_null_stats in report.figures["null_shares"]

    def test_inner_mode_keeps_only_matched_rows(self, spark, tmp_path, inputs):
        assert (
            merge_feeds(
                spark, **inputs, output=str(tmp_path / "out"), mode="inner"
            ).figures["rows_written"]
            == 1
        )

    def test_strict_mode_fails_on_unparseable_timestamp(self, spark, tmp_path, inputs):
        with pytest.raises(JobError, match="readable time"):
            merge_feeds(spark, **inputs, output=str(tmp_path / "out"), strict=True)

    def test_error_lists_all_missing_inputs(self, spark, tmp_path, inputs):
        missing_inputs = dict.fromkeys(
            ["air", "stations"], str(tmp_path / "absent.csv")
        )
        with pytest.raises(MissingInputError, match="air .*, stations"):
            merge_feeds(spark, **inputs | missing_inputs, output=str(tmp_path / "out"))

    def test_error_lists_all_missing_columns(self, spark, tmp_path, inputs):
        write_text(tmp_path / "stations.csv", "id,name\n1,Mill")
        with pytest.raises(
            ColumnError, match=r"stations lacks the columns \['lat', 'lon'\]"
        ):
            merge_feeds(spark, **inputs, output=str(tmp_path / "out"))

    def test_rejects_part_files_with_mismatched_headers(self, spark, tmp_path, inputs):
        write_text(
            tmp_path / "parts/a.csv", "id,datetime,rain\n1,2025-01-01 00:00:00,2"
        )
        write_text(
            tmp_path / "parts/b.csv", "rain,datetime,id\n2,2025-01-01 00:00:00,1"
        )
        with pytest.raises((PySparkException, Py4JJavaError), match="header"):
            merge_feeds(
                spark,
                **inputs | {"weather": str(tmp_path / "parts")},
                output=str(tmp_path / "out"),
            )


class TestFetching:
    def failing_first(self, *errors):
        remaining_errors = list(errors)

        def fake_get(url):
            if remaining_errors:
                raise remaining_errors.pop(0)
            return "fine"

        return ServiceClient(
            requests_per_second=1e6, attempts=3, backoff_s=0, get=fake_get
        )

    def test_retries_transient_errors_but_not_permanent_errors(self):
        throttled, not_found = (
            HTTPError("url", code, "no", None, None) for code in (429, 404)
        )
        assert self.failing_first(throttled, URLError("reset")).fetch("url") == (
            "fine",
            None,
            3,
        )
        assert self.failing_first(throttled, throttled, throttled).fetch("url") == (
            None,
            "HTTP Error 429: no",
            3,
        )
        assert self.failing_first(not_found).fetch("url") == (
            None,
            "HTTP Error 404: no",
            1,
        )

    def test_rate_limit_is_split_across_connections(self, tmp_path):
        url = "file://" + write_text(tmp_path / "answer.json", "{}")
        client = ServiceClient(requests_per_second=40, connections=4, get=http_get)
        start_time = time.monotonic()
        assert [client.fetch(url) for _ in range(3)] == [("{}", None, 1)] * 3
        assert time.monotonic() - start_time >= 0.3

    def test_run_at_defaults_to_current_time_and_is_reported(self, spark, tmp_path):
        stations_path = write_table(tmp_path / "stations.parquet", "stations", [])
        report = fetch.fetch_payloads(
            spark, stations_path, str(tmp_path / "out"), "air", "weather"
        )
        assert 0 <= time.time() - report.figures["run_at"].timestamp() < 300

    def test_records_errors_when_service_is_unreachable(self, spark, tmp_path):
        stations_path = write_table(
            tmp_path / "stations.parquet", "stations", [station(1)]
        )
        url = f"file://{tmp_path}/absent"
        output = str(tmp_path / "out")
        report = fetch.fetch_payloads(
            spark, stations_path, output, url, url, hour(0), connections=1
        )
        assert report.figures == {"requests": 2, "still_missing": 2}
        responses = collect_tuples(
            spark.read.parquet(output), "attempts", "body", "error"
        )
        assert [response[:2] for response in responses] == [(5, None)] * 2
        assert all("No such file" in response[2] for response in responses)
