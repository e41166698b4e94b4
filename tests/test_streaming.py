"""Test how the streaming jobs handle restarts, replayed batches and late data."""

import os
from datetime import date
from functools import partial
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hourloom.plans.hourly.table import hourly_table
from hourloom.report import JobReport
from hourloom.statements import read_sql_statement
from hourloom.streaming import (
    feed_merge,
    feed_tables,
    files,
    outages,
    payloads,
    readings,
    runner,
)
from hourloom.streaming.upkeep import compact_table
from tests.awkward import write_edge_case_tables
from tests.support import (
    hour,
    make_payload,
    run_sql,
    station,
    collect_tuples,
    write_table,
    write_text,
)

HOURS_PER_WEEK = 7 * 24


class StreamSourceFolder:
    """A file stream source directory for one input table."""

    def __init__(self, parent: Path, table: str):
        self.folder, self.table = parent / table, table
        self.folder.mkdir()
        self.path = str(self.folder)

    def deliver(self, *rows: dict) -> str:
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )
        return self.path


def uncommit_last_batch(output: str) -> None:
    """Simulate a job that stopped after writing its last batch but before committing it."""
    for commits_dir in Path(output).glob("_checkpoints/*/commits"):
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def count_state_rows(spark, output: str) -> int:
    return (
        spark.read.format("statestore").load(runner.checkpoint_folder(output)).count()
    )


def reading(event_hour: float, arrival_hour: float, value: float = 1.0) -> dict:
    times = {"datetime": hour(event_hour), "landed_at": hour(arrival_hour)}
    return {
        "location_id": 1,
        "sensors_id": 11,
        "parameter": "pm25",
        "value": value,
        **times,
    }


def make_feed_row(
    row_id: int, event_time: str, arrival_hour: float = 9, **measures
) -> dict:
    return {
        "row_id": row_id,
        "location_id": 1,
        "datetime": event_time,
        "landed_at": hour(arrival_hour),
        **measures,
    }


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def inbox(tmp_path):
    return StreamSourceFolder(tmp_path, "measurements")


def test_keeps_first_air_row_and_batch_replay_is_idempotent(spark, tmp_path, output):
    inbox = StreamSourceFolder(tmp_path, "air_hourly")
    inbox.deliver(
        make_feed_row(2, "2025-01-01 00:00:00"),
        make_feed_row(1, "2025-01-01T00:00:00Z"),
        make_feed_row(3, "NaT"),
    )
    assert feed_tables.keep_first_air(spark, inbox.path, output).figures == {
        "rows_inserted": {0: 1}
    }
    uncommit_last_batch(output)
    inbox.deliver(
        make_feed_row(4, "2025-01-01 07:00:00+07:00", ozone_cams=5.0),
        make_feed_row(5, "2020-01-01 00:00:00"),
    )
    report = feed_tables.keep_first_air(spark, inbox.path, output)
    assert report.figures == {"rows_inserted": {0: 0, 1: 1}}
    stored_df = feed_tables.first_air_table(spark, output).read()
    assert collect_tuples(stored_df, "row_id", "ozone_cams") == [(1, None), (5, None)]
    assert collect_tuples(
        spark.read.parquet(report.paths["unreadable_rows"]), "datetime"
    ) == [("NaT",)]


def test_weather_upsert_replaces_entire_row(spark, tmp_path, output):
    inbox = StreamSourceFolder(tmp_path, "weather_hourly")
    feed_tables.keep_last_weather(
        spark, inbox.deliver(make_feed_row(1, "2025-01-01 07:00:00", rain=1.0)), output
    )
    uncommit_last_batch(output)
    report = feed_tables.keep_last_weather(
        spark, inbox.deliver(make_feed_row(2, "2025-01-01T00:00:00Z")), output
    )
    assert report.figures == {"rows_added": {0: 0, 1: 0}}
    stored_df = feed_tables.last_weather_table(spark, output).read()
    assert collect_tuples(stored_df, "row_id", "rain") == [(2, None)]


def test_loads_history_once_then_appends_runs(spark, tmp_path, output):
    inbox = StreamSourceFolder(tmp_path, "recent_payloads")
    inputs = {
        "stations": write_table(
            tmp_path / "stations.parquet", "stations", [station(1)]
        ),
        "history": write_table(
            tmp_path / "history.parquet", "station_hours", [(1, hour(0))]
        ),
    }
    assert (
        payloads.follow_runs(spark, inbox.path, output, **inputs).figures[
            "history_rows"
        ]
        == 1
    )
    run_payloads = [
        make_payload(1, 1, "air", hour(0), [1.0] * 2),
        make_payload(2, 1, "air", hour(0), [2.0] * 3),
    ]
    inbox.deliver(
        *run_payloads, make_payload(3, 1, "weather", hour(0), [1.0], hourly=None)
    )
    report = payloads.follow_runs(spark, inbox.path, output, **inputs)
    assert report.figures == {"rows_inserted": {0: 2}}
    assert collect_tuples(
        spark.read.parquet(report.paths["rejected_payloads"]), "payload_id"
    ) == [(3,)]
    stored_rows = collect_tuples(
        hourly_table(spark, output).read(), "pm10_cams", "loaded_run"
    )
    assert stored_rows == [(None, None), (1.0, hour(2)), (2.0, hour(3))]


def test_files_are_ingested_once_across_restarts(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    write_text(landing_dir / "air/a_1.csv", "time\nfirst\n")
    files.ingest_files(spark, str(landing_dir), output)
    uncommit_last_batch(output)
    old_timestamps = (hour(-999).timestamp(),) * 2
    os.utime(
        write_text(landing_dir / "weather/w_1.csv", "time\nsecond\n"), old_timestamps
    )
    files.ingest_files(spark, str(landing_dir), output)
    assert files.ingest_files(spark, str(landing_dir), output).figures == {
        "lines_appended": {}
    }
    assert collect_tuples(files.read_lines(spark, output)) == [
        ("air/a_1.csv", "air", "first"),
        ("weather/w_1.csv", "weather", "second"),
    ]


def test_joined_row_replaces_unmatched_row_when_match_arrives(spark, tmp_path, output):
    air = StreamSourceFolder(tmp_path, "air_hourly")
    weather = StreamSourceFolder(tmp_path, "weather_hourly")

    def align_and_collect():
        feed_merge.align_streams(spark, air.path, weather.path, output)
        table = feed_merge.aligned_table(spark, output)
        return collect_tuples(table.read(), "air_row_id", "weather_row_id")

    air.deliver(
        make_feed_row(1, "2024-12-31 00:00:00"), make_feed_row(2, "2025-01-01 00:00:00")
    )
    air.deliver(make_feed_row(3, "2025-01-08 00:00:00", HOURS_PER_WEEK))
    weather.deliver(make_feed_row(3, "2025-01-08 00:00:00", HOURS_PER_WEEK))
    assert align_and_collect() == [(1, None), (2, None), (3, 3)]
    uncommit_last_batch(output)
    air.deliver(make_feed_row(4, "2025-01-08 00:00:00", HOURS_PER_WEEK))
    weather.deliver(
        make_feed_row(2, "2025-01-01 00:00:00", HOURS_PER_WEEK),
        make_feed_row(1, "2024-12-31 00:00:00", HOURS_PER_WEEK),
    )
    assert align_and_collect() == [(1, None), (2, 2), (3, 3), (4, 3)]


def test_idle_feed_is_reported_and_leaves_no_state(spark, tmp_path, output):
    air = StreamSourceFolder(tmp_path, "air_hourly")
    weather = StreamSourceFolder(tmp_path, "weather_hourly")
    air.deliver(
        make_feed_row(1, "2025-01-01 00:00:00", 0),
        make_feed_row(2, "2025-03-01 00:00:00", 1440),
    )
    report = feed_merge.align_streams(spark, air.path, weather.path, output)
    assert report.figures == {
        "rows_stored": {0: 2},
        "silent_feed": "weather",
        "silent_hours": 1440,
    }
    assert not list(Path(output).glob("_checkpoints/*/state/*"))


def test_splitting_skewed_join_key_preserves_all_pairs(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(
        feed_merge, "align_evenly", partial(feed_merge.align_evenly, max_rows=50)
    )
    air = StreamSourceFolder(tmp_path, "air_hourly")
    weather = StreamSourceFolder(tmp_path, "weather_hourly")
    skewed_rows = [make_feed_row(row_id, "2025-01-01 00:00:00") for row_id in range(30)]
    feed_merge.align_streams(
        spark, air.deliver(*skewed_rows), weather.deliver(*skewed_rows), output
    )
    pairs = collect_tuples(
        feed_merge.aligned_table(spark, output).read(), "air_row_id", "weather_row_id"
    )
    assert pairs == list(product(range(30), repeat=2))


def test_backlog_runs_in_micro_batches_with_state_bounded_by_horizon(
    spark, inbox, output, configure
):
    configure(runner.BYTES_PER_BATCH, "1")
    for week in range(8):
        daily_readings = [
            reading(24 * day, 24 * day) for day in range(7 * week, 7 * week + 7)
        ]
        inbox.deliver(*daily_readings, *daily_readings)
        os.utime(
            inbox.folder / f"{week}.parquet",
            (hour(week * HOURS_PER_WEEK).timestamp(),) * 2,
        )
    readings.deduplicate_readings(spark, inbox.path, output)
    assert collect_tuples(spark.read.parquet(output), "datetime") == [
        (hour(24 * n),) for n in range(56)
    ]
    read_state = partial(
        spark.read.load, runner.checkpoint_folder(output), "statestore"
    )
    assert [read_state(batchId=batch_id).count() for batch_id in range(8)] == [
        7,
        14,
        *[15] * 6,
    ]


def test_counts_pre_epoch_readings_and_quarantines_ignored_rows(spark, inbox, output):
    inbox.deliver(reading(-490_000, -490_000), reading(9, -490_000))
    report = readings.count_daily(spark, inbox.path, output)
    daily_counts = collect_tuples(readings.daily_count_table(spark, output).read())
    assert daily_counts == [(1, date(1969, 2, 7), 1, 1, 0)]
    assert collect_tuples(
        spark.read.parquet(report.paths["ignored_rows"]), "datetime"
    ) == [(hour(9),)]


def test_daily_counts_include_late_rows_and_evict_state_beyond_horizon(
    spark, inbox, output
):
    inbox.deliver(
        reading(-500, -500), reading(16, 16), reading(17, 17, -1.0), reading(9999, 17)
    )
    assert readings.count_daily(spark, inbox.path, output).figures["rows_ignored"] == 1
    inbox.deliver(reading(0, HOURS_PER_WEEK), reading(0, HOURS_PER_WEEK + 0.001))
    readings.count_daily(spark, inbox.path, output)
    uncommit_last_batch(output)
    readings.count_daily(spark, inbox.path, output)
    assert collect_tuples(readings.daily_count_table(spark, output).read()) == [
        (1, date(2024, 12, 11), 1, 1, 0),
        (1, date(2025, 1, 1), 2, 2, 0),
        (1, date(2025, 1, 2), 1, 0, 1),
    ]
    assert count_state_rows(spark, output) == 2


def test_reading_at_horizon_boundary_is_emitted_once(spark, inbox, output):
    inbox.deliver(
        reading(-500, -500), reading(1, 1), reading(HOURS_PER_WEEK, HOURS_PER_WEEK)
    )
    readings.deduplicate_readings(spark, inbox.path, output)
    readings.deduplicate_readings(
        spark,
        inbox.deliver(reading(0, HOURS_PER_WEEK), reading(1, HOURS_PER_WEEK)),
        output,
    )
    assert collect_tuples(spark.read.parquet(output), "datetime") == [
        (hour(n),) for n in (-500, 0, 1, HOURS_PER_WEEK)
    ]
    assert count_state_rows(spark, output) == 3


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_deduplication_keeps_one_input_row_per_key(spark, tmp_path, sample_dir, tables):
    data_dir = sample_dir if tables == "sample" else write_edge_case_tables(tmp_path)
    statement = read_sql_statement(readings.deduplicate_readings, "on_time_readings")
    on_time_rows = {
        tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()
    }
    deduplicated_rows = collect_tuples(readings.stream_dedup_readings(spark, data_dir))
    assert set(deduplicated_rows) <= on_time_rows
    assert [row[:3] for row in deduplicated_rows] == sorted(
        {row[:3] for row in on_time_rows}
    )


def test_current_conditions_ignore_older_readings_and_apply_corrections(
    spark, inbox, output
):
    for row, expected_value in (
        (reading(5, 5, 3.0), 3.0),
        (reading(4, 6, 9.0), 3.0),
        (reading(5, 999, 2.0), 2.0),
    ):
        readings.track_conditions(spark, inbox.deliver(row), output)
        assert collect_tuples(
            readings.condition_table(spark, output).read(), "value"
        ) == [(expected_value,)]
        assert compact_table(spark, "conditions", output).figures == {"rows": 1}


def test_late_reading_splits_or_removes_outage(spark, inbox, output):
    def detect_outages():
        outages.watch_outages(spark, inbox.path, output)
        return collect_tuples(
            outages.read_outages(spark, output), "silent_from", "silent_hours"
        )

    inbox.deliver(
        *[reading(event_hour, event_hour) for event_hour in (-900, -800, 0, 3, 8, 20)]
    )
    assert detect_outages() == [
        (hour(-900), 100),
        (hour(-800), 800),
        (hour(3), 5),
        (hour(8), 12),
    ]
    inbox.deliver(
        *[reading(event_hour, 20) for event_hour in (20 - HOURS_PER_WEEK, 5, 12)]
    )
    uncommit_last_batch(output)
    assert detect_outages() == [
        (hour(-900), 100),
        (hour(-800), 652),
        (hour(-148), 148),
        (hour(8), 4),
        (hour(12), 8),
    ]


def test_continuous_run_raises_and_stops_all_streams_when_one_fails(
    spark, inbox, output
):
    def fail_batch(_batch_df, _batch_id):
        raise RuntimeError("the table is full")

    report = JobReport("test", output)
    stream_df = runner.read_inbox_stream(
        spark, inbox.deliver(reading(0, 0)), inbox.table
    )
    writers = runner.to_quarantine(stream_df, report, "all"), runner.to_table(
        stream_df, fail_batch, report, "n"
    )
    with pytest.raises(StreamingQueryException, match="the table is full"):
        runner.run(spark, *writers, every="1 second")
    assert not spark.streams.active
