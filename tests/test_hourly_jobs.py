"""Backfilling, rebuilding, loading, publishing and querying the hourly table."""

import pytest

from hourloom.errors import JobError, KeyViolationError, MissingInputError
from hourloom.plans.hourly import backfill, publish, serving
from hourloom.plans.hourly.table import COMMENT, read_hours
from tests.support import (
    snapshot_files,
    make_df,
    hour,
    make_payload,
    station,
    collect_tuples,
    write_table,
    write_text,
)


@pytest.fixture
def stations(tmp_path):
    return write_table(
        tmp_path / "stations.parquet", "stations", [station(1), station(2)]
    )


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def runs(tmp_path):
    """Two runs of station 1. The first has no usable weather and ends in a forecast hour."""
    rows = [
        make_payload(1, 1, "air", hour(0), [1.0, 1.0, 1.0], run_at=hour(1)),
        make_payload(2, 1, "weather", hour(0), [1.0], run_at=hour(1), hourly=None),
        make_payload(3, 1, "air", hour(1), [2.0, 2.0], run_at=hour(2)),
        make_payload(4, 1, "weather", hour(1), [2.0, 2.0], run_at=hour(2)),
        make_payload(5, 9, "air", hour(1), [2.0, 2.0], run_at=hour(2)),
    ]
    return write_table(tmp_path / "recent.parquet", "recent_payloads", rows)


def test_backfill_quarantines_invalid_keys_and_append_rejects_existing_keys(
    spark, tmp_path, table
):
    lines = [
        "datetime,location_id,rain",
        "2025-01-01 07:00:00+07:00,1.0,0.5",
        "2025-01-01 08:00:00+07:00,1,1",
        "2025-01-01T01:00:00Z,1,1",
        "never,1,2",
        "2025-01-01 09:00:00+07:00,,3",
        "2025-01-01 09:00:00+07:00,1.5,4",
    ]
    history_path = write_text(tmp_path / "history.csv", "\n".join(lines))
    report = backfill.backfill(spark, history_path, table, "backfilled")
    assert report.figures == {"null_or_repeated_keys": 5, "rows_loaded": 1}
    assert spark.catalog.getTable("backfilled").description == COMMENT
    spark.sql("DROP TABLE backfilled")
    with pytest.raises(KeyViolationError, match="already"):
        backfill.backfill(spark, history_path, table, append=True)
    stored_df = read_hours(spark, table)
    assert collect_tuples(stored_df, "location_id", "datetime", "rain") == [
        (1, hour(0), 0.5)
    ]


def test_backfill_raises_when_history_is_missing(spark, tmp_path, table):
    with pytest.raises(MissingInputError, match="history"):
        backfill.backfill(spark, str(tmp_path / "absent.csv"), table)


def test_rebuild_resumes_after_last_completed_stage(
    spark, tmp_path, stations, table, monkeypatch
):
    rows = [
        make_payload(1, 1, "air", hour(0), [1.5, 2.5]),
        make_payload(2, 1, "weather", hour(1), [3.5]),
    ]
    payloads_path = write_table(tmp_path / "history.parquet", "history_payloads", rows)
    work_dir = tmp_path / "work"

    def fail_stage(*_args, **_kwargs):
        raise JobError("stopped")

    with monkeypatch.context() as patched, pytest.raises(JobError, match="stopped"):
        patched.setattr(backfill, "merge_feeds", fail_stage)
        backfill.rebuild(spark, payloads_path, stations, str(work_dir), table)
    files_before = snapshot_files(work_dir / "combined")

    metrics = backfill.rebuild(
        spark, payloads_path, stations, str(work_dir), table
    ).figures
    executed_stages = [
        stage for stage, result in metrics.items() if result != "finished earlier"
    ]
    assert executed_stages == ["merge", "load"]
    assert metrics["load"]["rows_loaded"] == 2
    assert snapshot_files(work_dir / "combined") == files_before
    assert collect_tuples(read_hours(spark, table), "pm10_cams", "rain", "lat") == [
        (1.5, None, 21.0),
        (2.5, 3.5, 21.0),
    ]


def test_latest_readings_sql_filters_by_station_and_sorts_newest_first(spark):
    rows = [
        {
            "location_id": location_id,
            "datetime": hour(offset),
            "pm2_5_cams": offset % 13 or None,
        }
        for location_id in (1, 2)
        for offset in range(14)
    ]
    latest_df = serving.run_sql(
        make_df(spark, "station_hours", rows), serving.LATEST_READINGS_SQL, station=2
    )
    assert [(row.location_id, row.pm2_5_cams) for row in latest_df.collect()] == [
        (2, n) for n in range(12, 2, -1)
    ]
