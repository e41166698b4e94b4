"""Daily counts write few files regardless of state partitioning. The readings are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hourloom.streaming.readings import count_daily, daily_count_table
from tests.support import collect_tuples
from tests.test_streaming import (
    HOURS_PER_WEEK,
    StreamSourceFolder,
    uncommit_last_batch,
    reading,
    count_state_rows,
)


@pytest.fixture
def inbox(tmp_path):
    return StreamSourceFolder(tmp_path, "measurements")


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "counts")


def make_station_readings(n_stations: int, *hours: int) -> list[dict]:
    return [
        reading(hour, hour) | {"location_id": n}
        for hour in hours
        for n in range(n_stations)
    ]


def count_files_per_week(table_path: str) -> list[int]:
    return list(
        Counter(
            path.parent for path in Path(table_path).rglob("week=*/part-*")
        ).values()
    )


def test_load_writes_one_file_per_small_partition_even_after_restart(
    spark, inbox, table
):
    count_daily(
        spark,
        inbox.deliver(
            *make_station_readings(40, 0, 2 * HOURS_PER_WEEK, 4 * HOURS_PER_WEEK)
        ),
        table,
    )
    uncommit_last_batch(table)
    count_daily(
        spark, inbox.deliver(*make_station_readings(40, 4 * HOURS_PER_WEEK + 1)), table
    )
    assert count_files_per_week(table) == [1] * 4
    assert (
        collect_tuples(daily_count_table(spark, table).read(), "n_rows")
        == [(1,)] * 80 + [(2,)] * 40
    )
    assert count_state_rows(spark, table) == 40


def test_large_partition_is_written_by_multiple_tasks(spark, inbox, table, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    count_daily(spark, inbox.deliver(*make_station_readings(3000, 0)), table)
    (n_files,) = count_files_per_week(table)
    assert n_files > 1 and daily_count_table(spark, table).read().count() == 3000


def test_counts_duplicates_and_missing_values_but_ignores_null_timestamps(
    spark, inbox, table
):
    assert count_daily(spark, inbox.deliver(), table).figures["rows_ignored"] == 0
    rows = [reading(0, 1, value) for value in (0.0, 0.0, -1.0, None, float("nan"))]
    inbox.deliver(*rows, reading(0, 1) | {"datetime": None})
    assert count_daily(spark, inbox.path, table).figures["rows_ignored"] == 1
    assert collect_tuples(daily_count_table(spark, table).read()) == [
        (1, date(2025, 1, 1), 5, 2, 1)
    ]


def test_null_location_id_fails_batch(spark, inbox, table):
    inbox.deliver(reading(0, 0), reading(0, 0) | {"location_id": None})
    with pytest.raises(StreamingQueryException, match="are null"):
        count_daily(spark, inbox.path, table)
    assert not daily_count_table(spark, table).is_loaded()
