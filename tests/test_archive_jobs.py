"""Tests for exporting, refreshing, combining and cleaning sensor files. All data is synthetic."""

import gzip
import json
import os
from pathlib import Path

import pytest

from hourloom.cli import instant
from hourloom.plans.archive import pages
from hourloom.schemas import READINGS
from tests.support import read_csv_lines, hour, collect_tuples, write_table, write_text

HEADER = ",".join(READINGS.names)


def line(location_id: int, time: str, value: float = 1.0) -> str:
    return f'{location_id},11,"Mill, roof",{time},21.0,105.8,pm25,µg/m³,{value}'


def add_file(
    archive_dir: Path, location_id: int, day: str, *times: str, landed: float = 0
) -> Path:
    path = (
        archive_dir
        / f"locationid={location_id}/year={day[:4]}/month={day[5:7]}/{day}.csv.gz"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "\n".join([HEADER, *[line(location_id, time) for time in times]])
    path.write_bytes(gzip.compress(text.encode()))
    os.utime(path, (hour(landed).timestamp(),) * 2)
    return path


@pytest.fixture
def archive(tmp_path):
    """Build an archive with corrupt files in the partitions that no job should read."""
    archive_dir = tmp_path / "archive"
    add_file(
        archive_dir,
        1,
        "2024-06-10",
        "2024-06-10T14:00:00+07:00",
        "2024-06-10T15:00:00+07:00",
    )
    add_file(archive_dir, 1, "2024-07-01", "2024-07-01T01:00:00+07:00")
    add_file(archive_dir, 2, "2023-03-01", "2023-03-01T12:00:00+07:00")
    for location_id, day in ((1, "2023-03-01"), (9, "2024-07-01")):
        add_file(archive_dir, location_id, day, landed=5).write_bytes(b"not gzip")
    return archive_dir


def test_reports_failed_pages_and_stations_without_readings(spark, tmp_path):
    body = json.dumps({"results": [{"sensorsId": 11, "value": 2.5}]})
    responses = [
        (1, 1, 200, body),
        (1, 1, 200, body[:-1]),
        (1, 2, 429, body),
        (2, 1, 200, '{"results": []}'),
        (1, 1, 200, body.replace('"', "'")),
        (1, 1, 200, body.replace("value", "line\nbreak")),
    ]
    rows = [
        (n, location_id, hour(0), hour(9), *response)
        for n, (location_id, *response) in enumerate(responses)
    ]
    pages_path = write_table(tmp_path / "pages.parquet", "measurement_pages", rows)
    report = pages.collect_pages(spark, pages_path, str(tmp_path / "out"))
    assert collect_tuples(report.tables["failed_pages"], "page_id", "reason") == [
        (1, "invalid_json"),
        (2, "status_429"),
        (4, "invalid_json"),
        (5, "invalid_json"),
    ]
    assert collect_tuples(report.tables["stations_without_readings"]) == [(2,)]
    assert read_csv_lines(tmp_path / "out/location_id=1")[1:] == ["0,1,11,,,,2.5"]
