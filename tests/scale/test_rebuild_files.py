"""The backfill pipeline lands one file per station and feed. The payloads are synthetic."""

from hourloom.plans.hourly.backfill import rebuild
from tests.support import hour, make_payload, station, write_table


def test_lands_one_file_per_station_and_feed(spark, tmp_path):
    rows = [
        make_payload(1, 1, "air", hour(0), [1.5]),
        make_payload(2, 1, "weather", hour(0), [2.5]),
    ]
    payloads = write_table(tmp_path / "history.parquet", "history_payloads", rows)
    stations = write_table(tmp_path / "stations.parquet", "stations", [station(1)])
    report = rebuild(
        spark, payloads, stations, str(tmp_path / "work"), str(tmp_path / "table")
    )
    assert report.figures["load"]["rows_loaded"] == 1
    landed_files = tmp_path.glob("work/landing/*/location_id=1/*")
    assert [path.name for path in landed_files] == ["part-00000.csv"] * 2
