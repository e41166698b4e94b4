"""CSV partitions written and committed by tasks match Spark's writer. All texts are synthetic."""

from pathlib import Path

from hourloom.sinks import csv
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import read_csv_lines, make_df, hour

COLUMNS = "name string, datetime timestamp, note string"


def write(spark, folder: Path, *rows: tuple) -> int:
    return csv.write_partitioned_csv(
        make_df(spark, COLUMNS, rows), str(folder), ["name"], "datetime"
    )


def read_csv_parts(folder: Path) -> dict[str, bytes]:
    return {path.parent.name: path.read_bytes() for path in folder.glob("*/part-*.csv")}


def test_partition_is_single_file_identical_to_spark_output(
    spark, tmp_path, monkeypatch
):
    names = [None, "a/b", "50%", "x=y:z", " ầ ", "..", "[{*}]"]
    rows = [
        (name, hour(n), text)
        for name in names
        for n, text in enumerate([*EDGE_CASE_STRINGS, "", None])
    ]
    assert write(spark, tmp_path / "tasks", *rows) == len(rows)
    assert [path.name for path in (tmp_path / "tasks").glob("*/*")] == [
        "part-00000.csv"
    ] * 7
    monkeypatch.setattr("hourloom.storage.is_mounted", lambda *_: False)
    assert write(spark, tmp_path / "spark", *rows) == len(rows)
    assert read_csv_parts(tmp_path / "tasks") == read_csv_parts(tmp_path / "spark")


def test_multi_file_partition_is_sorted_and_fully_overwritten(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "1")
    monkeypatch.setitem(csv.WRITE_OPTIONS, "maxRecordsPerFile", 2)
    write(
        spark,
        tmp_path,
        *[("a", hour(n), str(n)) for n in range(5)],
        ("b", hour(0), "old")
    )
    assert len(list(tmp_path.glob("name=a/part-*"))) == 3
    assert [line[-1] for line in read_csv_lines(tmp_path / "name=a")[1:]] == list(
        "01234"
    )
    assert write(spark, tmp_path, ("a", hour(0), "new"), ("b", hour(0), "new")) == 2
    assert read_csv_lines(tmp_path) == [
        "datetime,note",
        *["2025-01-01 00:00:00+00:00,new"] * 2,
    ]
