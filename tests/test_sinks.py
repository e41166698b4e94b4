"""Atomic writes and duplicate key handling in the sinks."""

import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from hourloom import storage
from hourloom.errors import JobError, KeyViolationError
from hourloom.functions.times import LOCAL_TZ
from hourloom.schemas import BIGINT, DOUBLE, HOUR_KEY, TEXT, TIME, struct
from hourloom.session import materialize, get_shared_folder
from hourloom.sinks.csv import write_csv, write_partitioned_csv
from hourloom.sinks.keyed_table import LOADS_PER_FOLD, KeyedTable, UpsertTable
from hourloom.sources.csv import KEEP_EMPTY_STRINGS, read_csv
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import (
    read_csv_lines,
    snapshot_files,
    make_df,
    hour,
    get_physical_plan,
    collect_tuples,
    write_text,
)

SCHEMA = struct(location_id=BIGINT, datetime=TIME, rain=DOUBLE)
TASK_FAILURE = (PySparkException, Py4JJavaError)


@pytest.fixture
def rain(spark):
    """Return a factory that builds a DataFrame from (station, hour of 2025, rain) tuples."""
    return lambda *rows: make_df(
        spark, SCHEMA, [(key, hour(offset), value) for key, offset, value in rows]
    )


def inject_task_failure(df):
    """Return the DataFrame with a rain column that fails the task when its value is 13."""
    return df.withColumn("rain", expr("IF(rain = 13, raise_error('lost'), rain)"))


def test_materialize_writes_to_shared_folder(spark, rain):
    materialized_df = materialize(rain((1, 0, 1.0)))
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    assert all(
        Path(path.removeprefix("file:")).is_relative_to(shared_dir)
        for path in materialized_df.inputFiles()
    )
    assert collect_tuples(materialized_df) == [(1, hour(0), 1.0)]


def test_publish_fails_when_target_folder_exists(spark, tmp_path):
    write_text(tmp_path / "taken" / "file", "kept")
    with pytest.raises(JobError), storage.Staging(spark, str(tmp_path)) as staging:
        storage.make_folder(spark, staging.folder)
        staging.publish(str(tmp_path / "taken"))
    assert [path.name for path in tmp_path.rglob("*")] == ["taken", "file"]


class TestCsv:
    def test_strings_round_trip_unchanged(self, spark, tmp_path):
        schema = struct(number=BIGINT, text=TEXT)
        write_csv(make_df(spark, schema, enumerate(EDGE_CASE_STRINGS)), str(tmp_path))
        actual_df = read_csv(spark, str(tmp_path), schema, **KEEP_EMPTY_STRINGS)
        assert collect_tuples(actual_df) == list(enumerate(EDGE_CASE_STRINGS))

    def test_part_files_are_globally_sorted_with_nulls_last(
        self, spark, tmp_path, configure
    ):
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
        df = make_df(
            spark, SCHEMA, [(10, hour(0)), (2, None), (2, hour(1), 0.5), (2, hour(0))]
        )
        assert write_csv(df, str(tmp_path), HOUR_KEY, LOCAL_TZ) == 4
        assert len(list(tmp_path.rglob("part-*.csv"))) > 1
        assert read_csv_lines(tmp_path) == [
            "location_id,datetime,rain",
            "2,2025-01-01 07:00:00+07:00,",
            "2,2025-01-01 08:00:00+07:00,0.5",
            "2,,",
            "10,2025-01-01 07:00:00+07:00,",
        ]

    def test_new_version_is_written_atomically_and_preserves_existing_files(
        self, spark, tmp_path, rain
    ):
        write_text(tmp_path / "notes.txt", "not ours")
        write_csv(rain((1, 0, 1.0)), str(tmp_path))
        files_before = snapshot_files(tmp_path)
        with pytest.raises(TASK_FAILURE):
            write_csv(
                inject_task_failure(rain((1, 0, 2.0), (2, 0, 13.0)).repartition(2)),
                str(tmp_path),
            )
        assert collect_tuples(read_csv(spark, str(tmp_path), SCHEMA), "rain") == [
            (1.0,)
        ]
        write_csv(rain((1, 0, 3.0)), str(tmp_path))
        assert collect_tuples(read_csv(spark, str(tmp_path), SCHEMA), "rain") == [
            (3.0,)
        ]
        assert files_before.items() <= snapshot_files(tmp_path).items()

    def test_overwrites_only_written_partitions_and_only_on_success(
        self, spark, tmp_path, rain
    ):
        def write(df):
            write_partitioned_csv(df, str(tmp_path), ["location_id"], "datetime")

        write(rain((1, 0, 1.0), (2, 0, 1.0), (2, 1, 1.0)))
        write(rain((2, 5, 2.0)))
        with pytest.raises(TASK_FAILURE):
            write(inject_task_failure(rain((1, 0, 3.0), (3, 0, 13.0)).repartition(2)))
        assert collect_tuples(read_csv(spark, str(tmp_path), SCHEMA)) == [
            (1, hour(0), 1.0),
            (2, hour(5), 2.0),
        ]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path, rain):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, HOUR_KEY, "datetime")
        assert table.append(rain((1, -1000, 1.0), (1, 0, None)), "history") == 2
        return table

    def test_insert_absent_keeps_existing_row_even_with_nulls(self, table, rain):
        batch_df = rain((1, 0, 5.0), (1, 1, 7.0), (1, 1, 6.0)).withColumnRenamed(
            "rain", "RAIN"
        )
        assert table.insert_absent(batch_df, "run", "rain") == 1
        assert collect_tuples(table.read(), "rain") == [(None,), (1.0,), (6.0,)]

    def test_empty_or_duplicate_load_writes_nothing(self, table, rain):
        paths_before = sorted(Path(table.path).rglob("*"))
        assert table.insert_absent(rain(), "empty", "rain") == 0
        assert table.insert_absent(rain((1, 0, 5.0)), "again", "rain") == 0
        assert sorted(Path(table.path).rglob("*")) == paths_before

    @pytest.mark.parametrize("bad_row", [(1, 0, 2.0), (1, 9, 2.0), (None, 9, 2.0)])
    def test_append_rejects_existing_duplicate_or_null_key_without_leaving_files(
        self, table, rain, bad_row
    ):
        paths_before = sorted(Path(table.path).rglob("*"))
        with pytest.raises(KeyViolationError):
            table.append(rain((1, 9, 2.0), bad_row), "more")
        assert sorted(Path(table.path).rglob("*")) == paths_before

    def test_failed_replace_preserves_existing_table(self, table, rain):
        with pytest.raises(TASK_FAILURE):
            table.replace(inject_task_failure(rain((2, 0, 13.0)).repartition(2)), "new")
        assert table.read().count() == 2
        assert not list(Path(table.path).glob("_staging*"))
        table.replace(rain((2, 0, 2.0)), "new")
        assert collect_tuples(table.read()) == [(2, hour(0), 2.0)]

    def test_load_prunes_unrelated_week_partitions(self, table, rain):
        (old_file,) = Path(table.path).rglob("week=2024-11-18/*.parquet")
        # Corrupt the file so that the load fails if it reads this partition.
        old_file.write_bytes(b"not parquet")
        assert table.insert_absent(rain((1, 0, 5.0), (1, 1, 5.0)), "run", "rain") == 1

    def test_batch_time_range_is_pushed_down_to_existing_key_scan(
        self, table, rain, configure
    ):
        configure("spark.sql.maxMetadataStringLength", "1000")
        pushdown_pattern = (
            r"PushedFilters: .*GreaterThanOrEqual\(datetime.*LessThanOrEqual\(datetime"
        )
        assert re.search(
            pushdown_pattern,
            get_physical_plan(table.read_around(rain((1, 0, 5.0), (1, 1, 5.0)))),
        )

    def test_input_file_count_stays_bounded_over_fifty_loads(
        self, spark, tmp_path, rain
    ):
        table = UpsertTable(spark, str(tmp_path), SCHEMA, HOUR_KEY, "datetime")
        file_counts = []
        for batch_id in range(50):
            batch_df = rain(
                (1, batch_id, float(batch_id)), (1, batch_id + 1, float(batch_id))
            )
            table.upsert(batch_df, f"batch-{batch_id}")
            file_counts.append(len(table.read_around(batch_df).inputFiles()))
        assert max(file_counts) == LOADS_PER_FOLD
        assert collect_tuples(table.read(), "rain") == [
            (value,) for value in (*range(50), 49)
        ]

    def test_compaction_leaves_no_duplicates_in_raw_parquet(
        self, spark, table, rain, monkeypatch
    ):
        monkeypatch.setattr("hourloom.sinks.keyed_table.LOADS_PER_FOLD", 2)
        table.insert_absent(rain((1, 1, 2.0), (1, 500, 3.0)), "run", "rain")
        assert len(table.read().inputFiles()) == 3 and table.read().count() == 4
        assert collect_tuples(
            spark.read.parquet(table.path), *SCHEMA.names
        ) == collect_tuples(table.read())

    def test_registered_table_has_schema_comment_and_current_data_after_replace(
        self, spark, table, rain
    ):
        table.register("rain_hours", "old")
        table.replace(rain((2, 0, 2.0)), "new")
        table.register("rain_hours", "Rain per hour")
        table.insert_absent(rain((2, 1, 3.0)), "run", "rain")
        spark.catalog.refreshTable("rain_hours")
        assert spark.catalog.getTable("rain_hours").description == "Rain per hour"
        assert spark.table("rain_hours").schema == SCHEMA
        assert collect_tuples(spark.table("rain_hours"), "rain") == [(2.0,), (3.0,)]
        spark.sql("DROP TABLE rain_hours")

    def test_register_only_replaces_external_tables(self, spark, table, rain):
        rain().createTempView("someone_elses")
        with pytest.raises(JobError, match="external"):
            table.register("someone_elses", "")
        assert spark.catalog.dropTempView("someone_elses")

    def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
        self, spark, tmp_path, rain
    ):
        table = UpsertTable(spark, str(tmp_path), SCHEMA, HOUR_KEY, "datetime")
        first_batch_df = rain((1, 0, 1.0), (1, 1, 1.0))
        assert table.upsert(first_batch_df, "a") == 2
        assert (
            table.upsert(rain((1, 1, None), (1, 2, 2.0)), "b", count_only_new=True) == 1
        )
        assert table.upsert(first_batch_df, "a") == 0
        expected = [(1, hour(0), 1.0), (1, hour(1), None), (1, hour(2), 2.0)]
        assert collect_tuples(table.read()) == expected
        assert table.compact() == 3
        assert collect_tuples(table.read()) == expected
        assert len(
            table.read().inputFiles()
        ) == 1 and "Exchange" not in get_physical_plan(table.read())
