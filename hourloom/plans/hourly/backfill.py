"""Backfill the hourly table from a merged dataset, or rebuild it from raw payloads."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourloom import storage
from hourloom.functions.times import LOCAL_TZ
from hourloom.operators.feeds import readable
from hourloom.operators.keys import find_key_violations, split_on_key_violations
from hourloom.plans.feeds.files import check_landing, combine_feed
from hourloom.plans.feeds.landing import land_history
from hourloom.plans.feeds.merge import merge_feeds, build_merged_hours, read_hourly_csv
from hourloom.plans.hourly.table import COMMENT, HISTORY_BATCH, hourly_table, read_hours
from hourloom.report import JobReport
from hourloom.schemas import FEEDS, HOUR_KEY
from hourloom.session import (
    tune_for_small_files,
    materialize,
    create_scratch_folder,
    run_concurrently,
)
from hourloom.sinks.csv import write_csv
from hourloom.sources.tables import load, table_path


def backfill(
    spark: SparkSession,
    history: str,
    table: str,
    name: str | None = None,
    append: bool = False,
) -> JobReport:
    """Create or overwrite the hourly table from the merged history CSV.

    Rows with a null or duplicate key are quarantined, including the first occurrence. With
    `append`, existing rows are kept, and a conflict with an existing key fails the load without
    modifying the table. If `name` is set, the table is also registered in the Spark catalog.
    """
    report = JobReport("backfill", table)
    storage.require_inputs(spark, history=history)
    history_df = materialize(read_hourly_csv(spark, history, "history"))
    valid_df, rejected_df = split_on_key_violations(
        history_df, materialize(find_key_violations(history_df, HOUR_KEY))
    )
    report.flag("null_or_repeated_keys", rejected_df)

    target = hourly_table(spark, table)
    write_batch = target.append if append else target.replace
    report.note(rows_loaded=write_batch(valid_df.drop("time_text"), HISTORY_BATCH))
    if name:
        target.register(name, COMMENT)
    return report


def rebuild(
    spark: SparkSession,
    payloads: str,
    stations: str,
    work: str,
    table: str,
    name: str | None = None,
) -> JobReport:
    """Run the history pipeline: ingest, combine, validate, merge and overwrite the hourly table.

    Stages write to the `work` directory. Rerunning with the same directory resumes after the last
    completed stage; use a new directory to start from the beginning.
    """
    report = JobReport("rebuild", table)
    storage.require_inputs(spark, payloads=payloads, stations=stations)
    landing_dir = f"{work}/landing"
    combined_dir = f"{work}/combined"
    merged_dir = f"{work}/merged"

    def run_stage(
        stage_name: str, job: Callable[..., JobReport], *args: str | None, **kwargs
    ) -> None:
        marker_path = f"{work}/_finished/{stage_name}"
        if storage.exists(spark, marker_path):
            report.note(**{stage_name: "finished earlier"})
        else:
            report.note(**{stage_name: job(spark, *args, **kwargs).figures})
            storage.make_folder(spark, marker_path)

    def prepare_feed(feed: str) -> str:
        run_stage(
            f"land_{feed}",
            land_history,
            feed,
            payloads,
            stations,
            f"{landing_dir}/{feed}",
        )
        run_stage(
            f"combine_{feed}",
            combine_feed,
            feed,
            landing_dir,
            f"{combined_dir}/{feed}",
            strict=True,
        )
        return f"{combined_dir}/{feed}"

    with tune_for_small_files(spark):
        feed_paths = run_concurrently(
            spark, lambda: prepare_feed("air"), lambda: prepare_feed("weather")
        )
        run_stage("check_landing", check_landing, landing_dir, stations)
    run_stage("merge", merge_feeds, *feed_paths, stations, merged_dir, strict=True)
    run_stage("load", backfill, merged_dir, table, name)
    return report


def hourly_table_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into a staging CSV, backfill a new hourly table and return its rows."""
    scratch_dir = create_scratch_folder(spark, "backfill")
    history_path = f"{scratch_dir}/history"
    target_path = f"{scratch_dir}/table"
    table_name = f"hours_{uuid.uuid4().hex}"
    feed_dfs = [
        readable(load(spark, data_dir, f"{feed.name}_hourly")) for feed in FEEDS
    ]
    write_csv(
        build_merged_hours(*feed_dfs, load(spark, data_dir, "stations")),
        history_path,
        zone=LOCAL_TZ,
    )
    backfill(spark, history_path, target_path, table_name)
    # The scratch directory is deleted on exit, so drop the table to avoid a stale catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return read_hours(spark, target_path)


def hourly_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the history payloads and return the new hourly table."""
    scratch_dir = create_scratch_folder(spark, "rebuild")
    input_paths = table_path(data_dir, "history_payloads"), table_path(
        data_dir, "stations"
    )
    return read_hours(
        spark,
        rebuild(
            spark, *input_paths, f"{scratch_dir}/work", f"{scratch_dir}/table"
        ).output,
    )
