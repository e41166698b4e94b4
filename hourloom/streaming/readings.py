"""Streaming jobs for sensor readings: deduplication, daily counts, hourly means and latest values.

The aggregation jobs upsert every group that a micro-batch updates, so their tables include the
most recent hours and days while those windows are still open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    try_divide,
    window,
)

from hourloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    LOCAL_TZ,
    to_local_date,
    utc_offset_seconds,
    time_bucket_start,
)
from hourloom.functions.values import is_valid_concentration
from hourloom.operators.keys import deduplicate_within_batches
from hourloom.report import JobReport
from hourloom.schemas import BIGINT, DATE, DOUBLE, POLLUTANTS, TEXT, TIME, struct
from hourloom.session import configured, tune_for_small_files
from hourloom.sinks.keyed_table import UpsertTable
from hourloom.sinks.layout import observe_row_count
from hourloom.sinks.loads import has_batch, new_load
from hourloom.streaming.runner import (
    read_inbox_stream,
    is_on_time,
    filter_on_time,
    replay,
    run,
    to_log,
    to_table,
    window_start,
)

READING_LOG_SCHEMA = struct(
    location_id=BIGINT, sensors_id=BIGINT, datetime=TIME, value=DOUBLE, landed_at=TIME
)
WIDE_HOURS_SCHEMA = struct(
    location_id=BIGINT,
    hour_start=TIME,
    **dict.fromkeys(POLLUTANTS, DOUBLE),
    n_readings=BIGINT,
)
_WIDE_KEY = ["location_id", "hour_start"]


def daily_count_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table of `count_daily`."""
    schema = struct(
        location_id=BIGINT,
        local_day=DATE,
        n_rows=BIGINT,
        n_valid=BIGINT,
        n_negative=BIGINT,
    )
    return UpsertTable(spark, path, schema, ["location_id", "local_day"], "local_day")


def wide_hour_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table of `widen_hours`. `n_<pollutant>` is each mean's reading count."""
    schema = struct(
        WIDE_HOURS_SCHEMA, **{f"n_{pollutant}": BIGINT for pollutant in POLLUTANTS}
    )
    return UpsertTable(spark, path, schema, _WIDE_KEY, "hour_start")


def condition_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table of `track_conditions`."""
    schema = struct(
        location_id=BIGINT, parameter=TEXT, datetime=TIME, landed_at=TIME, value=DOUBLE
    )
    return UpsertTable(spark, path, schema, ["location_id", "parameter"])


def deduplicate_readings(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> JobReport:
    """Deduplicate on-time readings by station, sensor and timestamp, and append them to a log."""
    key_cols = ["location_id", "sensors_id", "datetime"]
    readings = read_inbox_stream(spark, inbox, "measurements").select(
        *READING_LOG_SCHEMA.names
    )
    valid_df = readings.filter(is_on_time() & isnotnull("sensors_id"))
    deduped_df = filter_on_time(
        deduplicate_within_batches(valid_df, key_cols)
    ).dropDuplicates([*key_cols[:2], "event_time"])
    run(spark, to_log(deduped_df.drop("event_time"), output), every=every)
    return JobReport("deduplicate-readings", output)


def count_daily(
    spark: SparkSession, inbox: str, table: str, every: str | None = None
) -> JobReport:
    """Count the on-time readings per station and local day, and report how many were ignored.

    Ignored rows are quarantined, and their count is logged for each micro-batch.
    """
    report = JobReport("count-daily", table)
    report.paths["ignored_rows"] = quarantine_path = f"{table}/_quarantine/ignored_rows"

    def upsert_counts(batch_df: DataFrame, batch_id: str) -> int:
        # Spark disables AQE for stateful streams, so every state partition would write a file to
        # every weekly partition. Re-enabling it is safe: the stateful stage is already planned.
        session = batch_df.sparkSession
        with configured(
            session, {"spark.sql.adaptive.enabled": "true"}
        ), tune_for_small_files(session):
            return daily_count_table(session, table).upsert(batch_df, batch_id)

    def quarantine_ignored_rows(batch_df: DataFrame, batch_id: str) -> int:
        if has_batch(spark, quarantine_path, batch_id):
            return 0
        observed_df, get_row_count = observe_row_count(batch_df)
        with new_load(spark, quarantine_path, batch_id) as load_dir:
            observed_df.write.parquet(load_dir)
        return get_row_count()

    readings = read_inbox_stream(spark, inbox, "measurements").select(
        "location_id", "datetime", "value", "landed_at"
    )
    local_midnight_offset = f"{-utc_offset_seconds(LOCAL_TZ) % SECONDS_PER_DAY} seconds"
    counts_df = (
        filter_on_time(readings)
        .groupBy(
            "location_id",
            window("event_time", "1 day", startTime=local_midnight_offset),
        )
        .agg(
            F.count("*").alias("n_rows"),
            count_if(is_valid_concentration()).alias("n_valid"),
            count_if(col("value") < 0).alias("n_negative"),
        )
        .withColumn("local_day", to_local_date(window_start(), LOCAL_TZ))
        .drop("window")
    )
    run(
        spark,
        to_table(counts_df, upsert_counts, report, "days_stored"),
        to_table(
            readings.filter(~is_on_time()),
            quarantine_ignored_rows,
            report,
            "rows_ignored",
            "ignored",
        ),
        every=every,
    )
    report.note(rows_ignored=sum(report.figures["rows_ignored"].values()))
    return report


def _aggregate_hourly_totals(readings: DataFrame) -> DataFrame:
    """Compute the sum and count of each pollutant's readings per station and UTC hour."""
    agg_exprs = [
        expr(
            f"{agg_func}(IF(parameter = '{pollutant}', value, NULL)) AS {prefix}{pollutant}"
        )
        for agg_func, prefix in (("sum", "sum_"), ("count", "added_"))
        for pollutant in POLLUTANTS
    ]
    hour_start = time_bucket_start("datetime", SECONDS_PER_HOUR).alias("hour_start")
    return readings.groupBy("location_id", hour_start).agg(*agg_exprs)


def _merge_with_stored_totals(stored_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Merge `totals_df` with matching stored rows into wide rows of updated means and counts."""
    counts = {
        f"n_{pollutant}": expr(f"zeroifnull(n_{pollutant}) + added_{pollutant}")
        for pollutant in POLLUTANTS
    }
    means = {
        pollutant: coalesce(
            try_divide(
                expr(f"zeroifnull({pollutant} * n_{pollutant}) + sum_{pollutant}"),
                count,
            ),
            pollutant,
        )
        for pollutant, count in zip(POLLUTANTS, counts.values())
    }
    joined_df = totals_df.join(stored_df.hint("merge"), _WIDE_KEY, "left")
    columns = means | counts | {"n_readings": sum(counts.values())}
    return joined_df.select(
        *_WIDE_KEY, *(column.alias(name) for name, column in columns.items())
    )


def widen_hours(
    spark: SparkSession, inbox: str, table: str, every: str | None = None
) -> JobReport:
    """Maintain one row per station and UTC hour with the mean of each pollutant's valid readings.

    Each micro-batch is merged with the stored rows for its hours, so the query is stateless.
    """
    report = JobReport("widen-hours", table)
    target = wide_hour_table(spark, table)

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> int:
        hours_df = batch_df.select(
            time_bucket_start("datetime", SECONDS_PER_HOUR).alias("hour_start")
        ).distinct()
        return target.upsert(
            _merge_with_stored_totals(
                target.read_around(hours_df), _aggregate_hourly_totals(batch_df)
            ),
            batch_id,
        )

    valid_df = (
        read_inbox_stream(spark, inbox, "measurements")
        .filter(
            is_on_time() & is_valid_concentration() & col("parameter").isin(*POLLUTANTS)
        )
        .select("location_id", "datetime", "parameter", "value")
    )
    run(spark, to_table(valid_df, upsert_batch, report, "hours_stored"), every=every)
    return report


def track_conditions(
    spark: SparkSession, inbox: str, table: str, every: str | None = None
) -> JobReport:
    """Maintain the latest valid reading for each station and parameter.

    Ties are broken by `landed_at`, so corrections take precedence. State is bounded to one row
    per station and parameter, so no watermark is needed.
    """
    report = JobReport("track-conditions", table)
    latest_df = (
        read_inbox_stream(spark, inbox, "measurements")
        .filter(
            is_valid_concentration()
            & expr("parameter IS NOT NULL AND datetime <= landed_at")
        )
        .groupBy("location_id", "parameter")
        .agg(F.max(F.struct("datetime", "landed_at", "value")).alias("reading"))
        .select("location_id", "parameter", "reading.*")
    )
    run(
        spark,
        to_table(
            latest_df, condition_table(spark, table).upsert, report, "series_stored"
        ),
        every=every,
    )
    return report


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as a stream and return the deduplicated on-time readings."""
    output = replay(spark, data_dir, "measurements", "landed_at", deduplicate_readings)
    return spark.read.schema(READING_LOG_SCHEMA).parquet(output)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as a stream and return on-time counts per station and local day."""
    table = replay(spark, data_dir, "measurements", "landed_at", count_daily)
    with tune_for_small_files(spark):
        return daily_count_table(spark, table).read()


def stream_wide_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as a stream and return one wide row per station and hour."""
    table = replay(spark, data_dir, "measurements", "landed_at", widen_hours)
    return wide_hour_table(spark, table).read().select(*WIDE_HOURS_SCHEMA.names)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as a stream and return the latest reading per station and parameter."""
    table = replay(spark, data_dir, "measurements", "landed_at", track_conditions)
    return condition_table(spark, table).read()
