"""Recreate source files from stored tables, so that file-based jobs can be replayed.

Only the layout changes: no rows are added, modified or dropped.
"""

import posixpath
import re
import time
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lpad

from hourloom import storage
from hourloom.functions.times import LOCAL_TZ
from hourloom.schemas import FEEDS, READINGS
from hourloom.session import PARQUET_TIMESTAMP_SETTINGS, configured, get_shared_folder
from hourloom.sinks.csv import overwrite_partitions, format_for_csv
from hourloom.sinks.layout import cluster_by_partition
from hourloom.sources.archive import FOLDERS, as_archive

_UNSAFE_PATH_PATTERN = r"[%+:=]|(?<![^/])[._/]|/\Z"


def restore_feed_files(files: DataFrame, root: str) -> None:
    """Write each row's `content` to its `file_path` under `root`, from the executors.

    Characters that would hide a file from Spark, have special meaning to it or allow path traversal
    out of `root` are percent-encoded; `url_decode` recovers the original path.
    """
    file_system, base_path = storage.get_executor_file_system(files.sparkSession, root)

    def write_files(rows: Iterator[Row]) -> None:
        for file_path, content in rows:
            encoded_path = re.sub(
                _UNSAFE_PATH_PATTERN, lambda match: f"%{ord(match[0]):02X}", file_path
            )
            file_system.create_dir(posixpath.dirname(f"{base_path}/{encoded_path}"))
            with file_system.open_output_stream(
                f"{base_path}/{encoded_path}", compression=None
            ) as stream:
                stream.write(content.encode())

    for feed in FEEDS:
        storage.make_folder(files.sparkSession, f"{root}/{feed.name}")
    files.select("file_path", "content").foreachPartition(write_files)


def _write_readings(
    archive: DataFrame, path: str, partition_cols: list[str], compressed: bool = False
) -> None:
    def prepare_for_write(df: DataFrame) -> DataFrame:
        return format_for_csv(cluster_by_partition(df, partition_cols, []), LOCAL_TZ)

    overwrite_partitions(
        archive.select(*READINGS.names, *partition_cols),
        path,
        partition_cols,
        prepare_for_write,
        compressed,
    )


def restore_archive(measurements: DataFrame, path: str) -> None:
    """Write the readings as gzip CSV under `locationid=<id>/year=<y>/month=<mm>/`."""
    archive = as_archive(measurements).withColumn("month", lpad("month", 2, "0"))
    _write_readings(archive, path, FOLDERS.names, compressed=True)


def restore_station_folders(
    measurements: DataFrame, path: str, compressed: bool = False
) -> None:
    """Write the readings as plain or gzip CSV, partitioned by station."""
    _write_readings(as_archive(measurements), path, ["locationid"], compressed)


def deliver_in_batches(
    df: DataFrame, order: str, inbox: str, n_batches: int = 3
) -> Iterator[None]:
    """Write `df` to `inbox` as Parquet files in `n_batches` batches, yielding after each.

    File modification times follow `order`, so a stream may read any number of files per micro-batch.
    Rows with the same `order` value and station share a file. Each batch has as many files as `df`
    has partitions, to preserve read parallelism.
    """
    spark = df.sparkSession
    n_files = n_batches * df.rdd.getNumPartitions() or n_batches
    with storage.Staging(spark, get_shared_folder(spark)) as staging:
        with configured(spark, PARQUET_TIMESTAMP_SETTINGS):
            df.repartitionByRange(n_files, order, "location_id").write.parquet(
                staging.folder
            )
        file_names = map(
            posixpath.basename, storage.glob(spark, staging.folder, "part-*")
        )
        timestamped_files = enumerate(file_names, start=time.time_ns() // 1_000_000)
        for batch in batched(timestamped_files, n_files // n_batches):
            for mtime_ms, file_name in batch:
                staging.publish_file(file_name, inbox, mtime_ms)
            yield
