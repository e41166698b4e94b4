"""Spark session configuration and shared scratch storage for intermediate results."""

import itertools
import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hourloom import storage
from hourloom.errors import JobError

# Spark's default, INT96, is slower to write and to read.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
# Performance tuning only; these settings do not affect results.
_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.ui.showConsoleProgress": "false",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]


def is_local_master(master: str) -> bool:
    """Return whether the master URL runs Spark in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("hourloom").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if is_local_master(master):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (spark.checkpoint.dir), which all executors can access.

    If none is configured, only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_master(sc.master):
        raise JobError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder in shared storage that lasts for the application's lifetime."""
    return storage.make_session_folder(
        spark, get_shared_folder(spark), f"hourloom-{label}"
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for queries started inside the block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """List and read many files per task inside the block, without overriding explicit settings.

    By default Spark launches one listing task per folder and assumes a 4 MB open cost per file.
    """
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    return configured(
        spark, {k: v for k, v in settings.items() if not spark.conf.get(k, None)}
    )


def use_adaptive_broadcasts(spark: SparkSession) -> AbstractContextManager[None]:
    """Choose broadcast joins from AQE runtime statistics only, inside the block.

    Static planning uses Parquet file sizes, which greatly understate the in-memory size of
    repetitive data.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    adaptive_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    threshold = spark.conf.get(adaptive_key, None) or spark.conf.get(static_key)
    return configured(spark, {adaptive_key: threshold, static_key: "-1"})


def _stored(rows: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    rows.write.mode("append").parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Truncate the lineage of `rows` by writing them to shared storage and reading them back.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession, "rows"), partition_by)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of `materialize` that limits disk usage in long, multi-step jobs.

    Shuffle files are deleted after each step, and intermediate tables are deleted on exit. The
    job's result must therefore be materialized or written inside the block.
    """
    step_counter = itertools.count()
    with (
        storage.Staging(spark, get_shared_folder(spark)) as staging,
        configured(spark, _SHUFFLE_CLEANUP_SETTINGS),
    ):
        yield lambda rows: _stored(rows, f"{staging.folder}/step-{next(step_counter)}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist them on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to make use of idle executors."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
