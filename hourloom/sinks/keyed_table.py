"""A Parquet table with one row per key, loaded in atomic batches.

Each load is a folder `load_no=N/batch_id=B/week=W` in the table's latest version. It is staged,
validated, and then published with a manifest of each week's current folders. A load reads only the
existing keys within its own time range, and periodically compacts weeks that span several folders
into one folder each. Its cost therefore scales with the batch, not with the table's history. Files
are immutable, and the table assumes a single writer.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    lit,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import StructType

from hourloom import storage
from hourloom.errors import JobError, KeyViolationError
from hourloom.functions.times import UTC, to_local_date
from hourloom.operators.columns import conform_to_schema, create_empty_df
from hourloom.operators.keys import (
    find_key_violations,
    first_per_key,
    has_null,
    last_per_key,
)
from hourloom.operators.lookup import join_summary
from hourloom.schemas import DATE, INT, struct
from hourloom.session import cached
from hourloom.sinks.layout import cluster_by_partition
from hourloom.sinks.loads import (
    format_batch_folder,
    has_batch,
    find_last_load_number,
    format_load_folder,
)

LOADS_PER_FOLD = 16
# These paths are hidden, so readers that ignore the manifest see each load's rows only once.
_MANIFEST, _FOLDED = "_manifest.json", "_folded"

# Maps each week's start date (Monday) to its data folders, relative to the version path.
Manifest = dict[str, list[str]]


class _StagedLoad(NamedTuple):
    staging: storage.Staging
    batch_id: str
    n_rows: int
    keys: DataFrame
    extent: Mapping[str, Any]


@dataclass(frozen=True)
class KeyedTable:
    """An append-only keyed table. `time` is the key column used to partition by week."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    time: str | None = None

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self._log(self._manifest().values()).drop("load_no")

    def read_around(self, df: DataFrame, keep_replaced: bool = False) -> DataFrame:
        """Read a superset of the existing rows whose time matches a row in `df`.

        `keep_replaced` skips the cost of filtering out rows superseded by a later load.
        """
        log_df = self._stored(df.agg(*self._extent()).first().asDict())
        return log_df.drop("load_no") if keep_replaced else self._current(log_df)

    def is_loaded(self) -> bool:
        """Return whether any load has been published."""
        return find_last_load_number(self.spark, self._edition()) > 0

    def replace(self, df: DataFrame, batch_id: str) -> int:
        """Overwrite the table with `df`. Readers see the old version until the write succeeds."""
        with self._staged(df, batch_id) as load:
            self._require_unique(load)
            with storage.create_version(self.spark, self.path) as version_path:
                self._publish(load, version_path)
        return load.n_rows

    def compact(self) -> int:
        """Compact all loads into a single load in a new version and return the row count."""
        return self.replace(self.read(), "compacted")

    def append(self, df: DataFrame, batch_id: str) -> int:
        """Append `df`. A null, duplicate or existing key fails the load and changes nothing."""
        with self._staged(df, batch_id) as load:
            self._require_unique(load)
            if n_existing := self._count_stored(load):
                raise KeyViolationError(
                    f"{n_existing} keys of {batch_id} are already in {self.path}"
                )
            self._publish(load)
        return load.n_rows

    def insert_absent(self, df: DataFrame, batch_id: str, order: Column | str) -> int:
        """Insert rows with new keys, deduplicated to the first row per key by `order`.

        Returns the number of rows inserted. Replaying a batch inserts and writes nothing.
        """
        with cached(
            first_per_key(conform_to_schema(df, self.schema), self.keys, order)
        ) as batch_df:
            existing_df = self.read_around(batch_df)
            with self._staged(
                batch_df.join(existing_df, list(self.keys), "left_anti"), batch_id
            ) as load:
                self._publish(load)
        return load.n_rows

    def register(self, name: str, comment: str) -> None:
        """Register the latest version as catalog table `name`, replacing any existing entry.

        As with any file-based table, a session that has read it needs REFRESH TABLE to see later
        loads.
        """
        catalog = self.spark.catalog
        if catalog.tableExists(name):
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise JobError(
                    f"{name} is not an external table; dropping it could destroy data"
                )
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        catalog.createTable(
            name,
            path=storage.qualify_path(self.spark, self._edition()),
            source="parquet",
            schema=self.schema,
            description=comment,
            recursiveFileLookup="true",
        )

    def _edition(self) -> str:
        latest_path = storage.find_latest_version(self.spark, self.path)
        return latest_path or storage.get_next_numbered_folder(
            self.spark, self.path, "edition"
        )

    def _manifest(self, version_path: str | None = None) -> Manifest:
        version_path = version_path or self._edition()
        if not (last_load_no := find_last_load_number(self.spark, version_path)):
            return {}
        path = f"{version_path}/{format_load_folder(last_load_no)}/{_MANIFEST}"
        return json.loads(storage.read_text(self.spark, path))

    def _files(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*folders)

    def _log(self, weekly_folders: Iterable[list[str]]) -> DataFrame:
        """Read the given week partitions, adding each row's `load_no`."""
        version_path = self._edition()
        if not (
            paths := [
                f"{version_path}/{folder}"
                for folders in weekly_folders
                for folder in folders
            ]
        ):
            return create_empty_df(self.spark, struct(self.schema, load_no=INT))
        load_no_expr = "substring_index(substring_index(_metadata.file_path, '/load_no=', -1), '/', 1)"
        return self._files(*paths).selectExpr("*", f"int({load_no_expr}) AS load_no")

    def _current(self, log_df: DataFrame) -> DataFrame:
        """Return the rows not superseded by a later load, without the `load_no` column."""
        return log_df.drop("load_no")

    def _day(self) -> Column:
        """Return each row's UTC date, or a constant if the table has no time column."""
        if not self.time:
            return date_from_unix_date(lit(0))
        is_date = self.schema[self.time].dataType == DATE
        return col(self.time) if is_date else to_local_date(self.time, UTC)

    def _week(self) -> Column:
        return trunc(self._day(), "week").cast("string")

    def _time_as_number(self) -> tuple[Callable, Callable]:
        """Return functions that convert the time column to and from epoch days or microseconds."""
        if self.schema[self.time].dataType == DATE:
            return unix_date, date_from_unix_date
        return unix_micros, timestamp_micros

    def _extent(self) -> list[Column]:
        """Return aggregates for a batch's time range and weeks, used to prune reads."""
        epoch_time = self._time_as_number()[0](self.time) if self.time else lit(0)
        weeks = collect_set(self._week())
        return [
            F.min(epoch_time).alias("first"),
            F.max(epoch_time).alias("last"),
            weeks.alias("weeks"),
        ]

    def _stored(self, extent: Mapping[str, Any]) -> DataFrame:
        """Read the log within `extent`, pruning other weeks and pushing down the time bounds."""
        manifest = self._manifest()
        log_df = self._log(manifest.get(week, []) for week in extent["weeks"])
        if not self.time:
            return log_df
        bounds = (
            self._time_as_number()[1](lit(extent[bound])) for bound in ("first", "last")
        )
        return log_df.filter(col(self.time).between(*bounds))

    def _count_stored(self, load: _StagedLoad) -> int:
        if not load.n_rows or not self.is_loaded():
            return 0
        return load.keys.join(
            self._stored(load.extent), list(self.keys), "left_semi"
        ).count()

    def _require_unique(self, load: _StagedLoad) -> None:
        if n_duplicates := find_key_violations(load.keys, self.keys).count():
            raise KeyViolationError(f"{n_duplicates} keys for {self.path} are repeated")

    def _by_week(self, df: DataFrame) -> DataFrame:
        """Cluster by week and sort by day so that time filters can skip whole row groups."""
        return cluster_by_partition(
            df.withColumn("week", self._week()), ["week"], [self._day(), *self.keys]
        )

    @contextmanager
    def _staged(self, df: DataFrame, batch_id: str) -> Iterator[_StagedLoad]:
        observation = Observation()
        batch_df = self._by_week(conform_to_schema(df, self.schema)).observe(
            observation,
            count("*").alias("n_rows"),
            count_if(has_null(self.keys)).alias("n_null"),
            *self._extent(),
        )
        with storage.Staging(self.spark, self.path) as staging:
            folder = f"{staging.folder}/{format_batch_folder(batch_id)}"
            batch_df.write.parquet(folder, partitionBy="week")
            metrics = observation.get
            if metrics["n_null"]:
                raise KeyViolationError(
                    f"{metrics['n_null']} keys for {self.path} are null"
                )
            keys_df = self._files(folder).select(*self.keys)
            yield _StagedLoad(staging, batch_id, metrics["n_rows"], keys_df, metrics)

    def _fold(
        self, load: _StagedLoad, load_no: int, prev_manifest: Manifest
    ) -> Manifest:
        """Compact each week that would span several folders into one folder in the staged load."""
        batch_weeks = load.extent["weeks"]
        weeks = [
            week
            for week, folders in prev_manifest.items()
            if len(folders) + (week in batch_weeks) > 1
        ]
        if weeks:
            staged_df = self._files(
                f"{load.staging.folder}/{format_batch_folder(load.batch_id)}"
            )
            staged_df = staged_df.filter(self._week().isin(weeks)).withColumn(
                "load_no", lit(load_no)
            )
            compacted_df = self._current(
                self._log(map(prev_manifest.get, weeks)).unionByName(staged_df)
            )
            folder = f"{load.staging.folder}/{_FOLDED}"
            self._by_week(compacted_df).write.parquet(folder, partitionBy="week")
        return {
            week: [f"{format_load_folder(load_no)}/{_FOLDED}/week={week}"]
            for week in weeks
        }

    def _publish(self, load: _StagedLoad, version_path: str | None = None) -> None:
        if not load.n_rows:
            return
        version_path = version_path or self._edition()
        load_no = find_last_load_number(self.spark, version_path) + 1
        prev_manifest = self._manifest(version_path)
        batch_folder = (
            f"{format_load_folder(load_no)}/{format_batch_folder(load.batch_id)}"
        )
        manifest = prev_manifest | {
            week: [*prev_manifest.get(week, []), f"{batch_folder}/week={week}"]
            for week in load.extent["weeks"]
        }
        if load_no % LOADS_PER_FOLD == 0:
            manifest |= self._fold(load, load_no, prev_manifest)
        storage.write_text(
            self.spark, f"{load.staging.folder}/{_MANIFEST}", json.dumps(manifest)
        )
        load.staging.publish(f"{version_path}/{format_load_folder(load_no)}")


class UpsertTable(KeyedTable):
    """A merge-on-read keyed table in which a later load replaces a key's entire row.

    Loads are still append-only, and reads select the latest row per key. This requires a shuffle
    only for weeks that have received new loads since their last compaction.
    """

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        weekly_folders = self._manifest().values()
        compacted_df = self._log(
            folders for folders in weekly_folders if len(folders) == 1
        ).drop("load_no")
        to_merge = [folders for folders in weekly_folders if len(folders) > 1]
        return (
            compacted_df.unionByName(self._current(self._log(to_merge)))
            if to_merge
            else compacted_df
        )

    def _current(self, log_df: DataFrame) -> DataFrame:
        return last_per_key(log_df, self.keys, "load_no").drop("load_no")

    def upsert(self, df: DataFrame, batch_id: str, count_only_new: bool = False) -> int:
        """Upsert `df`, which must have one row per key, and return the row count.

        Existing data is read only with `count_only_new`, which excludes existing keys from the
        count. Replaying a recent batch does not publish it again. Its rows are still computed,
        because a stateful stream only commits its state when the batch is evaluated.
        """
        with self._staged(df, batch_id) as load:
            if has_batch(self.spark, self._edition(), batch_id):
                return 0
            n_existing = self._count_stored(load) if count_only_new else 0
            self._publish(load)
        return load.n_rows - n_existing

    def register(self, name: str, comment: str) -> None:
        """Raise `JobError`, since a catalog table over these files would expose superseded rows."""
        raise JobError(
            f"{self.path} keeps replaced rows; make {name} a view of read() instead"
        )


class GroupedUpsertTable(UpsertTable):
    """An upsert table with any number of rows per key, which a later load replaces as a group."""

    def read(self) -> DataFrame:
        """Read the rows from each key's latest load.

        A week's last folder needs no join, and keys in its first folder cannot supersede any rows.
        """
        weekly_folders = self._manifest().values()
        latest_df = self._log(folders[-1:] for folders in weekly_folders).drop(
            "load_no"
        )
        older_df = self._log(folders[:-1] for folders in weekly_folders)
        updates_df = self._log(folders[1:] for folders in weekly_folders)
        return latest_df.unionByName(self._current(older_df, updates_df))

    def _current(
        self, log_df: DataFrame, updates_df: DataFrame | None = None
    ) -> DataFrame:
        """Drop rows whose key has a later load in `updates_df`, which defaults to `log_df`."""
        updates_df = log_df if updates_df is None else updates_df
        latest_loads_df = updates_df.groupBy(*self.keys).agg(
            F.max("load_no").alias("_newest")
        )
        # Force a sort-merge join: Spark would broadcast based on Parquet size, but the keys are
        # many times larger in memory.
        joined_df = join_summary(
            log_df, latest_loads_df.hint("merge"), self.keys, "left"
        )
        return joined_df.filter("_newest IS NULL OR _newest <= load_no").select(
            *self.schema.names
        )

    def _require_unique(self, load: _StagedLoad) -> None:
        """Skip the uniqueness check, since duplicate keys are allowed."""
