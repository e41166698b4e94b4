"""Read per-station feed files, whose headers differ from file to file.

A landing folder has the subfolders `air` and `weather`. In each, a station's data is either a
single downloaded file named like `air_quality_cams_<id>.csv`, or a `location_id=<id>` partition
written by the landing jobs.

Each file is read as a single value, so its header can be applied to its lines without a join. The
rare file that is too large for this is read in parallel and split into chunks that repeat the header.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    split,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from hourloom import storage
from hourloom.functions.text import first_line, lines_after_first
from hourloom.functions.values import parse_number
from hourloom.operators.columns import ALIASES
from hourloom.operators.keys import first_per_key
from hourloom.operators.lookup import join_lookup
from hourloom.schemas import BINARY_FILES, BOOLEAN, FEEDS, TEXT, Feed, struct
from hourloom.session import materialize, create_scratch_folder

MAX_WHOLE_FILE_BYTES = 32 * 1024**2
LINES_PER_PIECE = 10_000
LARGE_FILES_PER_SCAN = 10_000
ENTRIES_PER_PAGE = 50_000
_LISTING_SCHEMA = struct(file_path=TEXT, is_folder=BOOLEAN)
_PART_FILE_PATTERN = r"location_id=(-?\d+)/part-[^/]*\.csv"


def read_landed_files(
    spark: SparkSession,
    source: DataFrameReader | DataStreamReader,
    root: str,
    subfolder: str = "",
) -> DataFrame:
    """Read the '.csv' files under `root` as `path`, `file_path` (relative to `root`) and `content`.

    Files flagged `is_large` are not opened and have null content; see `split_into_chunks`.
    """
    relative_path_start = len(storage.qualify_path(spark, root)) + len("/") + 1
    files = (
        source.format("binaryFile")
        .schema(BINARY_FILES)
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(f"{root}/{subfolder}")
    )
    path_exprs = "path", f"substring(path, {relative_path_start}) AS file_path"
    small_files = files.filter(files.length <= MAX_WHOLE_FILE_BYTES)
    large_files = files.filter(files.length > MAX_WHOLE_FILE_BYTES)
    loaded_files = small_files.selectExpr(
        *path_exprs, "false AS is_large", "CAST(content AS STRING) AS content"
    )
    return loaded_files.union(large_files.selectExpr(*path_exprs, "true", "NULL"))


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Return `file_path` and `content` from `read_landed_files`, splitting large files into rows.

    Each chunk is the file's header followed by a bounded number of its data lines.
    """
    spark = files.sparkSession
    small_files = files.filter("NOT is_large").select("file_path", "content")
    large_files = files.filter("is_large").select("path", "file_path")
    if not large_files.count():
        return small_files
    folder = create_scratch_folder(spark, "lines")
    for scan_index, file_batch in enumerate(
        batched(large_files.toLocalIterator(), LARGE_FILES_PER_SCAN)
    ):
        spark.read.text(
            [storage.escape_glob(row.path) for row in file_batch], lineSep="\n"
        ).selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS number",
            "value",
        ).write.parquet(
            f"{folder}/scan={scan_index}"
        )
    lines = spark.read.parquet(folder).drop("scan")
    first_lines = first_per_key(lines.filter("block = 0"), ["path"], "number")
    headers = first_lines.selectExpr(
        "path", "number AS header_number", "value AS header"
    )
    chunk_id = expr(f"number div {LINES_PER_PIECE}")
    return (
        join_lookup(
            lines,
            materialize(headers.join(large_files, "path")),
            "inner",
            ["path"],
            ["number"],
        )
        .groupBy("file_path", "header", chunk_id)
        .agg(
            expr("collect_list(value) FILTER (WHERE number <> header_number) AS lines")
        )
        .select(
            "file_path", concat_ws("\n", "header", "lines", lit("")).alias("content")
        )
        .union(small_files)
    )


def _iter_folder_entries(
    file_system: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool]]:
    """Yield `(name, is_folder)` for each entry in `folder`, or nothing if it does not exist.

    Local listings are streamed. Other file systems return the whole listing at once.
    """
    if not isinstance(file_system, fs.LocalFileSystem):
        for entry in file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            yield entry.base_name, entry.type == fs.FileType.Directory
    elif file_system.get_file_info(folder).type == fs.FileType.Directory:
        with os.scandir(folder) as listing:
            for entry in listing:
                if entry.is_dir() or entry.is_file():
                    yield os.fsencode(entry.name).decode(
                        errors="replace"
                    ), entry.is_dir()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files of both feeds as `file_path`, including the empty files that scans skip.

    Listing a single folder cannot be parallelized, so one task per feed emits its entries in
    pages. The station folders among them are then listed in parallel.
    """
    file_system, base_path = storage.get_executor_file_system(spark, root)
    page_size = ENTRIES_PER_PAGE

    def list_entries(folders: DataFrame, recursive: bool) -> DataFrame:
        def walk(folder: str) -> Iterator[dict]:
            for name, is_folder in _iter_folder_entries(
                file_system, f"{base_path}/{folder}"
            ):
                if is_folder and recursive:
                    yield from walk(f"{folder}/{name}")
                else:
                    yield {"file_path": f"{folder}/{name}", "is_folder": is_folder}

        def iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            paths = (
                path for batch in batches for path in batch["file_path"].to_pylist()
            )
            for page in batched(chain.from_iterable(map(walk, paths)), page_size):
                yield pa.RecordBatch.from_pylist(page)

        return folders.mapInArrow(iter_pages, _LISTING_SCHEMA)

    feed_names = lit([feed.name for feed in FEEDS])
    feeds = spark.range(0, len(FEEDS), 1, len(FEEDS)).select(
        feed_names[col("id")].alias("file_path")
    )
    entries = materialize(list_entries(feeds, recursive=False))
    folders = entries.filter("is_folder").repartition(
        spark.sparkContext.defaultParallelism
    )
    files = entries.filter("NOT is_folder").union(list_entries(folders, recursive=True))
    return files.select("file_path").filter(~col("file_path").rlike(r"/[._]"))


def feed_from_csv_path() -> Column:
    """Extract the feed name from `file_path`; null unless it is a '.csv' file in a feed folder."""
    feed_pattern = "|".join(feed.name for feed in FEEDS)
    return nullif(
        regexp_extract("file_path", rf"(?s)\A({feed_pattern})/.*\.csv\z", 1), lit("")
    )


def _extract_id_from_path(*patterns: str) -> Column:
    ids = [
        regexp_extract("file_path", pattern, 1).try_cast("bigint")
        for pattern in patterns
    ]
    return coalesce(*ids)


def station_id_from_filename(feed: Feed) -> Column:
    """Extract the station ID if `file_path` exactly matches the feed's naming scheme; else null."""
    prefixes = "|".join(map(re.escape, (feed.file_prefix, *feed.older_file_prefixes)))
    patterns = rf"(?:{prefixes})(\d{{1,18}})\.csv", _PART_FILE_PATTERN
    return _extract_id_from_path(
        *[rf"\A{feed.name}/{pattern}\z" for pattern in patterns]
    )


def station_id_from_suffix() -> Column:
    """Extract the station ID from the '_<id>.csv' suffix or partition of `file_path`; else null."""
    return _extract_id_from_path(r"_(\d+)\.csv\z", rf"/{_PART_FILE_PATTERN}\z")


def with_header(files: DataFrame) -> DataFrame:
    """Add `header`, the array of a file's column names, and `folded`, the same in lower case."""

    def split_header(line: Column) -> Column:
        return when(line == "", array().cast("array<string>")).otherwise(
            split(line, ",")
        )

    line = col("_first_line")
    return (
        files.withColumn("_first_line", first_line("content"))
        .withColumns(
            {"header": split_header(line), "folded": split_header(lower(line))}
        )
        .drop("_first_line")
    )


def header_position(aliases: Sequence[str]) -> Column:
    """Return the last index in `folded` of the first matching alias, or null if none matches."""
    reverse_positions = ", ".join(
        f"nullif(array_position(reverse(folded), '{name}'), 0)" for name in aliases
    )
    return expr(f"CAST(size(folded) - coalesce({reverse_positions}) AS INT)")


def parse_data_lines(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per data `line`, with its raw `datetime` string and the feed's measures.

    Missing columns and fields are null. All columns of `files` except `content` are preserved.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    positions = {name: header_position([name]) for name in feed.measures}
    positions["datetime"] = header_position(ALIASES["datetime"])
    with_positions = with_header(files).withColumns(positions)
    lines = with_positions.select(
        *passthrough_cols,
        *positions,
        explode(lines_after_first("content")).alias("line"),
    )
    return lines.withColumn("fields", split("line", ",")).select(
        *passthrough_cols,
        "line",
        get("fields", "datetime").alias("datetime"),
        *[parse_number(get("fields", name)).alias(name) for name in feed.measures],
    )
