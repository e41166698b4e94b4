"""Read CSV with a header. Schemas are always explicit, and a byte-order mark is tolerated."""

import csv
from collections.abc import Sequence
from datetime import timezone

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from hourloom import storage
from hourloom.functions.times import UTC, format_utc_offset
from hourloom.functions.values import parse_id
from hourloom.operators.columns import (
    create_empty_df,
    standardize_column_names,
    replace_nan_with_null,
)
from hourloom.schemas import BINARY_FILES, DOUBLE, TEXT, struct
from hourloom.session import tune_for_small_files

# Spark reads a quoted empty field as null unless `nullValue` is overridden, so use a Unicode
# noncharacter as the null sentinel. An unquoted empty field is null either way.
KEEP_EMPTY_STRINGS = {"nullValue": "\uffff"}


def build_csv_reader(
    spark: SparkSession, schema: StructType, naive_zone: timezone = UTC
) -> DataFrameReader:
    """Build a reader for CSV files whose columns match `schema` by position.

    Only strings can contain line breaks, so files without string columns stay splittable.
    """
    return spark.read.schema(schema).options(
        header=True,
        escape='"',
        multiLine=any(field.dataType == TEXT for field in schema),
        timeZone=format_utc_offset(naive_zone),
        inputBufferSize=65_536,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a CSV file, a partitioned folder or the latest version of a dataset."""
    df = (
        build_csv_reader(spark, schema)
        .options(**options)
        .csv(storage.current(spark, path))
    )
    return replace_nan_with_null(df.selectExpr(*schema.names))


def _header(spark: SparkSession, path: str, **options: str | bool) -> list[str]:
    first_line = spark.read.options(**options).text(path).first()
    return next(csv.reader([first_line.value])) if first_line else []


def read_by_header(
    spark: SparkSession,
    path: str,
    known_schema: StructType,
    with_position: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read CSV whose columns may appear in any order and under aliases such as 'Time' or 'long'.

    Double columns in `known_schema` and the station id are parsed; all other columns, including
    timestamps, are read as strings. All files in a folder must have the same header.
    `with_position` adds `_position`, which orders rows by file name and line.
    """
    path = storage.current(spark, path)
    raw_names = _header(spark, path, **options)
    names = [
        name.lower() if name.lower() in known_schema.names else name
        for name in standardize_column_names(raw_names)
    ]
    double_cols = {field.name for field in known_schema if field.dataType == DOUBLE}
    # Spark can validate each file's header against the schema only if the names are unique.
    can_validate_header = all(raw_names) and len(
        {name.lower() for name in raw_names}
    ) == len(raw_names)
    schema = StructType()
    for field_name, name in zip(raw_names if can_validate_header else names, names):
        schema.add(field_name, DOUBLE if name in double_cols else TEXT)

    options = {"multiLine": False, "enforceSchema": not can_validate_header} | options
    df = build_csv_reader(spark, schema).options(**options).csv(path)
    if with_position:
        block_cols = "_metadata.file_name", "_metadata.file_block_start"
        df = df.select("*", F.struct(*block_cols, monotonically_increasing_id()))
        names.append("_position")
    df = replace_nan_with_null(df.toDF(*names))
    return df.withColumns(
        {name: parse_id(name) for name in names if name == "location_id"}
    )


def list_written_partitions(
    spark: SparkSession, path: str, schema: StructType, partition_cols: Sequence[str]
) -> DataFrame:
    """List the partitions written under `path` from folder names, without opening any files."""
    if not storage.has_glob_match(spark, path, f"{partition_cols[0]}=*"):
        return create_empty_df(spark, schema).select(*partition_cols)
    listing_schema = struct(
        BINARY_FILES, **{name: schema[name].dataType for name in partition_cols}
    )
    with tune_for_small_files(spark):
        return (
            spark.read.load(path, "binaryFile", listing_schema)
            .select(*partition_cols)
            .distinct()
        )
