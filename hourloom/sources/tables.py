"""Read the Parquet input tables with their declared schemas, converting NaN to null."""

from pyspark.sql import DataFrame, SparkSession

from hourloom import storage
from hourloom.operators.columns import replace_nan_with_null
from hourloom.schemas import TABLES

# Rewriting a column blocks predicate pushdown on it. Latitude range filters exclude NaN anyway.
_PUSHDOWN_COLUMNS = ["latitude"]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether `path` has a '.parquet' extension."""
    return path.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession, path: str, name: str, predicate: str | None = None
) -> DataFrame:
    """Read `path` with the schema of the table `name`; columns missing from the files are null.

    `predicate` is applied before NaN is replaced, so it can be pushed down to the Parquet scan.
    """
    storage.require_inputs(spark, **{name: path})
    schema = TABLES[name]
    df = (
        spark.read.schema(schema)
        .parquet(storage.current(spark, path))
        .selectExpr(*schema.names)
    )
    return replace_nan_with_null(
        df.filter(predicate) if predicate else df, except_in=_PUSHDOWN_COLUMNS
    )


def load(
    spark: SparkSession, data_dir: str, name: str, predicate: str | None = None
) -> DataFrame:
    """Read the table `name` from a folder of input tables."""
    return read_table(spark, table_path(data_dir, name), name, predicate)


def load_valid_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `measurements` that have a non-negative value."""
    return load(spark, data_dir, "measurements", "value >= 0 AND NOT isnan(value)")
