"""Normalization of column names and types across inputs with different schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hourloom.errors import ColumnError

# Accepted aliases for each standard column name, in priority order.
ALIASES = {
    "datetime": ("datetime", "time"),
    "location_id": ("location_id", "station_id", "id"),
    "lat": ("lat", "latitude"),
    "lon": ("lon", "longitude", "long"),
}


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def standardize_column_names(names: Sequence[str]) -> list[str]:
    """Rename the highest-priority alias of each standard column, ignoring case; keep other names.

    If names differ only in case, the last one takes precedence. Earlier ones are suffixed with
    their position, because they would be ambiguous to Spark.
    """
    last_position = {name.lower(): position for position, name in enumerate(names)}
    standardized = [
        name if last_position[name.lower()] == position else f"{name}_{position}"
        for position, name in enumerate(names)
    ]
    for standard_name, aliases in ALIASES.items():
        positions = [
            last_position[alias] for alias in aliases if alias in last_position
        ]
        if positions:
            standardized[positions[0]] = standard_name
    return standardized


def require_columns(
    df: DataFrame, required_cols: Iterable[str], label: str
) -> DataFrame:
    """Return `df`, or raise `ColumnError` with the input's `label` and all missing columns."""
    available_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise ColumnError(
            f"{label} lacks the columns {missing_cols}; it has {df.columns}"
        )
    return df


def get_floating_point_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns."""
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def replace_nan_with_null(df: DataFrame, except_in: Iterable[str] = ()) -> DataFrame:
    """Replace NaN with null in all float and double columns not listed in `except_in`."""
    float_cols = set(get_floating_point_columns(df)) - set(except_in)
    return df.selectExpr(
        *[
            (
                f"nanvl({quote_identifier(name)}, NULL) AS {quote_identifier(name)}"
                if name in float_cols
                else quote_identifier(name)
            )
            for name in df.columns
        ]
    )


def select_available(df: DataFrame, order: Iterable[str]) -> DataFrame:
    """Select the columns in `order` that exist in `df`, ignoring case."""
    available_cols = {name.lower() for name in df.columns}
    return df.selectExpr(
        *[f"{name} AS {name}" for name in order if name in available_cols]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to `schema`, matching by lowercase name and filling missing ones with null.

    Raises `ColumnError` for columns that are not in the schema instead of silently dropping them.
    """
    source_cols = {name.lower(): quote_identifier(name) for name in df.columns}
    extra_cols = sorted(set(source_cols) - set(schema.names))
    if extra_cols:
        raise ColumnError(
            f"the target has no columns {extra_cols}; it has {schema.names}"
        )
    return df.selectExpr(
        *[
            f"CAST({source_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            f" AS {quote_identifier(field.name)}"
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def stack(sources: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames by column name, storing each row's source name in the column `label`.

    Columns missing from a source are filled with null.
    """
    labelled_dfs = [
        df.select(lit(name).alias(label), "*") for name, df in sources.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
