"""Data-quality summaries, each computed in a single pass over its inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from hourloom.operators.columns import (
    get_floating_point_columns,
    quote_identifier,
    replace_nan_with_null,
)
from hourloom.operators.feeds import key_census, merged_row_count
from hourloom.operators.keys import has_null
from hourloom.schemas import AIR, HOUR_KEY, WEATHER

_DATASETS = ("air", "weather", "merged")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, non-null count and, for floats, range."""
    float_cols = get_floating_point_columns(df)

    def build_profile(position: int, name: str, dtype: str) -> Column:
        value = col(quote_identifier(name))
        float_value = (value if name in float_cols else lit(None)).cast("double")
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(dtype).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(value).alias("n_filled"),
            F.min(float_value).alias("min_value"),
            F.max(float_value).alias("max_value"),
        )

    profiles = [
        build_profile(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    return (
        replace_nan_with_null(df)
        .agg(array(*profiles).alias("profiles"))
        .select(inline("profiles"))
    )


def compute_station_quality(
    air_df: DataFrame, weather_df: DataFrame, mode: str = "outer"
) -> DataFrame:
    """Compute quality metrics for both feeds and their join, per `dataset` and station.

    The feeds must have parsed timestamps, null where parsing failed; those rows are excluded from
    the join. `n_filled` maps each column to its non-null count. `largest_key` is the maximum number
    of rows that any of the station's timestamps produces in an outer join.
    """
    measures_by_feed = {
        "air": [name for name in AIR.measures if name in air_df.columns],
        "weather": [name for name in WEATHER.measures if name in weather_df.columns],
    }
    key_counts_df = key_census(
        air_df, weather_df, measures_by_feed["air"] + measures_by_feed["weather"]
    ).withColumn(
        "n_merged", when(has_null(HOUR_KEY), 0).otherwise(merged_row_count(mode))
    )

    def build_summary_sql(dataset: str) -> str:
        count_col = f"n_{dataset}"
        non_null_counts = {
            key: f"IF({key} IS NULL, 0, {count_col})"
            for key in ("location_id", "datetime")
        }
        for feed, measures in measures_by_feed.items():
            if dataset in (feed, "merged"):
                # Each feed row appears n_dataset / n_feed times, so scale counts by that fan-out.
                non_null_counts |= {
                    name: f"{name} * ({count_col} div greatest(n_{feed}, 1))"
                    for name in measures
                }
        map_entries = ", ".join(
            f"'{name}', sum({count})" for name, count in non_null_counts.items()
        )
        return f"""
            named_struct(
                'dataset', '{dataset}',
                'n_rows', sum({count_col}),
                'n_keys', count_if({count_col} > 0),
                'first_time', min(IF({count_col} > 0, datetime, NULL)),
                'last_time', max(IF({count_col} > 0, datetime, NULL)),
                'n_filled', map({map_entries}))
        """

    summaries = expr(
        f"array({', '.join(map(build_summary_sql, _DATASETS))}) AS summaries"
    )
    max_rows_per_key = F.max(
        when(~has_null(HOUR_KEY), merged_row_count("outer"))
    ).alias("largest_key")
    by_station_df = key_counts_df.groupBy("location_id").agg(
        summaries, max_rows_per_key
    )
    by_dataset_df = by_station_df.selectExpr(
        "location_id", "inline(summaries)", "largest_key"
    )
    return by_dataset_df.filter("n_rows > 0")


def with_coordinate_counts(quality_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Add non-null counts for the stations' `lat` and `lon` to the merged dataset's `n_filled`."""
    coordinate_counts = (
        "map('lat', IF(lat IS NULL, 0, n_rows), 'lon', IF(lon IS NULL, 0, n_rows))"
    )
    updated_counts = expr(
        f"IF(dataset = 'merged', map_concat(n_filled, {coordinate_counts}), n_filled)"
    )
    joined_df = quality_df.join(
        stations_df.select("location_id", "lat", "lon"), "location_id", "left"
    )
    return joined_df.withColumn("n_filled", updated_counts).drop("lat", "lon")


def summarize_datasets(quality_df: DataFrame) -> DataFrame:
    """Roll up `compute_station_quality` by dataset: size, duplicates, bad timestamps and range."""
    totals_df = quality_df.groupBy("dataset").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("location_id").alias("n_stations"),
        expr("sum(n_rows - n_keys) AS n_duplicates"),
        expr("sum(n_rows - n_filled['datetime']) AS n_bad_times"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    datasets_df = quality_df.sparkSession.range(1).select(
        explode(lit(list(_DATASETS))).alias("dataset")
    )
    return datasets_df.join(totals_df, "dataset", "left").fillna(0)


def null_shares(quality_df: DataFrame) -> DataFrame:
    """Return null counts and percentages from `compute_station_quality` for columns with nulls."""
    column_counts_df = quality_df.selectExpr(
        "dataset", "n_rows", "explode(n_filled) AS (column_name, n)"
    )
    return (
        column_counts_df.groupBy("dataset", "column_name")
        .agg(
            expr("sum(n_rows - n) AS n_missing"),
            expr("bround(100D * sum(n_rows - n) / sum(n_rows), 2) AS missing_pct"),
        )
        .filter("n_missing > 0")
    )
