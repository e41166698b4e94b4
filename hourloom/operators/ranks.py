"""Exact ranks and medians within groups that are too large for one task.

A plain window function would sort each group in a single task. Instead, rows are counted per
distinct value and bucketed into narrow bins. Offsets are computed within each bin, and only the bin
totals, whose number does not grow with the row count, are combined per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count, desc, expr, floor

from hourloom.session import materialize

_BINS_PER_E_FOLD = 4096
# Maximum group size for Spark's built-in median, which holds a group's values in memory.
MAX_ROWS_IN_TASK = 1_000_000


def _compute_value_offsets(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows equal to (`count`) and greater than (`above`) each distinct value by group."""
    monotonic_bin = floor(asinh(value_col) * _BINS_PER_E_FOLD)
    value_counts_df = (
        df.groupBy(*group_cols, value_col).count().withColumn("_bin", monotonic_bin)
    )

    def count_rows_above(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        return F.sum("count").over(window) - col("count")

    bin_counts_df = value_counts_df.groupBy(*group_cols, "_bin").agg(
        F.sum("count").alias("count")
    )
    bin_offsets_df = bin_counts_df.select(
        *group_cols, "_bin", count_rows_above(group_cols, "_bin").alias("_offset")
    )
    n_above = col("_offset") + count_rows_above([*group_cols, "_bin"], value_col)
    return (
        value_counts_df.join(bin_offsets_df, [*group_cols, "_bin"])
        .withColumn("above", n_above)
        .drop("_bin", "_offset")
    )


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's descending SQL RANK within its group by `value_col`, which must be non-null."""
    # Ranks are joined back on the value. Materialize it, as recomputing could round differently.
    df = materialize(df)
    rank = (col("above") + 1).alias(rank_col)
    ranks_df = _compute_value_offsets(df, group_cols, value_col).select(
        *group_cols, value_col, rank
    )
    return df.join(ranks_df, [*group_cols, value_col])


def mean_and_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
    lower: bool = False,
) -> DataFrame:
    """Return the count `n`, `mean` and exact `median` of each group's non-null values.

    For an even count, the median averages the two middle values, or takes the smaller if `lower`.
    """
    df = df.select(*group_cols, col(value_col).cast("double")).dropna(subset=value_col)
    agg_exprs = count("*").alias("n"), avg(value_col).alias("mean")
    stats_df = df.groupBy(*group_cols).agg(*agg_exprs)
    if stats_df.filter(col("n") > max_rows_in_task).isEmpty():
        median_expr = f"percentile_{'disc' if lower else 'cont'}(0.5) WITHIN GROUP (ORDER BY {value_col})"
        return df.groupBy(*group_cols).agg(
            *agg_exprs, expr(median_expr).alias("median")
        )
    return (
        _compute_value_offsets(df, group_cols, value_col)
        .join(stats_df.drop("mean"), list(group_cols))
        .filter("2 * above <= n AND 2 * (above + count) >= n")
        .groupBy(*group_cols)
        .agg((F.min if lower else avg)(value_col).alias("median"))
        .join(stats_df, list(group_cols))
        .select(*stats_df.columns, "median")
    )
