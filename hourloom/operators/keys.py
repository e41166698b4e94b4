"""Per-key deduplication, top-N selection and primary key validation.

These operators partially aggregate each input partition before the shuffle, so a hot key
sends only a few rows per partition to its final task.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, max_by, min_by, row_number, struct

from hourloom.operators.columns import quote_identifier


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order: Column | str,
    count_as: str | None,
) -> DataFrame:
    value_cols_sql = ", ".join(
        quote_identifier(name) for name in df.columns if name not in keys
    )
    count_cols = [count_as] if count_as else []
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(expr(f"struct({value_cols_sql})"), order).alias("_row"),
        *[count("*").alias(name) for name in count_cols],
    )
    select_exprs = [
        quote_identifier(name) if name in keys else f"_row.{quote_identifier(name)}"
        for name in df.columns
    ]
    return deduplicated_df.selectExpr(*select_exprs, *count_cols)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str, count_as: str | None = None
) -> DataFrame:
    """Keep the full row with the minimum `order` per key. `count_as` adds the key's row count."""
    return _deduplicate_by_key(df, keys, min_by, order, count_as)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str, count_as: str | None = None
) -> DataFrame:
    """Keep the full row with the maximum `order` per key. `count_as` adds the key's row count."""
    return _deduplicate_by_key(df, keys, max_by, order, count_as)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Keep the first `n` rows per key, sorted by `order`. `rank_col` adds a 1-based row number.

    Spark plans the row number filter as a limit before and after the shuffle (WindowGroupLimit).
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn("_rank", rank).filter(col("_rank") <= n)
    return (
        top_df.withColumnRenamed("_rank", rank_col)
        if rank_col
        else top_df.drop("_rank")
    )


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch of a partition, without a shuffle.

    Apply this before streaming deduplication, which has no partial aggregation step of its own.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_table.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def has_null(keys: Sequence[str]) -> Column:
    """Return a condition that is true if any key column is null."""
    return expr(" OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys))


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return primary key violations (null or duplicate keys) with their row count in `n_rows`."""
    counts_df = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    return counts_df.filter((col("n_rows") > 1) | has_null(keys))


def split_on_key_violations(
    df: DataFrame, violations_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with valid and invalid keys, given the `find_key_violations` output."""
    keys = [name for name in violations_df.columns if name != "n_rows"]
    invalid_keys_df = violations_df.select(struct(*keys).alias("_broken"))
    join_condition = struct(*keys) == col("_broken")
    return df.join(invalid_keys_df, join_condition, "left_anti"), df.join(
        invalid_keys_df, join_condition, "left_semi"
    )
