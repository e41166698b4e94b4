"""Write helpers for clustering rows by output partition and observing row counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import asc_nulls_last, expr


def cluster_by_partition(
    df: DataFrame, partition_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Rebalance by `partition_cols` and sort within partitions. AQE splits skewed partitions."""
    sort_cols = map(asc_nulls_last, order_by)
    return df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols
    )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that gets its row count after it is written."""
    observation = Observation()
    return df.observe(observation, expr("count(*) AS n")), lambda: observation.get["n"]
