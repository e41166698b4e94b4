"""Draw deterministic samples of bounded size and fit models to them on an executor."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_bottom_k(
    df: DataFrame, sample_key: Column, n_rows: int, limit: int
) -> DataFrame:
    """Sample at most `limit` of `n_rows` rows, taking those with the smallest `sample_key`.

    A pre-filter passes only about twice `limit` rows to the sort.
    """
    return (
        df.where(sample_key < 2 * limit / max(n_rows, 1))
        .orderBy(sample_key)
        .limit(limit)
    )


def fit_in_task[T](sample: DataFrame, fit: Callable[[pa.Table], T]) -> T:
    """Run `fit` on a bounded sample in a single task, collecting only the result to the driver.

    The result must consist of plain values and arrays.
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield pa.record_batch(
                {"fitted": [pickle.dumps(fit(pa.Table.from_batches(batches)))]}
            )

    if rows := sample.coalesce(1).mapInArrow(fit_batches, "fitted binary").collect():
        return pickle.loads(rows[0].fitted)
    return fit(to_arrow_schema(sample.schema).empty_table())
