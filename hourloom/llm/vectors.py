"""Validation, sampling and batching of embedding vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, exists, forall, size

from hourloom.llm.samples import hash_to_unit_interval, sample_bottom_k
from hourloom.llm.tiles import lists_to_matrix


def is_valid_vector(vector: Column | str) -> Column:
    """Check that all of a vector's components are finite and at least one is non-zero."""
    is_finite = forall(vector, lambda component: F.abs(component) < float("inf"))
    return (is_finite & exists(vector, lambda component: component != 0)).eqNullSafe(
        True
    )


def sample_vectors(nodes: DataFrame, limit: int) -> tuple[np.ndarray, int]:
    """Sample up to `limit` vectors of the most common dimension.

    `nodes` has the columns `key` and `vector`. Returns the sample and the total number of vectors
    of that dimension. For empty input, the sample is `[[1.0]]`.
    """
    dim_counts = nodes.groupBy(size("vector").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    candidates = nodes.filter(size("vector") == dim)
    sample = sample_bottom_k(
        candidates, hash_to_unit_interval("key", "vector"), n_rows, limit
    ).toArrow()["vector"]
    return lists_to_matrix(sample) if len(sample) else np.ones((1, dim)), n_rows


def split_batches_by_dimension(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `max_rows` rows with the same `vector` dimension."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            for start in range(0, len(dim_batch), max_rows):
                yield dim_batch.slice(start, max_rows)
