"""Approximate nearest neighbour search using multiprobe cross-polytope LSH.

Follows Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). The method hashes
unit vectors, so inputs are first mapped onto a sphere by inverse stereographic projection, which
keeps Euclidean neighbours close regardless of their norms. Queries are joined to indexed rows by
bucket, and the candidates are reranked by exact distance on the original vectors.
"""

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
)

from hourloom.llm.samples import hash_to_unit_interval, sample_bottom_k
from hourloom.llm.tiles import Tile, compare_in_tiles, lists_to_matrix
from hourloom.llm.vectors import (
    split_batches_by_dimension,
    is_valid_vector,
    sample_vectors,
)
from hourloom.operators.keys import top_per_key
from hourloom.session import Store, materialize, workspace

ROWS_PER_SHARE = 2048
_MIN_BUCKETS = 32
_VALUES_PER_BATCH = 1 << 19
_MEMBER_SCHEMA = "length int, bucket long, node long"
_MATCH_SCHEMA = "query_id long, key long, node long, score double"


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast, orthonormal Walsh-Hadamard transform to each column."""
    width, n_columns = columns.shape
    columns = np.ascontiguousarray(columns / math.sqrt(width))
    for level in range(width.bit_length() - 1):
        upper, lower = columns.reshape(-1, 2, n_columns << level).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return columns


def _top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    if n == 1:
        return scores.argmax(axis=1, keepdims=True)
    return np.argsort(-scores, axis=1, kind="stable")[:, :n]


class CrossPolytopeLSH:
    """LSH tables that bucket a vector by its nearest signed axis under one or more rotations."""

    def __init__(self, sample: np.ndarray, n_buckets: int, n_tables: int):
        self.length = sample.shape[1]
        self._centre = sample.mean(axis=0)
        self._radius = np.median(np.linalg.norm(sample - self._centre, axis=1)) or 1.0
        self.width = 1 << self.length.bit_length()
        self._axes = []
        while n_buckets > 1:
            self._axes.append(min(self.width, n_buckets // 2))
            n_buckets //= 2 * self._axes[-1]
        self.n_buckets = math.prod(2 * n_axes for n_axes in self._axes)
        shape = (n_tables, len(self._axes), 3, self.width, 1)
        self._signs = np.random.default_rng(0).choice(np.float32([-1, 1]), shape)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        normalized = (vectors - self._centre).T / self._radius
        scale = 2 / (1 + np.square(normalized).sum(axis=0))
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: self.length], columns[self.length] = normalized * scale, 1 - scale
        return columns

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's top `n_probes` buckets per table, starting with its own bucket."""
        projected = self._lifted(vectors)
        table_buckets = []
        for table_id, rotations in enumerate(self._signs):
            scores = np.zeros((len(vectors), 1))
            buckets = np.full((len(vectors), 1), table_id)
            for sign_flips, n_axes in zip(rotations, self._axes):
                rotated = reduce(
                    lambda acc, signs: hadamard_transform(acc * signs),
                    sign_flips,
                    projected,
                )
                axis_scores = np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T
                scores = (scores[:, :, None] + axis_scores[:, None, :]).reshape(
                    len(vectors), -1
                )
                top_idx = _top_n_indices(scores, n_probes)
                prefix_idx, axis = np.divmod(top_idx, 2 * n_axes)
                scores = np.take_along_axis(scores, top_idx, axis=1)
                buckets = (
                    np.take_along_axis(buckets, prefix_idx, axis=1) * 2 * n_axes + axis
                )
            table_buckets.append(buckets)
        return np.hstack(table_buckets)


def _assign_buckets(
    nodes: DataFrame, lsh: CrossPolytopeLSH, n_probes: int
) -> DataFrame:
    """Assign nodes to buckets. Each dimension that `lsh` does not hash gets a single bucket."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_dimension(
            batches, max(1, _VALUES_PER_BATCH // (2 * lsh.width * n_probes))
        ):
            vectors = lists_to_matrix(batch["vector"])
            if vectors.shape[1] == lsh.length:
                buckets = lsh.probes(vectors, n_probes)
            else:
                buckets = np.zeros((len(vectors), 1), np.int64)
            yield pa.record_batch(
                {
                    "length": np.full(buckets.size, vectors.shape[1], np.int32),
                    "bucket": buckets.ravel(),
                    "node": np.repeat(batch["node"].to_numpy(), buckets.shape[1]),
                }
            )

    return nodes.select("node", "vector").mapInArrow(hash_batches, _MEMBER_SCHEMA)


def _exact_knn(queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int) -> pa.Table:
    """Find each query's `k` nearest ids in `rows`, excluding its own, with exact distances."""
    query_ids = queries["key"].to_numpy()
    keys = rows["key"].to_numpy()
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if len(queries) and len(rows):
        query_vectors = lists_to_matrix(queries["vector"])
        vectors = lists_to_matrix(rows["vector"])
        sq_norms = np.square(vectors).sum(axis=1)
        n_keep = min(len(keys), k * np.unique(keys, return_counts=True)[1].max())
        batch_size = max(1, 8 * _VALUES_PER_BATCH // vectors.size)
        for start in range(0, len(query_vectors), batch_size):
            batch = slice(start, start + batch_size)
            # Use the matrix product only to prefilter, with a tolerance for rounding error.
            not_self = query_ids[batch, None] != keys
            approx = np.where(
                not_self, sq_norms - 2 * query_vectors[batch] @ vectors.T, np.inf
            )
            tolerance = 1e-10 * (
                sq_norms.max() + np.square(query_vectors[batch]).sum(axis=1)
            )
            cutoff = np.partition(approx, n_keep - 1, axis=1)[:, n_keep - 1] + tolerance
            query_idx, row_idx = np.nonzero(not_self & (approx <= cutoff[:, None]))
            scores = np.sqrt(
                np.square(query_vectors[start + query_idx] - vectors[row_idx]).sum(
                    axis=1
                )
            )
            order = np.lexsort((keys[row_idx], scores, query_idx))
            top_idx = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                < n_keep
            ]
            matches.append(
                (start + query_idx[top_idx], row_idx[top_idx], scores[top_idx])
            )
    query_idx, row_idx, scores = map(np.concatenate, zip(*matches))
    columns = [
        query_ids[query_idx],
        keys[row_idx],
        rows["node"].to_numpy()[row_idx],
        scores,
    ]
    return pa.table(columns, ["query_id", "key", "node", "score"])


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "key").agg(
        F.min("score").alias("score"), min_by("node", "score").alias("node")
    )
    return top_per_key(deduplicated, ["query_id"], ["score", "key"], k, "rank")


def _tune_probes(
    nodes: DataFrame, lsh: CrossPolytopeLSH, k: int, recall: float, pilot_queries: int
) -> tuple[int, float]:
    """Return the minimum probe count that meets `recall` on pilot queries, and its recall."""
    hashed = nodes.filter(size("vector") == lsh.length)
    queries = hashed.filter("is_query").dropDuplicates(["key"])
    pilot = sample_bottom_k(
        queries, hash_to_unit_interval("key"), queries.count(), pilot_queries
    ).toArrow()

    def brute_force_knn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(pilot, batch, k).to_batches()

    ground_truth = _rank_matches(
        hashed.mapInArrow(brute_force_knn, _MATCH_SCHEMA), k
    ).select("query_id", "node")
    ground_truth = (
        hashed.join(broadcast(ground_truth), "node")
        .select("query_id", "vector")
        .toArrow()
    )
    if not len(ground_truth):
        return 1, 1.0
    true_buckets = lsh.probes(lists_to_matrix(ground_truth["vector"]), 1)
    query_ids = ground_truth["query_id"].to_numpy()

    def measure_recall(n_probes: int) -> float:
        n_hits = 0
        batch_size = max(1, _VALUES_PER_BATCH // (2 * lsh.width * n_probes))
        for batch in pilot.to_batches(batch_size):
            probed = lsh.probes(lists_to_matrix(batch["vector"]), n_probes)
            for key, buckets in zip(batch["key"].to_numpy(), probed):
                n_hits += (
                    np.isin(true_buckets[query_ids == key], buckets).any(axis=1).sum()
                )
        return float(n_hits / len(true_buckets))

    max_probes = 1
    while max_probes < lsh.n_buckets and measure_recall(max_probes) < recall:
        max_probes *= 2
    n_probes = bisect.bisect_left(
        range(max_probes), recall, max_probes // 2 + 1, key=measure_recall
    )
    return n_probes, measure_recall(n_probes)


def _search(
    nodes: DataFrame, lsh: CrossPolytopeLSH, k: int, n_probes: int, store: Store
) -> Iterator[DataFrame]:
    """Yield ranked matches. Queries with fewer than `k` results are retried with more probes."""

    def rerank(tile: Tile) -> pa.Table:
        return _exact_knn(tile.rows[len(tile.left) :], tile.rows[: len(tile.left)], k)

    # Identical vectors tie for every query, so indexing only their k + 1 smallest ids is lossless.
    index_nodes = top_per_key(nodes, ["vector"], ["key"], k + 1)
    index = store(_assign_buckets(index_nodes, lsh, 1)).withColumn("guest", lit(False))
    queries = nodes.filter("is_query")
    while True:
        probes = store(_assign_buckets(queries, lsh, n_probes)).withColumn(
            "guest", lit(True)
        )
        members = index.unionByName(probes).withColumn("load", lit(1 / ROWS_PER_SHARE))
        matches = compare_in_tiles(
            members,
            ["length", "bucket"],
            nodes,
            rerank,
            _MATCH_SCHEMA,
            among_residents=False,
        )
        ranked = store(_rank_matches(matches, k))
        yield ranked
        completed = ranked.filter(col("rank") == k).selectExpr("query_id AS key")
        queries = queries.filter(size("vector") == lsh.length).join(
            completed, "key", "left_anti"
        )
        if n_probes >= lsh.n_buckets or queries.isEmpty():
            return
        n_probes *= 8


@dataclass(frozen=True)
class NeighbourSearchResult:
    """Search results, with the probe count per table and the recall on the pilot queries."""

    rows: DataFrame
    n_probes: int
    pilot_recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.97,
    n_tables: int = 8,
    bucket_rows: int = 256,
    sample_rows: int = 4096,
    pilot_queries: int = 100,
) -> NeighbourSearchResult:
    """Find the `k` nearest other rows by Euclidean distance for each row matching `is_query`.

    The output columns are `query_id`, `rank` (1-based), the integer id and `score` (the exact
    distance). Ties go to the smaller id, and a query with fewer than `k` candidates gets them all.

    Every row is indexed. The projection is fitted on at most `sample_rows` vectors. The probe count
    is the smallest that meets `recall` against brute force on at most `pilot_queries` queries.

    Rows with a null id are excluded, as are vectors that are null, empty, all zeros, or contain a
    null or non-finite value. Only vectors of the same dimension are compared. Rows with the same id
    count once, at their minimum distance. Other columns are ignored, and empty input returns no
    rows.
    """
    valid_rows = vectors.filter(
        col(id_column).isNotNull() & is_valid_vector(vector_column)
    ).select(
        col(id_column).cast("long").alias("key"),
        col(vector_column).alias("vector"),
        is_query.alias("is_query"),
    )
    with workspace(vectors.sparkSession) as store:
        distinct = valid_rows.groupBy("key", "vector").agg(
            F.max("is_query").alias("is_query")
        )
        nodes = store(distinct.withColumn("node", monotonically_increasing_id()))
        sample, n_rows = sample_vectors(nodes, sample_rows)
        lsh = CrossPolytopeLSH(
            sample, max(_MIN_BUCKETS, n_rows // bucket_rows), n_tables
        )
        n_probes, pilot_recall = _tune_probes(nodes, lsh, k, recall, pilot_queries)
        matches = reduce(DataFrame.unionByName, _search(nodes, lsh, k, n_probes, store))
        rows = _rank_matches(matches, k).select(
            "query_id", "rank", col("key").alias(id_column), "score"
        )
        return NeighbourSearchResult(materialize(rows), n_probes, pilot_recall)
