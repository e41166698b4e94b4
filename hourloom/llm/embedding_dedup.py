"""All-pairs cosine similarity search using a subspace pigeonhole join.

Unit vectors with cosine similarity of at least c lie within a squared distance of 2 - 2c. After a
rotation that spreads their variance, the coordinates are split into small blocks, each with a
proportional share of that distance bound. A matching pair cannot exceed the bound in every block,
so a range join per block has no false negatives. Each range join runs on a grid: a vector is
assigned to one primary cell and replicated to the higher-numbered cells within the bound. A
candidate pair is verified only in the first block where it matches.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, when, xxhash64

from hourloom.llm.links import (
    EDGE_SUMMARY_SCHEMA,
    assign_components,
    build_distinct_nodes,
    summarize_edges,
)
from hourloom.llm.tiles import Tile, compare_in_tiles, lists_to_matrix
from hourloom.llm.vectors import (
    split_batches_by_dimension,
    is_valid_vector,
    sample_vectors,
)
from hourloom.session import materialize, workspace

_MEMBER_SCHEMA = "length int, block int, cell long, node long, guest boolean"
_BATCH_ROWS = 128
_COMPONENTS_PER_BATCH = 1 << 18
# Tolerances well above double-precision and single-precision rounding error, respectively.
_MARGIN, _COARSE_MARGIN = 1e-9, 1e-5


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class _Subspaces:
    """Rotations, coordinate blocks and squared-distance bounds for vectors of any dimension."""

    def __init__(self, threshold: float, block_width: int):
        self.threshold = threshold
        self.block_width = block_width
        self._rotations: dict[int, np.ndarray] = {}

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        dim = vectors.shape[1]
        vectors = _rescale_vectors(vectors)
        if dim not in self._rotations:
            random_matrix = np.random.default_rng(dim).normal(size=(dim, dim))
            self._rotations[dim] = np.linalg.qr(random_matrix).Q
        return (vectors / np.sqrt(_squared_norms(vectors))[:, None]) @ self._rotations[
            dim
        ]

    def starts(self, dim: int) -> np.ndarray:
        return np.arange(0, dim, self.block_width)

    def budgets(self, dim: int) -> np.ndarray:
        widths = np.diff(self.starts(dim), append=dim)
        return (2 - 2 * self.threshold) * widths / dim + _MARGIN

    def blocks(self, rotated: np.ndarray) -> list[np.ndarray]:
        return np.split(rotated, self.starts(rotated.shape[1])[1:], axis=1)


def _build_quantile_grid(sample: np.ndarray, n_cells: float) -> list[np.ndarray]:
    """Split a block's axes at quantiles, round-robin, into a grid of about `n_cells` cells."""
    bins_per_axis = [1] * sample.shape[1]
    while math.prod(bins_per_axis) < n_cells:
        bins_per_axis[bins_per_axis.index(min(bins_per_axis))] += 1
    return [
        np.quantile(coords, np.arange(1, n) / n)
        for coords, n in zip(sample.T, bins_per_axis)
        if n > 1
    ]


def _assign_cells(
    points: np.ndarray, grid: list[np.ndarray], max_sq_dist: float
) -> tuple[np.ndarray, ...]:
    """Assign each point to its primary cell and to higher-numbered cells within `max_sq_dist`.

    Return arrays of row indices, cell ids and replica flags.
    """
    row_indices = np.arange(len(points))
    sq_dists = np.zeros(len(points))
    cells = primary_cells = np.zeros(len(points), np.int64)
    for coords, bin_edges in zip(points.T, grid):
        nearest = np.clip(
            coords[:, None], np.append(-np.inf, bin_edges), np.append(bin_edges, np.inf)
        )
        candidate_sq_dists = (
            sq_dists[:, None] + np.square(nearest - coords[:, None])[row_indices]
        )
        match_indices, bin_indices = np.nonzero(
            candidate_sq_dists <= max_sq_dist + _MARGIN
        )
        row_indices = row_indices[match_indices]
        cells = cells[match_indices] * (len(bin_edges) + 1) + bin_indices
        sq_dists = candidate_sq_dists[match_indices, bin_indices]
        primary_cells = primary_cells * (len(bin_edges) + 1) + np.searchsorted(
            bin_edges, coords
        )
    mask = cells >= primary_cells[row_indices]
    return row_indices[mask], cells[mask], (cells > primary_cells[row_indices])[mask]


def _partition_vectors(
    batches: Iterator[pa.RecordBatch],
    space: _Subspaces,
    grids: dict[tuple[int, int], list],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_dimension(batches, 1024):
        rotated = space.rotated(lists_to_matrix(batch["vector"]))
        dim = rotated.shape[1]
        for block, (points, max_sq_dist) in enumerate(
            zip(space.blocks(rotated), space.budgets(dim))
        ):
            row_indices, cells, is_replica = _assign_cells(
                points, grids.get((dim, block), []), max_sq_dist
            )
            keys = [np.full(len(row_indices), key, np.int32) for key in (dim, block)]
            yield pa.record_batch(
                [*keys, cells, batch["node"].take(row_indices), is_replica],
                ["length", "block", "cell", "node", "guest"],
            )


def _range_join(
    tile: Tile, points: np.ndarray, max_sq_dist: float, batch_size: int
) -> Iterator[tuple]:
    """Yield the tile's candidate pairs that may lie within `max_sq_dist`, in batches."""
    sq_norms = _squared_norms(points)
    left_matrix = np.column_stack([-2 * points, np.ones(len(points)), sq_norms]).astype(
        np.float32
    )
    right_matrix = np.column_stack([points, sq_norms, np.ones(len(points))]).astype(
        np.float32
    )
    for start in range(0, len(tile.left), _BATCH_ROWS):
        left = tile.left[start : start + _BATCH_ROWS]
        right = tile.right[tile.right > start]
        if not len(right):
            return
        candidates = np.flatnonzero(
            left_matrix[left] @ right_matrix[right[0] :].T
            <= max_sq_dist + _COARSE_MARGIN
        )
        for offset in range(0, len(candidates), batch_size):
            a, b = np.divmod(candidates[offset : offset + batch_size], len(right))
            is_ordered = left[a] < right[b]
            yield left[a[is_ordered]], right[b[is_ordered]]


def _links(tile: Tile, space: _Subspaces) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dim, block = tile.key("length"), tile.key("block")
    vectors = _rescale_vectors(lists_to_matrix(tile.rows["vector"]))
    rotated = space.rotated(vectors)
    sq_norms = _squared_norms(vectors)
    max_sq_dists = space.budgets(dim)
    prefixes = rotated[:, : (block + 1) * space.block_width]
    block_starts = space.starts(dim)
    points = space.blocks(rotated)[block]
    batch_size = max(1, _COMPONENTS_PER_BATCH // dim)
    for a, b in _range_join(tile, points, float(max_sq_dists[block]), batch_size):
        sq_dists = np.add.reduceat(
            np.square(prefixes[a] - prefixes[b]), block_starts[: block + 1], axis=1
        )
        in_range = sq_dists <= max_sq_dists[: block + 1]
        is_first_match = in_range[:, block] & ~in_range[:, :block].any(axis=1)
        a, b = a[is_first_match], b[is_first_match]
        similarities = np.einsum("ij,ij->i", vectors[a], vectors[b]) / np.sqrt(
            sq_norms[a] * sq_norms[b]
        )
        yield a[similarities >= space.threshold], b[similarities >= space.threshold]


def cosine_components(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_width: int = 8,
    cell_rows: int = 8192,
    sample_rows: int = 4096,
) -> DataFrame:
    """Find connected components of vectors linked by cosine similarity of at least `threshold`.

    Return one row per input row with the id, `n_links` (the number of other rows directly linked),
    `component_id` (the minimum id in the component, including its own) and `kept` (whether the two
    ids are equal). The result is exact. The grid targets `cell_rows` vectors per cell and is fitted
    on at most `sample_rows` vectors; both affect only performance.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Repeated rows count as ordinary duplicates. A null
    id is never the `component_id` of a component with a non-null id. Other columns are ignored, and
    empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    space = _Subspaces(threshold, block_width)
    hash_parts = [F.hex(xxhash64(lit(seed), "vector")) for seed in range(2)]
    keyed_vectors = vectors.select(
        col(id_column).alias("key"), col(vector_column).alias("vector")
    )
    keyed_vectors = keyed_vectors.withColumn(
        "digest",
        when(is_valid_vector("vector"), concat_ws("-", *hash_parts).cast("binary")),
    )
    with workspace(vectors.sparkSession) as store:
        nodes = store(build_distinct_nodes(keyed_vectors, "vector"))
        sample, n_nodes = sample_vectors(nodes, sample_rows)
        grids = {
            (sample.shape[1], block): _build_quantile_grid(points, n_nodes / cell_rows)
            for block, points in enumerate(space.blocks(space.rotated(sample)))
        }
        partition_batches = partial(_partition_vectors, space=space, grids=grids)
        cell_assignments = store(
            nodes.select("node", "vector").mapInArrow(partition_batches, _MEMBER_SCHEMA)
        )
        edge_summaries = compare_in_tiles(
            cell_assignments.withColumn(
                "load", expr(f"IF(guest, 0.25, 0.5) / {cell_rows}D")
            ),
            ["length", "block", "cell"],
            nodes.select("node", "copies", "vector"),
            lambda tile: summarize_edges(tile, _links(tile, space)),
            EDGE_SUMMARY_SCHEMA,
        )
        components = materialize(
            assign_components(keyed_vectors, nodes, store(edge_summaries), store)
        )
    return components.select(
        col("key").alias(id_column),
        "n_links",
        col("class_key").alias("component_id"),
        expr("key <=> class_key AS kept"),
    )
