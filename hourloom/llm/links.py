"""Connected components and per-row edge counts for a similarity graph.

Rows with identical content are collapsed into one node before any comparison, so a group of exact
duplicates costs the same as a single row. Each tile emits one row per matched node, with its edge
count and component root within that tile. This is enough to compute both results, regardless of
how many pairs matched in the tile.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    first,
    monotonically_increasing_id,
    xxhash64,
)

from hourloom.llm.tiles import Tile
from hourloom.operators.components import with_connected_components
from hourloom.operators.lookup import join_summary
from hourloom.session import Store

EDGE_SUMMARY_SCHEMA = "node long, n_links long, root long"


def build_distinct_nodes(rows: DataFrame, *payload_columns: str) -> DataFrame:
    """Build one `node` per `digest`, with its `copies` count, minimum `key` and `payload_columns`.

    Node ids are stable only once the result is materialized. Rows with a null digest are dropped.
    """
    return (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min("key").alias("key"),
            *(first(name).alias(name) for name in payload_columns),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def summarize_edges(
    tile: Tile, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Aggregate a tile's edges, given as arrays of row indices, into one row per matched node."""
    nodes = tile.rows["node"].to_numpy()
    copies = tile.rows["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for src, dst in edges:
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        roots = _union_roots(roots, src, dst)
    return pa.table({"node": nodes, "n_links": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )


def assign_components(
    rows: DataFrame, nodes: DataFrame, edge_summaries: DataFrame, store: Store
) -> DataFrame:
    """Return each row's `key`, `n_links` and `class_key` (the minimum key in its component).

    `nodes` and `edge_summaries` must be materialized.
    """
    degrees = edge_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    matched = (
        nodes.join(degrees, "node", "left")
        .selectExpr(
            "node", "digest", "key", "coalesce(n_links, 0) + copies - 1 AS n_links"
        )
        .filter("n_links > 0")
    )
    matched = store(
        with_connected_components(
            matched, edge_summaries.selectExpr("node AS a", "root AS b")
        )
    )
    min_keys = matched.groupBy("component").agg(F.min("key").alias("class_key"))
    clusters = join_summary(matched, min_keys, ["component"]).select(
        "digest", "n_links", "class_key"
    )
    # Null digests match nothing. Replace them with a hash of the row key to avoid join skew.
    join_key = coalesce("digest", xxhash64("key").cast("string").cast("binary"))
    return (
        rows.select("key", join_key.alias("digest"))
        .join(clusters, "digest", "left")
        .selectExpr(
            "key",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(class_key, key) AS class_key",
        )
    )
