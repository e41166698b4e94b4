"""Near-duplicate detection on word n-gram sets using MinHash LSH.

Documents whose signatures match in any band become candidates, which are verified with exact
Jaccard similarity. Each bucket is identified by its minimum node id (its leader), and buckets with
the same leader are verified together. A document is therefore shuffled once per leader rather than
once per band, and a pair is counted only under the leader of its first matching band.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from hourloom.llm.links import (
    EDGE_SUMMARY_SCHEMA,
    assign_components,
    build_distinct_nodes,
    summarize_edges,
)
from hourloom.llm.texts import (
    document_key,
    runtime_bloom_filter,
    make_text_udf,
    text_or_empty,
)
from hourloom.llm.tiles import Tile, compare_in_tiles, lists_to_matrix
from hourloom.operators.components import with_connected_components
from hourloom.operators.lookup import join_summary
from hourloom.session import materialize, use_adaptive_broadcasts, workspace

DOCUMENTS_PER_SHARE = 200
SHINGLES_PER_CHUNK = 1_000_000
# Above this many chunks, scanning a group's shingles is cheaper than comparing its tiles.
SKEW_THRESHOLD_CHUNKS = 8
_BATCH_COLUMNS = 4096

# Compares the members of each leader's group and returns the materialized edge summaries.
_Verifier = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and target recall for near-duplicate detection.

    `recall` is the probability of finding a pair exactly at `threshold`; it rises quickly for more
    similar pairs.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows) setting that meets the target recall."""
        if not (self.words > 0 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(f"{self} is out of range")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def shingle_set(text: str, words: int) -> np.ndarray:
    """Hash each distinct shingle of `words` lowercased words. A shorter text is one shingle."""
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )
    shingles = hashes
    for offset in range(1, min(words, len(hashes))):
        mixed = shingles[:-1] * np.uint64(0x9E3779B97F4A7C15)
        shingles = (mixed ^ (mixed >> np.uint64(29))) + hashes[offset:]
    shingles = np.sort(shingles.view(np.int64))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class _Sketcher:
    """Computes the digest, size and LSH band hashes of a text's shingle set."""

    def __init__(self, similarity: SimilarityConfig):
        shape = similarity.banding()
        rng = np.random.default_rng(0)
        self._words = similarity.words
        self._factors = (
            rng.integers(1 << 32, size=(math.prod(shape), 1), dtype=np.uint32) | 1
        )
        self._mixers = rng.integers(1 << 63, size=shape) | 1

    def __call__(self, text: str) -> tuple | None:
        shingles = shingle_set(text, self._words)
        if not len(shingles):
            return None
        shingles_u32 = shingles.astype(np.uint32)
        minima = [
            (self._factors * shingles_u32[start : start + _BATCH_COLUMNS]).min(axis=1)
            for start in range(0, len(shingles_u32), _BATCH_COLUMNS)
        ]
        signature = np.min(minima, axis=0).reshape(self._mixers.shape)
        bands = (signature * self._mixers).sum(axis=1)
        return xxhash.xxh3_128_digest(shingles), len(shingles), bands


def _find_candidates(nodes: DataFrame, n_bands: int) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their leader in each band."""
    band_buckets = nodes.selectExpr("node", "posexplode(bands) AS (band, bucket)")
    shared_buckets = (
        band_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        join_summary(band_buckets, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(expr("map_from_entries(collect_list(struct(band, leader))) AS led"))
        .selectExpr(
            "node",
            "array_distinct(map_values(led)) AS meets_under",
            f"transform(sequence(0, {n_bands - 1}), band -> coalesce(led[band], node)) AS leaders",
        )
        .join(nodes.select("node", "key", "copies", "n_shingles"), "node")
    )


def _pairwise_jaccard(tile: Tile) -> np.ndarray:
    """Compute exact Jaccard similarity between left and right rows. Not valid for self-pairs."""
    shingle_sets = tile.rows["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy()
    shingles = shingle_sets.flatten().to_numpy()
    order = np.argsort(shingles)
    is_repeat = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_prev | equals_next
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    col_indices = np.cumsum(~equals_prev[is_shared]) - 1
    intersection = np.zeros((len(tile.left), len(tile.right)))
    for start in range(0, col_indices.max(initial=-1) + 1, _BATCH_COLUMNS):
        batch = slice(*np.searchsorted(col_indices, [start, start + _BATCH_COLUMNS]))
        incidence = np.zeros(
            (len(sizes), col_indices[batch][-1] - start + 1), np.float32
        )
        incidence[row_indices[batch], col_indices[batch] - start] = 1
        intersection += incidence[tile.left] @ incidence[tile.right].T
    return intersection / (sizes[tile.left, None] + sizes[tile.right] - intersection)


def _verify_candidates(tile: Tile, threshold: float) -> pa.Table:
    leaders = lists_to_matrix(tile.rows["leaders"], np.int64)
    band_matches = leaders[tile.left, None] == leaders[tile.right]
    first_leader = leaders[tile.left[:, None], band_matches.argmax(axis=2)]
    should_verify = band_matches.any(axis=2) & (first_leader == tile.key("leader"))
    should_verify &= tile.left[:, None] < tile.right
    if not should_verify.any():
        return summarize_edges(tile, [])
    left_idx, right_idx = np.nonzero(
        should_verify & (_pairwise_jaccard(tile) >= threshold)
    )
    return summarize_edges(tile, [(tile.left[left_idx], tile.right[right_idx])])


def _prune_skewed_groups(
    members: DataFrame, payloads: DataFrame, threshold: float
) -> DataFrame:
    """Drop members of skewed groups that cannot reach `threshold` with any other member.

    Shared boilerplate turns many otherwise unrelated documents into candidates. Counting the
    shingles unique to each member rules them out without any pairwise comparison.
    """
    group_loads = members.groupBy("leader").agg(F.sum("load").alias("shares"))
    skewed_groups = materialize(
        group_loads.filter(col("shares") > SKEW_THRESHOLD_CHUNKS).select("leader")
    )
    if skewed_groups.isEmpty():
        return members
    skewed_members = members.join(skewed_groups, "leader", "left_semi")
    prunable_nodes = (
        payloads.join(skewed_members.select("key", "node").distinct(), "key")
        .selectExpr("node", "size(shingles) AS size", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(
            count("*").alias("n"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("n = 1")
        .groupBy("node", "size")
        .count()
        .filter(expr("(size - count) / size") < threshold)
    )
    members_to_drop = skewed_members.join(prunable_nodes, "node", "left_semi")
    return materialize(members.join(members_to_drop, ["leader", "node"], "left_anti"))


def _find_all_edges(members: DataFrame, verified: _Verifier) -> DataFrame:
    return verified(members.withColumn("guest", lit(False)))


def _find_spanning_edges(members: DataFrame, verified: _Verifier) -> DataFrame:
    """Find a subset of edges that preserves the connected components, but not the edge counts.

    Each member is first compared with a pivot, the group's minimum node. Members connected to the
    pivot need not be compared with each other, so a large group of near-duplicates takes linear
    rather than quadratic time.
    """
    pivots = members.groupBy("leader").agg(F.min("node").alias("host"))
    with_pivots = materialize(join_summary(members, pivots, ["leader"]))
    pivot_edges = verified(
        with_pivots.select(*members.columns, expr("node <> host AS guest"))
    )
    edges = pivot_edges.selectExpr("node AS a", "root AS b")
    components = materialize(
        with_connected_components(members.select("node").distinct(), edges)
    )
    labelled = with_pivots.join(components, "node").join(
        components.toDF("host", "hosts_component"), "host"
    )
    second_pass = labelled.select(
        *members.columns, expr("component = hosts_component AS guest")
    )
    return pivot_edges.union(verified(second_pass))


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    find_edges: Callable[[DataFrame, _Verifier], DataFrame],
) -> DataFrame:
    texts = docs.select(document_key(docs, id_column, text_column), text_column).toDF(
        "key", "text"
    )
    sketch_udf = make_text_udf(
        _Sketcher(similarity),
        "struct<digest: binary, n_shingles: int, bands: array<long>>",
    )
    shingle_udf = make_text_udf(
        partial(shingle_set, words=similarity.words), "array<long>"
    )
    verify_tile = partial(_verify_candidates, threshold=similarity.threshold)
    load_expr = f"least(1, greatest(1 / {DOCUMENTS_PER_SHARE}, n_shingles / {SHINGLES_PER_CHUNK}))"
    with use_adaptive_broadcasts(docs.sparkSession), workspace(
        docs.sparkSession
    ) as store:
        sketched = texts.select(
            "key", sketch_udf(text_or_empty("text")).alias("sketch")
        )
        rows = store(sketched.select("key", "sketch.*"))
        nodes = store(build_distinct_nodes(rows, "n_shingles", "bands"))
        # The predicate is always true, but `runtime_bloom_filter` has no effect without one.
        candidates = store(_find_candidates(nodes, similarity.banding()[0])).filter(
            "n_shingles > 0"
        )
        members = candidates.selectExpr(
            "explode(meets_under) AS leader", "node", "key", f"{load_expr} AS load"
        )
        payloads = (
            texts.join(candidates, "key")
            .dropDuplicates(["key"])
            .select(
                "key",
                "copies",
                "leaders",
                shingle_udf(text_or_empty("text")).alias("shingles"),
            )
        )

        def verify_groups(members: DataFrame) -> DataFrame:
            return store(
                compare_in_tiles(
                    members, ["leader"], payloads, verify_tile, EDGE_SUMMARY_SCHEMA
                )
            )

        with runtime_bloom_filter(candidates):
            members = _prune_skewed_groups(members, payloads, similarity.threshold)
            edge_summaries = find_edges(members, verify_groups)
        return materialize(assign_components(rows, nodes, edge_summaries, store))


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and return one row per input row.

    The output columns are the id, `class_id` (the minimum id in the row's connected component),
    `n_links` (the number of other rows it matches directly) and `kept` (whether it is the cluster
    representative).

    The full text is lowercased and split on whitespace. Null, empty or blank texts match nothing.
    Duplicate rows are treated like any other exact copy and all get the same result. Null ids sort
    last, and ties between equal ids are broken by a hash of the text. Other columns are ignored,
    and empty input returns no rows.
    """
    return _cluster_documents(
        docs, similarity, id_column, text_column, _find_all_edges
    ).select(
        col("key.id").alias(id_column),
        col("class_key.id").alias("class_id"),
        "n_links",
        (col("key") == col("class_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one representative document per near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    clusters = _cluster_documents(
        docs, similarity, id_column, text_column, _find_spanning_edges
    )
    return (
        docs.select(
            document_key(docs, id_column, text_column), struct("*").alias("doc")
        )
        .dropDuplicates(["key"])
        .join(clusters.filter("key <> class_key"), "key", "left_anti")
        .select("doc.*")
    )
