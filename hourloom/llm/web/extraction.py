"""Main text extraction with boosted trees and hierarchical decoding.

The model predicts the log-odds that each node contains main text. Classifying nodes independently
could keep a paragraph inside a dropped sidebar, or keep a container but none of its contents.
Decoding finds the most likely labelling in which an element is kept if and only if at least one of
its children is.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from hourloom.llm.boosting import Forest, Tree, fit_forest
from hourloom.llm.samples import hash_to_unit_interval, fit_in_task, sample_bottom_k
from hourloom.llm.texts import make_batch_udf, text_or_empty, limit_arrow_batch_size
from hourloom.llm.tiles import lists_to_matrix
from hourloom.llm.web.dom import Node, parse_pages
from hourloom.llm.web.features import Trees, extract_node_features
from hourloom.session import workspace

_EXAMPLE_SCHEMA = "page long, node long, features array<float>, label boolean"


def decode(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """Return the hierarchically consistent mask of nodes to keep that maximises total log-odds."""
    # The extra last slot is a sentinel parent for the roots (index -1).
    scores = log_odds.tolist()
    gains = [0.0] * (len(nodes) + 1)
    best_score = [-math.inf] * (len(nodes) + 1)
    best_child = [None] * (len(nodes) + 1)
    for index in reversed(range(len(nodes))):
        parent = nodes[index].parent
        if nodes[index].tag:
            scores[index] += gains[index] or best_score[index]
        if scores[index] > 0:
            gains[parent] += scores[index]
        if parent >= 0 and scores[index] >= best_score[parent]:
            best_score[parent], best_child[parent] = scores[index], index
    mask = [False] * len(nodes) + [True]
    for index, node in enumerate(nodes):
        mask[index] = mask[node.parent] and (
            scores[index] > 0 or best_child[node.parent] == index
        )
    return mask[:-1]


@dataclass(frozen=True)
class Extractor:
    """Extracts main text by scoring DOM nodes with a boosted tree ensemble."""

    forest: Forest

    def _extract(self, pages: pa.Array) -> list[str]:
        nodes, lines = parse_pages(pages.to_pylist()), []
        log_odds = self.forest.log_odds(extract_node_features(nodes, Trees(nodes)))
        for node, is_main in zip(nodes, decode(nodes, log_odds)):
            if node.parent < 0:
                lines.append([])
            elif is_main and node.text:
                lines[-1].append(node.text)
        return ["\n".join(page_lines) for page_lines in lines]

    def main_text(self, html: Column | str) -> Column:
        """Extract a page's main text, one block per line, with character references decoded.

        Returns an empty string if the page is null, empty or has no main text, or if keeping and
        dropping score equally. Handles malformed markup and arbitrarily deep nesting. The result is
        deterministic and depends only on the page.
        """
        return make_batch_udf(lambda: self._extract, "string")(text_or_empty(html))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = parse_pages(batch["html"].to_pylist())
        trees = Trees(nodes)
        page_indices = np.cumsum(trees.is_root) - 1
        target_lines = [
            set(text.split("\n")) - {""} for text in batch["text"].to_pylist()
        ]
        is_main = np.array(
            [node.text in target_lines[i] for node, i in zip(nodes, page_indices)]
        )
        features = extract_node_features(nodes, trees)
        offsets = np.arange(0, features.size + 1, features.shape[1])
        yield pa.record_batch(
            {
                "page": batch["page"].take(page_indices),
                "node": trees.own - trees.roots,
                "features": pa.ListArray.from_arrays(offsets, features.ravel()),
                "label": trees.below(is_main) > 0,
            }
        )


def _fit(sample: pa.Table) -> tuple[float, list[tuple]]:
    """Fit a `Forest` and return its base score and each tree as a tuple of arrays."""
    if not len(sample):
        return 0.0, []
    features = lists_to_matrix(sample["features"], np.float32)
    labels = sample["label"].to_numpy()
    forest = fit_forest(features, labels, n_trees=120, depth=6, rate=0.25)
    return forest.base, list(map(astuple, forest.trees))


def fit_extractor(
    labelled: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    max_nodes: int = 150_000,
) -> Extractor:
    """Train an extractor on up to `max_nodes` nodes sampled from pages labelled with main text.

    A block is a positive example if it matches a line of the labelled text. Nulls are treated as
    empty strings, rows are deduplicated, and other columns are ignored. Empty input produces an
    extractor that always returns an empty string.
    """
    pages = labelled.select(
        text_or_empty(html_column).alias("html"),
        text_or_empty(text_column).alias("text"),
    )
    pages = pages.distinct().selectExpr("*", "xxhash64(html, text) AS page")
    limit_arrow_batch_size(labelled.sparkSession)
    with workspace(labelled.sparkSession) as store:
        nodes = store(pages.mapInArrow(_build_training_examples, _EXAMPLE_SCHEMA))
        sample = sample_bottom_k(
            nodes, hash_to_unit_interval("page", "node"), nodes.count(), max_nodes
        )
        base_score, trees = fit_in_task(sample, _fit)
    return Extractor(Forest(base_score, [Tree(*arrays) for arrays in trees]))
