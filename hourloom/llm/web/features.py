"""Language-independent numeric features for the DOM nodes in a batch of pages."""

import numpy as np

from hourloom.llm.web.dom import CONTENT_CUES, CUES, Node

# Tags grouped by structural role. Text nodes are group 1; unlisted containers are group 0.
_TAG_GROUPS = (
    "",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "li dt dd",
    "ul ol dl",
    "td th",
    "pre blockquote figure",
)
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(_TAG_GROUPS, 1) for tag in tags.split(" ")
}
_SENTENCE_ENDS = (".", "!", "?", '"', "”", "。")


class Trees:
    """Array-backed DOM trees. Nodes are in document order, so a subtree is a contiguous range."""

    def __init__(self, nodes: list[Node]):
        parents = [node.parent for node in nodes]
        ends = list(range(1, len(nodes) + 1))
        for child in reversed(range(len(nodes))):
            if (parent := parents[child]) >= 0 and ends[child] > ends[parent]:
                ends[parent] = ends[child]
        self.own = np.arange(len(nodes))
        self.ends = np.array(ends)
        self.is_root = np.array(parents) < 0
        self.parents = np.where(self.is_root, self.own, parents)
        self.roots = self.nearest(self.is_root)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum values over the preceding nodes on the same page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots]

    def children(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's children."""
        return np.bincount(self.parents, values * ~self.is_root, len(values))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to the root."""
        ancestors = np.where(mask, self.own, self.parents)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value on each node's page."""
        maxima = np.maximum.reduceat(values, np.flatnonzero(self.is_root))
        return maxima[np.cumsum(self.is_root) - 1]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def extract_node_features(nodes: list[Node], trees: Trees) -> np.ndarray:
    """Return one row per node with its subtree, position, sibling and attribute cue features."""
    _, tags, cues, texts, link_ratios, n_controls = zip(*nodes)
    tag_groups, cues = np.array([_TAG_TO_GROUP.get(tag, 0) for tag in tags]), np.array(
        cues
    )
    lengths = np.array([len(text) for text in texts])
    link_lengths = np.rint(lengths * np.array(link_ratios)).astype(int)
    ends_sentence = np.array([text.endswith(_SENTENCE_ENDS) for text in texts])
    parent = trees.parents
    root = trees.roots
    ones = np.ones(len(nodes), int)
    is_text = tag_groups == _TAG_TO_GROUP[""]
    is_title = tag_groups == _TAG_TO_GROUP["h1"]
    is_boilerplate = cues > CONTENT_CUES
    is_article = (cues & 1 > 0) & ~is_boilerplate
    is_content = (cues > 0) & ~is_boilerplate

    n_chars = trees.below(lengths)
    non_link_chars = trees.below(lengths - link_lengths)
    n_texts = trees.below(is_text)
    link_density = 1 - _safe_ratio(non_link_chars, n_chars)
    page_share = _safe_ratio(non_link_chars, non_link_chars[root])
    text_density = _safe_ratio(n_chars, trees.ends - trees.own)
    avg_text_length = _safe_ratio(n_chars, n_texts)
    n_titles = trees.below(is_title)
    n_children = trees.children(ones)
    subtree_controls = trees.below(np.array(n_controls))
    depth = trees.above(ones)
    sentence_ratio = _safe_ratio(trees.below(ends_sentence), n_texts)
    # Count non-link text in a node's direct paragraphs, excluding deeper containers.
    direct_chars = trees.children(
        np.where(is_text | (n_texts == 1), non_link_chars, 0)
    ) * (n_texts > 1)
    content_score = _safe_ratio(direct_chars, trees.page_maximum(direct_chars))
    is_main = content_score == 1
    contains_main = trees.below(is_main) > 0

    block = np.where(is_text, parent, trees.own)
    container = trees.nearest(n_texts > 1)
    wrapper = trees.nearest(n_texts < n_texts[parent])[container]
    boilerplate_ancestor = trees.nearest(is_boilerplate)
    content_ancestor = trees.nearest(is_content)
    title_ancestor = trees.nearest(n_titles > 0)
    main_ancestor = trees.nearest(contains_main)
    branch = trees.nearest(contains_main | contains_main[parent])
    next_sibling = np.minimum(trees.ends, len(nodes) - 1)
    next_sibling = np.where(trees.ends < trees.ends[parent], next_sibling, trees.own)
    prev_sibling = trees.own.copy()
    prev_sibling[next_sibling[next_sibling != trees.own]] = trees.own[
        next_sibling != trees.own
    ]

    subtree = [
        n_chars,
        n_texts,
        link_density,
        page_share,
        text_density,
        sentence_ratio,
        subtree_controls,
    ]
    subtree += [
        is_text,
        tag_groups[block],
        tag_groups[parent[block]],
        n_children,
        n_titles,
        contains_main,
    ]
    subtree += [
        trees.below(is_article),
        _safe_ratio(trees.below(lengths * (boilerplate_ancestor != root)), n_chars),
    ]
    position = [
        depth,
        _safe_ratio(trees.before(lengths), n_chars[root]),
        trees.before(is_title),
    ]
    position += [trees.before(is_main), trees.before(is_article), n_titles[root]]
    position += [trees.before(is_text), n_texts[root] - trees.before(is_text) - n_texts]
    position += [
        depth[block] - depth[title_ancestor],
        depth[block] - depth[main_ancestor],
    ]
    position += [
        trees.page_maximum(depth * is_main) - depth[main_ancestor],
        page_share[title_ancestor],
    ]
    siblings = [
        n_children[parent],
        _safe_ratio(n_chars, n_chars[parent]),
        content_score[container],
        n_titles[container],
    ]
    siblings += [
        avg_text_length[container],
        avg_text_length[parent[wrapper]],
        _safe_ratio(n_chars[wrapper], n_chars[parent[wrapper]]),
    ]
    for sibling in (prev_sibling[block], next_sibling[block]):
        siblings += [n_chars[sibling], link_density[sibling], tag_groups[sibling]]
    for ancestor in (container, branch):
        siblings += [
            feature[ancestor]
            for feature in (link_density, page_share, sentence_ratio, n_texts)
        ]
    siblings += [
        subtree_controls[branch],
        tag_groups[branch],
        n_titles[branch],
        link_density[main_ancestor],
    ]
    attributes = [cues[boilerplate_ancestor] >> bit & 1 for bit in range(len(CUES))]
    attributes += [
        trees.above(is_boilerplate),
        trees.above(is_boilerplate & (n_titles == 0) & ~contains_main),
    ]
    attributes += [
        trees.above(is_boilerplate & (trees.below(is_content) + n_titles == 0))
    ]
    attributes += [
        trees.above(is_article),
        trees.above(is_content),
        trees.below(is_article)[root],
    ]
    attributes += [
        depth[content_ancestor] - depth[boilerplate_ancestor],
        page_share[boilerplate_ancestor],
        page_share[content_ancestor],
    ]
    attributes += [
        trees.above(cues & 1),
        trees.below(cues & 1)[root] - trees.above(cues & 1),
    ]
    attributes += [
        n_texts[boilerplate_ancestor],
        _safe_ratio(
            trees.below(non_link_chars * is_text * (content_ancestor != root)),
            non_link_chars,
        )[root],
    ]
    attributes += [
        n_titles[boilerplate_ancestor],
        n_titles[content_ancestor],
        depth[block] - depth[content_ancestor],
    ]
    return np.array(subtree + position + siblings + attributes, np.float32).T
