"""Compute features for each block of a page from its subtree, names, depth and siblings.

No feature depends on the words in the text, so the model is language-independent.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

from tillhouse.llm.dom import Node

# Tags and name tokens found on fewer training nodes than this are too rare to score.
MIN_TOKEN_NODES = 8
_UNKNOWN_TOKEN_SCORE = 0.5


class Forest:
    """The DOM trees of a batch of pages, with aggregations over subtrees and ancestors."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.parent = np.array([node.parent for node in nodes])
        self.is_root = self.parent == np.arange(len(nodes))
        self.page = np.cumsum(self.is_root) - 1
        self.root = np.flatnonzero(self.is_root)[self.page]
        depth = [0] * len(nodes)
        for index, node in enumerate(nodes):
            depth[index] = depth[node.parent] + (node.parent != index)
        self.depth = np.array(depth)
        self.levels = np.split(
            np.argsort(self.depth), np.cumsum(np.bincount(self.depth))
        )[1:-1]

    def upward(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate values over each node's subtree."""
        values = np.array(values, float)
        for level in reversed(self.levels):
            combine.at(values, self.parent[level], values[level])
        return values

    def downward(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate values over each node and its ancestors."""
        values = np.array(values, float)
        for level in self.levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values

    def of_children(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate non-negative values over each node's children."""
        combined = np.zeros(len(values))
        combine.at(combined, self.parent, np.where(self.is_root, 0.0, values))
        return combined

    def labels(self) -> np.ndarray:
        """Return 1 for each node whose subtree contains text labelled as main, else 0."""
        return self.upward(
            np.maximum, [node.is_main and bool(node.text) for node in self.nodes]
        )


def token_scores(forest: Forest) -> dict[str, float]:
    """Score each tag and name stem by the fraction of its nodes that contain main text."""
    counts, main_counts = Counter(), Counter()
    for node, label in zip(forest.nodes, forest.labels()):
        tokens = {f"<{node.tag}", *node.tokens}
        counts.update(tokens)
        main_counts.update(tokens if label else ())
    return {
        token: main_counts[token] / n
        for token, n in counts.items()
        if n >= MIN_TOKEN_NODES
    }


def compute_node_features(forest: Forest, scores: Mapping[str, float]) -> np.ndarray:
    """Return a feature matrix with one row per node."""
    nodes = forest.nodes
    parent = forest.parent
    root = forest.root
    own_chars, own_link_chars, own_tags, is_title = np.array(
        [(len(n.text), n.link_chars, n.inline_tags + 1, n.tag == "h1") for n in nodes],
        float,
    ).T
    own_plain_chars = own_chars - own_link_chars

    chars, plain_chars, tags, blocks = (
        forest.upward(np.add, values)
        for values in (own_chars, own_plain_chars, own_tags, own_chars > 0)
    )
    link_density = 1 - _safe_ratio(plain_chars, chars)
    page_fraction = _safe_ratio(plain_chars, plain_chars[root])
    density_features = [
        np.log1p(chars),
        np.log1p(chars / tags),
        np.log1p(_safe_ratio(plain_chars, blocks)),
        blocks,
    ]
    density_features += [
        link_density,
        link_density[parent],
        page_fraction,
        page_fraction[parent],
    ]

    # The best content container is the element with the most non-link text in its direct children.
    child_chars = forest.of_children(np.add, own_plain_chars)
    container_score = _safe_ratio(
        child_chars, forest.upward(np.maximum, child_chars)[root]
    )
    has_title = forest.upward(np.maximum, is_title)
    text_offset, titles_before = (
        np.cumsum(values) - values for values in (own_plain_chars, is_title)
    )
    last_title = np.maximum.accumulate(
        np.where(is_title > 0, np.arange(len(nodes)), root)
    )
    position_features = [
        forest.depth,
        _safe_ratio(text_offset - text_offset[root], plain_chars[root]),
    ]
    position_features += [
        has_title,
        has_title[parent],
        has_title[root],
        titles_before - titles_before[root],
    ]
    position_features += [np.log1p(text_offset - text_offset[last_title])]
    position_features += [forest.depth - forest.depth[last_title]]
    position_features += [
        forest.upward(np.maximum, container_score),
        forest.downward(np.maximum, container_score),
    ]

    sibling_keys = [(node.parent, node.tag, node.tokens) for node in nodes]
    repeat_counts = np.array([*map(Counter(sibling_keys).get, sibling_keys)])
    max_sibling_chars = forest.of_children(np.maximum, plain_chars)[parent]
    sibling_features = [
        forest.of_children(np.add, np.ones(len(nodes)))[parent],
        repeat_counts,
        container_score[parent],
    ]
    sibling_features += [
        _safe_ratio(plain_chars, plain_chars[parent]),
        _safe_ratio(plain_chars, max_sibling_chars),
    ]
    sibling_features += [
        _safe_ratio(text_offset - text_offset[parent], plain_chars[parent])
    ]
    container_repeats = repeat_counts * (own_chars == 0)
    sibling_features += [
        forest.downward(np.maximum, container_repeats),
        forest.of_children(np.maximum, container_repeats),
    ]

    tag_score = np.array(
        [scores.get(f"<{node.tag}", _UNKNOWN_TOKEN_SCORE) for node in nodes]
    )
    min_name_score, max_name_score = np.array(
        [_min_max_scores(node.tokens, scores) for node in nodes]
    ).T
    token_features = [tag_score, tag_score[parent], min_name_score, max_name_score]
    for values in (tag_score, min_name_score):
        # Names on the title's ancestors, such as "has-sidebar", describe the whole layout.
        token_features += [
            forest.downward(
                np.minimum, np.where(has_title > 0, _UNKNOWN_TOKEN_SCORE, values)
            )
        ]
    min_path_score = forest.downward(
        np.minimum, np.where(forest.is_root, 1, np.minimum(tag_score, min_name_score))
    )
    max_score = np.where(
        forest.is_root | (own_chars > 0), 0, np.maximum(tag_score, max_name_score)
    )
    token_features += [
        min_path_score,
        forest.downward(np.maximum, max_score),
        forest.upward(np.maximum, max_score),
    ]
    token_features += [
        _safe_ratio(
            forest.upward(np.add, own_plain_chars * min_path_score), plain_chars
        )
    ]
    return np.stack(
        [*density_features, *position_features, *sibling_features, *token_features],
        axis=1,
        dtype=np.float32,
    )


def _min_max_scores(
    tokens: tuple[str, ...], scores: Mapping[str, float]
) -> tuple[float, float]:
    known_scores = [scores[token] for token in tokens if token in scores] or [
        _UNKNOWN_TOKEN_SCORE
    ]
    return min(known_scores), max(known_scores)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
