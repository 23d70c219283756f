"""Extract the main text of a web page by classifying its blocks with boosted trees.

The model scores how likely each node is to contain main text. Thresholding the scores independently
could keep a paragraph inside a dropped comment section, so they are decoded jointly: the result is
the most likely selection in which every selected node's ancestors are also selected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, xxhash64

from tillhouse.llm.arrays import chunk_batches
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.dom import parse_pages
from tillhouse.llm.node_features import Forest, compute_node_features, token_scores
from tillhouse.llm.page_layouts import generate_synthetic_pages

MAX_TRAINING_PAGES = 1500


class Extractor(NamedTuple):
    """Scores for tag and name tokens, and boosted trees that combine them with other features."""

    token_scores: dict[str, float]
    trees: BoostedTrees

    @classmethod
    def fit(cls, pages: list[str]) -> "Extractor":
        """Learn from pages that mark elements with ``data-main="yes"`` or ``"no"``."""
        if not pages:
            raise ValueError("There is no labelled page to learn from.")
        forest = Forest(parse_pages(pages))
        scores = token_scores(forest)
        return cls(
            scores,
            BoostedTrees.fit(compute_node_features(forest, scores), forest.labels()),
        )

    def main_texts(self, pages: list[str]) -> list[str]:
        forest = Forest(parse_pages(pages))
        is_main = decode(
            forest,
            self.trees.log_odds(compute_node_features(forest, self.token_scores)),
        )
        blocks = [[] for _ in pages]
        for index, page in zip(
            np.flatnonzero(is_main).tolist(), forest.page[is_main].tolist()
        ):
            if text := forest.nodes[index].text:
                blocks[page].append(text)
        return [" ".join(texts) for texts in blocks]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds and includes each node's ancestors.

    A subtree's score is its root's log-odds plus the positive scores of its child subtrees.
    """
    subtree_scores = log_odds.astype(float)
    for level in reversed(forest.levels):
        np.add.at(
            subtree_scores, forest.parent[level], np.maximum(subtree_scores[level], 0)
        )
    return forest.downward(np.minimum, subtree_scores) > 0


def train_extractor(
    labelled_pages: DataFrame | None = None, max_pages: int = MAX_TRAINING_PAGES
) -> Extractor:
    """Fit on at most ``max_pages`` rows of labelled ``html``, or on that many synthetic pages."""
    if labelled_pages is None:
        return Extractor.fit(generate_synthetic_pages(max_pages))
    sample = (
        labelled_pages.select(_valid_utf8_html())
        .orderBy(xxhash64("html"))
        .take(max_pages)
    )
    return Extractor.fit([row.html for row in sample])


def extract_main_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, without a shuffle.

    Character references are decoded, ASCII whitespace in a block is collapsed to one space, and
    the selected blocks are joined in page order by one space. A tie during decoding drops the
    subtree. Pages are never truncated by length or depth. ``html`` that is null, empty or has no
    main text yields an empty string. Null ids and urls pass through, duplicate rows are preserved,
    other columns are ignored, and empty input yields empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "html"):
            texts = extractor.main_texts(chunk["html"].to_pylist())
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_df = pages.select("page_id", "url", _valid_utf8_html())
    return html_df.mapInArrow(
        extract_batches, html_df.withColumnRenamed("html", "text").schema
    )


def _valid_utf8_html() -> Column:
    return make_valid_utf8(coalesce("html", lit(""))).alias("html")
