"""Find passages that repeat word for word, regardless of paragraph boundaries.

A *window* is a run of words of the minimum passage length. Its *anchor* is its MinHash over
shingles of half that length. Identical windows have the same anchor, so this single band has no
false negatives. Adjacent windows usually share an anchor and are shuffled as one *fragment*.
Colliding fragments are first compared whole, so exact duplicates count as one member of their
bucket; only fragments that still differ are compared window by window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, struct

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    concat_ranges,
    sliding_window_argmin,
    mix64,
    find_run_starts,
    chunk_batches,
)
from tillhouse.llm.corpus import filter_by_ids
from tillhouse.llm.shingles import hash_shingles, hash_words
from tillhouse.operators.joins import join_on_keys
from tillhouse.sources.store import Store

_RUNS_SCHEMA = (
    "doc_id long, paragraph long, start long, stop long, anchor long, hash long"
)
_POSITION_COLUMNS = ["doc_id", "paragraph", "start", "stop"]
_CONTENT_KEYS = ["anchor", "hash"]


def find_repeated_passages(docs: DataFrame, length: int, scratch: Store) -> DataFrame:
    """Return word ranges covering exactly the ``length``-word windows that also occur earlier.

    Ranges are half-open, ``[start, stop)``, use document-level word offsets, and may overlap. The
    schema matches that of ``find_later_occurrences``. The result reads from ``scratch``.
    """
    fragments = scratch.keep("fragments", _extract_fragments(docs, length))
    colliding = scratch.keep("colliding", _filter_shared_anchors(fragments))
    first_occurrences = scratch.keep(
        "originals", _get_first_occurrences(colliding, _CONTENT_KEYS)
    )
    candidates = _filter_shared_anchors(first_occurrences.select("anchor", "first.*"))
    range_list = collect_list(array("start", "stop")).alias("ranges")
    ranges_by_doc = scratch.keep(
        "unsettled", candidates.groupBy("doc_id").agg(range_list)
    )
    windows = _extract_windows_in_ranges(
        filter_by_ids(docs, ranges_by_doc).join(ranges_by_doc, "doc_id"), length
    )
    windows = scratch.keep("stretches", windows)
    return _exclude_first_occurrences(
        colliding, first_occurrences, _CONTENT_KEYS
    ).union(find_later_occurrences(windows, _CONTENT_KEYS))


def find_later_occurrences(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    """Return the position of every occurrence except the first in each group.

    ``kept_doc_id`` and ``kept_paragraph`` locate the group's first occurrence.
    """
    return _exclude_first_occurrences(
        occurrences, _get_first_occurrences(occurrences, keys), keys
    )


def _get_first_occurrences(occurrences: DataFrame, keys: list[str]) -> DataFrame:
    first_position = F.min(struct(*_POSITION_COLUMNS)).alias("first")
    return occurrences.groupBy(*keys).agg(first_position, count("*").alias("n"))


def _exclude_first_occurrences(
    occurrences: DataFrame, first_occurrences: DataFrame, keys: list[str]
) -> DataFrame:
    kept_cols = [
        col(f"first.{name}").alias(f"kept_{name}") for name in ("doc_id", "paragraph")
    ]
    return (
        join_on_keys(occurrences, first_occurrences.filter(col("n") > 1), keys)
        .filter(struct(*_POSITION_COLUMNS) != col("first"))
        .select(*_POSITION_COLUMNS, *kept_cols)
    )


def _filter_shared_anchors(fragments: DataFrame) -> DataFrame:
    shared_anchors = fragments.groupBy("anchor").count().filter(col("count") > 1)
    return join_on_keys(fragments, shared_anchors.drop("count"), ["anchor"])


class _WordWindows:
    """Sliding word windows over a batch of documents, indexed consecutively across the batch."""

    def __init__(self, docs: pa.RecordBatch, length: int):
        paragraphs = pc.split_pattern(docs["text"], "\n")
        self._ids, self._length = docs["doc_id"], length
        self._first_paragraphs = paragraphs.offsets.to_numpy()
        hashes, self._paragraph_starts = hash_words(paragraphs.flatten())
        self._words = Ragged(hashes, self._paragraph_starts[self._first_paragraphs])

        shingles = hash_shingles(self._words, length - length // 2)
        shift = length // 2
        window_counts = np.maximum(self._words.sizes - length + 1, 0)
        starts = concat_ranges(window_counts, shingles.offsets[:-1])
        window_hashes = mix64(
            shingles.values[starts] * GOLDEN_RATIO_64 + shingles.values[starts + shift]
        )
        self.offsets = Ragged.of_sizes(window_hashes, window_counts).offsets
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(window_hashes)])
        self._halves = shingles.values
        self._least = sliding_window_argmin(shingles.values, shift + 1)[starts]

    def fragments(self) -> pa.RecordBatch:
        run_starts = find_run_starts(self._least)
        return self.runs(run_starts, np.diff(run_starts, append=len(self._least)))

    def runs(self, run_starts: np.ndarray, counts: np.ndarray | int) -> pa.RecordBatch:
        """Return one row per run of windows sharing an anchor, with the sum of their hashes."""
        rows = np.searchsorted(self.offsets, run_starts, "right") - 1
        word_starts = run_starts - self.offsets[rows]
        next_paragraphs = np.searchsorted(
            self._paragraph_starts, self._words.offsets[rows] + word_starts, "right"
        )
        return pa.record_batch(
            {
                "doc_id": self._ids.take(rows),
                "paragraph": next_paragraphs - 1 - self._first_paragraphs[rows],
                "start": word_starts,
                "stop": word_starts + counts + self._length - 1,
                "anchor": self._halves[self._least[run_starts]].view(np.int64),
                "hash": (self._sums[run_starts + counts] - self._sums[run_starts]).view(
                    np.int64
                ),
            }
        )


def _extract_fragments(docs: DataFrame, length: int) -> DataFrame:
    return docs.mapInArrow(
        lambda batches: (
            _WordWindows(batch, length).fragments() for batch in chunk_batches(batches)
        ),
        _RUNS_SCHEMA,
    )


def _extract_windows_in_ranges(docs: DataFrame, length: int) -> DataFrame:
    def expand_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            windows = _WordWindows(batch, length)
            ranges = batch["ranges"]
            starts, stops = ranges.flatten().flatten().to_numpy().reshape(-1, 2).T
            first_windows = (
                windows.offsets[:-1].repeat(ranges.value_lengths().to_numpy()) + starts
            )
            yield windows.runs(
                concat_ranges(stops - starts - length + 1, first_windows), 1
            )

    return docs.mapInArrow(expand_ranges, _RUNS_SCHEMA)
