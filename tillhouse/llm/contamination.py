"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long
document that fully contains it. As in Zhu et al., "LSH Ensemble" (2016), the items are partitioned
by size, so that within a partition a containment threshold maps to a collision probability.
Each partition splits documents into windows of about its items' size and uses as many single-row
bands as that probability requires. Candidate pairs are then verified against the whole document.
Items shorter than a shingle are matched exactly against word n-grams of the same length.

The corpus is never shuffled: it is scanned once for each block of items.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, pmod, xxhash64

from tillhouse.llm.arrays import Ragged, concat_ranges, chunk_batches
from tillhouse.llm.banding import required_trials
from tillhouse.llm.corpus import prepare_documents
from tillhouse.llm.shingles import (
    WHITESPACE_PUNCTUATION_TRANSLATION,
    SHINGLE_WORDS,
    to_sorted_sets,
    permute_hashes,
    hash_shingles,
    hash_words,
)
from tillhouse.operators.stack import union_all

BLOCK_BYTES = 32 << 20

# Capping the window size for long items is safe: shorter windows only make collisions more likely.
_MAX_WINDOW_SIZE = 256
_INDEX_BYTES_PER_ITEM = 1024
_FILTER_BITS = 20
_MATCHES_SCHEMA = "doc_id long, item_id long, n_shared long, n_item_shingles long"


class _SizePartition:
    """A sorted MinHash index of items whose sizes are within a factor of two."""

    def __init__(
        self, sets: Ragged, items: np.ndarray, percent: int, max_miss_rate: float
    ):
        sizes = sets.sizes[items]
        self.window = min(int(sizes.max()), _MAX_WINDOW_SIZE)
        # A shared shingle collides if it has the minimum hash of both the item and its own window.
        # These events are mutually exclusive, so their probabilities add up across all windows.
        collision_prob = percent / 100 * sizes.min() / (sizes.min() + self.window - 1)
        item_sets = Ragged.of_sizes(
            sets.values[concat_ranges(sizes, sets.offsets[items])], sizes
        )
        self.bands = required_trials(collision_prob, max_miss_rate)
        minhashes = [
            np.minimum.reduceat(permuted, item_sets.offsets[:-1])
            for permuted in permute_hashes(item_sets.values, self.bands)
        ]
        self._items = items[np.argsort(minhashes)]
        self._minima = np.sort(minhashes)
        self._may_occur = np.zeros(1 << _FILTER_BITS, bool)
        self._may_occur[self._minima % len(self._may_occur)] = True

    def collisions(self, shingles: Ragged) -> Iterator[tuple[int, int]]:
        """Yield candidate (document, item) pairs where any window matches the item in a band."""
        window_counts = -(-shingles.sizes // self.window)
        docs = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = shingles.offsets[docs] + concat_ranges(window_counts) * self.window
        for band, permuted in enumerate(permute_hashes(shingles.values, self.bands)):
            minhashes = np.minimum.reduceat(permuted, starts)
            candidates = np.flatnonzero(
                self._may_occur[minhashes & (len(self._may_occur) - 1)]
            )
            left = np.searchsorted(self._minima[band], minhashes[candidates])
            counts = (
                np.searchsorted(self._minima[band], minhashes[candidates], "right")
                - left
            )
            items = self._items[band, concat_ranges(counts, left)]
            yield from zip(docs[candidates].repeat(counts).tolist(), items.tolist())


class _ShortItemIndex:
    """An exact-match hash index of items with ``length`` words, too few to form a shingle."""

    def __init__(self, words: Ragged, length: int):
        items = np.flatnonzero(words.sizes == length)
        ngrams = hash_shingles(words, length)
        hashes = ngrams.values[ngrams.offsets[items]]
        self._items = items[np.argsort(hashes)]
        self._hashes = np.sort(hashes)
        self._length = length

    def matches(self, words: Ragged) -> Iterator[tuple[int, int]]:
        """Return distinct (document, item) pairs where the item's words appear consecutively."""
        ngrams = hash_shingles(words, self._length)
        left = np.searchsorted(self._hashes, ngrams.values)
        is_match = self._hashes.take(left, mode="clip") == ngrams.values
        docs, left = np.unique([ngrams.owners()[is_match], left[is_match]], axis=1)
        counts = np.searchsorted(self._hashes, self._hashes[left], "right") - left
        return zip(
            docs.repeat(counts).tolist(),
            self._items[concat_ranges(counts, left)].tolist(),
        )


class _ItemIndex:
    """An in-memory index of one block of benchmark items, searched on executors."""

    def __init__(
        self, items: pa.Table, percent: int, shingle_size: int, max_miss_rate: float
    ):
        words = hash_words(
            items["text"].combine_chunks(), WHITESPACE_PUNCTUATION_TRANSLATION
        )
        self._ids = items["item_id"].combine_chunks()
        self._sets = to_sorted_sets(hash_shingles(words, shingle_size))
        self._percent, self._width = percent, shingle_size
        long_items = np.flatnonzero(words.sizes >= shingle_size)
        size_classes = np.ceil(np.log2(self._sets.sizes[long_items]))
        self._partitions = [
            _SizePartition(
                self._sets,
                long_items[size_classes == size_class],
                percent,
                max_miss_rate,
            )
            for size_class in np.unique(size_classes)
        ]
        self._short = [
            _ShortItemIndex(words, n)
            for n in range(1, shingle_size)
            if n in words.sizes
        ]

    def search(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_words(docs["text"], WHITESPACE_PUNCTUATION_TRANSLATION)
        shingles = hash_shingles(words, self._width)
        pairs = {
            pair
            for partition in self._partitions
            for pair in partition.collisions(shingles)
        }
        doc_hashes = {
            doc: np.sort(shingles.row(doc)) for doc in {doc for doc, _ in pairs}
        }
        matches = [
            (doc, item, 1, 1)
            for index in self._short
            for doc, item in index.matches(words)
        ]
        for doc, item in pairs:
            item_set = self._sets.row(item)
            nearest = doc_hashes[doc].take(
                np.searchsorted(doc_hashes[doc], item_set), mode="clip"
            )
            n_shared = np.count_nonzero(nearest == item_set)
            if 100 * n_shared >= self._percent * len(item_set):
                matches.append((doc, item, n_shared, len(item_set)))
        doc, item, n_shared, n_item_shingles = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc),
                "item_id": self._ids.take(item),
                "n_shared": n_shared,
                "n_item_shingles": n_item_shingles,
            }
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 80,
    shingle_size: int = SHINGLE_WORDS,
    max_miss_rate: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains the item.

    A document of any length contains an item if at least ``percent`` (inclusive) of the item's
    distinct ``shingle_size``-word shingles occur anywhere in it. ``n_shared``, ``n_item_shingles``
    and ``containment`` are exact. Matching ignores ASCII case and ASCII punctuation. The false
    negative probability is at most ``max_miss_rate``. An item under ``shingle_size`` words is
    treated as a single shingle, and matches wherever its words appear consecutively.

    ``benchmark`` has a nullable integer ``item_id`` and a ``text``. It is deduplicated, then
    broadcast in blocks whose measured size is within ``block_bytes`` unless they hold a single
    item. Null texts and texts without words never match, on either side. Null or duplicate
    document ids and extra columns are handled by ``corpus.prepare_documents``. If either table is
    empty, the result is empty.
    """
    docs = prepare_documents(docs)

    def search_block(block: DataFrame) -> DataFrame:
        index = _ItemIndex(block.toArrow(), percent, shingle_size, max_miss_rate)
        index_bc = docs.sparkSession.sparkContext.broadcast(index)
        return docs.mapInArrow(
            lambda batches: map(index_bc.value.search, chunk_batches(batches)),
            _MATCHES_SCHEMA,
        )

    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    matches = union_all([search_block(block) for block in _blocks(items, block_bytes)])
    return matches.withColumn("containment", col("n_shared") / col("n_item_shingles"))


def _blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition items into blocks, doubling the count until each fits or has one item."""
    size = F.sum(octet_length("text") + _INDEX_BYTES_PER_ITEM)
    too_large = ((size > block_bytes) & (count("*") > 1)).alias("too_large")
    item_hash, n_blocks = xxhash64("item_id", "text"), 1
    while (
        not items.groupBy(pmod(item_hash, n_blocks))
        .agg(too_large)
        .filter("too_large")
        .isEmpty()
    ):
        n_blocks *= 2
    return [
        items.filter(pmod(item_hash, n_blocks) == block_id)
        for block_id in range(n_blocks)
    ]
