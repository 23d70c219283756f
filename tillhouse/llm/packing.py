"""Pack tokenized documents into training sequences with best-fit decreasing bin packing.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than
a sequence are split, into full windows and a remainder. A full window is a sequence by itself and
only needs an id. The other segments are hash-partitioned into pools, and each pool is packed
independently, longest segment first. A pool of a few thousand segments already needs almost no
padding, so pooling costs little packing efficiency and bounds the memory used per task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import Ragged, concat_ranges, chunk_batches
from tillhouse.llm.corpus import prepare_documents
from tillhouse.llm.tokens import (
    ID_TYPE,
    TEXT_CHUNK_BYTES,
    TextEncoder,
    read_tokenizer_definition,
)
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.session import checkpointed

SEQUENCE_TOKENS = 1024
POOL_DOCS = 8192


class CapacitySegmentTree:
    """An index of partially filled sequences by remaining capacity.

    The segment tree has one leaf per remaining capacity. Each node counts the sequences below it.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a segment to the best-fit sequence and return the sequence index and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}."
            )
        if remaining := self._tightest(length):
            sequence = self._by_room[remaining].pop()
            self._count(remaining, -1)
        else:
            remaining, sequence = self._capacity, self._opened
            self._opened += 1
        if remaining > length:
            self._by_room[remaining - length].append(sequence)
            self._count(remaining - length, 1)
        return sequence, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, or 0 if there is none."""
        node = self._leaves + length
        while not self._tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return 0
            node += 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._tree[node] += delta
            node //= 2


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    pool_docs: int = POOL_DOCS,
) -> DataFrame:
    """Return one row per segment: the ``split_documents`` columns, ``sequence_id`` and ``offset``.

    Every token belongs to exactly one segment, and the segments of a sequence are contiguous.
    A null or empty text yields one segment containing ``eos_id``. Full windows of a long text
    bypass the pools. Equal-length segments are placed in ``doc_id`` and ``start`` order, so the
    result does not depend on partitioning. Null ids, duplicate ids and extra columns are handled
    by ``corpus.prepare_documents``, and empty input yields empty output.
    """
    segments = split_documents(docs, tokenizer_path, capacity, eos_id)
    return pack_pieces(segments, compute_pool_count(docs, pool_docs), capacity)


def compute_pool_count(docs: DataFrame, pool_docs: int = POOL_DOCS) -> int:
    """Derive the pool count from the document count, as each document has at most one remainder."""
    return max(1, round(docs.count() / pool_docs))


def split_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into segments of at most ``capacity`` tokens.

    Each row has ``doc_id``, ``start`` within the document, ``length``, ``ids`` and ``doc_tokens``.
    ``ids`` is binary: one little-endian unsigned 32-bit integer per token.
    """
    tokenizer_definition = read_tokenizer_definition(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_batches(batches, size=TEXT_CHUNK_BYTES):
            encoder = encoder or TextEncoder(tokenizer_definition, eos_id)
            ids = encoder.encode(chunk["text"])
            counts = -(-ids.sizes // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), counts)
            starts = concat_ranges(counts) * capacity
            segments = Ragged(
                ids.values,
                np.append(ids.offsets[doc_indices] + starts, len(ids.values)),
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": segments.sizes,
                    "ids": segments.to_binary(),
                    "doc_tokens": ids.sizes[doc_indices],
                }
            )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return prepare_documents(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    segments: DataFrame, num_pools: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to segments with a ``doc_id``, ``start`` and ``length``.

    The segments are checkpointed so they are computed once. Full windows get odd sequence ids, and
    sequences packed from the remainders get even ones. Other columns pass through unchanged.
    """
    segments = checkpointed(segments)
    is_full = col("length") == capacity
    packed = _pack_remainders(segments.filter(~is_full), num_pools, capacity)
    return packed.unionByName(
        _assign_full_window_ids(segments.filter(is_full), num_pools, capacity)
    )


def _assign_full_window_ids(
    windows: DataFrame, num_pools: int, capacity: int
) -> DataFrame:
    """Reserve a range of ids for each document, so only the per-document counts are sorted."""
    window_index = expr(f"start div {capacity}")
    pool = pmod(xxhash64("doc_id"), num_pools)
    pool_offset = F.sum("count").over(Window.partitionBy(pool).orderBy("doc_id")) - col(
        "count"
    )
    base_ids = checkpointed(
        windows.groupBy("doc_id")
        .agg((F.max(window_index) + 1).alias("count"))
        .select("doc_id", (pool_offset * num_pools + pool).alias("sequence_id"))
    )
    return (
        windows.join(broadcast_if_small(base_ids), "doc_id")
        .withColumn(
            "sequence_id", 2 * (col("sequence_id") + window_index * num_pools) + 1
        )
        .withColumn("offset", lit(0).cast("long"))
    )


def _pack_remainders(segments: DataFrame, num_pools: int, capacity: int) -> DataFrame:
    """Pack the segments of each pool using best-fit decreasing."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, tree = None, None
        for batch in batches:
            pool_ids = batch["pool"].to_numpy()
            placements = np.empty((len(batch), 2), np.int64)
            for row, (pool, length) in enumerate(
                zip(pool_ids, batch["length"].to_pylist())
            ):
                if pool != current_pool:
                    current_pool = pool
                    tree = CapacitySegmentTree(capacity)
                placements[row] = tree.place(length)
            yield (
                batch.drop_columns("pool")
                .append_column(
                    "sequence_id",
                    pa.array(2 * (placements[:, 0] * num_pools + pool_ids)),
                )
                .append_column("offset", pa.array(placements[:, 1]))
            )

    num_partitions = min(
        num_pools, int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        segments.withColumn(
            "pool", pmod(xxhash64("doc_id", "start"), num_pools).cast("int")
        )
        .repartitionById(num_partitions, "pool")
        .sortWithinPartitions("pool", desc("length"), "doc_id", "start")
        .mapInArrow(
            pack_batches, f"{segments.schema.toDDL()}, sequence_id long, offset long"
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with padded ``ids`` and segment ``doc_ids`` and ``lengths``."""
    sorted_segments = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
