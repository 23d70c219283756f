"""Write a corpus as Simple-8b files of token ids in ``doc_id`` order, and read it back.

A folder holds the files under ``shards`` and a Parquet ``manifest`` that lists them. Each task
attempt uses unique file names, and Spark commits only the successful attempt's manifest rows, so
orphaned files from a lost executor are never read. The file layout, all little-endian, is:

- the magic bytes, document count and token count, 64 bits each;
- each document's ``doc_id``, then each document's start offset and the end offset, 64 bits each;
- the ``simple8b`` block offsets, words and escaped ids.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.llm import simple8b
from tillhouse.llm.arrays import Ragged, find_run_starts, chunk_batches
from tillhouse.llm.corpus import prepare_documents
from tillhouse.llm.simple8b import BLOCK_IDS, BLOCK_TYPE, WORD_TYPE
from tillhouse.llm.tokens import (
    ID_TYPE,
    TEXT_CHUNK_BYTES,
    TextEncoder,
    read_tokenizer_definition,
)
from tillhouse.sources.filesystems import FileSystems
from tillhouse.sources.folders import Folders, escape_glob

MAGIC = b"IDS-S8B1"
SHARD_IDS = 1 << 23

_INT64_TYPE = np.dtype("<i8")
_READ_BATCH_IDS = 1 << 19
_SHARD_SCHEMA = (
    "name string, task int, start long, n_docs long, n_ids long, n_bytes long"
)


class TokenFile:
    """Random-access shard reader. Uses the block offsets to read only the blocks a range needs."""

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a file of token ids.")
        self._file, self._position = file, len(MAGIC)
        n_docs, n_ids = self._next(_INT64_TYPE, 2).tolist()
        self.doc_ids = self._next(_INT64_TYPE, n_docs)
        self.starts = self._next(_INT64_TYPE, n_docs + 1)
        self._blocks = self._next(BLOCK_TYPE, -(-n_ids // BLOCK_IDS) + 1)

    def ids(self, start: int, stop: int) -> np.ndarray:
        blocks = self._blocks[start // BLOCK_IDS : -(-stop // BLOCK_IDS) + 1]
        escaped_offset = (
            self._position + int(self._blocks["word"][-1]) * WORD_TYPE.itemsize
        )
        words = self._read(self._position, WORD_TYPE, *blocks["word"][[0, -1]].tolist())
        escaped = self._read(
            escaped_offset, ID_TYPE, *blocks["escaped"][[0, -1]].tolist()
        )
        decoded = simple8b.decode(simple8b.EncodedBlocks(blocks, words, escaped))
        return decoded[start % BLOCK_IDS :][: stop - start]

    def _next(self, dtype: np.dtype, count: int) -> np.ndarray:
        values = self._read(self._position, dtype, 0, count)
        self._position += values.nbytes
        return values

    def _read(self, offset: int, dtype: np.dtype, start: int, stop: int) -> np.ndarray:
        data = self._file.read_at(
            (stop - start) * dtype.itemsize, offset + start * dtype.itemsize
        )
        return np.frombuffer(data, dtype, stop - start)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Write each document's token ids and ``end_id`` to ``folder``, which must have no manifest.

    A shard is closed after the first chunk of documents that brings it to ``shard_ids`` ids;
    documents are never split across shards. A null or empty text encodes to just ``end_id``. Null
    and duplicate document ids and extra columns are handled by ``corpus.prepare_documents``, so the
    sort order has no ties. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    filesystems = FileSystems(spark)
    folder = Folders(spark).qualified(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = np.int32(TaskContext.get().partitionId())
        start = 0
        for doc_ids, ids in _iter_shards(batches, definition, end_id, shard_ids):
            name = f"{partition_id:06}-{start:012}-{uuid.uuid4().hex[:12]}.s8b"
            with filesystems.create(f"{folder}/shards/{name}") as file:
                sizes = np.array([len(doc_ids), len(ids.values)], _INT64_TYPE)
                for section in (
                    MAGIC,
                    sizes,
                    doc_ids,
                    ids.offsets,
                    *simple8b.encode(ids.values),
                ):
                    file.write(bytes(section))
                manifest_row = [name, partition_id, start, *sizes, file.tell()]
            columns = ["name", "task", "start", "n_docs", "n_ids", "n_bytes"]
            yield pa.record_batch([[value] for value in manifest_row], columns)
            start += len(ids.values)

    sorted_docs = (
        prepare_documents(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's ``name``, sizes and ``start``, its token offset in the corpus."""
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{escape_glob(folder)}/manifest")
    # Aggregate first so the unpartitioned window only processes one row per write task.
    totals = shards.groupBy("task").agg(F.sum("n_ids").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    return (
        shards.join(totals.select("task", task_offset.alias("before")), "task")
        .withColumn("start", col("before") + col("start"))
        .drop("task", "before")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``doc_id`` with its ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is binary: one little-endian unsigned 32-bit integer per token.
    """
    filesystems, folder = FileSystems(spark), Folders(spark).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with filesystems.open(f"{folder}/shards/{shard['name']}") as file:
                yield from _read_document_batches(TokenFile(file), shard["start"])

    shards = read_manifest(spark, folder).select("name", "start")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return shards.repartition(n_partitions).mapInArrow(read_partition, schema)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, shard_ids: int
) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Tokenize the batches and yield the document ids and token ids of each shard."""
    encoder, buffer, n_buffered_ids = None, [], 0

    def flush_buffer() -> tuple[np.ndarray, Ragged]:
        doc_ids, ids, sizes = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return doc_ids, Ragged.of_sizes(ids, sizes)

    for chunk in chunk_batches(batches, size=TEXT_CHUNK_BYTES):
        encoder = encoder or TextEncoder(definition, end_id)
        ids = encoder.encode(chunk["text"])
        buffer.append((np.array(chunk["doc_id"], _INT64_TYPE), ids.values, ids.sizes))
        n_buffered_ids += len(ids.values)
        if n_buffered_ids >= shard_ids:
            yield flush_buffer()
            n_buffered_ids = 0
    if buffer:
        yield flush_buffer()


def _read_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    for first, last in pairwise(
        [*find_run_starts(file.starts[:-1] // _READ_BATCH_IDS), len(file.doc_ids)]
    ):
        starts = file.starts[first : last + 1]
        ids = Ragged(file.ids(starts[0], starts[-1]), starts - starts[0])
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[first:last],
                "start": file_start + starts[:-1],
                "n_tokens": ids.sizes,
                "ids": ids.to_binary(),
            }
        )
