import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import (
    create_corpus_df,
    ids_of,
    edge_case_rows,
    random_text,
    texts_by_id,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_data_dir,
    create_session_with_conf,
    read_table_rows,
)
from tillhouse.llm.packing import (
    CapacitySegmentTree,
    assemble_sequences,
    pack_documents,
)
from tillhouse.llm.queries import packed_pieces
from tillhouse.llm.tokens import ID_TYPE


def concat_token_ids(
    chunks: list[dict], key_col: str, offset_col: str
) -> dict[int, bytes]:
    """Concatenate token IDs per key in offset order, asserting that the chunks are contiguous."""
    ids_by_key = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert len(ids_by_key[chunk[key_col]]) == 4 * chunk[offset_col]
        ids_by_key[chunk[key_col]] += chunk["ids"]
    return ids_by_key


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([1, 7, 16, 100]))
def test_places_each_chunk_in_best_fit_sequence(data, capacity):
    tree = CapacitySegmentTree(capacity)
    used = defaultdict(int)
    for length in data.draw(st.lists(st.integers(1, capacity), max_size=80)):
        best_fit_offset = max(
            (size for size in used.values() if size + length <= capacity), default=0
        )
        sequence_id, offset = tree.place(length)
        assert offset == used[sequence_id] == best_fit_offset
        used[sequence_id] += length


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        CapacitySegmentTree(8).place(9)


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(spark):
    rows = edge_case_rows() + [
        (doc_id, random_text(doc_id % 40, doc_id % 40)) for doc_id in range(120)
    ]
    packed_df = pack_documents(
        create_corpus_df(spark, rows, clashing=True), capacity=100, pool_docs=25
    )
    chunks = packed_df.toArrow()
    assert concat_token_ids(chunks.to_pylist(), "doc_id", "start") == {
        doc_id: np.array(ids_of(text), ID_TYPE).tobytes()
        for doc_id, text in texts_by_id(rows).items()
    }
    for chunk in chunks.to_pylist():
        assert chunk["length"] == min(100, chunk["doc_tokens"] - chunk["start"])

    sequences = concat_token_ids(chunks.to_pylist(), "sequence_id", "offset")
    padded = [
        (key, ids + b"\7\0\0\0" * (100 - len(ids) // 4))
        for key, ids in sequences.items()
    ]
    assert_same_rows(
        assemble_sequences(packed_df, 100, pad_id=7).select("sequence_id", "ids"),
        padded,
    )

    reversed_docs = create_corpus_df(
        create_session_with_conf(spark, LARGE_DATA_CONF), rows[::-1]
    )
    assert_same_rows(pack_documents(reversed_docs, capacity=100, pool_docs=25), chunks)


def test_full_chunks_of_long_documents_are_spread_across_partitions(spark):
    rows = [(doc_id, random_text(doc_id, 400)) for doc_id in range(12)]
    packed_df = pack_documents(create_corpus_df(spark, rows), capacity=16)
    chunks = packed_df.withColumn("task", spark_partition_id()).collect()
    full_chunks = [chunk for chunk in chunks if chunk.length == 16]
    shared_sequence_ids = {chunk.sequence_id for chunk in chunks if chunk.length < 16}
    assert len({chunk.task for chunk in full_chunks}) > 1
    dedicated_sequence_ids = {
        chunk.sequence_id for chunk in full_chunks if chunk.offset == 0
    } - shared_sequence_ids
    assert (
        len(dedicated_sequence_ids)
        == len(full_chunks)
        == sum(len(ids_of(text)) // 16 for _, text in rows)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert pack_documents(create_corpus_df(spark, [])).count() == 0


def test_packs_generated_corpus_with_low_padding_overhead(spark):
    data_dir = get_data_dir("sf0.01")
    chunks = packed_pieces(spark, data_dir).collect()
    token_ids = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    for chunk in chunks:
        expected_ids = np.array(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length], ID_TYPE
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(token_ids[chunk.doc_id]),
        )
    n_tokens = sum(chunk.length for chunk in chunks)
    assert n_tokens == sum(map(len, token_ids.values()))
    assert n_tokens / (1024 * len({chunk.sequence_id for chunk in chunks})) > 0.99
