import os
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_corpus_df, ids_of, edge_case_rows, texts_by_id
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_data_dir,
    create_session_with_conf,
    read_table_rows,
)
from tillhouse.llm import simple8b
from tillhouse.llm.queries import token_file_round_trip
from tillhouse.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tillhouse.llm.tokens import ID_TYPE, TextEncoder, read_tokenizer_definition

# Text fragments that exercise the split boundaries of the pre-tokenizer regex.
EDGE_CASE_FRAGMENTS = [
    *"a Z7.,'!\n\té漢🙂\x00\x1c\x85  　<",
    " ",
    "the",
    "'s",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map(
    "".join
)


@cache
def encoder(path: str | None = None) -> TextEncoder:
    return TextEncoder(read_tokenizer_definition(path), end_id=0)


def expected_token_rows(rows: list[tuple]) -> list[tuple]:
    ids = {
        doc_id: np.array(ids_of(text), ID_TYPE)
        for doc_id, text in texts_by_id(rows).items()
    }
    offsets = accumulate(map(len, ids.values()), initial=0)
    return [
        (doc_id, offset, len(ids[doc_id]), ids[doc_id].tobytes())
        for doc_id, offset in zip(ids, offsets)
    ]


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_cached_encoding_matches_reference_tokenizer(texts):
    ids = encoder().encode(pa.array(texts))
    assert [ids.row(i).tolist() for i in range(len(texts))] == [*map(ids_of, texts)]


def test_other_tokenizers_encode_unsplit_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Two  Words, ok."
    assert encoder(path).encode(pa.array([text])).values.tolist() == ids_of(text, path)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 1500)), max_size=6))
def test_simple8b_round_trips_ids_of_any_bit_width(runs):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 1 << bits, count) for bits, count in runs]
    ids = np.concatenate([*parts, [(1 << bits) - 1 for bits, _ in runs]]).astype(
        ID_TYPE
    )
    decoded = simple8b.decode(simple8b.encode(ids))
    assert np.array_equal(decoded[: len(ids)], ids) and not decoded[len(ids) :].any()


def test_simple8b_packs_words_densely_and_escapes_outliers():
    ids = np.full(300 * simple8b.BLOCK_IDS, 5, ID_TYPE)
    ids[7::128] = 4_000_000_000
    encoded = simple8b.encode(ids)
    assert encoded.words[0] == 4 << 60 | int("5" * 12 + "7" + "5" * 7, 8)
    assert (
        np.all(np.diff(encoded.blocks["word"]) == 52)
        and len(encoded.escaped) == len(ids) // 128
    )
    assert np.array_equal(simple8b.decode(encoded), ids)
    assert len(simple8b.encode(np.zeros(1024, ID_TYPE)).words) == 6


def test_edge_case_rows_round_trip_across_shards(spark, tmp_path):
    output_dir = str(tmp_path / "the [ids]")
    session = create_session_with_conf(spark, LARGE_DATA_CONF)
    write_token_files(
        create_corpus_df(session, edge_case_rows(), clashing=True),
        output_dir,
        shard_ids=100,
    )
    # Simulate a partial shard left behind by a lost executor.
    (tmp_path / "the [ids]" / "shards" / "000000-0-lost.s8b").write_bytes(b"unfinished")
    assert read_manifest(session, output_dir).count() > 1
    assert_same_rows(
        read_token_files(session, output_dir), expected_token_rows(edge_case_rows())
    )


def test_reads_arbitrary_ranges_using_block_offsets(spark, tmp_path):
    text = texts_by_id(edge_case_rows())[1008][:20_000]
    write_token_files(create_corpus_df(spark, [(1, text)]), str(tmp_path))
    (path,), ids = (tmp_path / "shards").iterdir(), ids_of(text)
    with pa.OSFile(str(path)) as file:
        for start, stop in [
            (0, 1),
            (1023, 1025),
            (2048, 3072),
            (5, 5),
            (3000, len(ids)),
        ]:
            assert TokenFile(file).ids(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="not a file of token ids"):
        TokenFile(pa.BufferReader(b"something else"))


def test_empty_corpus(spark, tmp_path):
    write_token_files(create_corpus_df(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_generated_corpus_matches_reference_tokenizer(spark):
    data_dir = get_data_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_token_rows(rows)
    ]
    assert_same_rows(token_file_round_trip(spark, data_dir), expected)
