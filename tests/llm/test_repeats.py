import hashlib
import io
import os
import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    apply_random_edits,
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
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.collection_bwt import (
    GAP,
    build_aligned_columns,
    read_index,
    write_index,
)
from tillhouse.llm.queries import repeated_span_removal
from tillhouse.llm.repeats import remove_repeated_spans


def expected_span_removals(rows: list[tuple], span_bytes: int) -> list[tuple]:
    """Compute the expected span removals by counting every sliding byte window in the corpus."""
    texts = {doc_id: text.encode() for doc_id, text in texts_by_id(rows).items()}

    def hash_windows(data: bytes):
        return (
            hash(data[start : start + span_bytes])
            for start in range(len(data) - span_bytes + 1)
        )

    counts = Counter(
        window_hash for data in texts.values() for window_hash in hash_windows(data)
    )
    result = []
    for doc_id, data in texts.items():
        mask = bytearray(b"k" * len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                mask[start : start + span_bytes] = b"r" * span_bytes
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"r+", mask)
        ]
        kept_segments = [
            data[match.start() : match.end()] for match in re.finditer(b"k+", mask)
        ]
        text = "".join(segment.decode(errors="ignore") for segment in kept_segments)
        result.append((doc_id, len(data), spans, b"".join(kept_segments), text))
    return result


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab\x00é", max_size=9), st.integers(0, 2)),
        min_size=1,
        max_size=9,
    ),
    st.sampled_from([3, 300]),
)
def test_index_matches_naive_suffix_sort(texts_with_offsets, max_prefix):
    texts, offsets = zip(*texts_with_offsets)
    columns = build_aligned_columns(Ragged.of_bytes(pa.array(texts)), np.array(offsets))
    buffer, gap = io.BytesIO(), bytes([GAP])
    write_index(buffer, columns, len(texts), max_prefix)
    buffer.seek(0)

    padded_texts = [
        (gap * offset + text.encode()).ljust(len(columns), gap)
        for text, offset in texts_with_offsets
    ]
    segments = read_index(buffer, len(texts), max_prefix)
    for column, segment in zip(reversed(range(len(columns))), segments, strict=True):
        suffixes, string_ids = zip(
            *sorted((padded[column:], n) for n, padded in enumerate(padded_texts))
        )
        common_prefixes = [
            os.path.commonprefix(pair).partition(gap)[0] for pair in pairwise(suffixes)
        ]
        assert tuple(segment.strings) == string_ids
        assert segment.lcp.tolist() == [
            0,
            *[min(len(prefix), max_prefix) for prefix in common_prefixes],
            0,
        ]


def test_handles_edge_case_rows_and_span_boundaries(spark):
    at_threshold = random_text(1, 60)[:200].upper()
    below_threshold = random_text(2, 60)[:199].upper()
    split_text = random_text("h", 60)
    passage = random_text("inner", 50)
    rows = edge_case_rows() + [
        *[
            (1, f"1{at_threshold}1"),
            (2, f"2{at_threshold}2"),
            (3, f"3{below_threshold}3"),
            (4, f"4{below_threshold}4"),
        ],
        *[(5, split_text[:150]), (6, split_text[150:300]), (7, split_text[:300])],
        *[
            (8, f"{passage} between {passage}"),
            (9, f"é{passage.title()}é"),
            (10, f"ĩ{passage.title()}ü"),
        ],
    ]
    long_text = texts_by_id(rows)[1008]
    rows.append((11, long_text[2**17 - 150 : 2**17 + 150]))
    assert_same_rows(
        remove_repeated_spans(create_corpus_df(spark, rows, clashing=True)),
        expected_span_removals(rows, 200),
    )


@pytest.mark.parametrize(("span", "alphabet"), [(12, "ab"), (40, "abcdefghé")])
def test_splits_skewed_anchor_groups_without_missing_spans(spark, span, alphabet):
    rng = Random(span)
    passage = random_text("passage", 14)

    def generate_noise() -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, 50)))

    rows = [
        (
            seed,
            generate_noise()
            + apply_random_edits(passage, seed % 2, seed)
            + generate_noise(),
        )
        for seed in range(90)
    ]
    docs = create_corpus_df(create_session_with_conf(spark, LARGE_DATA_CONF), rows)
    result = remove_repeated_spans(docs, span, max_group=3)
    assert_same_rows(result, expected_span_removals(rows, span))


def test_removes_thousands_of_spans_shared_by_two_large_documents(spark):
    shared_spans = [Random(seed).randbytes(150).hex() for seed in range(15_000)]
    result = remove_repeated_spans(
        create_corpus_df(
            spark, [(1, "+".join(shared_spans)), (2, "-".join(shared_spans))]
        )
    )
    actual_df = result.filter("size(spans) = 15000").select("doc_id", "text")
    assert_same_rows(actual_df, [(1, "+" * 14_999), (2, "-" * 14_999)])


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_spans(create_corpus_df(spark, [])).count() == 0


def test_generated_corpus_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes, _ in expected_span_removals(rows, 200)
    ]
    assert_same_rows(repeated_span_removal(spark, data_dir), expected)
