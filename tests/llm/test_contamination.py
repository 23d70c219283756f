import string

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    build_shingle_set,
    texts_by_id,
    split_words,
)
from tests.support import assert_same_rows, get_data_dir, create_df, read_table_rows
from tillhouse.llm.contamination import BLOCK_BYTES, find_contamination
from tillhouse.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, text string, doc_id string"
PUNCTUATION_TO_SPACE = str.maketrans(string.punctuation, " " * len(string.punctuation))


def expected_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return split_words((text or "").translate(PUNCTUATION_TO_SPACE))

    def get_shingles(text: str, width: int) -> set:
        return build_shingle_set(" ".join(tokenize(text)), width)

    texts = texts_by_id(rows)
    widths = {
        item: min(len(tokenize(item[1])), 5) for item in items if tokenize(item[1])
    }
    shingles_by_width = {
        width: {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
        for width in set(widths.values())
    }
    return [
        (doc_id, item_id, overlap, len(item_shingles), overlap / len(item_shingles))
        for (item_id, text), width in widths.items()
        if (item_shingles := get_shingles(text, width))
        for doc_id, doc_shingles in shingles_by_width[width].items()
        if 100 * (overlap := len(item_shingles & doc_shingles))
        >= 80 * len(item_shingles)
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 9000])
def test_detects_items_of_varying_length_in_edge_case_rows(spark, block_bytes):
    items = [
        (size, random_text(f"item {size}", size))
        for size in (4, 5, 6, 14, 24, 40, 90, 700)
    ]
    rows = edge_case_rows()
    padding = random_text("padding", 3000)
    for size, text in items:
        words = text.split()
        first_half = " ".join(words[: size // 2])
        second_half = " ".join(words[size // 2 :])
        variants = [
            f"{padding} {text} {padding}",
            f'"{", ".join(words).upper()}!"',
            f"{second_half} {padding} {first_half}",
            " ".join(words[:-4]),
            " ".join(words[:-5]),
            apply_random_edits(text, 1, size),
        ]
        rows += [(10_000 * size + i, variant) for i, variant in enumerate(variants)]
    items += [
        items[3],
        (None, random_text("shared", 30)),
        (1, None),
        (2, ""),
        (3, "one"),
    ]

    docs = create_corpus_df(spark, rows, clashing=True)
    matches_df = find_contamination(
        docs, create_df(spark, BENCHMARK_SCHEMA, items), block_bytes=block_bytes
    )
    assert_same_rows(matches_df, expected_contamination(rows, items))
    assert (240_003, 24, 16, 20, 0.8) in expected_contamination(rows, items)


def test_items_shorter_than_a_shingle_require_exact_word_match(spark):
    items = [
        (1, "red"),
        (2, "red fox"),
        (3, "Red, fox!"),
        (4, "the red fox ran"),
        (5, "?!"),
    ]
    rows = [
        (1, f"{random_text(1, 40)} THE red\nfox ran, red fox"),
        (2, "fox red"),
        (3, "red"),
    ]
    rows += [(4, "fox ran"), (5, "hundred foxes"), (6, None), (7, "?!")]
    matches_df = find_contamination(
        create_corpus_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    expected_pairs = [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (3, 1)]
    assert_same_rows(matches_df, [(*pair, 1, 1, 1.0) for pair in expected_pairs])


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        find_contamination(
            create_corpus_df(spark, []), create_df(spark, BENCHMARK_SCHEMA, rows)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            create_corpus_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 0
    )
    assert (
        find_contamination(
            create_corpus_df(spark, [(1, None)]),
            create_df(spark, BENCHMARK_SCHEMA, rows),
        ).count()
        == 0
    )


def test_generated_corpus_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = expected_contamination(
        rows, [tuple(row.values()) for row in read_table_rows(data_dir, "benchmark")]
    )
    assert expected
    assert_same_rows(benchmark_contamination(spark, data_dir), expected)
