import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    brute_force_components,
    create_corpus_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    build_shingle_set,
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
from tillhouse.llm.banding import Banding
from tillhouse.llm.near_duplicates import group_near_duplicates, min_max_signatures
from tillhouse.llm.paragraphs import min_signatures
from tillhouse.llm.queries import near_duplicate_components
from tillhouse.llm.shingles import to_sorted_sets, hash_shingles, hash_words


def expected_components(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = {
        doc_id: build_shingle_set(text) for doc_id, text in texts_by_id(rows).items()
    }
    roots = brute_force_components(shingle_sets, threshold_pct)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbéÉ\x00 \n\x0b ", max_size=60), min_size=2, max_size=5))
def test_hashing_preserves_shingle_set_sizes_and_overlap(texts):
    hashed_sets = to_sorted_sets(
        hash_shingles(hash_words(pa.array(["sliced off", *texts])[1:]), 3)
    )
    exact_sets = [build_shingle_set(text, 3) for text in texts]
    assert hashed_sets.sizes.tolist() == [len(shingles) for shingles in exact_sets]
    assert len(np.intersect1d(hashed_sets.row(0), hashed_sets.row(1))) == len(
        exact_sets[0] & exact_sets[1]
    )


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    values = np.random.default_rng(1).integers(0, 2**63, (20_000, 4), np.uint64)
    sizes = np.full(len(values), 3)
    left, right = (
        Ragged.of_sizes(part.ravel(), sizes) for part in (values[:, :3], values[:, 1:])
    )
    min_max_estimates, minhash_estimates = (
        (signature_fn(left, 64) == signature_fn(right, 64)).mean(axis=0)
        for signature_fn in (min_max_signatures, min_signatures)
    )
    assert min_max_estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert min_max_estimates.var() < 0.8 * minhash_estimates.var()


def test_tuning_picks_most_selective_banding_that_meets_recall_target():
    banding = Banding.tuned(0.85, 1e-7, 144)
    assert banding == (28, 5) and banding.miss_rate(0.85) <= 1e-7
    assert Banding.tuned(1.0, 1e-7, 8) == (1, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 1e-9, 8)


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = random_text("tie", 24).split()
    truncated_rows = [(size, " ".join(words[:size])) for size in (24, 21, 17)]
    rows = edge_case_rows() + truncated_rows
    components_df = group_near_duplicates(
        create_corpus_df(spark, rows, clashing=True), percent=85
    )
    assert_same_rows(components_df, expected_components(rows, 85))
    assert {(24, 20, 21, False), (17, 13, 17, True)} <= set(
        expected_components(rows, 85)
    )


def test_large_clusters_of_varying_similarity_match_brute_force(spark):
    original = random_text("original", 150)
    passage = random_text("passage", 100)
    texts = [apply_random_edits(original, 1 + seed % 6, seed) for seed in range(240)]
    texts += [apply_random_edits(text, 1, "again") for text in texts[:60]]
    texts += [texts[5]] * 50 + [
        f"{passage} {random_text(n, 5 + n % 30)}" for n in range(120)
    ]
    for step in range(25):
        texts.append(
            apply_random_edits(
                texts[-1] if step else random_text("chain", 200), 2, step
            )
        )
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    docs = create_corpus_df(create_session_with_conf(spark, LARGE_DATA_CONF), rows)
    components_df = group_near_duplicates(docs, percent=85, tile_shingles=8000)
    assert_same_rows(components_df, expected_components(rows, 85))


def test_empty_corpus_returns_no_rows(spark):
    assert group_near_duplicates(create_corpus_df(spark, [])).count() == 0


def test_generated_corpus_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_same_rows(
        near_duplicate_components(spark, data_dir), expected_components(rows, 85)
    )
