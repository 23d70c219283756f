import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    random_text,
    texts_by_id,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    run_reference_sql,
    create_df,
    read_table_rows,
)
from tillhouse.llm.quality import TEXT_COUNTS_SQL, evaluate_quality
from tillhouse.llm.quantiles import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    build_sketch,
)
from tillhouse.llm.queries import quality_verdicts

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_counts(doc_id: int, text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_computes_text_counts_for_edge_case_rows(spark):
    repeated_text = random_text("half", 15)
    rows = edge_case_rows() + [
        (1, "a b c\n\n \na b c\n \na b c \nA b c d <#> a b"),
        (2, f"{repeated_text} {random_text('rest', 30)} {repeated_text}"),
        (3, f"{repeated_text} {random_text('rest', 29)} {repeated_text}"),
    ]
    result = evaluate_quality(create_corpus_df(spark, rows, clashing=True)).toArrow()
    assert_same_rows(
        result.select(COUNT_COLUMNS),
        [expected_counts(*doc) for doc in texts_by_id(rows).items()],
    )
    kept_by_id = {row["doc_id"]: row["kept"] for row in result.to_pylist()}
    assert [kept_by_id[doc_id] for doc_id in (-5, 1001, 3, 1008, 1009)] == [
        False
    ] * 3 + [True] * 2


def test_thresholds_depend_on_language_and_source(spark):
    def make_symbol_heavy_text(seed: int) -> str:
        return random_text(seed, 80).replace(" ", "# ", 30)

    rows = [(n, random_text(n, 80), "en", "news") for n in range(200)]
    rows += [(n, make_symbol_heavy_text(n), "en", "forum") for n in range(200, 240)]
    rows += [(n, random_text(n, 80, letters=11), "de", None) for n in range(240, 280)]
    rows += [
        (901, random_text(901, 80, letters=11), "en", "news"),
        (902, random_text(902, 80), "de", None),
        (903, make_symbol_heavy_text(903), "en", "news"),
        (904, random_text(904, 80).upper(), "en", "tiny"),
        (905, random_text(905, 80, letters=11), "de", "tiny"),
        (906, random_text(906, 80).upper(), None, None),
    ]
    rejected_df = (
        evaluate_quality(create_corpus_df(spark, rows))
        .filter("not kept")
        .select("doc_id", "broken_rules")
    )
    expected_rules = ["word_length", "word_length", "symbols", "capitals", "capitals"]
    assert_same_rows(
        rejected_df,
        [(n, [rule]) for n, rule in zip((901, 902, 903, 904, 906), expected_rules)],
    )


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 3000) * (np.arange(3000) % 5 > 0)
    rows = [("all", n % 7, value) for n, value in enumerate([*values.tolist(), None])]
    df = create_df(spark, "name string, part int, value double", rows)
    partial_sketches = build_sketch(df, ["name", "part"], "value")
    assert_same_rows(
        merge_sketches(partial_sketches, ["name"]), build_sketch(df, ["name"], "value")
    )

    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = estimate_quantiles(partial_sketches, ["name"], probabilities).first()
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=RELATIVE_ERROR)


def test_empty_corpus_returns_no_rows(spark):
    assert evaluate_quality(create_corpus_df(spark, [])).count() == 0


def test_generated_corpus_matches_reference_sql_and_labels(spark):
    data_dir = get_data_dir("sf0.01")
    result = quality_verdicts(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(COUNT_COLUMNS), run_reference_sql(TEXT_COUNTS_SQL, data_dir)
    )

    labels = {
        row["doc_id"]: row["quality"] == 1
        for row in read_table_rows(data_dir, "labels")
    }
    labelled_rows = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert (
        np.mean([row["kept"] == labels[row["doc_id"]] for row in labelled_rows]) > 0.99
    )
