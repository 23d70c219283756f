import re
from random import Random

import pytest

from tests.llm.corpora import (
    brute_force_components,
    create_corpus_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    build_shingle_set,
    texts_by_id,
    split_words,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_data_dir,
    create_session_with_conf,
    read_table_rows,
)
from tillhouse.llm.paragraphs import remove_repeated_paragraphs
from tillhouse.llm.queries import repeated_paragraph_removal

# Longer than any test paragraph, so only whole paragraphs are compared.
DISABLED_PASSAGE_WORDS = 2000


def get_unit_ranges(paragraphs: list[str]) -> set[tuple[int, int]]:
    """Return index ranges for each paragraph and each run of short ones, with and without blank lines."""
    word_counts = [len(split_words(paragraph)) for paragraph in paragraphs]
    size_codes = "".join(
        "L" if count >= 20 else "s" if count else " " for count in word_counts
    )
    return {
        match.span()
        for pattern in ("[Ls]", "s+", "s( *s)*")
        for match in re.finditer(pattern, size_codes)
    }


def expected_paragraph_removals(rows: list[tuple]) -> list[tuple]:
    paragraphs_by_doc = {
        doc_id: text.split("\n") for doc_id, text in texts_by_id(rows).items()
    }
    shingle_sets = {
        (doc_id, stop, stop - start): build_shingle_set(text)
        for doc_id, paragraphs in paragraphs_by_doc.items()
        for start, stop in get_unit_ranges(paragraphs)
        if len(split_words(text := "\n".join(paragraphs[start:stop]))) >= 5
    }
    longest_first = sorted(
        brute_force_components(shingle_sets, 80).items(), key=lambda pair: -pair[0][2]
    )
    duplicates = {
        (doc_id, i): (kept_id, kept_stop - kept_size)
        for (doc_id, stop, size), (kept_id, kept_stop, kept_size) in longest_first
        if (kept_id, kept_stop) <= (doc_id, stop - size)
        for i in range(stop - size, stop)
        if split_words(paragraphs_by_doc[doc_id][i])
    }
    field_names = ["paragraph", "n_words", "kept_doc_id", "kept_paragraph"]
    result = []
    for doc_id, paragraphs in paragraphs_by_doc.items():
        retained = [
            text for i, text in enumerate(paragraphs) if (doc_id, i) not in duplicates
        ]
        removals = [
            dict(
                zip(
                    field_names, (i, len(split_words(paragraphs[i])), *first_occurrence)
                )
            )
            for (duplicate_doc_id, i), first_occurrence in sorted(duplicates.items())
            if duplicate_doc_id == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained),
                removals,
                sum(removal["n_words"] for removal in removals),
            )
        )
    return result


def assert_matches_brute_force(
    result: list, rows: list[tuple], passage_words: int = 50
) -> None:
    """Assert that ``expected_paragraph_removals`` and all previously seen word n-grams are removed."""
    actual_by_id = {row.doc_id: row for row in result}
    seen = set()
    paragraph_removals = {
        doc_id: removals for doc_id, _, removals, _ in expected_paragraph_removals(rows)
    }
    assert len(result) == len(paragraph_removals)
    for doc_id, text in sorted(texts_by_id(rows).items()):
        lines = [line.split() for line in text.encode().split(b"\n")]
        words = [
            (line_idx, word) for line_idx, line in enumerate(lines) for word in line
        ]
        lowercase_words, removed_lines = text.encode().lower().split(), {
            removal["paragraph"] for removal in paragraph_removals[doc_id]
        }
        removed_positions = {
            i for i, (line_idx, _) in enumerate(words) if line_idx in removed_lines
        }
        for i in range(len(words) - passage_words + 1):
            if (ngram := b" ".join(lowercase_words[i : i + passage_words])) in seen:
                removed_positions.update(range(i, i + passage_words))
            seen.add(ngram)
        row, actual_removals = actual_by_id[doc_id], [
            removal.asDict() for removal in actual_by_id[doc_id].removed
        ]
        assert row.text.encode().split() == [
            w for i, (_, w) in enumerate(words) if i not in removed_positions
        ]
        assert (row.n_removed, row.text == text) == (
            len(removed_positions),
            not removed_positions,
        )
        assert [removal["paragraph"] for removal in actual_removals] == sorted(
            {words[i][0] for i in removed_positions}
        )
        assert all(removal in actual_removals for removal in paragraph_removals[doc_id])


def test_handles_edge_case_rows_and_near_duplicate_paragraphs(spark):
    passage = random_text("passage", 90)
    rows = edge_case_rows() + [
        (
            seed,
            f"Contents\n{random_text(-seed, 30)}\n\n{apply_random_edits(passage, seed % 5, seed)}\nThe end",
        )
        for seed in range(1, 120)
    ]
    rows.append(
        (
            500,
            "\n".join([random_text("twice", 20)] * 2 + [random_text("short", 19)] * 2),
        )
    )
    docs = create_corpus_df(
        create_session_with_conf(spark, LARGE_DATA_CONF), rows, clashing=True
    )
    result = remove_repeated_paragraphs(
        docs, passage_words=DISABLED_PASSAGE_WORDS
    ).toArrow()
    assert_same_rows(result, expected_paragraph_removals(rows))
    assert [row["n_removed"] for row in result.to_pylist() if row["doc_id"] == 500] == [
        39
    ]


def test_deduplicates_short_paragraphs_and_line_wrapped_text(spark):
    def make_wrapped_text(
        seed: str, words_per_line: int, separator: str = "\n", edited: bool = True
    ) -> str:
        words = random_text(seed, 144).split()
        if edited:
            words[48] = words[96] = "changed"
        return separator.join(
            " ".join(words[i : i + words_per_line])
            for i in range(0, 144, words_per_line)
        )

    five_words = random_text("five", 5)
    line = random_text("line", 18)
    heading = random_text("heading", 4)
    cases = [
        (
            f"{five_words}\n{random_text(1, 30)}\n{line} one\n{random_text(2, 30)}\n{heading}",
            0,
        ),
        (f"{heading}\n{random_text(3, 30)}\n{five_words}", 5),
        (f"{line} other", 19),
        (f"Title\n{random_text('only once', 19)}", 0),
        (make_wrapped_text("verse", 8, edited=False), 0),
        (make_wrapped_text("verse", 3), 144),
        (make_wrapped_text("verse", 9, separator="\n\n"), 144),
        (random_text("long", 144), 0),
        (
            f"{make_wrapped_text('before', 9)}\n\n{make_wrapped_text('long', 9)}\n\n{make_wrapped_text('after', 9)}",
            144,
        ),
    ]
    texts, expected_n_removed = zip(*cases)
    result = sorted(
        remove_repeated_paragraphs(create_corpus_df(spark, enumerate(texts))).collect()
    )
    assert tuple(row.n_removed for row in result) == expected_n_removed
    assert_matches_brute_force(result, list(enumerate(texts)))


def test_keeps_only_first_occurrence_of_passages_within_paragraphs(spark):
    passages = {
        size: random_text(f"passage {size}", size, letters=9)
        for size in range(50, 200, 3)
    }
    texts = {
        10 * size
        + copy_idx: f"{random_text((size, copy_idx), 70)} {passage} {random_text((copy_idx, size), 40)}\nEnd"
        for size, passage in passages.items()
        for copy_idx in range(3)
    }
    for row in remove_repeated_paragraphs(
        create_corpus_df(spark, texts.items())
    ).collect():
        (size, copy_idx), before = divmod(row.doc_id, 10), texts[row.doc_id].split(" ")
        after = row.text.split(" ")
        assert (after[:70], after[-40:]) == (before[:70], before[-40:])
        assert row.n_removed == len(before) - len(after)
        assert row.n_removed == size if copy_idx else after == before
        assert [removal.kept_doc_id for removal in row.removed] == [10 * size] * bool(
            copy_idx
        )


@pytest.mark.parametrize("length", [7, 50])
def test_removes_entire_passages_regardless_of_line_breaks(spark, length):
    rng = Random(length)
    source_words = random_text("source", 400, letters=9).split()
    rows = edge_case_rows() + [(3000, "ha " * 300), (3001, "one two three " * 90)]
    for doc_id in range(2000, 2080):
        start = rng.randrange(300)
        size = length + rng.choice([-1, 0, 1, 40])
        words = [
            *random_text(doc_id, 30).split(),
            *source_words[start : start + size],
            f"end{doc_id}",
        ]
        rows.append(
            (doc_id, "".join(word + rng.choice("      \t\n") for word in words))
        )
    docs = create_corpus_df(spark, rows, clashing=True)
    result = remove_repeated_paragraphs(docs, passage_words=length).collect()
    assert_matches_brute_force(result, rows, length)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_paragraphs(create_corpus_df(spark, [])).count() == 0


def test_generated_corpus_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    result = repeated_paragraph_removal(spark, data_dir).collect()
    assert_matches_brute_force(result, list(texts.items()))
    paragraph_removals = {
        doc_id: removals
        for doc_id, _, removals, _ in expected_paragraph_removals(list(texts.items()))
    }
    for row in result:
        for removal in [
            removal
            for removal in row.removed
            if removal.asDict() not in paragraph_removals[row.doc_id]
        ]:
            kept_text = "\n".join(
                texts[removal.kept_doc_id].split("\n")[removal.kept_paragraph :]
            )
            assert build_shingle_set(texts[row.doc_id], 50) & build_shingle_set(
                kept_text, 50
            )
