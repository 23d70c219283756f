"""Remove exact and near-duplicate paragraphs across the corpus.

Paragraph similarity misses a passage that is pasted into the middle of other text or rewrapped
with different line breaks, so the repeated passages found by ``passages`` are removed as well.
"""

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import Ragged, chunk_batches
from tillhouse.llm.banding import Banding, sketch_texts
from tillhouse.llm.corpus import prepare_documents, filter_by_ids
from tillhouse.llm.linking import find_similarity_components
from tillhouse.llm.passages import find_repeated_passages
from tillhouse.llm.shingles import SHINGLE_WORDS, permute_hashes
from tillhouse.operators.joins import join_on_keys
from tillhouse.session import checkpointed
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import working_tables

_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)
_REMOVED_SCHEMA = "paragraph int, n_words int, kept_doc_id long, kept_paragraph int"


def min_signatures(sets: Ragged, length: int) -> np.ndarray:
    """Compute each set's MinHash signature using ``length`` permutations."""
    starts = sets.offsets[:-1]
    return np.stack(
        [np.minimum.reduceat(v, starts) for v in permute_hashes(sets.values, length)]
    )


def remove_repeated_paragraphs(
    docs: DataFrame,
    percent: int = 80,
    width: int = SHINGLE_WORDS,
    line_words: int = 20,
    passage_words: int = 50,
    max_miss_rate: float = 1e-4,
    max_permutations: int = 64,
) -> DataFrame:
    """Return each document's deduplicated ``text``, ``removed`` list and ``n_removed`` word count.

    Paragraphs are delimited by line feeds and numbered from 0. Each paragraph is a comparison
    *unit*, as is each maximal run of paragraphs under ``line_words`` words, both stopping at and
    spanning blank lines. Two units are linked if the exact Jaccard similarity of their
    ``width``-word shingles is at least ``percent``. Identical sets are matched by digest, and the
    MinHash bands are tuned to miss any other such pair with probability at most ``max_miss_rate``.
    A unit is removed if another in its connected component lies entirely before it, ordered by
    ``doc_id`` and position. Any ``passage_words`` consecutive words that occur earlier in the input
    are also removed, regardless of the whitespace between them. ``removed`` lists each affected
    ``paragraph``, the number of words removed, and where the first occurrence begins.

    Paragraphs under ``width`` words, such as headings, have no full shingle and are removed only as
    part of a run or a passage. Null or empty text is returned as an empty string. Texts and
    paragraphs are never truncated. See ``corpus.prepare_documents`` for the handling of null ids,
    duplicate ids and extra columns. Empty input produces empty output.
    """
    docs = prepare_documents(docs)
    banding = Banding.tuned(percent / 100, max_miss_rate, max_permutations)
    with working_tables(docs.sparkSession) as scratch:
        units = _extract_units(docs, line_words)
        sketches = sketch_texts(units, min_signatures, banding, width, min_words=width)
        components = _find_unit_components(docs, sketches, percent, width, scratch)
        removal = struct(
            col("start").isNotNull().alias("is_passage"),
            *["n_lines", "kept_doc_id", "kept_paragraph", "paragraph", "start", "stop"],
        )
        removals = checkpointed(
            _find_duplicate_units(components)
            .unionByName(
                find_repeated_passages(docs, passage_words, scratch),
                allowMissingColumns=True,
            )
            .groupBy("doc_id")
            .agg(sort_array(collect_list(removal)).alias("removals"))
        )
    deduplicated = _apply_removals(docs.join(removals, "doc_id", "left"))
    n_removed = aggregate(
        "removed.n_words", lit(0).cast("long"), lambda total, n: total + n
    )
    return deduplicated.withColumn("n_removed", n_removed)


def _split_paragraphs() -> Column:
    return split("text", "\n")


def _extract_units(docs: DataFrame, line_words: int) -> DataFrame:
    """Return each unit's ``doc_id``, first ``paragraph``, ``n_lines`` and ``text``."""

    def classify_line(text: Column, line_number: Column) -> Column:
        is_blank = text.rlike(r"\A\s*+\z")
        is_short = ~is_blank & ~text.rlike(rf"\A(?:\s*+\S++){{{line_words}}}")
        return struct(
            line_number.alias("number"),
            is_blank.alias("blank"),
            is_short.alias("short"),
        )

    single_line_units = transform(
        "filled", lambda line: _make_unit(line.number, line.number)
    )
    units = concat(
        single_line_units, _group_short_lines("filled"), _group_short_lines("lines")
    )
    distinct_units = F.filter(
        "units", lambda unit, i: ~unit.eqNullSafe(get("units", i - 1))
    )
    return (
        docs.select("doc_id", _split_paragraphs().alias("pieces"))
        .withColumn("lines", transform("pieces", classify_line))
        .withColumn("filled", F.filter("lines", lambda line: ~line.blank))
        .withColumn("units", sort_array(units))
        .select("doc_id", inline(transform(distinct_units, _with_unit_text)))
    )


def _make_unit(first: Column, last: Column) -> Column:
    return struct(first.alias("paragraph"), (last - first + 1).alias("n_lines"))


def _group_short_lines(lines_col: str) -> Column:
    """Build one unit for each maximal run of short lines in the array."""

    def find_run_boundaries(offset: int) -> Column:
        return F.filter(
            lines_col,
            lambda line, i: line.short
            & ~get(lines_col, i + offset).short.eqNullSafe(True),
        ).number

    return zip_with(find_run_boundaries(-1), find_run_boundaries(1), _make_unit)


def _with_unit_text(unit: Column) -> Column:
    """Add a unit's ``text`` from its document's ``pieces``."""
    line_numbers = sequence(unit.paragraph, unit.paragraph + unit.n_lines - 1)
    lines = transform(line_numbers, lambda line_number: get("pieces", line_number))
    return unit.withField("text", array_join(lines, "\n"))


def _find_unit_components(
    docs: DataFrame, sketches: DataFrame, percent: int, width: int, scratch: Store
) -> DataFrame:
    """Return each linked unit's position and the ``root`` id of its connected component."""
    sketches = scratch.keep(
        "sketches", sketches.withColumn("id", monotonically_increasing_id())
    )
    positions = sketches.select("id", "doc_id", "paragraph", "n_lines")

    def fetch_texts(ids: DataFrame) -> DataFrame:
        unit_list = collect_list(struct("id", "paragraph", "n_lines")).alias("wanted")
        units_by_doc = scratch.keep(
            "listed", positions.join(ids, "id").groupBy("doc_id").agg(unit_list)
        )
        # Exploding a single-element array splits each text once instead of once per paragraph.
        return (
            filter_by_ids(docs, units_by_doc)
            .join(units_by_doc, "doc_id")
            .select("wanted", explode(array(_split_paragraphs())).alias("pieces"))
            .select(inline(transform("wanted", _with_unit_text)))
        )

    components = find_similarity_components(
        sketches, fetch_texts, percent, width, scratch
    )
    members = components.union(
        components.select(col("root").alias("id"), "root").distinct()
    )
    return scratch.keep("classes", members.join(positions, "id"))


def _find_duplicate_units(components: DataFrame) -> DataFrame:
    """Return units that start after their component's first unit ends, with that unit's position.

    A run may be similar to one of its own lines, in which case neither duplicates the other.
    """
    end = (col("paragraph") + col("n_lines")).alias("end")
    first_unit = F.min(struct("doc_id", end, "n_lines", "paragraph")).alias("first")
    kept_cols = [
        col(f"first.{name}").alias(f"kept_{name}") for name in ("doc_id", "paragraph")
    ]
    return (
        join_on_keys(components, components.groupBy("root").agg(first_unit), ["root"])
        .where("doc_id > first.doc_id or paragraph >= first.end")
        .select("doc_id", "paragraph", "n_lines", *kept_cols)
    )


def _remove_ranges(text: str, removals: list[dict]) -> tuple[str, list[dict]]:
    """Return the remaining text and a removal record for each affected paragraph.

    All words removed from a paragraph are attributed to the first listed removal that overlaps it.
    """
    paragraphs = text.split("\n")
    words = [_WORD_AND_SPACE.findall(paragraph) for paragraph in paragraphs]
    offsets = [0, *accumulate(map(len, words))]
    keep_marker = len(removals)
    removal_ids = [keep_marker] * offsets[-1]
    for removal_id, removal in reversed([*enumerate(removals)]):
        i, start, stop = removal["paragraph"], removal["start"], removal["stop"]
        if not removal["is_passage"]:
            start = offsets[i]
            stop = offsets[i + removal["n_lines"]]
        removal_ids[start:stop] = [removal_id] * (stop - start)

    remaining, removed = [], []
    for i, paragraph in enumerate(paragraphs):
        paragraph_removal_ids = removal_ids[offsets[i] : offsets[i + 1]]
        if not (
            n_removed := len(paragraph_removal_ids)
            - paragraph_removal_ids.count(keep_marker)
        ):
            remaining.append(paragraph)
            continue
        removed.append(
            removals[min(paragraph_removal_ids)]
            | {"paragraph": i, "n_words": n_removed}
        )
        if n_removed < len(paragraph_removal_ids):
            remaining.append(
                "".join(
                    word
                    for word, removal_id in zip(words[i], paragraph_removal_ids)
                    if removal_id == keep_marker
                )
            )
    return "\n".join(remaining), removed


def _apply_removals(docs: DataFrame) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            rows = zip(batch["text"].to_pylist(), batch["removals"].to_pylist())
            texts, removed = zip(
                *[_remove_ranges(*doc) if doc[1] else (doc[0], []) for doc in rows]
            )
            yield pa.record_batch(
                [batch["doc_id"], texts, removed], schema=to_arrow_schema(schema)
            )

    schema = StructType.fromDDL(
        f"doc_id long, text string, removed array<struct<{_REMOVED_SCHEMA}>>"
    )
    return docs.mapInArrow(process_batches, schema)
