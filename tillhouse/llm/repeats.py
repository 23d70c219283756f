"""Remove all occurrences of long substrings that appear more than once in the corpus.

A *window* is the ``span`` bytes starting at a given position. Repeated windows are detected from
the longest common prefixes of a collection Burrows-Wheeler transform. A single transform of the
whole corpus would take one step per byte of its longest text, so the windows are first partitioned
into small collections:

1. A window's *anchor* is a substring chosen by content alone (its minimizer), so identical windows
   have identical anchors. Consecutive windows that share an anchor form a *fragment*.
2. Identical fragments are counted and deduplicated before the shuffle. A fragment whose anchor
   occurs nowhere else cannot contain a repeat, so its bytes are not fetched.
3. Fragments in oversized anchor groups are split with longer anchors until no group is too large.
4. Complete groups are aligned on their anchors and indexed by ``collection_bwt``. A window is
   unique if its fragment occurs once and neither neighbor in suffix order shares ``span`` bytes
   with it.

Only unique windows are joined back to their documents, so a repeated string is never a join key.
Fragments are considered identical if the 64-bit hashes of both their anchors and their bytes match.
"""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    concat_ranges,
    sliding_uint64,
    sliding_window_argmin,
    find_run_starts,
    chunk_batches,
    rebatch_by_group,
)
from tillhouse.llm.collection_bwt import build_aligned_columns, read_index, write_index
from tillhouse.llm.corpus import prepare_documents, filter_by_ids
from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.stack import union_all
from tillhouse.session import checkpointed
from tillhouse.sources.filesystems import FileSystems
from tillhouse.sources.folders import Folders
from tillhouse.sources.warehouse import Warehouse, working_tables

SPAN_BYTES = 200
MAX_GROUP_FRAGMENTS = 2048

# Long texts are fragmented in chunks of this many windows, counted from the start of each text.
_CHUNK_SIZE = 1 << 17
_FILE_BUFFER_BYTES = 1 << 20
_RUN_COLUMNS = ["doc_id", "start", "windows"]
_RUN_SCHEMA = "doc_id long, start long, windows long"


def remove_repeated_spans(
    docs: DataFrame, span: int = SPAN_BYTES, max_group: int = MAX_GROUP_FRAGMENTS
) -> DataFrame:
    """Return each document's ``n_bytes``, removed ``spans``, ``kept_bytes`` and remaining ``text``.

    A byte of the UTF-8 text is removed if it lies in a ``span``-byte window that also occurs at any
    other position, including overlapping positions in the same document. All occurrences are
    removed, so identical texts need no tie-breaking. ``spans`` are the maximal removed ranges, each
    with a ``start`` and a ``stop``. ``text`` is ``kept_bytes`` without the partial UTF-8 characters
    left at span boundaries.

    Anchor groups with more than ``max_group`` distinct fragments are split, which does not affect
    the result.

    Null text is treated as empty, and text shorter than ``span`` bytes is unchanged. Texts are
    never truncated. See ``corpus.prepare_documents`` for the handling of null ids, duplicate ids
    and extra columns. Empty input produces empty output.
    """
    texts = prepare_documents(docs).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    with working_tables(docs.sparkSession) as scratch:
        runs = _find_unique_runs(texts, span, max_group, scratch)
        run_starts = collect_list("start")
        run_ends = collect_list(col("start") + col("windows"))
        unique_ranges = checkpointed(
            runs.repartition("doc_id")
            .groupBy("doc_id")
            .agg(
                array_except(run_starts, run_ends).alias("begins"),
                array_except(run_ends, run_starts).alias("ends"),
            )
        )
    return _remove_spans(
        _with_repeated_spans(texts.join(unique_ranges, "doc_id", "left"), span)
    )


def _find_unique_runs(
    texts: DataFrame, span: int, max_group: int, scratch: Warehouse
) -> DataFrame:
    """Return runs (``start``, number of ``windows``) covering exactly the unique windows."""
    singleton_runs, groups = [], []
    sources = texts.withColumns({"start": lit(0), "copies": lit(1)})
    for level, anchor_length in enumerate(_anchor_lengths(span)):
        fragments = _extract_fragments(
            sources, span, anchor_length, with_data=level > 0
        )
        fragments = scratch.keep(f"distinct_{level}", _deduplicate_fragments(fragments))
        fragments = scratch.keep(f"sized_{level}", _with_group_size(fragments))
        singleton_runs.append(
            fragments.filter(col("group_size").isNull()).select(_RUN_COLUMNS)
        )
        candidates = fragments.filter(col("group_size").isNotNull())
        if level == 0:
            candidates = scratch.keep(
                "fetched", _with_fragment_bytes(candidates, texts, span, scratch)
            )
        groups.append(candidates.filter(col("group_size") <= max_group))
        oversized_groups = candidates.filter(col("group_size") > max_group)
        if oversized_groups.isEmpty():
            break
        sources = oversized_groups.repartition("doc_id", "start")
    return union_all(
        [
            *singleton_runs,
            _find_unique_windows_by_index(union_all(groups), span, scratch.location),
        ]
    )


def _anchor_lengths(span: int) -> list[int]:
    """Return anchor lengths increasing from a quarter of the window to the full window.

    A full-window anchor cannot produce an oversized group.
    """
    lengths = [-(-span // 4)]
    while lengths[-1] < span:
        lengths.append(span - (span - lengths[-1]) // 3)
    return lengths


def _extract_fragments(
    sources: DataFrame, span: int, anchor_length: int, with_data: bool
) -> DataFrame:
    """Split each row's ``data`` into fragments. ``lead`` is the anchor's byte offset in each."""

    def split_into_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "data", _CHUNK_SIZE):
            data, offsets = Ragged.of_bytes(batch["data"])
            window_counts = np.diff(offsets) - span + 1
            for chunk_start in range(0, window_counts.max(), _CHUNK_SIZE):
                rows = np.flatnonzero(window_counts > chunk_start)
                sizes = (
                    np.minimum(window_counts[rows] - chunk_start, _CHUNK_SIZE)
                    + span
                    - 1
                )
                buffer = b"".join(
                    _slice_bytes(memoryview(data), offsets[rows] + chunk_start, sizes)
                )
                starts, counts, anchor_starts = _find_anchored_runs(
                    buffer, np.cumsum(sizes), span, anchor_length
                )
                fragment_bytes = _slice_bytes(buffer, starts, counts + span - 1)
                text_starts = np.cumsum(sizes) - sizes
                text_indices = np.searchsorted(text_starts, starts, "right") - 1
                source = batch.drop_columns("data").take(rows[text_indices])
                yield pa.record_batch(
                    {
                        "doc_id": source["doc_id"],
                        "start": source["start"].to_numpy()
                        + (starts - text_starts[text_indices] + chunk_start),
                        "windows": counts,
                        "lead": anchor_starts - starts,
                        "copies": source["copies"].cast(pa.int64()),
                        "anchor": _hashes(
                            _slice_bytes(buffer, anchor_starts, anchor_length)
                        ),
                        "digest": _hashes(fragment_bytes),
                    }
                    | ({"data": fragment_bytes} if with_data else {})
                )

    schema = f"{_RUN_SCHEMA}, lead long, copies long, anchor long, digest long"
    schema += ", data binary" if with_data else ""
    return sources.select("doc_id", "start", "copies", "data").mapInArrow(
        split_into_fragments, schema
    )


def _find_anchored_runs(
    data: bytes, text_ends: np.ndarray, span: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's start, window count and anchor position in the concatenated texts."""
    prefixes = sliding_uint64(data) << 8 * max(0, 8 - anchor_length)
    n_candidates = span - anchor_length + 1
    anchor_starts = np.pad(
        sliding_window_argmin(
            (prefixes ^ (prefixes >> 32)) * GOLDEN_RATIO_64, n_candidates
        ),
        (0, n_candidates - 1),
    )
    anchor_starts[
        concat_ranges(np.full(len(text_ends), span - 1), text_ends - span + 1)
    ] = -1
    starts = find_run_starts(anchor_starts)
    is_valid = anchor_starts[starts] >= 0
    return (
        starts[is_valid],
        np.diff(starts, append=len(anchor_starts))[is_valid],
        anchor_starts[starts[is_valid]],
    )


def _slice_bytes(
    data: bytes | memoryview, starts: np.ndarray, sizes: np.ndarray | int
) -> list:
    return [
        data[start:stop]
        for start, stop in zip(starts.tolist(), (starts + sizes).tolist())
    ]


def _hashes(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values)).view(
        np.int64
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep one arbitrary row per distinct fragment and sum its ``copies``.

    The choice does not affect the result, since a duplicated fragment has no unique windows.
    """
    value_cols = [
        name for name in (*_RUN_COLUMNS, "lead", "data") if name in fragments.columns
    ]
    return (
        fragments.groupBy("anchor", "digest")
        .agg(
            F.sum("copies").alias("copies"),
            *[F.first(name).alias(name) for name in value_cols],
        )
        .drop("digest")
    )


def _with_group_size(fragments: DataFrame) -> DataFrame:
    """Add ``group_size``, the number of distinct fragments that share the anchor.

    Both ``anchor`` and ``group_size`` are null if the anchor occurs only once.
    """
    group_sizes = (
        fragments.groupBy("anchor")
        .agg(count("*").alias("group_size"), F.sum("copies").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    joined = join_on_keys(
        fragments, group_sizes.drop("occurrences"), ["anchor"], "left"
    )
    return joined.withColumn(
        "anchor", when(col("group_size").isNotNull(), col("anchor"))
    )


def _with_fragment_bytes(
    fragments: DataFrame, texts: DataFrame, span: int, scratch: Warehouse
) -> DataFrame:
    """Fetch each fragment's bytes from its source document."""
    fragments_by_doc = fragments.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("wanted")
    )
    fragments_by_doc = scratch.keep("wanted", fragments_by_doc)

    def attach_bytes(data: Column) -> Column:
        return transform(
            "wanted",
            lambda x: x.withField(
                "data", data.substr(x.start + 1, x.windows + span - 1)
            ),
        )

    return (
        filter_by_ids(texts, fragments_by_doc)
        .join(fragments_by_doc, "doc_id")
        .select(inline(_evaluate_once("data", attach_bytes)))
    )


def _evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Inside an array function, Spark would otherwise copy or recompute it for every element.
    """
    return transform(array(value), func)[0]


def _find_unique_windows_by_index(
    fragments: DataFrame, span: int, index_dir: str
) -> DataFrame:
    """Find unique windows using a temporary index file per batch of complete anchor groups."""
    spark = fragments.sparkSession
    filesystems, index_dir = FileSystems(spark), Folders(spark).qualified(index_dir)

    def compute_longest_repeats(columns: np.ndarray, n_fragments: int) -> np.ndarray:
        filesystem, path = filesystems.locate(f"{index_dir}/index-{uuid.uuid4().hex}")
        with filesystem.open_output_stream(path, None, _FILE_BUFFER_BYTES) as file:
            write_index(file, columns, n_fragments, span)
        with filesystem.open_input_stream(path, None, _FILE_BUFFER_BYTES) as file:
            repeat_lengths = [
                segment.longest_repeats()
                for segment in read_index(file, n_fragments, span)
            ]
        filesystem.delete_file(path)
        return np.stack(repeat_lengths[::-1]).T

    def find_unique_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, "anchor"):
            doc_ids, starts, window_counts, anchor_offsets, copies = (
                table[name].to_numpy() for name in (*_RUN_COLUMNS, "lead", "copies")
            )
            padding = anchor_offsets.max() - anchor_offsets
            columns = build_aligned_columns(
                Ragged.of_bytes(table["data"].combine_chunks()), padding
            )
            is_unique = (
                compute_longest_repeats(columns, len(table))[
                    :, : anchor_offsets.max() + 1
                ]
                < span
            )
            window_index = np.arange(is_unique.shape[1]) - padding[:, None]
            is_unique &= (window_index >= 0) & (
                window_index < (window_counts * (copies == 1))[:, None]
            )
            rows, boundaries = np.nonzero(
                np.diff(is_unique, prepend=False, append=False)
            )
            rows = rows[::2]
            run_starts = boundaries[::2]
            run_ends = boundaries[1::2]
            runs = [
                doc_ids[rows],
                starts[rows] + run_starts - padding[rows],
                run_ends - run_starts,
            ]
            yield pa.record_batch(runs, _RUN_COLUMNS)

    partitioned = (
        fragments.drop("group_size")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(find_unique_windows, _RUN_SCHEMA)


def _with_repeated_spans(docs: DataFrame, span: int) -> DataFrame:
    """Add ``n_bytes`` and the repeated ``spans``.

    Spans are the gaps between runs of unique windows, expanded to byte ranges and merged where they
    overlap or are adjacent.
    """
    n_bytes = length("data").cast("long")
    n_windows = greatest(n_bytes - span + 1, lit(0))
    run_starts = array_append(coalesce("begins", array()), n_windows)
    run_ends = array_append(coalesce("ends", array()), lit(0).cast("long"))
    byte_stops = transform(
        array_except(run_starts, run_ends), lambda window: window + span - 1
    )
    gaps = arrays_zip(
        sort_array(array_except(run_ends, run_starts)).alias("start"),
        sort_array(byte_stops).alias("stop"),
    )

    def merge_intervals(gaps: Column) -> Column:
        first_gaps = F.filter(
            gaps, lambda gap, i: (i == 0) | (gap.start > get(gaps, i - 1).stop)
        )
        last_gaps = F.filter(
            gaps,
            lambda gap, i: (i + 1 == size(gaps)) | (gap.stop < get(gaps, i + 1).start),
        )
        return zip_with(
            first_gaps,
            last_gaps,
            lambda first, last: first.withField("stop", last.stop),
        )

    return docs.withColumns(
        {"n_bytes": n_bytes, "spans": _evaluate_once(gaps, merge_intervals)}
    )


def _remove_spans(docs: DataFrame) -> DataFrame:
    def extract_remaining_segments(data: Column) -> Column:
        return zip_with(
            array_prepend("spans.stop", lit(0).cast("long")),
            array_append("spans.start", col("n_bytes")),
            lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
        )

    def trim_partial_characters(segment: Column) -> Column:
        trimmed = btrim(make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}"))
        return coalesce(try_validate_utf8(segment), trimmed)

    return docs.withColumn(
        "pieces", _evaluate_once("data", extract_remaining_segments)
    ).select(
        "doc_id",
        "n_bytes",
        "spans",
        array_join("pieces", "").cast("binary").alias("kept_bytes"),
        array_join(transform("pieces", trim_partial_characters), "").alias("text"),
    )
