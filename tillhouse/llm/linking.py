"""Cluster similar texts from LSH band collisions, without enumerating all pairs in a bucket.

1. Texts with identical shingle sets are deduplicated, so each group counts once in its buckets.
2. The most central member of each bucket becomes its *pivot*. A pivot's buckets form its
   *neighborhood*, whose members are compared with the pivot on their full shingle sets. Those that
   match it, the *inliers*, share a connected component regardless of their pairwise similarity.
3. The other members, the *outliers*, may still match each other or an inlier. An outlier with too
   many shingles unique to it within the neighborhood provably cannot, and is pruned. The rest are
   looked up in an inverted index, tile by tile, and each tile emits only a spanning forest.

Steps 1 and 2 and the pruning take linear work. Every candidate pair is resolved.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    concat,
    count,
    every,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import (
    Ragged,
    concat_ranges,
    find_run_starts,
    chunk_batches,
    rebatch_by_group,
)
from tillhouse.llm.shingles import to_sorted_sets, hash_shingles, hash_words
from tillhouse.operators.components import connected_components, build_star_edges
from tillhouse.operators.joins import join_on_keys
from tillhouse.sources.store import Store

# Approximate shingle count per side of a tile. A member counts as at least _SHINGLES_PER_MEMBER.
TILE_SHINGLES = 100_000
_SHINGLES_PER_MEMBER = 256
_TILE_KEYS = ["pivot", "probing", "indexed"]


def find_similarity_components(
    sketches: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    percent: int,
    shingle_size: int,
    scratch: Store,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Map each ``id`` to its ``root``, the smallest id in its component. Roots get no row.

    ``sketches`` is a materialized result of ``sketch_texts`` with a unique long ``id``.
    ``fetch_texts`` takes a materialized column of ids and adds their ``text``. Texts are linked if
    their Jaccard similarity is at least ``percent``. The result reads from ``scratch``.
    """
    duplicates = scratch.keep("copies", build_star_edges(sketches, ["digest"], "id"))
    deduplicated = sketches.join(
        duplicates.select(col("node").alias("id")), "id", "left_anti"
    )
    neighbors = scratch.keep("neighbors", _build_neighborhoods(deduplicated, scratch))
    candidate_ids = neighbors.select(
        explode(array("pivot", "id")).alias("id")
    ).distinct()
    sets = scratch.keep(
        "sets",
        _build_shingle_sets(
            fetch_texts(scratch.keep("wanted", candidate_ids)), shingle_size
        ),
    )
    pivot_diffs = scratch.keep(
        "compared", _diff_against_pivot(neighbors, sets, percent)
    )
    unresolved = scratch.keep(
        "undecided", _filter_unresolved_members(pivot_diffs, percent)
    )

    matches = pivot_diffs.filter("linked").select("id", col("pivot").alias("other"))
    matches = matches.unionByName(
        _find_outlier_edges(unresolved, percent, tile_shingles)
    )
    edges = matches.select(
        greatest("id", "other").alias("node"), least("id", "other").alias("root")
    )
    roots = connected_components(edges).select(col("node").alias("id"), "root")
    duplicate_roots = join_on_keys(duplicates.toDF("copy", "id"), roots, ["id"], "left")
    return roots.union(duplicate_roots.select("copy", coalesce("root", "id")))


def _is_similar(diff_size, total_size, percent: int):
    """Check the Jaccard threshold from two sets' symmetric difference size and summed sizes."""
    return 100 * (total_size - diff_size) >= percent * (total_size + diff_size)


def _build_neighborhoods(sketches: DataFrame, scratch: Store) -> DataFrame:
    """Return distinct ``(pivot, id)`` pairs. Centrality is the total size of a member's buckets."""
    entries = sketches.select("id", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("id")).alias("centrality")
    members = join_on_keys(entries, shared_buckets, ["bucket"]).select(
        "bucket", "id", centrality
    )
    members = scratch.keep("members", members)
    pivots = members.groupBy("bucket").agg(
        F.max(struct("centrality", "id")).id.alias("pivot")
    )
    return (
        join_on_keys(members, pivots, ["bucket"])
        .filter(col("id") != col("pivot"))
        .select("pivot", "id")
        .distinct()
    )


def _build_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets = to_sorted_sets(
                hash_shingles(hash_words(chunk["text"]), shingle_size)
            )
            yield pa.record_batch({"id": chunk["id"], "shingles": sets.to_lists()})

    return texts.select("id", "text").mapInArrow(
        shingle_batches, "id long, shingles array<long>"
    )


def _diff_against_pivot(
    neighbors: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Compute each member's ``added`` and ``lost`` shingles relative to its pivot.

    Two members differ exactly where their diffs do, so the full sets are not needed again.
    """
    size = F.size("shingles").cast("long")
    diff_size = F.size("added") + F.size("lost")
    return (
        neighbors.join(sets, "id")
        .join(sets.toDF("pivot", "central"), "pivot")
        .select(
            "pivot",
            "id",
            size.alias("size"),
            (size + F.size("central")).alias("sizes"),
            array_except("shingles", "central").alias("added"),
            array_except("central", "shingles").alias("lost"),
        )
        .withColumn("linked", _is_similar(diff_size, col("sizes"), percent))
    )


def _filter_unresolved_members(pivot_diffs: DataFrame, percent: int) -> DataFrame:
    """Return the inliers and unpruned outliers of neighborhoods with unresolved pairs."""
    unresolved_pivots = (
        pivot_diffs.groupBy("pivot")
        .agg(
            count("*").alias("n"),
            every("linked").alias("all"),
            F.min("size").alias("least"),
        )
        .filter((col("n") > 1) & ~col("all"))
    )
    unique_shingle_counts = (
        pivot_diffs.select("pivot", "id", explode("added").alias("shingle"))
        .groupBy("pivot", "shingle")
        .agg(F.min("id").alias("id"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("pivot", "id")
        .agg(count("*").alias("own"))
    )
    max_intersection = col("size") - zeroifnull("own")
    min_union = greatest("size", col("least") + zeroifnull("own"))
    return (
        join_on_keys(pivot_diffs, unresolved_pivots, ["pivot"])
        .join(unique_shingle_counts, ["pivot", "id"], "left")
        .filter(col("linked") | (100 * max_intersection >= percent * min_union))
        .select(
            "pivot", "id", "size", "linked", concat("added", "lost").alias("difference")
        )
    )


def _find_outlier_edges(
    members: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Hash-partition each neighborhood and compare each outlier partition with every partition."""
    load = (F.size("difference") + _SHINGLES_PER_MEMBER) / tile_shingles
    linked = col("linked")
    outlier_parts = col("outer")
    inlier_parts = col("inner")
    part_counts = members.groupBy("pivot").agg(
        ceil(F.sum(when(~linked, load))).alias("outer"),
        ceil(F.sum(when(linked, load).otherwise(0))).alias("inner"),
    )
    id_hash = xxhash64("id")
    part = when(linked, outlier_parts + pmod(id_hash, inlier_parts)).otherwise(
        pmod(id_hash, outlier_parts)
    )
    partners = sequence(
        lit(0), when(linked, outlier_parts).otherwise(outlier_parts + inlier_parts) - 1
    )
    tiles = (
        join_on_keys(members, part_counts.filter(outlier_parts > 0), ["pivot"])
        .select("*", part.alias("part"), explode(partners).alias("partner"))
        .select(
            "pivot",
            least("part", "partner").alias("probing"),
            greatest("part", "partner").alias("indexed"),
            *["part", "id", "size", "difference"],
        )
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, *_TILE_KEYS):
            starts = find_run_starts(*[table[key].to_numpy() for key in _TILE_KEYS])
            edges = [
                edge
                for start, stop in pairwise([*starts, len(table)])
                if stop - start > 1
                for edge in _find_spanning_edges(
                    table.slice(start, stop - start), percent
                )
            ]
            ids, other_ids = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"id": ids, "other": other_ids})

    tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return tiles.mapInArrow(search_tiles, "id long, other long")


def _find_spanning_edges(tile: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the matches between a tile's probe side and indexed side."""
    ids, sizes, parts = (tile[name].to_numpy() for name in ("id", "size", "part"))
    diffs = Ragged.of_lists(tile["difference"])
    is_indexed = parts == tile["indexed"][0].as_py()
    row_indices = diffs.owners()
    postings = np.flatnonzero(is_indexed[row_indices])
    postings = postings[np.argsort(diffs.values[postings])]
    shingles = diffs.values[postings]
    posting_rows = row_indices[postings]

    components = np.arange(len(ids))
    diff_sizes = diffs.sizes
    for probe in np.flatnonzero(parts == tile["probing"][0].as_py()):
        starts = np.searchsorted(shingles, diffs.row(probe))
        hit_counts = np.searchsorted(shingles, diffs.row(probe), "right") - starts
        overlap = np.bincount(
            posting_rows[concat_ranges(hit_counts, starts)], minlength=len(ids)
        )
        is_match = _is_similar(
            diff_sizes + diff_sizes[probe] - 2 * overlap, sizes + sizes[probe], percent
        )
        matches = np.flatnonzero(
            is_match & is_indexed & (components != components[probe])
        )
        if len(matches):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            yield from (
                (ids[probe], other_id) for other_id in ids[matches[first_indices]]
            )
