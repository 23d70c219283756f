"""Group records that are an exact or fuzzy match on every field of at least one rule.

Two strings are a *fuzzy match* if deleting at most one character from each makes them equal, which
covers a deletion, insertion, substitution or transposition. Fuzzy matching therefore reduces to
equality on deletion variants, so records are grouped rather than compared pairwise: a rule's exact
fields form the blocking key, and each fuzzy field refines the blocks that still have multiple ids.
No pairs are generated and no block is truncated, regardless of size.

A record has one variant per character, which makes variants expensive to shuffle. Each initial
block is therefore sent to a single task, which generates and groups its variants locally. Only hot
blocks have their variants distributed across all tasks.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import starmap
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    overlay,
    sequence,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.session import checkpointed, task_count

# Target number of records whose variants are sorted in one task. A record counts once per rule.
RECORDS_PER_TASK = 50_000


class Rule(NamedTuple):
    """Columns that require an exact match (``same``) or a fuzzy match (``near``).

    Nulls never match. Put the most selective ``near`` column first.
    """

    same: tuple[str, ...] = ()
    near: tuple[str, ...] = ()


def find_similar_groups(
    records: DataFrame, id_col: str, rules: Mapping[str, Rule]
) -> DataFrame:
    """Return ``rule``, ``block`` and ``id_col`` rows for each group of two or more matching ids.

    An id may have multiple records, but ``records`` must not contain duplicate rows. It is read
    more than once.
    """

    def build_initial_block(rule_index: int, rule: Rule) -> Column:
        block_struct = struct(
            lit(rule_index).alias("rule"),
            xxhash64(lit(rule_index), *records.columns).alias("_record"),
            xxhash64(lit(rule_index), *rule.same).alias("_home"),
            array(*rule.near).cast("array<string>").alias("_texts"),
        )
        return when(
            reduce(and_, map(isnotnull, [*rule.same, *rule.near])), block_struct
        )

    def find_matches(
        blocks: DataFrame, refine: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        blocks = refine(blocks.withColumn("_variant", lit(0)), id_col)
        for _ in range(max(len(rule.near) for rule in rules.values())):
            blocks = refine(_explode_deletion_variants(blocks), id_col)
        return blocks.select("rule", "block", id_col)

    block_structs = array(*starmap(build_initial_block, enumerate(rules.values())))
    initial_blocks = records.select(id_col, inline(block_structs)).dropna(
        subset=["rule"]
    )
    block_groups = OrderedGroups(initial_blocks, ["_home"], RECORDS_PER_TASK)
    num_partitions = task_count(
        records.sparkSession, records.count() * len(rules), RECORDS_PER_TASK
    )
    regular_df = initial_blocks.filter(~block_groups.is_crowded).repartition(
        num_partitions, "_home"
    )
    matches = find_matches(
        regular_df.withColumn("block", col("_home")), _refine_blocks_locally
    )
    if block_groups.any_crowded:
        hot_df = initial_blocks.filter(block_groups.is_crowded).withColumnRenamed(
            "_home", "block"
        )
        matches = matches.union(find_matches(hot_df, _refine_blocks))
    return matches.distinct().withColumn("rule", get(lit(list(rules)), "rule"))


def _explode_deletion_variants(blocks: DataFrame) -> DataFrame:
    """Pop the first string in ``_texts`` and emit a row for it and each one-character deletion."""
    pos, one = col("_at"), lit(1)
    # Deleting any character in a run of repeats gives the same string, so only delete the first.
    is_run_start = (pos == 1) | (
        substr("_text", pos, one) != substr("_text", pos - 1, one)
    )
    return (
        blocks.withColumn("_text", coalesce(get("_texts", 0), lit("")))
        .withColumn("_texts", F.slice("_texts", 2, size("_texts")))
        .withColumn("_at", explode(sequence(one, length("_text") + 1)))
        .filter(is_run_start)
        .withColumn("_variant", xxhash64(overlay("_text", lit(""), pos, one)))
        .drop("_text", "_at")
    )


def _refine_blocks_locally(variants: DataFrame, id_col: str) -> DataFrame:
    """Refine blocks like ``_refine_blocks``, without a shuffle, for rows partitioned by ``_home``."""
    window = Window.partitionBy("_variant", "block", "_home")
    has_multiple_ids = F.min(id_col).over(window) < F.max(id_col).over(window)
    flagged = variants.withColumns(
        {"_shared": has_multiple_ids, "_name": bit_xor("_record").over(window)}
    )
    refined = flagged.filter("_shared").withColumn("block", col("_name"))
    return refined.drop("_variant", "_shared", "_name").distinct()


def _refine_blocks(variants: DataFrame, id_col: str) -> DataFrame:
    """Create a sub-block for each variant shared by multiple ids within a block.

    Block ids are derived from their records' hashes, so identical strings, which share all
    variants, stay in a single block.
    """
    group_keys = ["block", "_variant"]
    shared_variants = (
        variants.groupBy(*group_keys)
        .agg(
            (F.min(id_col) < F.max(id_col)).alias("_shared"),
            bit_xor("_record").alias("_name"),
        )
        .filter("_shared")
    )
    refined = join_on_keys(variants, shared_variants, group_keys).withColumn(
        "block", col("_name")
    )
    return checkpointed(refined.drop("_variant", "_shared", "_name").distinct())
