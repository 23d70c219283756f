"""Use Bloom filters to avoid shuffling rows that cannot have a match.

Each filter is built from key hashes and stored as a table of 64-bit words. It has at most
``BLOOM_FILTER_WORDS`` rows regardless of the number of keys, so it can always be broadcast. There
are no false negatives, but false positives increase as it fills, so an exact check must follow.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tillhouse.session import checkpointed, repartition_by_row_count

PREFILTER_MIN_BYTES_SETTING = "spark.tillhouse.siftFromBytes"
DEFAULT_PREFILTER_MIN_BYTES = 8 << 20

BLOOM_FILTER_WORDS = 1 << 20

# A hash's low bits select the word; the six bits at each of these offsets select a bit within it.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def should_prefilter(df: DataFrame) -> bool:
    """Return whether ``df`` is file-backed (so reads are repeatable) and big enough to prefilter."""
    if df.isStreaming:
        return False
    min_bytes = int(
        df.sparkSession.conf.get(
            PREFILTER_MIN_BYTES_SETTING, str(DEFAULT_PREFILTER_MIN_BYTES)
        )
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes >= min_bytes and bool(df.inputFiles())


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[Column | str], row_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed to be unique and possible duplicates.

    ``df`` is read three times. Key hashes are compared in partitions of bounded size, which needs
    an initial count unless ``row_count`` is given. Any number of rows can have a null key column,
    so those are treated as possible duplicates without being compared.
    """
    key_hash = xxhash64(*keys)
    has_null_key = reduce(lambda acc, is_null: acc | is_null, map(isnull, keys))
    hashes = df.filter(~has_null_key).select(key_hash.alias("_hash"))
    counts = (
        repartition_by_row_count(hashes, row_count or df.count(), "_hash")
        .groupBy("_hash")
        .count()
    )
    flagged = _with_bloom_hash_flag(
        df, "_passes", key_hash, counts.filter(col("count") > 1)
    )
    is_candidate = col("_passes") | has_null_key
    return flagged.filter(~is_candidate).drop("_passes"), flagged.filter(
        is_candidate
    ).drop("_passes")


def apply_bloom_filter(df: DataFrame, *key_sets: DataFrame) -> DataFrame:
    """Keep rows with a null-safe match in any key set. The result may include false positives."""
    if not should_prefilter(df):
        return df
    flag_cols = [f"_passes_{i}" for i in range(len(key_sets))]
    schema = df.schema
    for flag_col, keys_df in zip(flag_cols, key_sets):
        # Cast first, because equal numbers of different types have different hashes.
        cast_keys = [
            col(name).try_cast(schema[name].dataType) for name in keys_df.columns
        ]
        hashes = keys_df.select(xxhash64(*cast_keys).alias("_hash"))
        df = _with_bloom_hash_flag(df, flag_col, xxhash64(*keys_df.columns), hashes)
    return df.filter(" or ".join(flag_cols)).drop(*flag_cols)


def split_by_key_size(
    df: DataFrame, keys: Sequence[Column | str], most: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is guaranteed to have ``most`` rows or fewer, and the rest.

    No key appears in both outputs. Keys are counted eagerly and the result is checkpointed, so
    each use of an output is one scan of ``df``, which must be deterministic. A hot key shuffles
    only one partial count per input partition.
    """
    key_hash = xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("_hash")).count()
    large_keys = checkpointed(counts.filter(col("count") > most).drop("count"))
    flagged = _with_bloom_hash_flag(df, "_passes", key_hash, large_keys)
    maybe_large = col("_passes")
    return flagged.filter(~maybe_large).drop("_passes"), flagged.filter(
        maybe_large
    ).drop("_passes")


def with_bloom_flag(df: DataFrame, name: str, keys_df: DataFrame) -> DataFrame:
    """Flag rows that may be in ``keys_df``, whose columns must exist in ``df`` with the same types."""
    key_hash = xxhash64(*keys_df.columns)
    return _with_bloom_hash_flag(
        df, name, key_hash, keys_df.select(key_hash.alias("_hash"))
    )


def _with_bloom_hash_flag(
    df: DataFrame, name: str, key_hash: Column, hashes: DataFrame
) -> DataFrame:
    """Flag rows whose ``key_hash`` may be in the ``_hash`` column of ``hashes``."""
    hash_value = col("_hash")
    word_index = hash_value.bitwiseAND(BLOOM_FILTER_WORDS - 1)
    bit_positions = [
        shiftright(hash_value, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        df.withColumn("_hash", key_hash)
        .join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(name, zeroifnull("_bits").bitwiseAND(mask) == mask)
        .drop("_hash", "_word", "_bits")
    )
