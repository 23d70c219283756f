"""Vectorized word shingle hashing and hash permutations for MinHash.

Each shingle is identified by a 64-bit hash. For two sets of a million shingles each, the
probability of a hash collision between them is below one in ten million.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    concat_ranges,
    sliding_uint64,
    mix64,
)

SHINGLE_WORDS = 5


def _build_translation_table(separators: str) -> bytes:
    source_chars = string.ascii_uppercase + separators
    return bytes.maketrans(
        source_chars.encode(), string.ascii_lowercase.ljust(len(source_chars)).encode()
    )


# Byte translation tables that lowercase ASCII letters and map word separators to spaces.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
WHITESPACE_PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION) -> Ragged:
    """Normalize each text with ``translation`` and hash each of its words."""
    data, offsets = Ragged.of_bytes(texts)
    normalized = data.tobytes().translate(translation)
    in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != ord(" ")
    is_boundary = ~(in_word[:-1] & in_word[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts

    # A word's hash is the sum of its 8-byte blocks, each mixed with the remaining word length.
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(block_counts) << 3
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = sliding_uint64(normalized)[np.repeat(starts, block_counts) + block_offsets]
    blocks = mix64(
        (blocks & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        + remaining.astype(np.uint64) * GOLDEN_RATIO_64
    )
    word_hashes = np.diff(
        np.cumsum(blocks)[np.cumsum(block_counts) - 1], prepend=np.uint64(0)
    )
    return Ragged(word_hashes, np.searchsorted(starts, offsets))


def hash_shingles(words: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Return each text's shingle hashes in order.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    padding = (width - 1) * np.arange(len(words.offsets))
    starts = words.offsets + padding
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(words.sizes, starts[:-1])] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    sizes = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Ragged.of_sizes(mix64(hashes[concat_ranges(sizes, starts[:-1])]), sizes)


def to_sorted_sets(shingles: Ragged) -> Ragged:
    """Return each row's distinct values in ascending order."""
    values = shingles.values.copy()
    offsets = shingles.offsets
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[offsets] = False
    duplicate_indices = np.flatnonzero(is_duplicate)
    return Ragged(
        np.delete(values, duplicate_indices),
        offsets - np.searchsorted(duplicate_indices, offsets),
    )


def permute_hashes(hashes: np.ndarray, n_permutations: int) -> Iterator[np.ndarray]:
    """Yield the low 32 bits of the hashes under each of ``n_permutations`` fixed permutations."""
    low_bits = hashes.astype(np.uint32)
    seeds = mix64(
        np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).view(np.uint32)
    for multiplier, increment in seeds.reshape(n_permutations, 2):
        permuted = low_bits * (multiplier | 1)
        permuted += increment
        yield permuted
