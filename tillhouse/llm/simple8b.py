"""Simple-8b encoding of 32-bit ids, after Anh and Moffat, "Index Compression Using 64-Bit Words".

The top four bits of a word select how many ids are packed into the other sixty. Ids are encoded in
word-aligned blocks, so any block can be decoded independently. A single large id would force wide
slots on its neighbors, so each block has an *escape value*: an id at or above it is replaced by the
escape value in its slot and stored in a separate exception list.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.tokens import ID_TYPE

BLOCK_IDS = 1024
WORD_TYPE = np.dtype("<u8")
# Block index entry: word offset, exception list offset and escape value.
BLOCK_TYPE = np.dtype([("word", "<u4"), ("escaped", "<u4"), ("escape", "<u4")])

# Ids per word and bits per id, indexed by selector. A zero bit width encodes a run of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_SELECTOR_BY_BITS = np.searchsorted(BITS, np.arange(34)).astype(np.uint8)
_ESCAPE_BY_SELECTOR = ((1 << np.minimum(BITS, 32)) - 1).astype(ID_TYPE)
_CHUNK_IDS = 256 * BLOCK_IDS


class EncodedBlocks(NamedTuple):
    """Complete encoded blocks. An extra ``blocks`` entry holds the other arrays' end offsets."""

    blocks: np.ndarray
    words: np.ndarray
    escaped: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode the ids, padding the last block with zeros."""
    blocks = np.zeros(-(-len(ids) // BLOCK_IDS) + 1, BLOCK_TYPE)
    words = [np.empty(0, WORD_TYPE)]
    escaped = [np.empty(0, ID_TYPE)]
    for start in range(0, len(ids), _CHUNK_IDS):
        chunk = ids[start : start + _CHUNK_IDS].astype(ID_TYPE)
        id_matrix = np.pad(chunk, (0, -len(chunk) % BLOCK_IDS)).reshape(-1, BLOCK_IDS)
        escapes = _choose_escape_values(id_matrix)
        is_escaped = id_matrix >= escapes[:, None]
        slots = np.minimum(id_matrix, escapes[:, None])
        selectors = _greedy_selectors(slots)
        is_word_start = _find_word_starts(selectors)
        words.append(
            _pack(slots.ravel(), np.flatnonzero(is_word_start), selectors.ravel())
        )
        escaped.append(id_matrix[is_escaped])

        chunk_blocks = blocks[start // BLOCK_IDS :][: len(id_matrix) + 1]
        chunk_blocks["escape"][:-1] = escapes
        chunk_blocks["word"][1:] = chunk_blocks["word"][0] + np.cumsum(
            is_word_start.sum(axis=1)
        )
        chunk_blocks["escaped"][1:] = chunk_blocks["escaped"][0] + np.cumsum(
            is_escaped.sum(axis=1)
        )
    return EncodedBlocks(blocks, np.concatenate(words), np.concatenate(escaped))


def decode(encoded: EncodedBlocks) -> np.ndarray:
    """Decode consecutive blocks into ids, unpacking all words with the same selector at once."""
    selectors = (encoded.words >> 60).astype(np.uint8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros((len(encoded.blocks) - 1) * BLOCK_IDS, ID_TYPE)
    if counts.sum() != len(ids):
        raise ValueError("The words do not fill their blocks.")
    for selector in _nonzero_width_selectors(selectors):
        indices = np.flatnonzero(selectors == selector)
        bits = int(BITS[selector])
        words = encoded.words[indices]
        offsets = starts[indices]
        for slot in range(COUNTS[selector]):
            ids[offsets + slot] = (words >> slot * bits) & ((1 << bits) - 1)
    id_matrix = ids.reshape(-1, BLOCK_IDS)
    id_matrix[id_matrix == encoded.blocks["escape"][:-1, None]] = encoded.escaped
    return ids


def _narrowest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the first selector whose bit width fits each value."""
    return _SELECTOR_BY_BITS.take(np.frexp(values)[1])


def _choose_escape_values(id_matrix: np.ndarray) -> np.ndarray:
    """Choose the all-ones escape value that minimizes each block's size, including exceptions."""
    bins = (
        _narrowest_selectors(id_matrix + 1.0)
        + len(BITS) * np.arange(len(id_matrix))[:, None]
    )
    histogram = np.bincount(bins.ravel(), minlength=len(id_matrix) * len(BITS)).reshape(
        len(id_matrix), -1
    )
    n_escaped = BLOCK_IDS - np.cumsum(histogram, axis=1)
    return _ESCAPE_BY_SELECTOR[
        np.argmin(64 * BLOCK_IDS / COUNTS + 32 * n_escaped, axis=1)
    ]


def _greedy_selectors(slots: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most ids within the block."""
    window_max = np.pad(
        _narrowest_selectors(slots), ((0, 0), (0, COUNTS[0])), constant_values=len(BITS)
    )
    selectors = np.full(slots.shape, len(BITS) - 1, np.uint8)
    for selector in range(len(BITS) - 2, -1, -1):
        shift = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:, :-shift], window_max[:, shift:])
        selectors -= window_max[:, :BLOCK_IDS] <= selector
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return a mask of word start positions, advancing every block by one word per iteration."""
    is_word_start = np.zeros(selectors.size, bool)
    positions = np.arange(0, selectors.size, BLOCK_IDS)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS.take(selectors.take(positions))
        positions = positions[positions % BLOCK_IDS > 0]
    return is_word_start.reshape(selectors.shape)


def _pack(slots: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    selectors, slots = selectors[starts], slots.astype(WORD_TYPE)
    words = selectors.astype(WORD_TYPE) << 60
    for selector in _nonzero_width_selectors(selectors):
        indices, bits = np.flatnonzero(selectors == selector), int(BITS[selector])
        offsets = starts[indices]
        words[indices] |= sum(
            slots[offsets + slot] << slot * bits for slot in range(COUNTS[selector])
        )
    return words


def _nonzero_width_selectors(selectors: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS)
