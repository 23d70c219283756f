"""Build a string collection's Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.

The method is that of Bauer, Cox and Rosone, "Lightweight Algorithms for Constructing and Inverting
the BWT of String Collections" (2013), with the LCP computation of Cox et al., "Lightweight LCP
Construction for Very Large Collections of Strings" (2016). No suffix is ever sorted or compared.
Each step inserts one more symbol of every string, last column first, and the rank of that symbol
in the partial BWT determines the position of the extended suffix.

The strings are aligned, and a symbol is a (byte, column) pair, as in Durbin's positional
BWT (2014). The suffixes inserted by a step therefore sort contiguously, forming one
*segment*, which is appended to the index file instead of rewriting the file. The file is
written and read sequentially, with one segment in memory.
"""

from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from tillhouse.llm.arrays import Ragged

# Pads the columns before and after a string, and never matches. This byte cannot occur in UTF-8.
GAP = 0xFF


class Segment(NamedTuple):
    """The sorted suffixes that start in one column, with ties broken by string index.

    ``strings`` holds each suffix's string index, and ``lcp`` its LCP with the previous suffix.
    ``lcp`` has an extra trailing 0.
    """

    strings: np.ndarray
    lcp: np.ndarray

    def longest_repeats(self) -> np.ndarray:
        """Return each string's longest match with any other string from this column, in bytes."""
        match_lengths = np.empty(len(self.strings), self.lcp.dtype)
        match_lengths[self.strings] = np.maximum(self.lcp[:-1], self.lcp[1:])
        return match_lengths


def build_aligned_columns(strings: Ragged, offsets: np.ndarray) -> np.ndarray:
    """Shift each string right by its offset and return the padded columns in reverse order."""
    ends = offsets + strings.sizes
    columns = np.arange(ends.max())
    matrix = np.full((len(offsets), len(columns)), GAP, np.uint8)
    matrix[(offsets[:, None] <= columns) & (columns < ends[:, None])] = strings.values
    return np.ascontiguousarray(matrix.T[::-1])


def write_index(
    file: BinaryIO, columns: Iterable[np.ndarray], n_strings: int, max_lcp: int
) -> None:
    """Write one index segment per column, capping LCP values at ``max_lcp``."""
    string_ids = np.arange(n_strings)
    lcp = np.zeros(n_strings + 1, np.min_scalar_type(max_lcp))
    for column in columns:
        bwt = column.take(string_ids)
        # LF mapping: the k-th symbol in stable sort order starts the k-th extended suffix.
        order = bwt.argsort(kind="stable")
        symbols = bwt.take(order)
        string_ids = string_ids.take(order)
        # For adjacent suffixes with the same first symbol, LCP = 1 + the old LCP's range minimum.
        extended_lcp = (
            np.minimum(np.minimum.reduceat(lcp, order + 1)[:-1], max_lcp - 1) + 1
        )
        lcp[1:-1] = extended_lcp * (
            (symbols[1:] == symbols[:-1]) & (symbols[1:] != GAP)
        )
        file.write(bwt.tobytes() + lcp.tobytes())


def read_index(file: BinaryIO, n_strings: int, max_lcp: int) -> Iterator[Segment]:
    """Yield the segments, last column first, reconstructing their string order from the BWT."""
    string_ids = np.arange(n_strings)
    dtype = np.min_scalar_type(max_lcp)
    while data := file.read(n_strings + (n_strings + 1) * dtype.itemsize):
        string_ids = string_ids.take(
            np.frombuffer(data, np.uint8, n_strings).argsort(kind="stable")
        )
        yield Segment(string_ids, np.frombuffer(data, dtype, n_strings + 1, n_strings))
