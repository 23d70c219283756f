"""Tune LSH banding for a target recall, and compute text sketches with it."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64, chunk_batches
from tillhouse.llm.shingles import to_sorted_sets, hash_shingles, hash_words

# Takes non-empty sets and a signature length, and returns a matrix with one column per set.
Signer = Callable[[Ragged, int], np.ndarray]


class Banding(NamedTuple):
    """LSH parameters: two texts collide if all ``rows`` values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, max_miss_rate: float, max_hashes: int
    ) -> "Banding":
        """Return the most selective banding that meets ``max_miss_rate`` at ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            bands = required_trials(similarity**rows, max_miss_rate)
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} values cannot reach a miss rate of {max_miss_rate}."
        )

    def miss_rate(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of bucket keys for each column of ``signatures``."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        for row in range(self.rows):
            keys = mix64(keys + signatures[row :: self.rows])
        return np.ascontiguousarray(keys.T)


def required_trials(hit_prob: float, max_miss_rate: float) -> int:
    """Return the number of independent trials needed for ``P(all miss) <= max_miss_rate``."""
    return (
        math.ceil(math.log(max_miss_rate) / math.log1p(-hit_prob))
        if hit_prob < 1
        else 1
    )


def sketch_texts(
    df: DataFrame,
    signer: Signer,
    banding: Banding,
    shingle_size: int,
    min_words: int = 1,
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``n_shingles``, 128-bit ``digest`` and ``buckets``.

    Rows with no words, or with fewer than ``min_words``, are dropped.
    """
    passthrough_schema = df.drop("text").schema

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = hash_words(chunk["text"])
            mask = words.sizes >= max(min_words, 1)
            if not mask.any():
                continue
            words = Ragged.of_sizes(
                words.values[mask.repeat(words.sizes)], words.sizes[mask]
            )
            sets = to_sorted_sets(hash_shingles(words, shingle_size))
            sums = [
                np.add.reduceat(v, sets.offsets[:-1])
                for v in (sets.values, mix64(sets.values))
            ]
            buckets = banding.keys(signer(sets, banding.bands * banding.rows))
            yield (
                chunk.drop_columns("text")
                .filter(mask)
                .append_column("n_shingles", pa.array(sets.sizes))
                .append_column(
                    "digest", _matrix_to_ragged(np.stack(sums, axis=1)).to_binary()
                )
                .append_column("buckets", _matrix_to_ragged(buckets).to_lists())
            )

    schema = f"{passthrough_schema.toDDL()}, n_shingles long, digest binary, buckets array<long>"
    return df.mapInArrow(sketch_batches, schema)


def _matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
