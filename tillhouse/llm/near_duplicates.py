"""Group near-duplicate documents with min-max hashing.

Each permutation gives two signature values, its minimum and maximum hash, as in Ji et al.,
"Min-Max Hash for Jaccard Similarity" (2013). Each value collides between two sets with a
probability equal to their Jaccard similarity. The two events are negatively correlated, so half as
many permutations give an unbiased estimate with slightly less variance than plain MinHash.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, zeroifnull

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.banding import Banding, sketch_texts
from tillhouse.llm.corpus import prepare_documents, filter_by_ids
from tillhouse.llm.linking import TILE_SHINGLES, find_similarity_components
from tillhouse.llm.shingles import SHINGLE_WORDS, permute_hashes
from tillhouse.session import checkpointed
from tillhouse.sources.warehouse import working_tables


def min_max_signatures(sets: Ragged, length: int) -> np.ndarray:
    """Compute ``length`` values per set from half as many permutations: minima, then maxima."""
    starts = sets.offsets[:-1]
    extrema = np.empty((2, (length + 1) // 2, len(starts)), np.uint32)
    for index, permuted in enumerate(permute_hashes(sets.values, extrema.shape[1])):
        extrema[0, index] = np.minimum.reduceat(permuted, starts)
        extrema[1, index] = np.maximum.reduceat(permuted, starts)
    return extrema.reshape(-1, len(starts))[:length]


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_size: int = SHINGLE_WORDS,
    false_negative_rate: float = 1e-7,
    max_permutations: int = 72,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the
    Jaccard similarity of their full sets of ``shingle_size``-word shingles is at least ``percent``
    (inclusive). LSH banding misses such a pair with probability at most ``false_negative_rate``.
    A component is identified by its smallest ``doc_id``, which is the document that is kept.

    A text with fewer than ``shingle_size`` words is one shingle. A null, empty or blank text has no
    shingles and matches nothing. Texts are never truncated. Null ids, duplicate ids and extra
    columns are handled by ``corpus.prepare_documents``, and empty input yields empty output.
    """
    docs = prepare_documents(docs)
    banding = Banding.tuned(percent / 100, false_negative_rate, 2 * max_permutations)

    def fetch_texts(ids: DataFrame) -> DataFrame:
        return filter_by_ids(docs, ids.toDF("doc_id")).toDF("id", "text")

    with working_tables(docs.sparkSession) as scratch:
        sketches = sketch_texts(
            docs.toDF("id", "text"), min_max_signatures, banding, shingle_size
        )
        sketches = scratch.keep("sketches", sketches)
        components = find_similarity_components(
            sketches, fetch_texts, percent, shingle_size, scratch, tile_shingles
        )
        return checkpointed(
            docs.select(col("doc_id").alias("id"))
            .join(sketches, "id", "left")
            .join(components, "id", "left")
            .select(
                col("id").alias("doc_id"),
                zeroifnull("n_shingles").alias("n_shingles"),
                coalesce("root", "id").alias("component_id"),
                col("root").isNull().alias("kept"),
            )
        )
