"""Small synthetic test corpora and pure Python reference implementations."""

import re
import string
from collections.abc import Iterable
from functools import cache
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import expected_clusters, create_df
from tillhouse.llm.tokens import default_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = (
    "id root kept count start length offset ids data pool words n_words spans removed paragraph "
    "bucket digest item_id component_id n_bytes wanted pieces base_failed rule value"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: object, n_words: int, letters: int = 5) -> str:
    """Generate one line of random words. Different seeds produce unrelated text."""
    rng = Random(str(seed))
    lengths = (rng.randint(letters - 2, letters + 2) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    """Randomly delete, duplicate or replace words in the text."""
    rng, words = Random(str(seed)), text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[], [words[i]] * 2, [random_text(rng.random(), 1)]]
        )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with null or duplicate IDs and null, empty, blank, short, non-ASCII, periodic or very long text."""
    shared_text = random_text("shared", 80)
    return [
        (-5, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c "),
        (1003, "One"),
        (1004, "one\n"),
        (1005, "two  words"),
        (1006, "Ünï ço dé 漢字 🙂\x00 " * 30),
        (1007, "a" * 900),
        (
            1008,
            "\n".join(random_text(line, 60) for line in range(900))
            + "\n"
            + shared_text,
        ),
        (1009, shared_text),
        (1009, shared_text),
        (1010, random_text("lesser", 60).upper()),
        (1010, random_text("greater", 60)),
        (1010, None),
        (None, shared_text),
        (2**62, shared_text),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    return (
        docs.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Return the expected operator input: the greatest text per non-null ID, with null text as empty."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def build_shingle_set(text: str, width: int = 5) -> set[tuple]:
    words = split_words(text.translate(_LOWER))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(shingle_sets: dict, threshold_pct: int) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= threshold_pct * (len(set_a) + len(set_b) - overlap)
    ]
    return {key: key for key in shingle_sets} | expected_clusters(edges)


@cache
def tokenizer(path: str | None = None) -> Tokenizer:
    return Tokenizer.from_file(path or default_tokenizer_path())


def ids_of(text: str, path: str | None = None) -> list[int]:
    return [*tokenizer(path).encode(text, add_special_tokens=False).ids, 0]
