"""Evaluate document quality with thresholds fitted per language and source, without Python UDFs.

A global threshold would not work: German words are longer than English ones, and a programming
forum has more symbols than a newspaper. Texts are scanned once and reduced to a few counts. Only
quantile sketches of those are aggregated, and the resulting thresholds are joined back.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tillhouse.llm.corpus import prepare_documents
from tillhouse.llm.quantiles import estimate_quantiles, build_sketch
from tillhouse.operators.joins import join_on_keys
from tillhouse.session import checkpointed

GROUP_KEYS = ["lang", "source"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


class Rule(NamedTuple):
    """A check on a ratio of two counts. Values within ``margin`` of the group's quartiles pass."""

    name: str
    count: str
    per: str
    margin: float
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", margin=2.0, low_is_bad=True),
    Rule("symbols", "n_symbols", "n_words", margin=0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", margin=0.4),
    Rule("repeated_words", "n_repeat_words", "n_words", margin=0.4),
    Rule("capitals", "n_capitals", "word_chars", margin=0.2),
    Rule("non_letters", "n_non_letters", "word_chars", margin=0.2),
)

TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS words
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM windows WHERE words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return each document's ``compute_text_counts`` columns, ``broken_rules`` and ``kept`` flag.

    A document is kept unless ``base_failed`` is true or a rule's value falls outside its group's
    inclusive bounds from ``fit_thresholds``. A null ``lang`` or ``source`` is grouped like any
    other value. Null or empty text has no words and fails. Texts are never truncated. See
    ``corpus.prepare_documents`` for the handling of null ids, duplicate ids and extra columns.
    Empty input produces empty output.
    """
    counts = checkpointed(compute_text_counts(prepare_documents(docs, *GROUP_KEYS)))
    sketches = checkpointed(build_rule_sketches(counts, rules))
    thresholds = fit_thresholds(sketches, rules, iqr_multiplier, min_docs)
    limits_by_rule = map_from_entries(
        collect_list(struct("rule", struct("low", "high")))
    )
    limits = thresholds.groupBy(*GROUP_KEYS).agg(limits_by_rule.alias("limits"))

    def flag_violation(rule: Rule) -> Column:
        limit = col("limits")[rule.name]
        return when(~rule.value.between(limit.low, limit.high), rule.name)

    return (
        join_on_keys(counts, limits, GROUP_KEYS, "left")
        .withColumn("broken_rules", array_compact(array(*map(flag_violation, rules))))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop("limits")
    )


def build_rule_sketches(counts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per group and ``rule`` from documents that pass the base rules."""
    values = create_map(
        *[part for rule in rules for part in (lit(rule.name), rule.value)]
    )
    valid_counts = counts.filter(~col("base_failed"))
    rule_values = valid_counts.select(
        *GROUP_KEYS, explode(values).alias("rule", "value")
    )
    return build_sketch(rule_values, [*GROUP_KEYS, "rule"], "value")


def fit_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_docs: int = 30,
) -> DataFrame:
    """Compute the ``low`` and ``high`` thresholds for each group and ``rule``.

    Thresholds extend beyond the quartiles by ``iqr_multiplier`` interquartile ranges or the rule's
    margin, whichever is larger. Unlike a percentile cutoff, this removes nothing from a group with
    no outliers. A group with fewer than ``min_docs`` documents falls back to its language's merged
    sketch, then to the corpus-wide sketch if the language is also too small. ``sketches`` may be a
    union of ``build_rule_sketches`` results from several runs.
    """
    groups = sketches.select(*GROUP_KEYS, "rule").distinct()
    fallback_cols = []
    for n_keys in range(len(GROUP_KEYS), -1, -1):
        keys = [*GROUP_KEYS[:n_keys], "rule"]
        level_col = f"level_{n_keys}"
        quartiles = estimate_quantiles(sketches, keys, {"lower": 0.25, "upper": 0.75})
        quartiles = quartiles.filter(col("count") >= (min_docs if n_keys else 0))
        quartiles = quartiles.select(*keys, struct("lower", "upper").alias(level_col))
        groups = join_on_keys(groups, quartiles, keys, "left")
        fallback_cols.append(level_col)

    q1 = coalesce(*fallback_cols)["lower"]
    q3 = coalesce(*fallback_cols)["upper"]
    rule_name = col("rule")
    margin = coalesce(*[when(rule_name == rule.name, rule.margin) for rule in rules])
    tolerance = greatest(iqr_multiplier * (q3 - q1), margin)
    is_two_sided = rule_name.isin([rule.name for rule in rules if rule.low_is_bad])
    low = when(is_two_sided, q1 - tolerance).otherwise(0.0)
    return groups.select(
        *GROUP_KEYS, "rule", low.alias("low"), (q3 + tolerance).alias("high")
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Replace each non-null ``text`` with its counts and a ``base_failed`` flag.

    ``n_lines`` and ``n_dup_lines`` count only non-blank lines. ``n_repeat_words`` counts the words
    covered by any trigram that occurs more than once in the text. A text fails the base rules if
    it is too short to evaluate or consists mostly of repetition.
    """
    passthrough_cols = docs.drop("text").columns
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
    }
    counts = docs.select(
        "*",
        regexp_extract_all("text", lit(f"{_WORD_CHAR_PATTERN}+"), 0).alias("words"),
        F.filter(
            split("text", "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
        ).alias("lines"),
    ).select(
        *passthrough_cols,
        "words",
        *[expr.cast("long").alias(name) for name, expr in count_exprs.items()],
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    counts = _with_repeat_words(counts)
    return counts.select(
        *passthrough_cols,
        *count_exprs,
        n_repeat_words,
        base_failed.alias("base_failed"),
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by repeated trigrams.

    All trigrams are sorted by hash, then only the few that share a hash are sorted by their words.
    """
    words = col("words")

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def find_duplicates(array_col: str, key) -> Column:
        """Return the elements of a sorted array that share a key with an adjacent element."""
        return F.filter(
            array_col,
            lambda x, i: key(x).isin(
                key(get(array_col, i - 1)), key(get(array_col, i + 1))
            ),
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    packed_trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))),
        lambda _, start: shiftleft(
            F.hash(*get_trigram(start)).cast("long"), 32
        ).bitwiseOR(start),
    )
    candidates = transform(
        find_duplicates("hashed", lambda x: shiftright(x, 32)), unpack_trigram
    )
    repeated_positions = transform(
        find_duplicates("suspects", lambda x: x.words),
        lambda x: sequence(x.start, x.start + 2),
    )
    return (
        df.withColumn("hashed", sort_array(packed_trigrams))
        .withColumn("suspects", sort_array(candidates))
        .withColumn(
            "n_repeat_words",
            size(array_distinct(flatten(repeated_positions))).cast("long"),
        )
    )
