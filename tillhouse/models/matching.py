"""Entity resolution: find customer ids that probably belong to the same person."""

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    translate,
    xxhash64,
)

from tillhouse.contracts.retail import CUSTOMERS
from tillhouse.functions.parsing import parse_date
from tillhouse.functions.text import valid_email_or_null, valid_phone_or_null
from tillhouse.operators.components import connected_components, build_star_edges
from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.similarity import Rule, find_similar_groups
from tillhouse.operators.versions import typed_columns
from tillhouse.plans.star import Source, open_store
from tillhouse.session import checkpointed

# No single field is enough: names are not unique, and a household or shop shares both a phone and
# an email. Fuzzy email matches require equal digits, which distinguish people with the same name.
MATCH_RULES = {
    "same email, similar name": Rule(same=("email",), near=("name",)),
    "same email and birth date, similar phone": Rule(
        same=("email", "born"), near=("phone",)
    ),
    "same phone, similar name": Rule(same=("phone",), near=("name",)),
    "same birth date, similar phone and name": Rule(
        same=("born",), near=("phone", "name")
    ),
    "same birth date, similar name and email": Rule(
        same=("born", "email_digits"), near=("name", "email")
    ),
    "similar phone, name and email": Rule(
        same=("email_digits",), near=("phone", "name", "email")
    ),
}

# Looser rules apply to records that share a customer id.
_SAME_ID_RULES = {
    "same id, similar name": Rule(same=("cstmr_id",), near=("name",)),
    "same id and birth date": Rule(same=("cstmr_id", "born")),
}
_RULES = MATCH_RULES | _SAME_ID_RULES

# Two names that are each one typo from a third are at most this many edits apart.
MAX_NAME_EDIT_DISTANCE = 4

# Maps lowercase accented Latin letters to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x250))
    if (plain := unicodedata.normalize("NFD", letter)[0]).isascii() and letter.islower()
}


def match_similar_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Match all staged and delivered customers, including old versions, by ``MATCH_RULES``."""
    store = open_store(spark, source)
    staged = store.staged(CUSTOMERS)
    delivered = store.delivered(CUSTOMERS)
    return match_customers(staged.unionByName(delivered, allowMissingColumns=True))


def match_customers(customers: DataFrame) -> DataFrame:
    """Return one row for each customer id that matches another, directly or transitively.

    ``person_id`` is the minimum id in the cluster and ``person_ids`` is the number of ids in it.
    ``matched_by`` lists the rules this id satisfied, so that the match can be reviewed.

    Matches link *identities* (an id with one name and birth date), so an id shared by two people
    does not merge them; it is assigned to the person with most of its records. A cluster that still
    has both dissimilar names and conflicting birth dates keeps only its name-based matches.
    """
    records = customers.select(
        *typed_columns(CUSTOMERS, ["cstmr_id"]),
        normalize_name(col("cstmr_name")).alias("name"),
        normalize_email(col("cstmr_email")).alias("email"),
        normalize_phone(col("cstmr_tel")).alias("phone"),
        parse_date(col("cstmr_birthdate"), CUSTOMERS.date_formats).alias("born"),
    )
    records = checkpointed(records.dropna(subset=["cstmr_id"]).distinct())
    identity = struct("cstmr_id", xxhash64("name", "born").alias("variant"))
    email_digits = regexp_replace("email", "[^0-9]+", "")
    records = records.withColumns({"identity": identity, "email_digits": email_digits})
    groups = checkpointed(find_similar_groups(records, "identity", _RULES))
    clustered = _with_person(records, groups)
    if not (
        conflicts := checkpointed(_find_conflicting_identities(clustered))
    ).isEmpty():
        is_name_rule = col("rule").isin(
            [name for name, rule in _RULES.items() if "name" in rule.near]
        )
        non_name_groups = groups.filter(~is_name_rule).join(
            conflicts, "identity", "left_anti"
        )
        groups = checkpointed(groups.filter(is_name_rule).unionByName(non_name_groups))
        clustered = _with_person(records, groups)
    return _resolve_matched_ids(
        clustered, groups.filter(col("rule").isin(*MATCH_RULES))
    )


def _with_person(records: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``person``, the minimum identity in each record's connected component."""
    roots = connected_components(
        build_star_edges(groups, ["rule", "block"], "identity")
    )
    joined = records.join(
        roots.withColumnRenamed("node", "identity"), "identity", "left"
    )
    person = coalesce("root", "identity").alias("person")
    return checkpointed(joined.select("cstmr_id", "identity", "name", "born", person))


def _find_conflicting_identities(clustered: DataFrame) -> DataFrame:
    """Return the identities in clusters with both multiple birth dates and dissimilar names."""
    birth_date_conflicts = (
        clustered.groupBy("person")
        .agg(
            F.min("name").alias("first_name"),
            (F.min("born") < F.max("born")).alias("reborn"),
        )
        .filter("reborn")
    )
    is_dissimilar = levenshtein("name", "first_name", MAX_NAME_EDIT_DISTANCE) < 0
    conflicts = (
        join_on_keys(clustered, birth_date_conflicts, ["person"])
        .filter(is_dissimilar)
        .select("person")
        .distinct()
    )
    return join_on_keys(clustered, conflicts, ["person"]).select("identity")


def _resolve_matched_ids(clustered: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each id to one person and return the ids that share a person with another id."""
    members = groups.withColumn("cstmr_id", col("identity.cstmr_id"))
    blocks = members.groupBy("block").agg(
        (F.min("cstmr_id") < F.max("cstmr_id")).alias("across")
    )
    matched_rules = (
        join_on_keys(members, blocks.filter("across"), ["block"])
        .groupBy("identity")
        .agg(collect_set("rule").alias("rules"))
    )
    rules = sort_array(array_distinct(flatten(collect_set("rules"))))
    assignments = (
        join_on_keys(clustered, matched_rules, ["identity"], "left")
        .groupBy("cstmr_id", "person")
        .agg(count("*").alias("records"), rules.alias("matched_by"))
        .groupBy("cstmr_id")
        .agg(F.max(struct("records", "matched_by", "person")).alias("best"))
        .select("cstmr_id", "best.person", "best.matched_by")
    )
    assignments = checkpointed(assignments.filter(size("matched_by") > 0))
    cluster_sizes = assignments.groupBy("person").agg(
        F.min("cstmr_id").alias("person_id"), count("*").alias("person_ids")
    )
    matched = join_on_keys(
        assignments, cluster_sizes.filter(col("person_ids") > 1), ["person"]
    )
    return matched.select("cstmr_id", "person_id", "person_ids", "matched_by")


def normalize_name(name: Column) -> Column:
    """Lowercase the name, strip accents and punctuation, and sort its words."""
    words = regexp_extract_all(
        _strip_accents(lower(name)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return nullif(array_join(sort_array(words), " "), lit(""))


def normalize_email(email: Column) -> Column:
    """Replace `` at `` with @ and strip accents, spaces and any ``+tag`` from the address."""
    cleaned = regexp_replace(
        replace(email, lit(" at "), lit("@")), r"\+[^@]*+(?=@)|\p{Z}", ""
    )
    return _strip_accents(valid_email_or_null(cleaned))


def normalize_phone(phone: Column) -> Column:
    """Return the number's digits without any extension or international ``+`` or ``00`` prefix."""
    number = valid_phone_or_null(regexp_replace(phone, r"(?is)(?:x|ext).*", ""))
    return regexp_replace(number, r"\A00|\+", "")


def _strip_accents(text: Column) -> Column:
    return translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
