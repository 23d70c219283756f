"""Compute and apply the changes between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tillhouse.contracts import TableContract
from tillhouse.operators.joins import join_on_keys
from tillhouse.operators.versions import LOAD_ORDER, non_key_columns

# Tombstone flag: marks a change that deletes its key.
DELETED = "_deleted"


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes; ``changes`` has one row per key and a ``DELETED`` flag."""
    unchanged = join_on_keys(target, changes.select(*key), key, "left_anti")
    return unchanged.unionByName(changes.filter(~col(DELETED)).drop(DELETED))


def diff(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changed rows, with a ``change_type`` of insert, update or delete.

    Deletes carry the old values; inserts and updates carry the new ones.
    """
    before, after = col("_old"), col("_new")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        _join_old_and_new(old, new, key, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *key,
            coalesce(after, before).alias("_row"),
            change_type.alias("change_type")
        )
        .select(*key, "_row.*", "change_type")
        .select(*new.columns, "change_type")
    )


def get_rows_to_upsert(
    existing: DataFrame, incoming: DataFrame, contract: TableContract
) -> DataFrame:
    """Return the ``incoming`` current rows that are new or from a later load than the existing row.

    ``merge_action`` is insert for a new key, update if a business value differs, else unchanged.
    Loads are merged in full, so a row from the same load as the existing row is a skipped replay.
    """

    def select_fields(struct_name: str, names: Sequence[str]) -> Column:
        return struct(*[col(struct_name)[name] for name in names])

    key = contract.exact_key
    value_columns = non_key_columns(contract)
    is_new = col("_old").isNull()
    action = (
        when(is_new, "insert")
        .when(
            select_fields("_old", value_columns)
            == select_fields("_new", value_columns),
            "unchanged",
        )
        .otherwise("update")
    )
    matched = join_on_keys(existing, incoming.select(*key), key, "left_semi")
    return (
        _join_old_and_new(matched, incoming, key, "left")
        .filter(
            is_new
            | (select_fields("_new", LOAD_ORDER) > select_fields("_old", LOAD_ORDER))
        )
        .select(*key, "_new.*", action.alias("merge_action"))
        .select(*incoming.columns, "merge_action")
    )


def _join_old_and_new(
    old: DataFrame, new: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    values = struct(*[name for name in new.columns if name not in key])
    return join_on_keys(
        new.select(*key, values.alias("_new")),
        old.select(*key, values.alias("_old")),
        key,
        how,
    )
