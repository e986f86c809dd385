"""Upserts and other keyed table changes. Operators return the new state without writing it.

The target is only anti-joined with the changed keys, so a small change does not shuffle it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.operators.cleaning import deduplicate_by_key
from vintagelake.operators.quality import require_unique_keys


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Update matched rows and insert the rest; fail if the updates have null or duplicate keys.

    On a match, the ``keep`` columns retain the target's value and all others take the update's.
    Null values get no special treatment on either side.
    """
    keys = list(keys)
    updates_df = require_unique_keys(
        updates_df.select(*target_df.columns), keys, "the updates"
    )
    unchanged_df = target_df.join(updates_df.select(*keys), keys, "left_anti")
    if keep:
        preserved = F.col("_kept")
        joined_df = updates_df.join(
            target_df.select(*keys, F.struct(*keep).alias("_kept")), keys, "left"
        )
        updates_df = joined_df.withColumns(
            {
                name: F.when(preserved.isNotNull(), preserved[name]).otherwise(
                    F.col(name)
                )
                for name in keep
            }
        ).drop("_kept")
    return unchanged_df.unionByName(updates_df).select(*target_df.columns)


def upsert_latest(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Keep the latest row per key by ``order_by``, across both the target and the updates.

    Idempotent and order-independent: updates may have duplicate keys, arrive late or be replayed.
    """
    keys = list(keys)
    changed_keys_df = updates_df.select(*keys).distinct()
    candidates_df = target_df.join(changed_keys_df, keys, "left_semi").unionByName(
        updates_df.select(*target_df.columns)
    )
    latest_df = deduplicate_by_key(candidates_df, keys, order_by)
    return (
        target_df.join(changed_keys_df, keys, "left_anti")
        .unionByName(latest_df)
        .select(*target_df.columns)
    )


def update_where(
    target_df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows that match ``condition``; every expression sees the old values."""
    return target_df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def find_changes(
    current_df: DataFrame, desired_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two table states into one ``insert``, ``update`` or ``delete`` per changed key.

    Each row has the keys, the ``action``, the values from ``desired_df`` (null for a delete) and a
    ``previous`` struct of the values from ``current_df`` (null for an insert).
    """
    keys = list(keys)
    values = F.struct(*(name for name in current_df.columns if name not in keys))
    old_values = F.col("previous")
    new_values = F.col("following")
    action = F.when(old_values.isNull(), "insert").when(new_values.isNull(), "delete")
    return (
        current_df.select(*keys, values.alias("previous"))
        .join(desired_df.select(*keys, values.alias("following")), keys, "full")
        .filter(~old_values.eqNullSafe(new_values))
        .select(
            *keys, action.otherwise("update").alias("action"), "following.*", "previous"
        )
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the output of ``find_changes`` to ``target_df``. The operation is idempotent."""
    unchanged_df = target_df.join(changes_df.select(*keys), list(keys), "left_anti")
    upserts_df = changes_df.filter(F.col("action") != "delete").select(
        *target_df.columns
    )
    return unchanged_df.unionByName(upserts_df).select(*target_df.columns)
