"""Tests for merge operators and parity checks between two DataFrames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from vintagelake.errors import InvalidKeysError, SchemaError
from vintagelake.operators import merge, parity

SCHEMA = "key string, born int, value int"


@pytest.fixture(scope="module")
def target(spark):
    return make_df(spark, SCHEMA, [("a", 1, 10), ("b", None, 20), ("c", 3, 30)])


@pytest.fixture(scope="module")
def updates(spark):
    return make_df(spark, SCHEMA, [("a", 7, None), ("b", 8, 21), ("d", 9, 40)])


def test_upsert_replaces_matched_rows_even_with_nulls(target, updates):
    merged_df = merge.upsert(target, updates, ["key"])
    assert collect_sorted_rows(merged_df) == [
        ("a", 7, None),
        ("b", 8, 21),
        ("c", 3, 30),
        ("d", 9, 40),
    ]


def test_upsert_preserves_keep_columns_even_when_null(target, updates):
    merged_df = merge.upsert(target, updates, ["key"], keep=["born"])
    assert collect_sorted_rows(merged_df) == [
        ("a", 1, None),
        ("b", None, 21),
        ("c", 3, 30),
        ("d", 9, 40),
    ]


@pytest.mark.parametrize("keys", [["a", "a"], [None]])
def test_upsert_rejects_duplicate_or_null_keys(spark, target, keys):
    with pytest.raises(InvalidKeysError, match="row_count"):
        merge.upsert(
            target, make_df(spark, SCHEMA, [{"key": key} for key in keys]), ["key"]
        )


def test_upsert_latest_keeps_latest_row_from_either_side(target, updates):
    expected = [("a", 1, 10), ("b", 8, 21), ("c", 3, 30), ("d", 9, 40)]
    for existing_df, incoming_df in (
        (target, updates.union(updates)),
        (updates, target),
    ):
        assert (
            collect_sorted_rows(
                merge.upsert_latest(existing_df, incoming_df, ["key"], ["value"])
            )
            == expected
        )


def test_update_uses_original_values_and_skips_null_conditions(target):
    assignments = {"born": F.col("value"), "value": F.col("born")}
    updated_df = merge.update_where(target, F.col("born") < 2, assignments)
    assert collect_sorted_rows(updated_df) == [
        ("a", 10, 1),
        ("b", None, 20),
        ("c", 3, 30),
    ]


def test_applying_detected_changes_syncs_target_idempotently(spark, target):
    source_df = make_df(
        spark, SCHEMA, [("a", 1, None), ("b", None, 20), ("d", None, None)]
    )
    changes_df = merge.find_changes(target, source_df, ["key"])
    actions = dict(changes_df.select("key", "action").collect())
    assert actions == {"a": "update", "c": "delete", "d": "insert"}
    merged_df = merge.apply_changes(target, changes_df, ["key"])
    assert_same_rows(merged_df, source_df)
    assert_same_rows(merge.apply_changes(merged_df, changes_df, ["key"]), source_df)


@pytest.mark.parametrize(
    ("primary", "alternate", "left_over"),
    [
        ([("a", 0.1 + 0.2), (None, None)], [(None, None), ("a", 0.3)], (0, 0)),
        ([("a", 1.0)] * 3, [("a", 1.0), ("b", 1.0)], (2, 1)),
        ([("a", 1.0), ("b", 1e308)], [("a", 1.00001), ("b", float("inf"))], (2, 2)),
        (
            [("a", 1.0), ("a", 1 + 8e-10)],
            [("a", 1 + 16e-10), ("a", 1 + 24e-10)],
            (2, 2),
        ),
        ([], [], (0, 0)),
    ],
    ids=["rounding", "repeats", "real differences", "small steps that add up", "empty"],
)
def test_parity_compares_multisets_by_column_position(
    spark, primary, alternate, left_over
):
    comparison_df = parity.compare(
        make_df(spark, "key string, value double", primary),
        make_df(spark, "name string, figure double", alternate),
    )
    status = "FAIL" if any(left_over) else "PASS"
    assert collect_sorted_rows(comparison_df) == [
        (len(primary), len(alternate), *left_over, status)
    ]


def test_parity_rejects_mismatched_column_counts(target):
    with pytest.raises(SchemaError):
        parity.compare(target, target.drop("born"))
