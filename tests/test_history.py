"""Tests for SCD Type 1, SCD Type 2 and CDC history tables across incremental runs."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    day,
    read_files,
    make_df,
    collect_sorted_rows,
)
from vintagelake import Lake
from vintagelake.errors import InvalidKeysError, SchemaError, SnapshotError
from vintagelake.operators.history import HistorySpec, pack, unpack_snapshots
from vintagelake.sources.history_tables import CdcHistoryTable, Scd2Table, Scd1Table

SCHEMA = "version int, key string, value double, note string"
SPEC = HistorySpec(keys=("key",), tracked=("value", "note"), version="version")
SNAPSHOTS = [
    [(1, "A", 1.5, None), (1, "B", 2.0, None), (1, "C", 3.0, None)],
    [(2, "A", 1.7, None), (2, "B", 2.0, "R"), (2, "D", 4.0, None)],
    [(4, "A", 1.7, None), (4, "B", 2.0, "R"), (4, "C", 3.0, None)],
]
HISTORY = [
    ("A", 1.5, None, 1, 2),
    ("A", 1.7, None, 2, None),
    ("B", 2.0, None, 1, 2),
    ("B", 2.0, "R", 2, None),
    ("C", 3.0, None, 1, 2),
    ("C", 3.0, None, 4, None),
    ("D", 4.0, None, 2, 4),
]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    table = Scd2Table(
        Lake(spark, str(tmp_path_factory.mktemp("lake"))).table("history"), SPEC
    )
    for snapshot in SNAPSHOTS:
        table.apply(make_df(spark, SCHEMA, snapshot))
    return table


def test_scd2_tracks_updates_deletes_and_reinserts(history):
    assert_same_rows(history.read(), HISTORY)
    assert_same_rows(history.current().select("key"), [("A",), ("B",), ("C",)])


def test_as_of_returns_latest_snapshot_at_or_before_version(history):
    for version in (2, 3):
        as_of_df = history.as_of(F.lit(version)).drop("start_at", "end_at")
        assert_same_rows(as_of_df, [row[1:] for row in SNAPSHOTS[1]])


def test_changes_at_returns_opened_and_closed_versions(history):
    changes_df = history.changes_at(F.lit(4)).select("key", "action")
    assert collect_sorted_rows(changes_df) == [("C", "open"), ("D", "close")]


def test_replay_writes_nothing(spark, history):
    files_before = read_files(history.table.uri)
    history.apply(make_df(spark, SCHEMA, SNAPSHOTS[0] + SNAPSHOTS[2]))
    assert read_files(history.table.uri) == files_before


@pytest.mark.parametrize(
    ("rows", "error"),
    [
        ([], SnapshotError),
        ([(3, "A", 1.0, None), (5, "A", 1.0, None)], SnapshotError),
        ([(5, "A", 1.7, None)] * 2, InvalidKeysError),
        ([(5, None, 1.0, None)], InvalidKeysError),
        ([(None, "A", 1.0, None)], InvalidKeysError),
    ],
    ids=["empty", "older", "repeated key", "null key", "null version"],
)
def test_rejected_snapshot_leaves_history_unchanged(spark, history, rows, error):
    with pytest.raises(error):
        history.apply(make_df(spark, SCHEMA, rows))
    assert_same_rows(history.read(), HISTORY)


def test_snapshot_missing_tracked_column_raises(spark, history):
    with pytest.raises(SchemaError, match="note"):
        history.apply(make_df(spark, SCHEMA, SNAPSHOTS[2]).drop("note"))


def test_untracked_column_is_updated_without_new_version(spark, lake):
    table = Scd2Table(lake.table("history"), replace(SPEC, tracked=("value",)))
    table.apply(make_df(spark, SCHEMA, sum(SNAPSHOTS, [])))
    assert collect_sorted_rows(table.read().filter("key = 'B'")) == [
        ("B", 2.0, "R", 1, None)
    ]


def test_high_frequency_feeds_are_versioned_independently_across_batches(spark, lake):
    rng, rows, expected = random.Random(3), [], []
    for feed in "xy":
        open_versions = {}
        for snapshot_ts in sorted(
            day(1 + minute / 1440) for minute in rng.sample(range(300), 40)
        ):
            snapshot = {
                key: rng.choice([1, 1, 1, None]) for key in rng.sample("abcde", 4)
            }
            rows += [(feed, snapshot_ts, *item) for item in snapshot.items()]
            for item in open_versions.keys() - snapshot.items():
                expected.append((feed, *item, open_versions.pop(item), snapshot_ts))
            open_versions = dict.fromkeys(snapshot.items(), snapshot_ts) | open_versions
        expected += [
            (feed, *item, start_at, None) for item, start_at in open_versions.items()
        ]

    snapshots_df = make_df(
        spark, "feed string, at timestamp, key string, value int", rows
    )
    spec = HistorySpec(("key",), ("value",), "at", scope=("feed",))
    table = Scd2Table(lake.table("history"), spec)
    table.apply(snapshots_df.filter((F.col("at") < day(1.1)) | (F.col("feed") == "x")))
    table.apply(snapshots_df)
    assert_same_rows(table.read(), expected)


def test_pack_deduplicates_rows_and_round_trips(spark):
    rows = [
        *sum(SNAPSHOTS, []),
        SNAPSHOTS[0][0],
        (None, "A", 1.5, None),
        (1, None, None, None),
    ]
    snapshots_df = make_df(spark, SCHEMA, rows)
    packed_df = pack(snapshots_df, "version")
    assert_same_rows(packed_df.drop("version"), {row[1:] for row in rows})
    assert_same_rows(
        unpack_snapshots(packed_df, "version").select(*snapshots_df.columns), rows
    )


@pytest.mark.parametrize("batches", [[3], [1, 3], [2, 3, 3]], ids=str)
def test_packed_snapshots_produce_same_history_with_overlapping_batches(
    spark, lake, batches
):
    table = Scd2Table(lake.table("history"), SPEC)
    for num_snapshots in batches:
        table.apply(
            pack(make_df(spark, SCHEMA, sum(SNAPSHOTS[:num_snapshots], [])), "version")
        )
    assert_same_rows(table.read(), HISTORY)


def test_packed_snapshots_do_not_close_versions_in_other_scopes(spark, lake):
    table = Scd2Table(lake.table("history"), SPEC.per("feed"))
    packed_df = pack(make_df(spark, SCHEMA, sum(SNAPSHOTS, [])), "version")
    for feed in "xy":
        table.apply(packed_df.select(F.lit(feed).alias("feed"), "*"))
    assert_same_rows(table.read(), [(feed, *row) for feed in "xy" for row in HISTORY])


@pytest.mark.parametrize(
    "rows",
    [[(5, "A", 1.7, None)] * 2, [(5, None, 1.0, None)], [(None, "A", 1.0, None)]],
    ids=["repeated key", "null key", "null version"],
)
def test_packed_snapshots_with_invalid_keys_are_rejected(spark, history, rows):
    with pytest.raises(InvalidKeysError):
        history.apply(pack(make_df(spark, SCHEMA, rows), "version"))
    assert_same_rows(history.read(), HISTORY)


def test_scd1_handles_out_of_order_snapshots(spark, lake):
    table = Scd1Table(lake.table("last_known"), SPEC)
    for rows in (SNAPSHOTS[2] + SNAPSHOTS[1], SNAPSHOTS[1] + SNAPSHOTS[0]):
        table.apply(make_df(spark, SCHEMA, rows))
    assert collect_sorted_rows(table.read()) == [
        ("A", 1.7, None, 1, 4, False),
        ("B", 2.0, "R", 1, 4, False),
        ("C", 3.0, None, 1, 4, False),
        ("D", 4.0, None, 2, 2, True),
    ]


def test_missing_key_stays_current_when_deletes_are_disabled(spark, lake):
    table = Scd2Table(lake.table("history"), replace(SPEC, deletes=False))
    for rows in (SNAPSHOTS[0] + SNAPSHOTS[1], SNAPSHOTS[2]):
        table.apply(make_df(spark, SCHEMA, rows))
    open_versions = [("C", 3.0, None, 1, None), ("D", 4.0, None, 2, None)]
    assert_same_rows(table.read(), HISTORY[:4] + open_versions)


def test_cdc_handles_late_and_duplicate_records(spark, lake):
    spec = replace(SPEC, tracked=("value",))
    is_delete = F.col("note") == "gone"
    table = CdcHistoryTable(lake.table("history"), spec, is_delete)
    first_batch = [
        (1, "A", 1.0, None),
        (5, "A", 1.0, None),
        (1, "B", 2.0, None),
        (None, "B", 9.0, None),
    ]
    late_batch = [(3, "A", 7.0, "gone"), (4, "A", 8.0, "gone"), first_batch[0]]
    expected = [("A", 1.0, 1, 3), ("A", 1.0, 5, None), ("B", 2.0, 1, None)]
    table.apply(make_df(spark, SCHEMA, first_batch))
    for _ in range(2):
        assert (
            collect_sorted_rows(table.apply(make_df(spark, SCHEMA, late_batch)))
            == expected
        )
