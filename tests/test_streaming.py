"""Streaming tests for out-of-order, duplicate or incomplete input and for replayed batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_same_rows, day, read_files, make_df, run_duckdb_query
from vintagelake.errors import SnapshotError
from vintagelake.plans import manifest, silver
from vintagelake.queries.context import Inputs
from vintagelake.sources.inputs import MANIFEST_UPDATES_SCHEMA, RAW_OBSERVATIONS_SCHEMA
from vintagelake.streaming import feed_health, files, inbox, manifest_updates, snapshots


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "inbox")


def stream_out_of_order(lake, folder, df, run_stream):
    """Stream an arbitrary half of the rows, then stream the rest along with some duplicates."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(4))
    for batch_filter in (bucket < 2, bucket > 0):
        inbox.deliver(df.filter(batch_filter), folder)
        result_df = run_stream(lake, folder)
    return result_df


def test_file_versions_are_appended_once(inputs, awkward, lake, folder):
    lines_df = stream_out_of_order(
        lake, folder, inputs.served_files, files.follow_downloads
    )
    assert_same_rows(
        files.count_by_version(lines_df), brute_force.stream_bronze_files(awkward)
    )


def test_stale_updates_do_not_overwrite_newer_rows(inputs, awkward, folder):
    lake = inputs.lake_with_manifest()
    run_stream = manifest_updates.follow_updates
    merged_df = stream_out_of_order(lake, folder, inputs.manifest_updates, run_stream)
    assert_same_rows(merged_df, run_duckdb_query("stream_manifest_merge", awkward))


def test_higher_update_id_breaks_tie_after_another_writer_commits_manifest(spark, lake):
    def make_update_df(update_id: int, source_object: str):
        key = {"source_name": "a", "source_object": source_object}
        row = key | {"update_id": update_id, "source_size": update_id}
        return make_df(spark, MANIFEST_UPDATES_SCHEMA, [row | {"batch_ts": day(1)}])

    manifest_updates.merge_batch(lake, make_update_df(2, "x"))
    manifest.merge_batches(lake, make_update_df(3, "y"))
    manifest_updates.merge_batch(lake, make_update_df(1, "x"))
    assert_same_rows(manifest.read_manifest(lake).select("source_size"), [(2,), (3,)])


def test_batch_replay_does_not_double_count_responses(inputs, awkward, lake, folder):
    expected = brute_force.stream_feed_health(awkward)
    counts_df = stream_out_of_order(
        lake, folder, inputs.api_responses, feed_health.follow_responses
    )
    assert_same_rows(counts_df, expected)
    feed_health.update_counts(lake, inputs.api_responses)
    assert_same_rows(feed_health.read_counts(lake), expected)


def test_snapshot_is_applied_only_when_complete(inputs, awkward, lake, folder):
    raw_df = inputs.raw_observations
    history = silver.observation_history(lake)
    is_late = F.col("snapshot_ts") >= day(50)
    is_withheld = is_late & F.col("series_id").eqNullSafe("PRB")
    snapshots.write_snapshot_rows(raw_df.filter(~is_withheld), folder)
    snapshots.write_completion_markers(raw_df.filter(~is_late), folder)
    snapshots.follow_snapshots(lake, folder, files_per_batch=1)
    assert history.applied().count() == 3

    snapshots.write_completion_markers(raw_df.filter(is_late), folder)
    with pytest.raises(SnapshotError, match="announced rows"):
        snapshots.follow_snapshots(lake, folder)
    assert history.applied().count() == 3

    snapshots.write_snapshot_rows(raw_df.filter(is_withheld), folder)
    history_df = snapshots.follow_snapshots(lake, folder)
    assert_same_rows(history_df, run_duckdb_query("observation_history", awkward))

    files_before = read_files(lake.root)
    snapshots.apply_completed_snapshots(
        lake, folder, raw_df.select("snapshot_ts").distinct()
    )
    assert read_files(lake.root) == files_before

    late_df = make_df(
        lake.spark, RAW_OBSERVATIONS_SCHEMA, [("PRZ", "1", "Q01", "1", None, day(1))]
    )
    snapshots.deliver_snapshots(late_df, folder)
    assert_same_rows(snapshots.follow_snapshots(lake, folder), history_df)
    assert lake.table("audit.late_observations").read().first().series_id == "PRZ"
