"""Tests for ingestion into a persistent lake: landed files, reruns, interruptions and late data.

All listings, files and payloads are synthetic.
"""

from __future__ import annotations

import hashlib
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    local_path,
    collect_sorted_rows,
)
from vintagelake.plans import manifest
from vintagelake.queries import ingestion
from vintagelake.queries.context import Inputs
from vintagelake.sources.inputs import SERVED_FILES_SCHEMA

PAGES_SCHEMA = "source_name string, run_ts timestamp, base_url string, html string"


def make_pages_and_downloads(spark, runs):
    """Build the listing page and download DataFrames for the given runs.

    ``runs`` has the form ``{(source, run_ts): {name: (hour, content)}}``. Every listed size is 3.
    """
    pages, downloads = [], []
    for (source, run_ts), files in runs.items():
        entries = (
            f"1/1/2025 {hour}:00 AM 3 <a>{name}</a>"
            for name, (hour, _) in files.items()
        )
        pages.append((source, run_ts, "https://a.example/", "<br>".join(entries)))
        downloads += [
            (source, name, run_ts, content) for name, (_, content) in files.items()
        ]
    return make_df(spark, PAGES_SCHEMA, pages), make_df(
        spark, SERVED_FILES_SCHEMA, downloads
    )


def tracked(source, name, status="active"):
    return {
        "source_name": source,
        "source_object": name,
        "source_modified_dt": day(1) + timedelta(hours=1),
        "source_size": 3,
        "content_hash": hashlib.sha256(b"old").hexdigest(),
        "status": status,
        **dict.fromkeys(["first_seen_dt", "last_seen_dt", "ingested_dt"], day(1)),
    }


def raw_path(name, day_of_month):
    return f"a/inbound/{name}/v=202501{day_of_month:02d}T000000000000/{name}"


def count_manifest_commits(lake):
    return len(
        list(local_path(lake.location(manifest.MANIFEST)).glob("*/_commit.json"))
    )


def test_run_outcomes_for_large_backlog_use_bounded_number_of_spark_jobs(
    spark, data_root, tmp_path
):
    tables = {"listing_pages": "backlog_pages", "served_files": "backlog_files"}
    for name, source_table in (
        tables | {"ingestion_manifest": "ingestion_manifest"}
    ).items():
        (tmp_path / f"{name}.parquet").symlink_to(
            f"{data_root}/sf0.001/{source_table}.parquet"
        )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "verdicts")
    outcomes = collect_sorted_rows(
        ingestion.directory_run_outcomes(spark, str(tmp_path))
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("verdicts")) < 20 < len(outcomes)
    assert_same_rows(outcomes, brute_force.directory_run_outcomes(tmp_path))


@pytest.mark.parametrize("keep", [[], ["first_seen_dt"]])
def test_incremental_merge_with_replayed_batches_matches_single_merge(
    spark, awkward, keep
):
    inputs = Inputs(spark, awkward)
    updates_df = inputs.manifest_updates
    lake = inputs.lake_with_manifest()
    manifest.merge_batches(lake, updates_df.filter(F.col("batch_ts") < day(5)), keep)
    assert_same_rows(
        manifest.merge_batches(lake, updates_df, keep),
        manifest.merge_batches(inputs.lake_with_manifest(), updates_df, keep),
    )
    assert not lake.table("audit.refused_batch_keys").read().isEmpty()
