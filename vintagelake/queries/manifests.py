"""Queries that merge into the manifest and report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagelake.plans import manifest, manifest_history
from vintagelake.queries.context import Inputs
from vintagelake.sources.tables import Lake


def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches of updates into the manifest, overwriting all columns of matched rows."""
    inputs = Inputs(spark, data_dir)
    return manifest.merge_batches(inputs.lake_with_manifest(), inputs.manifest_updates)


def manifest_upsert_keep_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches of updates, preserving ``first_seen_dt`` on existing rows."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_manifest()
    return manifest.merge_batches(lake, inputs.manifest_updates, keep=["first_seen_dt"])


def refused_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate object keys within an update batch, which cause the merge to reject it."""
    return manifest.refused_batch_keys(Inputs(spark, data_dir).manifest_updates)


def manifest_touch_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark feeds that returned an unchanged payload as active and update their last-seen time."""
    inputs = Inputs(spark, data_dir)
    return manifest.touch_unchanged(inputs.lake_with_manifest(), inputs.api_responses)


def manifest_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each object's file version history from the manifest and its update records."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    return manifest_history.update_history(
        lake, inputs.ingestion_manifest, inputs.manifest_updates
    )


def manifest_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects by source and status."""
    return manifest.status_counts(Inputs(spark, data_dir).ingestion_manifest)


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's tracked state for operators, with rows numbered by object name."""
    return manifest.build_report(Inputs(spark, data_dir).ingestion_manifest)
