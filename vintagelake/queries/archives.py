"""Queries on the raw archive: inventory, integrity checks and history replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagelake.plans import archive_index
from vintagelake.queries.context import Inputs
from vintagelake.sources.tables import Lake


def raw_archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived files by object and version, to find files orphaned by interrupted runs."""
    inputs = Inputs(spark, data_dir)
    return archive_index.build_inventory(
        inputs.archived_files, inputs.ingestion_manifest
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each file in the manifest exists and still matches its recorded hash."""
    inputs = Inputs(spark, data_dir)
    return archive_index.audit_files(inputs.archived_files, inputs.ingestion_manifest)


def replay_archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each source's observation history from the archive, with file lineage per row."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    return archive_index.replay_history(
        lake, inputs.archived_files, inputs.ingestion_manifest
    )
