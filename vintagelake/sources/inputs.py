"""Input table schemas and readers. Each table is a Parquet file or directory in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagelake.session import tune_task_size
from vintagelake.sources.folders import Folder

# Streaming reads require an explicit schema. Batch reads infer it from the files instead, so that
# a missing column is detected rather than filled with nulls.
RAW_OBSERVATIONS_SCHEMA = (
    "series_id string, year string, period string, value string, footnote_codes string, "
    "snapshot_ts timestamp"
)
SERVED_FILES_SCHEMA = (
    "source_name string, source_object string, run_ts timestamp, content binary"
)
API_RESPONSES_SCHEMA = (
    "response_id bigint, source_name string, source_object string, source_url string, "
    "fetched_at timestamp, body string"
)
MANIFEST_SCHEMA = (
    "source_name string, source_object string, source_url string, source_modified_dt timestamp, "
    "source_size bigint, content_hash string, volume_path string, status string, "
    "first_seen_dt timestamp, last_seen_dt timestamp, ingested_dt timestamp, landing_dir string"
)
MANIFEST_UPDATES_SCHEMA = f"update_id bigint, {MANIFEST_SCHEMA}, batch_ts timestamp"
MANIFEST_COLUMNS = [column.split()[0] for column in MANIFEST_SCHEMA.split(",")]

# Key columns for a tracked file or feed, and for a single download of it.
OBJECT_KEY = ["source_name", "source_object"]
DOWNLOAD_KEY = [*OBJECT_KEY, "run_ts"]


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_dense_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a highly compressed input table (a few bytes per row) and tune the task size for it."""
    df = read_input(spark, data_dir, name)
    tune_task_size(spark, f"{data_dir}/{name}.parquet")
    return df


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table ``name`` exists in ``data_dir``."""
    return Folder(spark, data_dir).holds(f"{name}.parquet")
