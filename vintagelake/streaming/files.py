"""Ingest observation files into bronze exactly once per distinct file version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.text import clean, content_hash
from vintagelake.plans.datasets import OBSERVATIONS, is_observation_file
from vintagelake.sources import delimited
from vintagelake.sources.inputs import OBJECT_KEY, SERVED_FILES_SCHEMA
from vintagelake.sources.tables import Lake
from vintagelake.streaming.inbox import FILES_PER_BATCH, run_available_now, read_inbox

OBSERVATION_LINES_TABLE = "bronze.observation_lines"

_VERSION_KEY = [*OBJECT_KEY, "content_hash"]


def follow_downloads(
    lake: Lake, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Append the lines of each new file version and return the full bronze table.

    Duplicates can arrive arbitrarily late, so there is no watermark. The deduplication state holds
    only each version's key, not its content. The file sink commits each batch exactly once.
    """
    versions_df = (
        read_inbox(lake.spark, inbox, SERVED_FILES_SCHEMA, files_per_batch)
        .filter(is_observation_file() & F.col("content").isNotNull())
        .withColumn("content_hash", content_hash("content"))
        .withColumn("source_file", F.col("_metadata.file_path"))
        .dropDuplicates(_VERSION_KEY)
    )
    lines_df = delimited.named_rows(versions_df, OBSERVATIONS.raw_columns)
    output_path = lake.location(OBSERVATION_LINES_TABLE)
    run_available_now(
        lines_df.writeStream.format("parquet").option("path", output_path),
        lake,
        "observation_lines",
    )
    return lake.spark.read.schema(lines_df.schema).parquet(output_path)


def count_by_version(lines_df: DataFrame) -> DataFrame:
    """Count bronze rows and distinct series per file version."""
    return lines_df.groupBy(*_VERSION_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(clean(F.col("series_id"))).alias("series_count"),
    )
