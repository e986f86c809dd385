"""Direct reads of files that share a schema, using Spark's built-in readers.

Useful for inspecting a single raw version or loading one publisher's files without a manifest.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.operators.cleaning import normalize_columns
from vintagelake.sources.delimited import TAB
from vintagelake.sources.inputs import DOWNLOAD_KEY


def read_delimited(spark: SparkSession, path: str, delimiter: str = TAB) -> DataFrame:
    """Read delimited text with a header as strings, normalizing column names and adding lineage."""
    df = spark.read.csv(path, sep=delimiter, header=True, quote="")
    return normalize_columns(with_lineage(df))


def read_json_records(
    spark: SparkSession, path: str, fields: Mapping[str, str], array_field: str = "data"
) -> DataFrame:
    """Read multiline JSON into one row per ``array_field`` element, with lineage columns.

    ``fields`` maps JSON field names to Spark types. Column names are normalized, and values that
    cannot be cast become null.
    """
    documents = spark.read.json(path, f"`{array_field}` array<variant>", multiLine=True)
    records = with_lineage(documents).withColumn(
        "record", F.explode(f"`{array_field}`")
    )
    typed_columns = (
        F.try_variant_get("record", f"$['{name}']", data_type).alias(name)
        for name, data_type in fields.items()
    )
    return normalize_columns(
        records.select(*typed_columns, "source_object", "source_file")
    )


def read_mirror(
    spark: SparkSession, mirror_dir: str, source_name: str, run_ts: datetime
) -> DataFrame:
    """Read a mirror of a source's directory as that source's downloads at ``run_ts``.

    Spark's file listing skips empty files and names that start with "." or "_".
    """
    files = with_lineage(spark.read.format("binaryFile").load(mirror_dir))
    downloads = files.withColumns(
        {"source_name": F.lit(source_name), "run_ts": F.lit(run_ts)}
    )
    return downloads.select(*DOWNLOAD_KEY, "content")


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the source file name and path to each row of a file scan."""
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("source_object"),
        F.col("_metadata.file_path").alias("source_file"),
    )
