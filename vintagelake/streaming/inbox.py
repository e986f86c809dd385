"""Helpers for streaming from inbox directories and replaying stored tables into them."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vintagelake.errors import DataError
from vintagelake.functions.times import instant_of
from vintagelake.sources.tables import Lake

FILES_PER_BATCH = 10_000


def read_inbox(
    spark: SparkSession, inbox: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(inbox)


def run_available_now(writer: DataStreamWriter, lake: Lake, job_name: str) -> None:
    """Process all data available since the job's last checkpoint, then stop."""
    writer = writer.option("checkpointLocation", lake.location(f"progress.{job_name}"))
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], None],
    lake: Lake,
    job_name: str,
) -> None:
    """Like ``run_available_now``, but pass each batch to ``handler``, which must be idempotent.

    Spark wraps handler errors in ``StreamingQueryException``, so a ``DataError`` raised by
    ``handler`` is captured and re-raised directly.
    """
    data_errors = []

    def handle_batch(batch_df: DataFrame, _: int) -> None:
        try:
            handler(batch_df)
        except DataError as data_error:
            data_errors.append(data_error)
            raise

    try:
        run_available_now(
            stream_df.writeStream.foreachBatch(handle_batch), lake, job_name
        )
    except StreamingQueryException as query_error:
        if data_errors:
            raise data_errors[0] from query_error
        raise


def deliver(rows: DataFrame, inbox: str) -> None:
    """Append rows to an inbox as new Parquet files."""
    rows.write.mode("append").parquet(inbox)


def split_by_time(
    rows: DataFrame, time_col: str, num_splits: int = 2
) -> list[DataFrame]:
    """Split ``rows`` into ``num_splits`` equal time ranges for incremental delivery."""
    micros = F.unix_micros(time_col)
    min_micros, max_micros = rows.agg(F.min(micros), F.max(micros)).first()
    if min_micros is None:
        return [rows]
    bounds = sorted(
        {
            min_micros + (max_micros + 1 - min_micros) * i // num_splits
            for i in range(num_splits + 1)
        }
    )
    return [
        rows.filter(
            (F.col(time_col) >= instant_of(start)) & (F.col(time_col) < instant_of(end))
        )
        for start, end in pairwise(bounds)
    ]
