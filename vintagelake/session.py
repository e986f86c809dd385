"""Spark session configuration and concurrent submission of independent jobs.

These settings only affect performance, never results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from vintagelake.sources.folders import Folder

T = TypeVar("T")

TASK_BYTES_SETTING = "spark.vintagelake.taskBytes"

# Static settings, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode the data is small, so per-task and planning overhead dominate.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.ui.showConsoleProgress": "false",
}

# Defaults that the cluster configuration or the caller can override.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This timestamp type has Parquet statistics, so predicate pushdown can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid a sort when writing to a small number of output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Keep streaming state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Parquet compresses these tables more than 10x, so this much data on disk fills a task's memory.
_STORED_BYTES_PER_PARTITION = 64 << 20
# An observation takes about 4 bytes on disk, but over 100 in a sort or a hash table.
_DEFAULT_TASK_BYTES = 4 << 20
# Beyond this, tracking the shuffle blocks costs more than letting tasks spill.
_MAX_PARTITIONS = 200_000
_ARROW_BATCH_BYTES = 4 << 20


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on the ``spark-submit`` cluster, or locally with ``local_cores`` cores."""
    conf = dict(STARTUP_SETTINGS)
    if local_cores is not None:
        conf |= LOCAL_SETTINGS | {"spark.master": f"local[{local_cores}]"}
    conf |= settings or {}
    spark = SparkSession.builder.appName("vintagelake").config(map=conf).getOrCreate()
    _apply_default_settings(spark, PREFERRED_SETTINGS)
    if local_cores is not None:
        _apply_default_settings(
            spark, {"spark.sql.shuffle.partitions": str(local_cores)}
        )
    return spark


def tune_shuffle_partitions(
    spark: SparkSession,
    data_dir: str,
    bytes_per_partition: int = _STORED_BYTES_PER_PARTITION,
) -> None:
    """Increase shuffle partitions to fit the size of ``data_dir``, unless configured at startup.

    Adaptive query execution coalesces partitions for smaller stages, but never adds any.
    """
    key = "spark.sql.shuffle.partitions"
    num_partitions = min(
        math.ceil(Folder(spark, data_dir).size() / bytes_per_partition), _MAX_PARTITIONS
    )
    _apply_default_settings(
        spark, {key: str(max(num_partitions, int(spark.conf.get(key))))}
    )


def tune_task_size(spark: SparkSession, *locations: str) -> None:
    """Size scans and shuffles to one task per ``spark.vintagelake.taskBytes`` at ``locations``.

    Spark splits files by size on disk, so one split of a highly compressed table can hold tens of
    millions of rows. The partition counts apply for the rest of the session, including to derived
    tables. They are only ever increased, and values configured at startup are left unchanged.
    """
    total_bytes = sum(Folder(spark, location).size() for location in locations)
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    num_partitions = min(math.ceil(total_bytes / task_bytes), _MAX_PARTITIONS)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    defaults = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
    }
    for key, default in defaults.items():
        if num_partitions > int(spark.conf.get(key, None) or default):
            _apply_default_settings(spark, {key: str(num_partitions)})


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless already configured.

    A task holds several off-heap copies of each batch. When rows contain entire documents, that
    adds up to hundreds of megabytes at Spark's default limit.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, _ARROW_BATCH_BYTES)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task write to several output partitions at once, unless already configured.

    Otherwise the task first sorts its rows by partition, which requires buffering or spilling them.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, PREFERRED_SETTINGS[key])


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently, so that small ones do not queue behind a large one.

    Results are returned in the order of ``jobs``. A failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    startup_conf = spark.sparkContext.getConf()
    for key, value in settings.items():
        if not startup_conf.contains(key):
            spark.conf.set(key, value)
