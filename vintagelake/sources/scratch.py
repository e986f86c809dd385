"""Scratch storage in the cluster's shared checkpoint directory.

Lineage is only truncated using shared storage, so a job survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vintagelake.errors import ConfigError
from vintagelake.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ConfigError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vintagelake-"))
    return sc.getCheckpointDir()


def make_unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a path under the scratch directory that is unique across runs."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that plans can reuse it without recomputing it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    # Assign new expression IDs so the result can be joined with the plan it was derived from.
    return df.toDF(*df.columns).checkpoint()


class StagingArea(Folder):
    """A temporary directory for a job's intermediate tables, deleted when the ``with`` block exits.

    Unlike a checkpoint, a staged table is columnar and supports column pruning: a step that needs
    only the keys does not read the file contents stored alongside them.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, make_unique_scratch_path(spark, "staging"))
        self._spark = spark

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Stage ``df`` as Parquet and return a DataFrame backed by the staged files."""
        path = f"{self.uri}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
