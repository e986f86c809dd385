"""Tests for session setup. Library defaults must never override the cluster's configuration."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark import SparkConf

from vintagelake.errors import ConfigError
from vintagelake.session import (
    limit_arrow_batch_size,
    run_concurrently,
    tune_shuffle_partitions,
)
from vintagelake.sources import scratch

PARTITIONS = "spark.sql.shuffle.partitions"


def test_explicit_config_overrides_library_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


def test_arrow_batch_size_is_limited_unless_configured(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == str(4 << 20)
    session.conf.set(conf_key, "1g")
    limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == "1g"


def test_shuffle_partitions_scale_with_input_unless_configured(spark, tmp_path):
    (tmp_path / "table").write_bytes(bytes(1000))
    session = spark.newSession()
    tune_shuffle_partitions(session, str(tmp_path), bytes_per_partition=10)
    assert session.conf.get(PARTITIONS) == spark.conf.get(PARTITIONS)
    with patch.object(
        spark.sparkContext, "getConf", return_value=SparkConf(loadDefaults=False)
    ):
        tune_shuffle_partitions(session, str(tmp_path), bytes_per_partition=10)
    assert session.conf.get(PARTITIONS) == "100"


def test_cluster_requires_shared_checkpoint_dir(spark):
    with (
        patch.object(spark.conf, "get", return_value=None),
        patch.object(spark.sparkContext, "getCheckpointDir", return_value=None),
        patch.object(spark.sparkContext, "master", "yarn"),
        pytest.raises(ConfigError, match=scratch.CHECKPOINT_DIR_KEY),
    ):
        scratch.get_scratch_dir(spark)


def test_run_concurrently_raises_only_after_all_jobs_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
