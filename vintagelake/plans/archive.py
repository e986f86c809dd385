"""Raw archive jobs: land file versions without listings or a manifest, and verify stored files.

Versions are selected on a narrow projection, so only the selected versions' content is shuffled.
Each landing job appends its receipts to ``audit.receipts`` and returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.text import content_hash
from vintagelake.functions.times import epoch_hour
from vintagelake.operators.joins import join_with_prefilter
from vintagelake.operators.ordering import with_lag_and_lead
from vintagelake.plans import audit
from vintagelake.sources import feeds, raw_files
from vintagelake.sources.inputs import DOWNLOAD_KEY, OBJECT_KEY
from vintagelake.sources.scratch import checkpoint_dataframe
from vintagelake.sources.tables import Lake

RECEIPTS = "audit.receipts"
FILE_FINDINGS = "audit.file_findings"


def land_changed_versions(lake: Lake, downloads: DataFrame) -> DataFrame:
    """Land each object's first download and every later one whose content changed."""
    return _land_downloads(lake, downloads, find_changed_versions(downloads))


def land_latest_versions(
    lake: Lake, downloads: DataFrame, objects: DataFrame | None = None
) -> DataFrame:
    """Land the latest successful download of each object, optionally limited to ``objects``."""
    latest = get_latest_versions(downloads)
    if objects is not None:
        latest = latest.join(objects, OBJECT_KEY, "left_semi")
    return _land_downloads(lake, downloads, latest)


def land_latest_documents(lake: Lake, responses: DataFrame) -> DataFrame:
    """Land the latest accepted response of each feed exactly as it was received."""
    selected = feeds.get_latest_accepted(responses)
    latest = join_with_prefilter(responses, selected, ["response_id"])
    documents = latest.select(
        *feeds.POLL_KEY, F.col("body").alias("content")
    ).distinct()
    # Use a separate topic to avoid path collisions with the canonical copies from feed ingestion.
    return _land_files(
        lake,
        raw_files.with_feed_paths(documents, topic="received"),
        selected,
        "documents",
    )


def find_changed_versions(downloads: DataFrame) -> DataFrame:
    """Return the key and ``size`` of each download that differs from its object's previous one."""
    hashes = (
        _successful_downloads(downloads)
        .withColumn("hash", content_hash("content"))
        .drop("content")
    )
    lagged = with_lag_and_lead(
        hashes, OBJECT_KEY, "run_ts", F.col("hash"), epoch_hour("run_ts")
    )
    changed = lagged.filter(~F.col("hash").eqNullSafe(F.col("previous")))
    return changed.select(*DOWNLOAD_KEY, "size")


def get_latest_versions(downloads: DataFrame) -> DataFrame:
    """Return the key and ``size`` of each object's latest successful download."""
    latest_aggs = F.max("run_ts").alias("run_ts"), F.max_by("size", "run_ts").alias(
        "size"
    )
    return _successful_downloads(downloads).groupBy(*OBJECT_KEY).agg(*latest_aggs)


def verify_checksums(lake: Lake, files: DataFrame) -> DataFrame:
    """Recompute the file hash for each manifest row or receipt and write a ``finding`` for it.

    Findings are ``no_path``, ``missing``, ``no_hash`` (none recorded), ``altered`` or ``intact``.
    """
    actual_hash = F.col("file_hash")
    expected_hash = F.col("content_hash")
    finding = (
        F.when(F.col("volume_path").isNull(), "no_path")
        .when(actual_hash.isNull(), "missing")
        .when(expected_hash.isNull(), "no_hash")
        .when(actual_hash != expected_hash, "altered")
        .otherwise("intact")
    )
    files = files.select(*OBJECT_KEY, "volume_path", "source_size", expected_hash)
    hashed = raw_files.with_file_hash(files, lake.root)
    return lake.table(FILE_FINDINGS).write(hashed.withColumn("finding", finding))


def _successful_downloads(downloads: DataFrame) -> DataFrame:
    successful = downloads.filter(F.col("content").isNotNull())
    return successful.select(
        *DOWNLOAD_KEY, "content", F.octet_length("content").alias("size")
    )


def _land_downloads(lake: Lake, downloads: DataFrame, selected: DataFrame) -> DataFrame:
    selected = checkpoint_dataframe(selected)
    files = join_with_prefilter(downloads, selected, DOWNLOAD_KEY).select(
        *DOWNLOAD_KEY, "content"
    )
    return _land_files(lake, raw_files.with_file_paths(files), selected, "files")


def _land_files(
    lake: Lake, files: DataFrame, selected: DataFrame, part: str
) -> DataFrame:
    landed = raw_files.land(
        files, lake.root, raw_files.Load.of(selected, F.col("size"))
    )
    receipts = lake.table(RECEIPTS).append(landed, part)
    audit.report_renamed_files(lake, receipts)
    return receipts.drop("stored_as")
