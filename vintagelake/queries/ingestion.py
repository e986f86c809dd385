"""Queries for source discovery, validation, change detection and raw ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.operators.cleaning import deduplicate_by_key
from vintagelake.plans import (
    archive,
    change_detection,
    directory_ingestion,
    feed_ingestion,
)
from vintagelake.plans.manifest import with_versions_landed
from vintagelake.queries.context import Inputs
from vintagelake.sources import feeds, listings
from vintagelake.sources.inputs import OBJECT_KEY
from vintagelake.sources.listings import RUN_KEY
from vintagelake.sources.tables import Lake


def listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per file in the HTML listings, with its URL, modification time and size."""
    return listings.entries(Inputs(spark, data_dir).listing_pages)


def listing_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each listing page so that a broken page is not mistaken for a mass deletion."""
    pages = listings.parse(Inputs(spark, data_dir).listing_pages)
    return pages.withColumn("usable", F.col("problem").isNull()).drop(
        "entries", "problem"
    )


def object_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each download's size and SHA-256, and check the size against its listing."""
    inputs = Inputs(spark, data_dir)
    return change_detection.check_sizes(inputs.served_files, inputs.listing_pages)


def manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff valid listings against the manifest by metadata and return each object's change type."""
    return _detect_changes(Inputs(spark, data_dir)).select(
        *RUN_KEY, "source_object", "change_type"
    )


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects, sources and listed bytes per run and change type to estimate run size."""
    return change_detection.summarize(
        Lake.scratch(spark), _detect_changes(Inputs(spark, data_dir))
    )


def content_change_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare content hashes to decide whether each flagged object needs a new raw version."""
    inputs = Inputs(spark, data_dir)
    return change_detection.decide(_detect_changes(inputs), inputs.served_files)


def missed_content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose content changed while their listed modification time and size did not."""
    inputs = Inputs(spark, data_dir)
    return change_detection.missed_changes(_detect_changes(inputs), inputs.served_files)


def land_raw_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each changed download as a write-once file, and return a receipt per file."""
    return archive.land_changed_versions(
        Lake.scratch(spark), Inputs(spark, data_dir).served_files
    )


def ingest_directory_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest changed files from each source's earliest listing and return the updated manifest."""
    inputs = Inputs(spark, data_dir)
    pages = directory_ingestion.earliest_pages(inputs.listing_pages)
    lake = inputs.lake_with_manifest()
    return directory_ingestion.ingest_directories(lake, pages, inputs.served_files)


def ingest_directory_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all listings in order, and return the final manifest with the versions landed."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_manifest()
    pages = inputs.listing_pages
    manifest = directory_ingestion.ingest_directories(lake, pages, inputs.served_files)
    return with_versions_landed(manifest, directory_ingestion.receipts(lake))


def directory_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill and report which runs would abort, why, and on which download."""
    inputs = Inputs(spark, data_dir)
    return directory_ingestion.rehearse(
        inputs.listing_pages, inputs.served_files, inputs.ingestion_manifest
    )


def json_envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API response's validation result, with record counts for accepted responses."""
    validated = feeds.with_verdict(Inputs(spark, data_dir).api_responses)
    return validated.select(
        "response_id", "source_name", "verdict", "record_count"
    ).distinct()


def json_canonical_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical JSON, hash and size of each valid body, independent of formatting."""
    validated = feeds.with_canonical_form(Inputs(spark, data_dir).api_responses)
    canonical = validated.select(
        "response_id", "canonical_json", "content_hash", "source_size"
    )
    return deduplicate_by_key(
        canonical, ["response_id"], where=F.col("canonical_json").isNotNull()
    )


def ingest_json_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed's changed payloads and return the feeds' final manifest rows."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_manifest()
    manifest = feed_ingestion.ingest_feeds(lake, inputs.api_responses)
    feed_keys = inputs.api_responses.select(*OBJECT_KEY).distinct()
    feed_rows = manifest.join(feed_keys, OBJECT_KEY, "left_semi")
    return with_versions_landed(feed_rows, feed_ingestion.receipts(lake))


def _detect_changes(inputs: Inputs) -> DataFrame:
    valid_listings = change_detection.usable_listings(inputs.listing_pages)
    return change_detection.compare(valid_listings, inputs.ingestion_manifest)
