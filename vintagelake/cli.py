"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vintagelake.errors import ConfigError, DataError, MissingTableError
from vintagelake.operators.quality import require_unique_keys
from vintagelake.plans import (
    archive,
    archive_index,
    bronze,
    gold,
    lakehouse,
    layer_tables,
    manifest,
    onboarding,
    serving,
    silver,
    validation,
)
from vintagelake.plans.analysis import DEFAULT_ANALYSIS_PARAMS, AnalysisParams
from vintagelake.plans.audit import log
from vintagelake.plans.directory_ingestion import ingest_directories
from vintagelake.plans.feed_ingestion import current_documents, ingest_feeds
from vintagelake.plans.source_config import parse_config
from vintagelake.queries import all_queries
from vintagelake.queries.context import Inputs
from vintagelake.session import build_session, tune_shuffle_partitions
from vintagelake.sources import plain_files
from vintagelake.sources.inputs import OBJECT_KEY, has_input
from vintagelake.sources.tables import Lake
from vintagelake.streaming import feed_health, files, manifest_updates, snapshots

_STREAMS = {
    "snapshots": snapshots.follow_snapshots,
    "downloads": files.follow_downloads,
    "updates": manifest_updates.follow_updates,
    "responses": feed_health.follow_responses,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and output its result. Return 1 on a handled error or a failed check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = spark or build_session(args.cores)
    if args.data_dir:
        tune_shuffle_partitions(spark, args.data_dir)
    try:
        result_df = args.job(spark, args)
    except (ConfigError, DataError, MissingTableError) as error:
        log.error("%s", error)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
    return int(
        args.failure is not None and not result_df.filter(args.failure).isEmpty()
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """go from listings, downloads and responses to each source's best years"""
    return lakehouse.run(spark, args.data_dir, args.lake, args.database)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """land new files and payloads; a new lake starts from the folder's manifest, if it has one"""
    inputs = Inputs(spark, args.data_dir)
    lake = Lake(spark, args.lake)
    is_new_lake = not lake.table(manifest.MANIFEST).exists()
    if is_new_lake and has_input(spark, args.data_dir, "ingestion_manifest"):
        seed_df = require_unique_keys(
            inputs.ingestion_manifest, OBJECT_KEY, "the manifest"
        )
        manifest.open_manifest(lake, seed_df)
    ingest_directories(lake, inputs.listing_pages, inputs.served_files)
    return manifest.status_counts(ingest_feeds(lake, inputs.api_responses))


def _mirror(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """land the files in a copy of a source's directory as versions of this moment"""
    downloads_df = plain_files.read_mirror(
        spark, args.folder, args.source_name, datetime.now(UTC)
    )
    return archive.land_latest_versions(Lake(spark, args.lake), downloads_df)


def _scan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """show tab-separated files, or some fields of the records in JSON files, with their lineage"""
    if not args.fields:
        return plain_files.read_delimited(spark, args.path)
    field_specs = (field.partition("=") for field in args.fields)
    fields = {name: data_type or "string" for name, _, data_type in field_specs}
    return plain_files.read_json_records(spark, args.path, fields)


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """rebuild every source's observation history from an export of the raw store"""
    inputs = Inputs(spark, args.data_dir)
    lake = Lake(spark, args.lake)
    return archive_index.replay_history(
        lake, inputs.archived_files, inputs.ingestion_manifest
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """check that every file in the manifest is there and still has its hash"""
    lake = Lake(spark, args.lake)
    return (
        archive.verify_checksums(lake, manifest.read_manifest(lake))
        .groupBy("finding")
        .count()
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """merge other loaders' update records into the manifest"""
    updates_df = Inputs(spark, args.data_dir).manifest_updates
    preserved_columns = ["first_seen_dt"] if args.keep_first_seen else []
    return manifest.merge_batches(Lake(spark, args.lake), updates_df, preserved_columns)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load the latest landed version of every file and feed into bronze"""
    lake = Lake(spark, args.lake)
    bronze.load_population(lake, current_documents(lake))
    return (
        bronze.load_tabular(lake, bronze.active_files(lake)).groupBy("outcome").count()
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """refresh silver from one source's bronze tables or from raw tables, and gold from silver"""
    lake = Lake(spark, args.lake)
    if args.source:
        raw_tables = bronze.modelled_tables(lake, args.source)
    else:
        raw_tables = Inputs(spark, args.data_dir).raw_tables()
    silver.register_origin(
        lake, f"source {args.source}" if args.source else "raw tables"
    )
    silver.refresh(lake, raw_tables, datetime.now(UTC).year)
    gold.refresh(lake, silver.SilverTables.read(lake), args.nation)
    return gold.control_totals(lake)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """check the three views over gold against silver, and publish them if they pass"""
    lake = Lake(spark, args.lake)
    params = AnalysisParams(args.nation, *args.years, args.series, args.period)
    serving.publish(lake, params)
    validation_df = lake.table(validation.VERDICTS).write(
        validation.validate_answers(lake, params)
    )
    if args.database and validation_df.filter("status = 'FAIL'").isEmpty():
        serving.publish(lake, params, args.database)
    return validation_df


def _tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """publish every silver and gold table by name, and show their data dictionary"""
    layer_tables.publish(Lake(spark, args.lake), args.prefix)
    return layer_tables.data_dictionary(spark, args.prefix)


def _onboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load the sources that a TOML file describes"""
    configs = parse_config(Path(args.config).read_text("utf-8"))
    deliveries_df = Inputs(spark, args.data_dir).deliveries()
    return onboarding.load_sources(Lake(spark, args.lake), configs, deliveries_df)


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """process what has arrived in an inbox since the last call"""
    return _STREAMS[args.stream](Lake(spark, args.lake), args.inbox)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run one of the ready-made queries"""
    return all_queries()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "data_dir": {"help": "the folder of input tables"},
        "lake": {"help": "the root folder of the lake"},
        "inbox": {"help": "the folder that files arrive in"},
        "config": {"help": "a TOML file of [[source]] tables"},
        "folder": {"help": "the copied directory"},
        "source_name": {"help": "the source that the files are from"},
        "path": {"help": "a file, a folder or a pattern"},
        "prefix": {"help": "the databases are named <prefix>_silver and <prefix>_gold"},
        "--fields": {
            "nargs": "+",
            "metavar": "NAME[=TYPE]",
            "help": "read these fields of JSON",
        },
        "stream": {"choices": list(_STREAMS)},
        "name": {
            "choices": list(all_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "--database": {
            "help": "publish to this catalog database, not just to the session"
        },
        "--nation": {
            "default": DEFAULT_ANALYSIS_PARAMS.nation,
            "help": "whose population gold holds",
        },
        "--years": {
            "default": [
                DEFAULT_ANALYSIS_PARAMS.first_year,
                DEFAULT_ANALYSIS_PARAMS.last_year,
            ],
            "nargs": 2,
            "type": int,
        },
        "--series": {
            "default": DEFAULT_ANALYSIS_PARAMS.series_id,
            "help": "the series to show year by year",
        },
        "--period": {
            "default": DEFAULT_ANALYSIS_PARAMS.period,
            "help": "the quarter to show year by year",
        },
        "--keep-first-seen": {
            "action": "store_true",
            "help": "never change first_seen_dt",
        },
    }
    parser = argparse.ArgumentParser(prog="vintagelake")
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.set_defaults(data_dir=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *arg_names: str, failure: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, failure=failure)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
        return subparser

    add_command("run", _run, "data_dir", "lake", "--database")
    add_command("ingest", _ingest, "data_dir", "lake")
    add_command("mirror", _mirror, "folder", "source_name", "lake")
    add_command("scan", _scan, "path", "--fields")
    add_command("replay", _replay, "data_dir", "lake")
    add_command("verify", _verify, "lake", failure="finding IN ('missing', 'altered')")
    add_command("merge", _merge, "data_dir", "lake", "--keep-first-seen")
    add_command("load", _load, "lake")
    refresh_parser = add_command("refresh", _refresh, "lake", "--nation")
    origin_group = refresh_parser.add_mutually_exclusive_group(required=True)
    origin_group.add_argument("--source", help="a source in the lake's bronze layer")
    origin_group.add_argument(
        "--tables", dest="data_dir", help="a folder of raw_ tables"
    )
    analysis_args = "--nation", "--years", "--series", "--period"
    add_command(
        "publish",
        _publish,
        "lake",
        "--database",
        *analysis_args,
        failure="status = 'FAIL'",
    )
    add_command("tables", _tables, "lake", "prefix")
    add_command(
        "onboard", _onboard, "config", "data_dir", "lake", failure="status = 'failed'"
    )
    add_command("follow", _follow, "stream", "inbox", "lake")
    add_command("query", _query, "name", "data_dir")
    return parser
