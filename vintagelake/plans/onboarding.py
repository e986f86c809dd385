"""Load configured sources (see ``source_config``) and audit every run and delivery.

Each delivery is a full snapshot of one object and is processed once. Its status is

- ``retired`` if the manifest marks its object as removed and last seen at or after the delivery,
- ``failed`` if it cannot be read,
- ``skipped`` if it has no valid rows, which is not treated as a delete of all rows,
- ``late`` if an earlier run has applied a newer delivery, and otherwise
- ``applied``. Only these modify the table, which is committed together with the delivery log.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.errors import DataError
from vintagelake.functions.times import epoch_hour
from vintagelake.operators import history
from vintagelake.operators.cleaning import deduplicate_by_key, union_all
from vintagelake.operators.joins import join_lookup, join_with_prefilter
from vintagelake.operators.ordering import with_running_total
from vintagelake.plans import audit
from vintagelake.plans.manifest import REMOVED
from vintagelake.plans.source_config import CHANNELS, DELIVERY_KEY, SourceConfig
from vintagelake.session import run_concurrently
from vintagelake.sources import feeds
from vintagelake.sources.history_tables import LOG, Scd2Table, Scd1Table
from vintagelake.sources.inputs import OBJECT_KEY
from vintagelake.sources.scratch import StagingArea, checkpoint_dataframe
from vintagelake.sources.tables import Lake, create_literal_df

RUN_AUDIT = "audit.load_runs"

_APPLIED = "applied"
_ROW_COUNTS = ["raw_rows", "rejected_rows", "curated_rows"]
_CHANGE_COUNTS = ["inserted", "updated", "deleted"]
_RUN_SCHEMA = (
    "run_id string, started_at timestamp, finished_at timestamp, dataset string"
)
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in (*_ROW_COUNTS, *_CHANGE_COUNTS))
_LOG_SCHEMA = (
    f"{_RUN_SCHEMA}, source_name string, source_object string, delivered_at timestamp, "
    f"delete_behavior string, status string, error string, {_COUNTS_SCHEMA}, current_rows bigint"
)
_AUDIT_SCHEMA = (
    f"{_RUN_SCHEMA}, format string, history_type int, delete_behavior string, status string, "
    "error string, deliveries bigint, unreadable_deliveries bigint, skipped_deliveries bigint, "
    f"{_COUNTS_SCHEMA}, stored_rows bigint, current_rows bigint, "
    "rules array<struct<rule_name: string, action: string, passed: bigint, failed: bigint>>"
)


def collect_deliveries(
    downloads: DataFrame, responses: DataFrame, manifest: DataFrame | None = None
) -> DataFrame:
    """Union downloads and responses into one schema, with a ``retired`` flag from the manifest.

    A removed object delivered after its last-seen time has reappeared and is not retired.
    """
    common_cols = (*DELIVERY_KEY, "delivery_id", "content")
    files = downloads.select(*OBJECT_KEY, "run_ts", F.lit(None).cast("long"), "content")
    polls = responses.select(
        *feeds.POLL_KEY, "response_id", F.col("body").cast("binary")
    )
    deliveries = union_all(
        df.toDF(*common_cols).withColumn("channel", F.lit(channel))
        for channel, df in zip(CHANNELS, (files, polls), strict=True)
    )
    if manifest is None:
        return deliveries.withColumn("retired", F.lit(False))
    removed = manifest.filter(F.col("status") == REMOVED).select(
        *OBJECT_KEY, "last_seen_dt"
    )
    is_retired = F.coalesce(
        F.col("delivered_at") <= F.col("last_seen_dt"), F.lit(False)
    )
    joined = join_lookup(deliveries, removed, OBJECT_KEY, spread_by=["delivered_at"])
    return joined.select(*deliveries.columns, is_retired.alias("retired"))


def load_sources(
    lake: Lake, configs: Sequence[SourceConfig], deliveries: DataFrame
) -> DataFrame:
    """Load the new deliveries of all sources, and return this run's rows of ``audit.load_runs``.

    There is one row per source and delete behaviour. If a source's data is rejected or its rules
    are not valid SQL, it is recorded as ``failed`` and its table is left unchanged. The other
    sources continue loading.
    """
    run_id = uuid.uuid4().hex
    jobs = (
        partial(_load_with_audit, lake, config, deliveries, run_id)
        for config in configs
    )
    audit_rows = [
        row for source_rows in run_concurrently(lake.spark, jobs) for row in source_rows
    ]
    return lake.table(RUN_AUDIT).append(
        create_literal_df(lake.spark, _AUDIT_SCHEMA, audit_rows)
    )


def read_delivery_log(lake: Lake, configs: Sequence[SourceConfig]) -> DataFrame:
    """Return one row per delivery and delete behaviour, with its run, status and change counts."""
    tables = (
        config.table(lake, behavior)
        for config in configs
        for behavior in config.delete_behaviors
    )
    return union_all(map(_read_log, tables))


def _load_with_audit(
    lake: Lake, config: SourceConfig, deliveries: DataFrame, run_id: str
) -> list[dict]:
    base_run = {
        "run_id": run_id,
        "started_at": datetime.now(UTC),
        "dataset": config.dataset.name,
    }
    runs = [
        base_run | {"delete_behavior": behavior} for behavior in config.delete_behaviors
    ]
    try:
        results = [
            {"status": "succeeded"} | metrics
            for metrics in _load_source(lake, config, deliveries, runs)
        ]
    except (DataError, AnalysisException) as error:
        audit.log.error("loading %s failed: %s", config.dataset.name, error)
        results = [{"status": "failed", "error": str(error)}] * len(runs)
    source_metadata = {
        "format": config.format.name,
        "history_type": config.history_type,
    }
    common_fields = source_metadata | {"finished_at": datetime.now(UTC)}
    return [
        run | result | common_fields for run, result in zip(runs, results, strict=True)
    ]


def _load_source(
    lake: Lake, config: SourceConfig, deliveries: DataFrame, runs: list[dict]
) -> list[dict]:
    """Parse a source's new deliveries once, apply them to each target table, and return metrics."""
    dataset = config.dataset
    deliveries = deliveries.filter(config.chooses())
    tables = [config.table(lake, run["delete_behavior"]) for run in runs]
    if all(target.table.exists() for target in tables):
        processed_keys = reduce(
            DataFrame.intersect,
            (_read_log(target).select(*DELIVERY_KEY) for target in tables),
        )
        new_keys = checkpoint_dataframe(
            deliveries.select(*DELIVERY_KEY).subtract(processed_keys)
        )
        deliveries = join_with_prefilter(deliveries, new_keys, DELIVERY_KEY)

    with StagingArea(lake.spark) as staging:
        validated = config.format.judge(deliveries, dataset)
        # Once materialized, this ID distinguishes even duplicate rows, avoiding a sort of the content.
        validated = staging.keep(
            validated.withColumn("row", F.monotonically_increasing_id())
        )
        candidates = validated.drop("content").withColumn("readable", F.isnull("error"))
        deduplicated = checkpoint_dataframe(
            deduplicate_by_key(candidates, DELIVERY_KEY, ["readable", "delivery_id"])
        )
        ids_to_parse = deduplicated.filter("readable AND NOT retired").select("row")
        readable = join_with_prefilter(validated, ids_to_parse, ["row"])
        parsed_rows = config.format.rows(
            readable.select(*DELIVERY_KEY, "content"), dataset
        )
        staged_rows = staging.keep(dataset.survivors(parsed_rows))
        row_counts = dataset.summarize(staged_rows).select(*DELIVERY_KEY, *_ROW_COUNTS)
        delivery_stats = checkpoint_dataframe(
            deduplicated.join(row_counts, DELIVERY_KEY, "left").fillna(0, _ROW_COUNTS)
        )

        rule_metrics = (
            dataset.per()
            .summarize(staged_rows)
            .select("rules")
            .first()
            .asDict(recursive=True)
        )
        apply_to_table = partial(
            _apply_deliveries, delivery_stats, dataset.keep_valid(staged_rows)
        )
        jobs = (
            partial(apply_to_table, *table_and_run)
            for table_and_run in zip(tables, runs, strict=True)
        )
        return [counts | rule_metrics for counts in run_concurrently(lake.spark, jobs)]


def _apply_deliveries(
    deliveries: DataFrame, curated: DataFrame, target: Scd2Table | Scd1Table, run: dict
) -> dict:
    """Apply unprocessed deliveries to the target table, log them, and return the run's counts."""
    new_deliveries = _classify_new_deliveries(deliveries, _read_log(target))
    table_exists = target.table.exists()
    if not (table_exists and new_deliveries.isEmpty()):
        spec = target.spec
        applied_keys = new_deliveries.filter(F.col("status") == _APPLIED).select(
            *DELIVERY_KEY
        )
        snapshots = join_lookup(
            curated, applied_keys, DELIVERY_KEY, "left_semi", spread_by=spec.keys
        )
        schedule = checkpoint_dataframe(
            history.build_snapshot_schedule(applied_keys, spec.version, spec.scope)
        )
        existing_rows = target.current() if table_exists else None
        change_counts = history.count_changes(curated, schedule, spec, existing_rows)
        log_entries = with_running_total(
            new_deliveries.join(change_counts, DELIVERY_KEY, "left").fillna(
                0, _CHANGE_COUNTS
            ),
            OBJECT_KEY,
            spec.version,
            F.col("inserted") - F.col("deleted"),
            epoch_hour(spec.version),
        ).withColumns(
            {name: F.lit(value) for name, value in run.items()}
            | {
                "finished_at": F.current_timestamp(),
                "current_rows": F.expr("held + running_total"),
            }
        )
        target.apply(
            snapshots,
            allow_empty=True,
            log=log_entries.select(*_read_log(target).columns),
        )

    status = F.col("status")
    totals = (
        _read_log(target)
        .filter(F.col("run_id") == run["run_id"])
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(status == "failed").alias("unreadable_deliveries"),
            F.count_if(~status.isin("failed", _APPLIED)).alias("skipped_deliveries"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in (*_ROW_COUNTS, *_CHANGE_COUNTS)
            ),
        )
    )
    table_counts = {
        "stored_rows": target.read().count(),
        "current_rows": target.current().count(),
    }
    return totals.first().asDict() | table_counts


def _classify_new_deliveries(
    deliveries: DataFrame, delivery_log: DataFrame
) -> DataFrame:
    """Return unlogged deliveries with their ``status`` and the object's prior row count, ``held``."""
    applied_by_object = delivery_log.filter(F.col("status") == _APPLIED).groupBy(
        *OBJECT_KEY
    )
    watermarks = applied_by_object.agg(
        F.max("delivered_at").alias("reached"),
        F.max_by("current_rows", "delivered_at").alias("held"),
    )
    status = (
        F.when(F.col("retired"), "retired")
        .when(~F.col("readable"), "failed")
        .when(F.col("curated_rows") == 0, "skipped")
        .when(F.col("delivered_at") < F.col("reached"), "late")
        .otherwise(_APPLIED)
    )
    new_deliveries = deliveries.join(delivery_log, DELIVERY_KEY, "left_anti")
    joined = join_lookup(
        new_deliveries, watermarks, OBJECT_KEY, spread_by=["delivered_at"]
    )
    return checkpoint_dataframe(joined.withColumn("status", status).fillna(0, ["held"]))


def _read_log(target: Scd2Table | Scd1Table) -> DataFrame:
    return target.table.read_or_empty(_LOG_SCHEMA, LOG)
