"""Slowly changing dimension (SCD) tables, loaded incrementally from snapshots or CDC records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.errors import InvalidKeysError, SnapshotError
from vintagelake.operators import history
from vintagelake.operators.cleaning import deduplicate_by_key, require_columns
from vintagelake.operators.history import HistorySpec
from vintagelake.operators.merge import upsert_latest
from vintagelake.operators.quality import has_null
from vintagelake.sources.scratch import StagingArea, checkpoint_dataframe
from vintagelake.sources.tables import VersionedTable

HISTORY_PARTS = _OPEN, _CLOSED = "open", "closed"
LOG = "log"

_SNAPSHOTS = "snapshots"
_RECORDS = "records"


class Scd2Table:
    """An SCD Type 2 table: one row per key and version, with a null ``end_at`` on open rows.

    Each commit rewrites all open rows and appends only newly closed rows, so the cost of applying
    a snapshot does not grow with the history, and current-state reads never scan closed rows.
    """

    def __init__(self, table: VersionedTable, spec: HistorySpec) -> None:
        self.table = table
        self.spec = spec

    def read(self) -> DataFrame:
        """Return all rows, both open and closed."""
        version = self.table.latest()
        return version.read(_OPEN).unionByName(version.read(_CLOSED))

    def current(self) -> DataFrame:
        """Return the open rows, which match the latest snapshot of each scope."""
        return self.table.read(_OPEN)

    def as_of(self, timestamp: Column) -> DataFrame:
        """Return the rows that were valid at ``timestamp``."""
        return self.read().filter(history.is_valid_at(timestamp))

    def changes_at(self, version: Column) -> DataFrame:
        """Return the rows closed or opened by snapshot ``version``, with an ``action`` column."""
        rows = self.read()
        closed = rows.filter(F.col("end_at") == version).withColumn(
            "action", F.lit("close")
        )
        opened = rows.filter(F.col("start_at") == version).withColumn(
            "action", F.lit("open")
        )
        return closed.unionByName(opened)

    def applied(self) -> DataFrame:
        """Return one row per applied snapshot."""
        return self.table.read(_SNAPSHOTS)

    def apply(
        self,
        snapshots: DataFrame,
        allow_empty: bool = False,
        log: DataFrame | None = None,
    ) -> None:
        """Merge any number of full snapshots and append the ``log`` rows in a single commit.

        Previously applied snapshots are skipped, so replays are idempotent. New snapshots older
        than the stored history are rejected, as are null or duplicate keys. Empty input usually
        indicates a failed delivery, so it is rejected unless ``allow_empty`` is set.

        ``snapshots`` is read more than once, so pass a stored or staged DataFrame. It may be
        packed by ``history.pack``.
        """
        spec = self.spec
        require_columns(
            snapshots, [*spec.row_key, *spec.tracked, spec.version], "the snapshot"
        )
        _require_non_empty(snapshots, allow_empty)
        incoming_keys = history.unpack_snapshots(
            snapshots.select(*spec.snapshot_key), spec.version
        ).distinct()
        open_rows = self.current() if self.table.exists() else None
        applied_keys = incoming_keys.limit(0) if open_rows is None else self.applied()
        new_keys = incoming_keys.join(applied_keys, spec.snapshot_key, "left_anti")
        schedule = checkpoint_dataframe(
            history.build_snapshot_schedule(new_keys, spec.version, spec.scope)
        )
        if self._count_in_order(schedule, applied_keys) or open_rows is None:
            self._commit(
                history.build_scd2_from_snapshots(snapshots, schedule, spec, open_rows),
                schedule,
                log,
            )
        elif log is not None:
            self.table.append(log, LOG)

    def _count_in_order(self, schedule: DataFrame, applied_keys: DataFrame) -> int:
        """Count scheduled snapshots, raising if any has a null key or is older than the history."""
        key = self.spec.snapshot_key
        version = F.col(self.spec.version)
        is_new, has_null_key = F.col("new"), has_null(key)
        scope_stats = (
            schedule.select(*key, F.lit(True).alias("new"))
            .unionByName(applied_keys.withColumn("new", F.lit(False)))
            .groupBy(*self.spec.scope)
            .agg(
                F.count_if(is_new).alias("scheduled"),
                F.count_if(has_null_key).alias("unnamed"),
                F.min(F.when(is_new, version)).alias("snapshot"),
                F.max(F.when(~is_new, version)).alias("history_reaches"),
            )
        )
        error_details = F.to_json(
            F.struct(*self.spec.scope, "snapshot", "history_reaches")
        )
        summary = scope_stats.agg(
            F.sum("scheduled").alias("scheduled"),
            F.sum("unnamed").alias("unnamed"),
            F.min(
                F.when(F.col("snapshot") < F.col("history_reaches"), error_details)
            ).alias("older"),
        ).first()
        if summary.unnamed:
            raise InvalidKeysError(f"a snapshot has a null in {key}")
        if summary.older:
            raise SnapshotError(
                f"a snapshot is older than the stored history: {summary.older}"
            )
        return summary.scheduled or 0

    def _commit(
        self, rows: DataFrame, schedule: DataFrame, log: DataFrame | None
    ) -> None:
        state = F.when(F.col("end_at").isNull(), _OPEN).otherwise(_CLOSED)
        try:
            with self.table.next_version() as version:
                version.write_apart(rows, state, replace=[_OPEN], append=[_CLOSED])
                version.append(schedule.select(*self.spec.snapshot_key), _SNAPSHOTS)
                if log is not None:
                    version.append(log, LOG)
        except SparkRuntimeException as error:
            if history.INVALID_KEY_MESSAGE not in str(error):
                raise
            raise InvalidKeysError(
                error.getMessageParameters()["errorMessage"]
            ) from error


class Scd1Table:
    """An SCD Type 1 table: one row per key ever seen, with ``withdrawn`` as a soft-delete flag."""

    def __init__(self, table: VersionedTable, spec: HistorySpec) -> None:
        self.table = table
        self.spec = spec

    def read(self) -> DataFrame:
        """Return all rows, including withdrawn ones."""
        return self.table.read()

    def current(self) -> DataFrame:
        """Return the rows present in the latest snapshot of their scope."""
        return self.read().filter(~F.col("withdrawn"))

    def apply(
        self,
        snapshots: DataFrame,
        allow_empty: bool = False,
        log: DataFrame | None = None,
        where: Column | None = None,
    ) -> None:
        """Merge any number of full snapshots, in any order. Replays leave the rows unchanged.

        Only rows matching ``where`` are included, as in ``history.build_scd1``.
        """
        _require_non_empty(
            snapshots if where is None else snapshots.filter(where), allow_empty
        )
        existing = self.read() if self.table.exists() else None
        with StagingArea(
            self.table.spark
        ) as staging, self.table.next_version() as version:
            merged = staging.keep(
                history.build_scd1(snapshots, self.spec, existing, where)
            )
            version.write(history.flag_withdrawn(merged, self.spec))
            if log is not None:
                version.append(log, LOG)


class CdcHistoryTable:
    """An SCD Type 2 table built from CDC records, which may be late, duplicated or out of order.

    ``spec.version`` is the sequence column. Records with the same key and sequence value are
    deduplicated by keeping the highest ``tie_break``. The records are retained because a
    late-arriving one can fall between any two existing ones.
    """

    def __init__(
        self,
        table: VersionedTable,
        spec: HistorySpec,
        is_delete: Column,
        tie_break: Sequence[str] = (),
    ) -> None:
        self.table = table
        self.spec = spec
        self._is_delete = is_delete
        self._tie_break = tie_break

    def apply(self, records: DataFrame) -> DataFrame:
        """Rebuild the history of the keys in ``records`` and return the full stored history.

        Records with a null sequence value cannot be ordered and are dropped.
        """
        spec = self.spec
        table_exists = self.table.exists()
        dedup_key = [*spec.row_key, spec.version]
        columns = [*dedup_key, *self._tie_break, *spec.tracked]
        require_columns(records, columns, "the change records")
        records = records.dropna(subset=spec.version)
        records = records.select(*columns, self._is_delete.alias("is_delete"))
        with self.table.next_version() as version:
            if not table_exists:
                deduplicated = version.write(
                    deduplicate_by_key(records, dedup_key, self._tie_break), _RECORDS
                )
                return version.write(
                    history.build_scd2_from_changes(
                        deduplicated, spec, F.col("is_delete")
                    )
                )
            affected_keys = records.select(*spec.row_key).distinct()
            merged = upsert_latest(
                version.read(_RECORDS), records, dedup_key, self._tie_break
            )
            affected_records = version.write(merged, _RECORDS).join(
                affected_keys, spec.row_key, "left_semi"
            )
            rebuilt_history = history.build_scd2_from_changes(
                affected_records, spec, F.col("is_delete")
            )
            unchanged_history = version.read().join(
                affected_keys, spec.row_key, "left_anti"
            )
            return version.write(unchanged_history.unionByName(rebuilt_history))


def _require_non_empty(snapshots: DataFrame, allow_empty: bool) -> None:
    if not allow_empty and snapshots.isEmpty():
        raise SnapshotError("the snapshot is empty")
