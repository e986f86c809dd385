"""SCD Type 2 (all versions) and Type 1 (latest only) history from snapshots or change records."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from vintagelake.errors import ConfigError
from vintagelake.functions.times import epoch_hour
from vintagelake.operators.cleaning import unused_column_name
from vintagelake.operators.grouping import Job, in_whole_groups
from vintagelake.operators.joins import Lookup, join_lookup, join_group_values
from vintagelake.operators.ordering import with_lag_and_lead
from vintagelake.operators.quality import has_null

INVALID_KEY_MESSAGE = "null or duplicate key in a snapshot: "


@dataclass(frozen=True)
class HistorySpec:
    """The key columns, change-tracked columns and snapshot version column of a history table.

    Each value of the ``scope`` columns, such as a feed, has an independent snapshot sequence.
    If ``deletes`` is false, a key that is missing from a snapshot remains active.
    ``together`` is the subset of keys that ``in_whole_groups`` partitions by.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    version: str
    scope: tuple[str, ...] = ()
    deletes: bool = True
    together: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if unknown_keys := sorted(set(self.together) - set(self.keys)):
            raise ConfigError(f"the history has no keys {unknown_keys}")

    def per(self, *scope: str) -> HistorySpec:
        """Return a copy that tracks history separately for each value of the ``scope`` columns."""
        return replace(self, scope=scope)

    @property
    def row_key(self) -> list[str]:
        """The columns that identify a row within a snapshot of any scope."""
        return [*self.scope, *self.keys]

    @property
    def snapshot_key(self) -> list[str]:
        """The columns that identify a snapshot."""
        return [*self.scope, self.version]


def build_snapshot_schedule(
    snapshots: DataFrame, version: str, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per snapshot, with the ``previous`` and ``following`` version in its scope."""
    versions_df = snapshots.select(*scope, version).distinct()
    return with_lag_and_lead(
        versions_df,
        scope,
        version,
        F.col(version),
        _version_hour_bucket(versions_df, version),
    )


def pack(snapshots: DataFrame, version: str) -> DataFrame:
    """Deduplicate rows across snapshots, collecting their ``version`` values into an array.

    Full snapshots are mostly identical, so this greatly reduces storage and shuffle size.
    """
    # Wrap the version in a struct so that collect_list keeps nulls.
    versions = F.collect_list(F.struct(version))[version].alias(version)
    return snapshots.groupBy(*snapshots.drop(version).columns).agg(versions)


def unpack_snapshots(snapshots: DataFrame, version: str) -> DataFrame:
    """Reverse ``pack`` by exploding the version array. Unpacked input is returned unchanged."""
    is_packed = _is_packed(snapshots, version)
    return snapshots.withColumn(version, F.explode(version)) if is_packed else snapshots


def build_scd2_from_snapshots(
    snapshots: DataFrame,
    schedule_df: DataFrame,
    spec: HistorySpec,
    open_df: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 rows from snapshots, each valid over ``[start_at, end_at)``.

    Only snapshots in ``schedule_df`` (see ``build_snapshot_schedule``) are processed. ``open_df``
    holds the open rows of an existing history, which are extended or closed. A change to a tracked
    column opens a new row, and a missing key closes one; other columns take their latest value. A
    null or duplicate key fails the job.

    Each row is valid from its snapshot until the next, and adjacent ranges with equal values are
    merged. This takes one shuffle by key, regardless of the number of snapshots. Rows produced by
    ``pack`` are unpacked only after that shuffle.
    """
    columns = [name for name in snapshots.columns if name != spec.version]

    def merge(df: DataFrame) -> DataFrame:
        return _merge_ranges(_extend_ranges_to_next_row(df, spec), spec).select(
            *columns, "start_at", "end_at"
        )

    if _is_packed(snapshots, spec.version):
        return _build_scd2_from_packed(snapshots, schedule_df, spec, open_df, merge)
    ranges_df = _build_validity_ranges(snapshots, schedule_df, spec, open_df)
    # Repartition explicitly: a window's shuffle would also carry a copy of the lagged columns.
    return in_whole_groups(ranges_df, spec.together, merge, spread_by=spec.row_key)


def count_changes(
    snapshots: DataFrame,
    schedule_df: DataFrame,
    spec: HistorySpec,
    baseline_df: DataFrame | None = None,
) -> DataFrame:
    """Count the keys ``inserted``, ``updated`` and ``deleted`` by each scheduled snapshot.

    Snapshots are compared in order, starting from ``baseline_df``, using one shuffle by key.
    """
    columns = [*spec.row_key, *spec.tracked]
    start = F.col("start_at")
    end = F.col("end_at")
    if baseline_df is not None:
        baseline_df = baseline_df.select(*columns, F.lit(None).alias("start_at"))
    ranges_df = _build_validity_ranges(
        snapshots.select(*columns, spec.version), schedule_df, spec, baseline_df
    )
    ranges_df = _extend_ranges_to_next_row(ranges_df.repartition(*spec.row_key), spec)
    rows = with_lag_and_lead(
        ranges_df, spec.row_key, "start_at", F.struct(start, end, *spec.tracked)
    )

    previous = F.col("previous")
    false_lit = F.lit(False)
    in_previous = previous["end_at"].eqNullSafe(start)
    in_next = end.eqNullSafe(F.col("following.start_at"))
    has_changed = reduce(
        or_,
        (~previous[name].eqNullSafe(F.col(name)) for name in spec.tracked),
        false_lit,
    )
    change_types = ("inserted", "updated", "deleted")
    events = (
        F.struct(
            *(
                value.alias(name)
                for name, value in zip((spec.version, *change_types), event)
            )
        )
        for event in [
            (start, ~in_previous, in_previous & has_changed, false_lit),
            (end, false_lit, false_lit, ~in_next),
        ]
    )
    events_df = rows.select(*spec.scope, F.inline(F.array(*events))).dropna(
        subset=spec.version
    )
    return events_df.groupBy(*spec.snapshot_key).agg(
        *(F.count_if(name).alias(name) for name in change_types)
    )


def build_scd2_from_changes(
    changes_df: DataFrame, spec: HistorySpec, is_delete: Column
) -> DataFrame:
    """Build SCD Type 2 rows from change records that are unique per key and ``spec.version``.

    A delete only closes the open row. Any other record opens a row, unless the open one has the
    same tracked values. Records can arrive at any rate, so each key's records are bucketed by hour.
    """
    is_tombstone = F.coalesce(is_delete, F.lit(False))
    tracked_values = (
        F.when(~is_tombstone, F.col(name)).alias(name) for name in spec.tracked
    )
    state = F.col("_state")
    start = F.col(spec.version)
    state_struct = F.struct(is_tombstone.alias("_gone"), *tracked_values).alias(
        "_state"
    )
    states_df = changes_df.select(*spec.row_key, start, state_struct)
    hour_bucket = _version_hour_bucket(changes_df, spec.version)
    lagged_df = with_lag_and_lead(
        states_df, spec.row_key, spec.version, state, hour_bucket
    )
    transitions_df = lagged_df.filter(~state.eqNullSafe(F.col("previous")))
    ranges_df = with_lag_and_lead(
        transitions_df, spec.row_key, spec.version, start, hour_bucket
    )
    ranges_df = ranges_df.filter(~state["_gone"])
    validity_cols = start.alias("start_at"), F.col("following").alias("end_at")
    return ranges_df.select(*spec.row_key, "_state.*", *validity_cols).drop("_gone")


def is_valid_at(as_of: Column) -> Column:
    """Return a predicate matching the SCD Type 2 rows that were valid at ``as_of``."""
    return (F.col("start_at") <= as_of) & (
        F.col("end_at").isNull() | (F.col("end_at") > as_of)
    )


def build_scd1(
    snapshots: DataFrame,
    spec: HistorySpec,
    existing_df: DataFrame | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Build SCD Type 1 rows: each key's latest values, ``first_seen_ts`` and ``last_seen_ts``.

    ``existing_df`` is a previous result to update. Snapshots may be out of order or replayed.

    Only snapshot rows that satisfy ``where`` are included. Use it instead of a filter when the
    condition reads an expensive column, which partition sizing would otherwise compute as well.
    """
    value_cols = [
        name for name in snapshots.columns if name not in {*spec.row_key, spec.version}
    ]
    seen_timestamps = {
        "first_seen_ts": F.col(spec.version),
        "last_seen_ts": F.col(spec.version),
    }
    include_col = unused_column_name(snapshots, "_counts")
    true_lit = F.lit(True)
    rows = snapshots.withColumn(include_col, true_lit if where is None else where)
    rows = rows.withColumns(seen_timestamps).drop(spec.version)
    if existing_df is not None:
        rows = rows.unionByName(
            existing_df.withColumn(include_col, true_lit).select(*rows.columns)
        )
    latest = F.max(F.struct("last_seen_ts", *value_cols))

    def merge(df: DataFrame) -> DataFrame:
        by_key = df.filter(F.col(include_col)).groupBy(*spec.row_key)
        return by_key.agg(
            *(latest[name].alias(name) for name in value_cols),
            F.min("first_seen_ts").alias("first_seen_ts"),
            latest["last_seen_ts"].alias("last_seen_ts"),
        )

    return in_whole_groups(rows, spec.together, merge)


def flag_withdrawn(scd1_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Flag SCD Type 1 rows as ``withdrawn`` if missing from their scope's latest snapshot."""
    latest_df = scd1_df.groupBy(*spec.scope).agg(F.max("last_seen_ts").alias("_latest"))
    joined_df = join_group_values(scd1_df, latest_df, spec.scope, spread_by=spec.keys)
    is_withdrawn = F.lit(spec.deletes) & (F.col("last_seen_ts") < F.col("_latest"))
    return joined_df.withColumn("withdrawn", is_withdrawn).drop("_latest")


def _version_hour_bucket(rows: DataFrame, version: str) -> Column | None:
    is_timestamp = isinstance(rows.schema[version].dataType, TimestampType)
    return epoch_hour(version) if is_timestamp else None


def _is_packed(snapshots: DataFrame, version: str) -> bool:
    return isinstance(snapshots.schema[version].dataType, ArrayType)


def _build_scd2_from_packed(
    packed_df: DataFrame,
    schedule_df: DataFrame,
    spec: HistorySpec,
    open_df: DataFrame | None,
    merge: Job,
) -> DataFrame:
    """Apply ``merge`` to the same rows as ``_build_validity_ranges``, unpacked after the shuffle."""
    is_open_col, schedule_col = (
        unused_column_name(packed_df, name) for name in ("_is_open", "_slot")
    )
    rows = packed_df.withColumnRenamed(spec.version, "start_at")
    rows = rows.withColumns({"end_at": F.lit(None), is_open_col: F.lit(False)})
    if open_df is not None:
        open_row_exprs = {"start_at": F.array("start_at"), is_open_col: F.lit(True)}
        rows = rows.unionByName(
            _build_open_row_ranges(open_df, schedule_df, spec).withColumns(
                open_row_exprs
            )
        )
    join_keys = [*spec.scope, "start_at"]
    next_versions_df = schedule_df.select(
        *spec.snapshot_key, F.struct("following")
    ).toDF(*join_keys, schedule_col)
    schedule_lookup = Lookup.measure(next_versions_df)
    end = F.when(F.col(is_open_col), F.col("end_at")).otherwise(
        F.col(schedule_col)["following"]
    )

    def unpack_and_merge(df: DataFrame) -> DataFrame:
        joined_df = join_lookup(
            unpack_snapshots(df, "start_at"),
            schedule_lookup,
            join_keys,
            spread_by=spec.keys,
        )
        eligible_df = joined_df.filter(
            F.col(is_open_col) | F.col(schedule_col).isNotNull()
        )
        return merge(
            eligible_df.withColumn("end_at", end).drop(is_open_col, schedule_col)
        )

    return in_whole_groups(
        rows,
        spec.together,
        unpack_and_merge,
        spread_by=spec.row_key,
        weight=F.size("start_at"),
    )


def _build_validity_ranges(
    snapshots: DataFrame,
    schedule_df: DataFrame,
    spec: HistorySpec,
    open_df: DataFrame | None,
) -> DataFrame:
    """Assign each row a validity range from its snapshot to the next."""
    range_ends_df = schedule_df.select(
        *spec.snapshot_key, F.col("following").alias("end_at")
    )
    ranges_df = join_lookup(
        snapshots, range_ends_df, spec.snapshot_key, "inner", spread_by=spec.keys
    )
    ranges_df = ranges_df.withColumnRenamed(spec.version, "start_at")
    if open_df is not None:
        ranges_df = ranges_df.unionByName(
            _build_open_row_ranges(open_df, schedule_df, spec)
        )
    return ranges_df


def _build_open_row_ranges(
    open_df: DataFrame, schedule_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Set each open row's ``end_at`` to the first scheduled snapshot in its scope."""
    first_snapshot_df = schedule_df.groupBy(*spec.scope).agg(
        F.min(spec.version).alias("end_at")
    )
    return join_group_values(
        open_df.drop("end_at"), first_snapshot_df, spec.scope, spread_by=spec.keys
    )


def _extend_ranges_to_next_row(ranges_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """If deletes are disabled, extend each range to the start of its key's next row."""
    if spec.deletes:
        return ranges_df
    key_window = Window.partitionBy(*spec.row_key).orderBy("start_at")
    return ranges_df.withColumn("end_at", F.lead("start_at").over(key_window))


def _merge_ranges(ranges_df: DataFrame, spec: HistorySpec) -> DataFrame:
    previous = F.col("previous")
    following = F.col("following")
    start = F.col("start_at")

    def can_merge(earlier: Column, later: Column) -> Column:
        matches = earlier["end_at"].eqNullSafe(later["start_at"])
        for name in spec.tracked:
            matches &= earlier[name].eqNullSafe(later[name])
        return earlier.isNotNull() & later.isNotNull() & matches

    current = F.struct("start_at", "end_at", *spec.tracked)
    has_invalid_key = has_null(spec.keys) | (previous["start_at"] == start)
    key_json = F.to_json(F.struct(*spec.row_key))
    key_error = F.raise_error(F.concat(F.lit(INVALID_KEY_MESSAGE), key_json))
    boundaries_df = (
        with_lag_and_lead(ranges_df, spec.row_key, "start_at", current)
        .select(
            *ranges_df.columns,
            F.when(has_invalid_key, key_error)
            .otherwise(~can_merge(previous, current))
            .alias("_opens"),
            (~can_merge(current, following)).alias("_closes"),
        )
        .filter("_opens OR _closes")
    )
    # Only the first and last row of each run remain, so a multi-row run starts at the previous row.
    closing_df = with_lag_and_lead(
        boundaries_df, spec.row_key, "start_at", start
    ).filter("_closes")
    return closing_df.withColumn(
        "start_at", F.when(F.col("_opens"), start).otherwise(previous)
    )
