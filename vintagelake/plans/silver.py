"""The silver layer: typed, validated, deduplicated tables, with SCD2 history for observations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.errors import ConfigError, SnapshotError
from vintagelake.functions.text import clean, content_hash, to_whole_number
from vintagelake.functions.times import epoch_hour, instant_of
from vintagelake.operators.cleaning import union_all
from vintagelake.operators.history import (
    HistorySpec,
    pack,
    unpack_snapshots,
    is_valid_at,
)
from vintagelake.operators.joins import join_with_prefilter
from vintagelake.operators.merge import upsert
from vintagelake.operators.ordering import with_lag_and_lead
from vintagelake.plans import audit, layer_tables
from vintagelake.plans.datasets import (
    CODE_LISTS,
    CODES,
    OBSERVATION_HISTORY,
    OBSERVATIONS,
    POPULATION,
    SERIES,
    SERIES_KEY,
    silver_datasets,
)
from vintagelake.session import run_concurrently
from vintagelake.sources import feeds
from vintagelake.sources.history_tables import Scd2Table
from vintagelake.sources.inputs import OBJECT_KEY
from vintagelake.sources.scratch import StagingArea, checkpoint_dataframe
from vintagelake.sources.tables import Lake, create_literal_df

ORIGIN = "audit.silver_origin"
OBSERVATION_QUALITY = "audit.observation_quality"
REFERENCE_QUALITY = "audit.reference_quality"

POPULATION_HISTORY = HistorySpec(
    keys=("nation", "year"),
    tracked=("population",),
    version="fetched_at",
    scope=tuple(OBJECT_KEY),
)


@dataclass(frozen=True)
class SilverTables:
    """The curated tables that gold is built from. Observations are the current rows only."""

    observations: DataFrame
    series: DataFrame
    codes: DataFrame
    population: DataFrame

    @classmethod
    def read(cls, lake: Lake) -> SilverTables:
        """Read the silver tables, unioning the six code lists to match ``curate_codes``."""
        return cls(
            observations=observation_history(lake).current(),
            series=lake.table("silver.series").read(),
            codes=union_codes(
                {name: lake.table(f"silver.{name}").read() for name in CODE_LISTS}
            ),
            population=lake.table("silver.population").read(),
        )


def register_origin(lake: Lake, origin: str) -> None:
    """Record the silver layer's origin, or raise if a different one is already registered.

    A snapshot from another origin would close every current history row.
    """
    table = lake.table(ORIGIN)
    if not table.exists():
        table.write(
            create_literal_df(lake.spark, "origin string", [{"origin": origin}])
        )
    elif (registered := table.read().first().origin) != origin:
        raise ConfigError(
            f"silver at {lake.root} comes from {registered}, not from {origin}"
        )


def refresh(lake: Lake, bronze: Mapping[str, DataFrame], run_year: int) -> None:
    """Curate and write the given raw tables, which are keyed by silver table name.

    All input columns are validated before anything is written. Observations are merged into their
    history and the reference tables are overwritten. Data quality metrics are recorded for both.
    """
    datasets = silver_datasets(run_year)
    raw_tables = {name: datasets[name].check(raw) for name, raw in bronze.items()}
    observations = raw_tables.pop(OBSERVATIONS.name, None)

    def overwrite_table(name: str) -> None:
        lake.table(f"silver.{name}").write(datasets[name].curate(raw_tables[name]))

    def write_quality_metrics() -> None:
        table = lake.table(REFERENCE_QUALITY)
        profiles = union_all(
            datasets[name].profile(raw) for name, raw in raw_tables.items()
        )
        if table.exists():
            profiles = upsert(table.read(), checkpoint_dataframe(profiles), ["dataset"])
        table.write(profiles)
        if SERIES.name in raw_tables:
            audit.write_findings(
                lake,
                "malformed_base_years",
                malformed_base_years(raw_tables[SERIES.name]),
            )

    jobs = (
        []
        if observations is None
        else [partial(extend_observation_history, lake, observations)]
    )
    if raw_tables:
        jobs += [
            write_quality_metrics,
            *(partial(overwrite_table, name) for name in raw_tables),
        ]
    run_concurrently(lake.spark, jobs)
    layer_tables.refresh_views(lake, [f"silver.{name}" for name in raw_tables])


def read_quality_metrics(lake: Lake) -> DataFrame:
    """Read the row counts and rule metrics for each dataset (per snapshot for observations)."""
    per_snapshot = lake.table(OBSERVATION_QUALITY).read()
    return per_snapshot.unionByName(
        lake.table(REFERENCE_QUALITY).read(), allowMissingColumns=True
    )


def control_totals(lake: Lake, names: list[str]) -> DataFrame:
    """Return each table's recorded raw/rejected and actual stored/current row counts."""

    def read_stored_rows(name: str) -> DataFrame:
        is_history = name == OBSERVATIONS.name
        table = (
            observation_history(lake) if is_history else lake.table(f"silver.{name}")
        )
        is_current = F.col("end_at").isNull() if is_history else F.lit(True)
        return table.read().select(
            F.lit(name).alias("dataset"), is_current.alias("is_current")
        )

    # Add a placeholder row per table so that empty tables still appear, with zero counts.
    placeholders = create_literal_df(
        lake.spark, "dataset string", [{"dataset": name} for name in names]
    )
    return (
        union_all(map(read_stored_rows, names))
        .unionByName(placeholders, allowMissingColumns=True)
        .unionByName(read_quality_metrics(lake), allowMissingColumns=True)
        .groupBy(F.col("dataset").alias("table_name"))
        .agg(
            F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("raw_rows"),
            F.coalesce(F.sum("rejected_rows"), F.lit(0)).alias("rejected_rows"),
            F.count("is_current").alias("stored_rows"),
            F.count_if("is_current").alias("current_rows"),
        )
    )


def observation_history(lake: Lake) -> Scd2Table:
    """Return the SCD2 table that stores every revision of every observation."""
    return Scd2Table(lake.table("silver.observations"), OBSERVATION_HISTORY)


def extend_observation_history(
    lake: Lake, raw: DataFrame, allow_empty: bool = True
) -> Scd2Table:
    """Curate new snapshots in ``raw``, merge them into the history, and record quality metrics.

    Raw rows are parsed and deduplicated once, then reused for both the history and the metrics. A
    row repeated across snapshots is then staged and shuffled only once. Metrics are committed
    last, so their presence marks a snapshot as fully processed.
    """
    history = observation_history(lake)
    raw = OBSERVATIONS.check(raw)
    if not allow_empty and OBSERVATIONS.valid(raw).isEmpty():
        raise SnapshotError("the snapshot is empty")
    quality_table = lake.table(OBSERVATION_QUALITY)
    processed = quality_table.read_or_empty("snapshot_ts timestamp")
    if quality_table.exists():
        earliest_micros = _earliest_unprocessed_snapshot_time(
            lake, raw, quality_table.read()
        )
        if earliest_micros is None:
            return history
        raw = raw.filter(F.col("snapshot_ts") >= instant_of(earliest_micros))
    with StagingArea(lake.spark) as staging, quality_table.next_version() as version:
        pack_snapshots = partial(pack, version="snapshot_ts")
        packed = staging.keep(
            OBSERVATIONS.survivors(raw, together=SERIES_KEY, then=pack_snapshots)
        )
        deduplicated = unpack_snapshots(packed, "snapshot_ts")
        metrics = OBSERVATIONS.summarize(deduplicated).join(
            processed, "snapshot_ts", "left_anti"
        )
        merge_history = partial(
            history.apply, OBSERVATIONS.keep_valid(packed), allow_empty=True
        )
        run_concurrently(lake.spark, [merge_history, partial(version.append, metrics)])
    layer_tables.refresh_views(lake, ["silver.observations"])
    return history


def extend_population_history(lake: Lake, responses: DataFrame) -> Scd2Table:
    """Merge each accepted response into the history as a full snapshot of its feed.

    A payload identical to the previous one is a no-op, so it is skipped before flattening. Each
    feed's latest poll is always included, because it sets the history's high-water mark.
    """
    history = Scd2Table(lake.table("silver.population_history"), POPULATION_HISTORY)
    parsed = feeds.with_population_records(
        responses.select(*feeds.POLL_KEY, "response_id", "body")
    )
    with StagingArea(lake.spark) as staging:
        parsed = staging.keep(
            parsed.withColumn("content_hash", content_hash(F.to_json("records")))
        )
        changed = join_with_prefilter(
            parsed, checkpoint_dataframe(find_changed_polls(parsed)), ["response_id"]
        )
        snapshots = POPULATION.per(*feeds.POLL_KEY).curate(
            feeds.explode_population_records(changed)
        )
        history.apply(staging.keep(snapshots.drop("nation_id")), allow_empty=True)
    layer_tables.refresh_views(lake, ["silver.population_history"])
    return history


def find_changed_polls(parsed_responses: DataFrame) -> DataFrame:
    """Return the IDs of accepted polls whose content hash changed, plus each feed's latest."""
    hashes = parsed_responses.select(
        *feeds.POLL_KEY, "response_id", "verdict", "content_hash"
    )
    current_hash = F.col("content_hash")
    hour = epoch_hour("fetched_at")
    polls = with_lag_and_lead(
        feeds.deduplicate_accepted_polls(hashes),
        OBJECT_KEY,
        "fetched_at",
        current_hash,
        hour,
    )
    changed = polls.filter(
        ~current_hash.eqNullSafe(F.col("previous")) | F.col("following").isNull()
    )
    return changed.select("response_id")


def quarantine_observations(lake: Lake, raw: DataFrame) -> DataFrame:
    """Write raw rows as ``rejected`` or ``passing`` in one commit, and return the rejected rows.

    Each subset is written directly to its own directory, because a single partitioned write would
    first sort all rows in each task. ``raw`` is scanned twice, so pass a materialised DataFrame.
    """
    validated = OBSERVATIONS.with_failed_rules(raw)
    passes_rules = F.col("failed_rules") == ""
    with lake.table("quarantine.observations").next_version() as version:
        # Use a literal to avoid parsing the passing rows again after the filter.
        version.write(
            validated.filter(passes_rules).withColumn("failed_rules", F.lit("")),
            "passing",
        )
        return version.write(validated.filter(~passes_rules), "rejected")


def latest_snapshot_time(raw: DataFrame) -> int | None:
    """Return the latest ``snapshot_ts`` that has a valid observation, in epoch microseconds.

    The latest snapshot nearly always qualifies, and one valid row is enough to confirm it. Older
    snapshots are parsed only as a fallback.
    """
    max_snapshot_micros = F.unix_micros(F.max("snapshot_ts"))
    micros = OBSERVATIONS.check(raw).agg(max_snapshot_micros).first()[0]
    if OBSERVATIONS.valid(
        raw.filter(F.col("snapshot_ts") == instant_of(micros))
    ).isEmpty():
        micros = OBSERVATIONS.valid(raw).agg(max_snapshot_micros).first()[0]
    return micros


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Return the current snapshot's raw rows. Predicate pushdown skips the other snapshots."""
    return raw.filter(F.col("snapshot_ts") == instant_of(latest_snapshot_time(raw)))


def curate_codes(raw_codes: DataFrame) -> DataFrame:
    """Curate the six code lists into one table of ``code_list``, ``code`` and ``code_text``."""
    return CODES.curate(
        CODES.check(raw_codes).filter(F.col("code_list").isin(*CODE_LISTS))
    )


def split_codes(codes: DataFrame) -> dict[str, DataFrame]:
    """Split the combined codes into one DataFrame per list, with its source file's column names."""
    CODES.check(codes)
    return {
        name: codes.filter(F.col("code_list") == name)
        .select(*CODES.columns)
        .toDF(*dataset.columns)
        for name, dataset in CODE_LISTS.items()
    }


def union_codes(code_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Union the code lists, preserving any extra columns. This is the inverse of ``split_codes``."""
    return union_all(
        df.select(F.lit(name).alias("code_list"), "*").withColumnsRenamed(
            dict(zip(CODE_LISTS[name].columns, CODES.columns, strict=True))
        )
        for name, df in code_lists.items()
    )


def malformed_base_years(raw_series: DataFrame) -> DataFrame:
    """Return the raw series whose base year fails to parse and is neither blank nor "-"."""
    base_year = SERIES.check(raw_series)["base_year"]
    return raw_series.filter(
        (clean(base_year) != "-") & to_whole_number(base_year).isNull()
    )


def _earliest_unprocessed_snapshot_time(
    lake: Lake, raw: DataFrame, metrics: DataFrame
) -> int | None:
    """Return the time of the earliest snapshot without metrics, using only ``snapshot_ts``.

    Processed snapshots whose row count has changed are also checked for late-arriving rows.
    """
    recorded_count = F.col("raw_rows")
    row_counts = raw.groupBy("snapshot_ts").count().join(metrics, "snapshot_ts", "left")
    earliest_micros, changed_micros = row_counts.agg(
        F.min(F.when(recorded_count.isNull(), F.unix_micros("snapshot_ts"))),
        F.collect_list(
            F.when(F.col("count") != recorded_count, F.unix_micros("snapshot_ts"))
        ),
    ).first()
    if changed_micros:
        _report_late_rows(
            lake,
            raw.filter(F.col("snapshot_ts").isin(*map(instant_of, changed_micros))),
        )
    return earliest_micros


def _report_late_rows(lake: Lake, raw: DataFrame) -> None:
    """History is not rewritten, so what it does not show goes to ``audit.late_observations``."""
    curated = OBSERVATIONS.curate(raw)
    history = observation_history(lake).read()
    join_conditions = [
        curated[name].eqNullSafe(history[name]) for name in OBSERVATIONS.columns
    ]
    late_rows = curated.join(
        history, [*join_conditions, is_valid_at(F.col("snapshot_ts"))], "left_anti"
    )
    audit.append_new_findings(
        lake, "late_observations", checkpoint_dataframe(late_rows)
    )
