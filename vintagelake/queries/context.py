"""Input tables and common transformations shared by the queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from vintagelake.operators.grouping import Job
from vintagelake.operators.joins import Lookup
from vintagelake.plans import gold, silver
from vintagelake.plans.datasets import (
    OBSERVATIONS,
    PERIODS,
    POPULATION,
    SERIES,
    SERIES_KEY,
)
from vintagelake.plans.manifest import open_manifest
from vintagelake.plans.onboarding import collect_deliveries
from vintagelake.plans.source_config import SourceConfig, parse_config
from vintagelake.sources.history_tables import Scd2Table
from vintagelake.sources.inputs import read_dense_input, read_input
from vintagelake.sources.scratch import checkpoint_dataframe
from vintagelake.sources.tables import Lake

# Range checks use this fixed year instead of the system clock, so results are reproducible.
RUN_YEAR = 2025


def load_source_configs(filename: str = "sources.toml") -> list[SourceConfig]:
    """Load source configurations from a TOML file bundled with this package."""
    return parse_config((files(__package__) / filename).read_text("utf-8"))


def _lazy_input(
    name: str, reader: Callable[..., DataFrame] = read_input
) -> cached_property:
    return cached_property(lambda self: reader(self.spark, self.data_dir, name))


@dataclass
class Inputs:
    """The input tables for one query, loaded lazily from a data directory."""

    spark: SparkSession
    data_dir: str

    listing_pages = _lazy_input("listing_pages")
    served_files = _lazy_input("served_files")
    api_responses = _lazy_input("api_responses")
    ingestion_manifest = _lazy_input("ingestion_manifest")
    manifest_updates = _lazy_input("manifest_updates")
    archived_files = _lazy_input("archived_files")
    raw_observations = _lazy_input("raw_observations", read_dense_input)
    raw_series = _lazy_input("raw_series")
    raw_codes = _lazy_input("raw_codes")
    raw_periods = _lazy_input("raw_periods")
    raw_population = _lazy_input("raw_population")

    @cached_property
    def latest_snapshot(self) -> DataFrame:
        """The raw rows of the latest snapshot that has a valid observation."""
        return silver.latest_snapshot(self.raw_observations)

    def snapshots(self, then: Job | None = None) -> DataFrame:
        """Curate the observations of all snapshots, optionally applying ``then`` per series."""
        return OBSERVATIONS.curate(
            self.raw_observations, together=SERIES_KEY, then=then
        )

    def cleaned_latest(self) -> DataFrame:
        """Return the latest snapshot cleaned and typed, without filtering or deduplication."""
        return OBSERVATIONS.clean(self.latest_snapshot)

    def current(self) -> DataFrame:
        """Return the curated observations of the latest snapshot, without ``snapshot_ts``."""
        return OBSERVATIONS.per().curate(self.latest_snapshot)

    def current_quarters(self, *scope: str) -> DataFrame:
        """Return only the current quarterly values, which is cheaper than computing ``current``."""
        return gold.quarterly_values(self.cleaned_latest(), scope)

    def series(self) -> DataFrame:
        """Return the curated series metadata."""
        return SERIES.curate(self.raw_series)

    def codes(self) -> Lookup:
        """Return the curated code lists as a lookup, with its size measured for join planning."""
        return Lookup.measure(checkpoint_dataframe(silver.curate_codes(self.raw_codes)))

    def national_population(self) -> DataFrame:
        """Return the national population, with one row per year."""
        return gold.national_population(POPULATION.valid(self.raw_population))

    def yearly_totals(self) -> DataFrame:
        """Return the latest snapshot's totals per series and year."""
        return gold.yearly_totals(self.cleaned_latest())

    def population_analysis(self) -> DataFrame:
        """Join the current quarterly observations to the national population."""
        return gold.population_analysis(
            self.current_quarters(), self.national_population()
        )

    def raw_tables(self, without: str | None = None) -> dict[str, DataFrame]:
        """Return the raw tables keyed by silver table name, optionally excluding ``without``."""
        input_attrs = {
            OBSERVATIONS.name: "raw_observations",
            SERIES.name: "raw_series",
            PERIODS.name: "raw_periods",
            POPULATION.name: "raw_population",
        }
        tables = {
            name: getattr(self, attr)
            for name, attr in input_attrs.items()
            if name != without
        }
        return tables | silver.split_codes(self.raw_codes)

    def deliveries(self) -> DataFrame:
        """Return all downloads and responses, flagging those marked as retired in the manifest."""
        return collect_deliveries(
            self.served_files, self.api_responses, self.ingestion_manifest
        )

    def lake_with_manifest(self) -> Lake:
        """Create a scratch lake initialised with the input manifest."""
        lake = Lake.scratch(self.spark)
        open_manifest(lake, self.ingestion_manifest)
        return lake

    def lake_with_gold(self) -> Lake:
        """Create a scratch lake with gold and its upstream silver tables, including history."""
        lake = Lake.scratch(self.spark)
        silver.refresh(lake, self.raw_tables(without=PERIODS.name), RUN_YEAR)
        gold.refresh(lake, silver.SilverTables.read(lake))
        return lake

    def stored_history(self) -> Scd2Table:
        """Build the SCD2 history of all snapshots in a scratch lake."""
        return silver.extend_observation_history(
            Lake.scratch(self.spark), self.raw_observations
        )
