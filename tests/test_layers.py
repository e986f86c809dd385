"""CLI-driven tests for the bronze, silver, gold and serving layers of a persistent lake."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tests.helpers import (
    assert_same_rows,
    day,
    read_files,
    make_df,
    collect_sorted_rows,
    run_duckdb_query,
)
from vintagelake import Lake, cli
from vintagelake.errors import ConfigError, SchemaError
from vintagelake.plans import archive, gold, revisions, silver
from vintagelake.plans.analysis import AnalysisParams
from vintagelake.plans.datasets import OBSERVATIONS
from vintagelake.queries.context import Inputs
from vintagelake.sources.inputs import RAW_OBSERVATIONS_SCHEMA


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory):
    """A lake whose silver and gold layers have been refreshed twice from the same input."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    for _ in range(2):
        assert cli.main(["refresh", lake.root, "--tables", awkward], spark) == 0
    return lake


def test_refresh_is_idempotent(spark, awkward, refreshed):
    table_names = list(Inputs(spark, awkward).raw_tables())
    totals = {
        "silver_refresh": silver.control_totals(refreshed, table_names),
        "gold_refresh": gold.control_totals(refreshed),
    }
    for query_name, totals_df in totals.items():
        assert_same_rows(totals_df, run_duckdb_query(query_name, awkward))
    assert silver.observation_history(refreshed).table.latest().number == 1


@pytest.mark.parametrize("name", gold.TABLES)
def test_gold_is_built_from_current_scd2_rows_only(awkward, refreshed, name):
    assert_same_rows(
        refreshed.table(f"gold.{name}").read(), run_duckdb_query(name, awkward)
    )


def test_quality_metrics_are_recorded_for_every_snapshot(awkward, refreshed):
    metrics_df = silver.read_quality_metrics(refreshed).filter(
        F.col("dataset") == OBSERVATIONS.name
    )
    assert_same_rows(
        metrics_df.select("snapshot_ts", F.inline("rules")),
        run_duckdb_query("observation_rule_metrics", awkward),
    )


def test_late_rows_for_applied_snapshot_are_audited_once(
    spark, awkward, refreshed, caplog
):
    raw_df = Inputs(spark, awkward).raw_observations
    late_df = make_df(
        spark, RAW_OBSERVATIONS_SCHEMA, [("PRZ", "2013", "Q01", "1", None, day(1))]
    )
    for batch_df in (raw_df.unionByName(late_df), late_df):
        history = silver.extend_observation_history(refreshed, batch_df)
    assert "late observations: 1" in caplog.text
    audit_df = refreshed.table("audit.late_observations").read()
    assert collect_sorted_rows(audit_df) == [(day(1), "PRZ", 2013, "Q01", 1.0, None)]
    assert history.table.latest().number == 1


def test_malformed_base_years_are_reported(awkward, refreshed):
    reported = collect_sorted_rows(refreshed.table("audit.malformed_base_years").read())
    assert reported and reported == collect_sorted_rows(
        run_duckdb_query("malformed_base_years", awkward)
    )


def test_lake_with_gold_has_full_silver_history(spark, awkward):
    history = silver.observation_history(Inputs(spark, awkward).lake_with_gold())
    assert_same_rows(history.read(), run_duckdb_query("observation_history", awkward))


def test_published_tables_reflect_refresh_in_new_session(spark, awkward, lake):
    raw_tables = Inputs(spark, awkward).raw_tables()
    initial_df = raw_tables[OBSERVATIONS.name].filter(F.col("snapshot_ts") < day(2))
    silver.refresh(
        lake,
        {OBSERVATIONS.name: initial_df, "sector": raw_tables["sector"].limit(0)},
        2025,
    )
    for _ in range(2):
        assert cli.main(["tables", lake.root, "stats"], spark) == 0
    assert cli.main(["refresh", lake.root, "--tables", awkward], spark) == 0

    session = spark.newSession()
    lookup_rows = run_duckdb_query("curate_lookups", awkward).to_pylist()
    expected = {
        "SELECT * FROM stats_silver.observations": run_duckdb_query(
            "observation_history", awkward
        ),
        "TABLE stats_gold.series_yearly_stats": run_duckdb_query(
            "series_yearly_stats", awkward
        ),
        "SELECT 'sector', code, code_text FROM stats_silver.sector": [
            row for row in lookup_rows if row["code_list"] == "sector"
        ],
    }
    for query, rows in expected.items():
        assert_same_rows(session.sql(query), rows)


def test_silver_rejects_second_origin(refreshed):
    with pytest.raises(ConfigError, match="comes from raw tables"):
        silver.register_origin(refreshed, "source office")


def test_missing_column_fails_refresh_before_any_write(spark, awkward, lake):
    raw_tables = Inputs(spark, awkward).raw_tables()
    with pytest.raises(SchemaError, match="nation_id"):
        silver.refresh(
            lake,
            raw_tables | {"population": raw_tables["population"].drop("nation_id")},
            2025,
        )
    assert not read_files(lake.root)


@pytest.mark.parametrize(
    ("question", "name", "column", "rows"),
    [
        ("population_range_stats", "national_population_yearly", "population", "true"),
        (
            "series_best_year",
            "series_best_year",
            "best_year_value",
            "series_id = 'PRB'",
        ),
        ("series_population_slice", "population_analysis", "value", "year = 2014"),
    ],
)
def test_injected_mismatch_fails_validation_and_blocks_publish(
    spark, refreshed, tmp_path, question, name, column, rows
):
    table = refreshed.table(f"gold.{name}")
    report_path = str(tmp_path / "report")
    original_df = table.read()
    delta = F.when(F.expr(rows), 1000 if column == "population" else 0.001).otherwise(0)
    table.write(original_df.withColumn(column, F.col(column) + delta))
    try:
        command = [
            "--output",
            report_path,
            "publish",
            refreshed.root,
            "--database",
            "checked",
        ]
        assert cli.main(command, spark) == 1
    finally:
        table.write(original_df)
    assert not spark.catalog.databaseExists("checked")
    results = collect_sorted_rows(
        spark.read.parquet(report_path).drop("primary_rows", "alternate_rows")
    )
    assert len(results) == 3
    assert [row for row in results if row[1:] != (0, 0, "PASS")] == [
        (question, 1, 1, "FAIL")
    ]


def test_incremental_yearly_totals_match_full_rebuild(spark, awkward, lake):
    cleaned_df = OBSERVATIONS.clean(Inputs(spark, awkward).raw_observations)
    initial_df, latest_df = (
        cleaned_df.filter(F.col("snapshot_ts") == day(n)) for n in (1, 50)
    )
    revisions.rebuild_yearly_totals(lake, initial_df)
    assert not revisions.update_yearly_totals(lake, latest_df).isEmpty()
    assert revisions.update_yearly_totals(lake, latest_df).isEmpty()
    assert_same_rows(
        lake.table(revisions.YEARLY_TOTALS).read(), gold.yearly_totals(latest_df)
    )
