"""Tests for curation and the three analysis queries, using data small enough to verify by hand."""

from __future__ import annotations

import pytest

from tests.helpers import day, make_df, collect_sorted_rows
from vintagelake.errors import SchemaError
from vintagelake.operators.cleaning import normalize_columns
from vintagelake.plans import analysis, gold, silver
from vintagelake.plans.datasets import OBSERVATIONS, POPULATION
from vintagelake.sources.inputs import RAW_OBSERVATIONS_SCHEMA

OBSERVATION_ROWS = [
    ("PRA  ", "2020", "q01", " 1.5"),
    ("PRA", "2020", "Q02", "2.5"),
    ("PRA", "2020", "Q05", "99"),
    ("PRA", "2021", "Q01", "4.0"),
    ("PRA", "2021", "Q01", "n/a"),
    ("PRB", "2020", "Q01", "-3"),
    ("PRB", "2021", "Q01", "-5"),
    ("PRC", "2020", "Q05", "7"),
    ("XXD", "1800", "Q01", "1"),
    ("", "2020", "Q01", "1"),
    ("PRB", "abc", "Q01", "-"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(
        spark,
        RAW_OBSERVATIONS_SCHEMA,
        [(*row, None, day(1)) for row in OBSERVATION_ROWS],
    )


@pytest.fixture(scope="module")
def national(spark):
    population_by_year = {2012: 50, 2013: 100, 2014: 200, 2015: 300, 2016: 0, 2020: 500}
    rows = [("United States", "US", *pair) for pair in population_by_year.items()]
    rows += [("UNITED STATES ", "US", 2020, 400), ("Norlandia", "NO", 2021, 9)]
    schema = "nation string, nation_id string, year int, population bigint"
    return gold.national_population(POPULATION.curate(make_df(spark, schema, rows)))


def test_best_year_excludes_annual_average_and_breaks_ties_by_latest_year(raw):
    expected = [("PRA", 2021, 4.0, 1), ("PRB", 2020, -3.0, 1), ("XXD", 1800, 1.0, 1)]
    for df in (OBSERVATIONS.curate(raw), OBSERVATIONS.clean(raw.union(raw))):
        assert collect_sorted_rows(gold.best_years(gold.yearly_totals(df))) == expected


def test_population_stats_report_observed_year_range(national):
    assert collect_sorted_rows(analysis.population_stats(national)) == [
        (2013, 2015, 3, 200.0, 100.0)
    ]


def test_series_slice_keeps_years_without_population_unless_matched_only(raw, national):
    joined_df = gold.population_analysis(OBSERVATIONS.curate(raw), national)
    params = analysis.AnalysisParams(series_id="PRA")
    expected = [("PRA", 2020, "Q01", 1.5, 500), ("PRA", 2021, "Q01", 4.0, None)]
    assert collect_sorted_rows(analysis.series_slice(joined_df, params)) == expected
    assert (
        collect_sorted_rows(analysis.series_slice(joined_df, params, matched_only=True))
        == expected[:1]
    )


def test_warn_rules_count_failures_without_dropping_rows(raw):
    profile = OBSERVATIONS.profile(raw).first()
    assert (profile.raw_rows, profile.rejected_rows, profile.curated_rows) == (11, 3, 8)
    assert {
        rule.rule_name: rule.failed for rule in profile.rules if rule.action == "warn"
    } == {
        "series_id_looks_like_pr": 2,
        "year_in_plausible_range": 2,
        "period_code_well_formed": 0,
    }


def test_quarantine_splits_input_into_rejected_and_valid_rows(lake, raw):
    rejected_df = silver.quarantine_observations(lake, raw)
    assert dict(rejected_df.select("value", "failed_rules").collect()) == {
        "n/a": "value_is_numeric",
        "1": "series_id_not_null",
        "-": "year_not_null,value_is_numeric",
    }
    valid_df = lake.table("quarantine.observations").read("passing")
    assert collect_sorted_rows(
        rejected_df.union(valid_df).drop("failed_rules")
    ) == collect_sorted_rows(raw)


def test_curate_reports_missing_columns_and_ignores_extra_columns(raw):
    with pytest.raises(SchemaError, match=r"missing \['value'\].*available.*'worth'"):
        OBSERVATIONS.curate(raw.withColumnRenamed("value", "worth"))
    assert (
        "extra" not in OBSERVATIONS.curate(raw.withColumn("extra", raw.value)).columns
    )


def test_column_names_are_normalized_and_duplicate_or_empty_names_raise(raw):
    df = raw.select("year", "value")
    assert normalize_columns(df.toDF(" Nation ID", "a.B-")).columns == [
        "nation_id",
        "a_b",
    ]
    for names in (("Year", " year"), ("year", "?")):
        with pytest.raises(SchemaError):
            normalize_columns(df.toDF(*names))
