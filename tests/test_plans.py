"""Tests for the physical plan properties that let jobs scale to very large tables."""

from __future__ import annotations

import re

import pytest

from tests.helpers import assert_same_rows, make_df, plan_of, settings
from vintagelake.operators import history
from vintagelake.plans import archive, gold, layer_tables, silver
from vintagelake.queries import all_queries
from vintagelake.queries.context import Inputs
from vintagelake.sources import feeds
from vintagelake.sources.scratch import checkpoint_dataframe

QUERIES = all_queries()


@pytest.fixture
def inputs(spark, awkward):
    explain_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, explain_conf):
        yield Inputs(spark, awkward)


def get_shuffle_keys(df) -> list[str]:
    matches = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_of(df))
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


def get_shuffled_or_sorted_columns(df) -> set[str]:
    """Return the names of all columns that pass through a shuffle or a sort."""
    column_names = set()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() in ("Exchange", "Sort"):
            column_names.update(re.findall(r"(\w+):", node.schema().catalogString()))
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return column_names


def test_yearly_totals_push_down_snapshot_filter_and_prune_columns(inputs):
    plan = plan_of(inputs.yearly_totals())
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(snapshot_ts", plan)
    assert "footnote_codes" not in plan


def test_yearly_totals_need_one_shuffle_and_no_sort(inputs):
    yearly_df = inputs.yearly_totals()
    assert "Sort" not in plan_of(yearly_df)
    assert get_shuffle_keys(gold.best_years(yearly_df)) == [
        "series_id",
        "series_id, year",
    ]


def test_curation_partially_aggregates_duplicates_before_single_shuffle(inputs):
    _, before_shuffle = plan_of(inputs.snapshots()).split("Exchange")
    assert "partial_max" in before_shuffle


def test_population_join_does_not_shuffle_observations_by_year(inputs):
    observations_plan, _ = plan_of(inputs.population_analysis()).split(
        "BroadcastExchange"
    )
    assert observations_plan.count("Exchange") == 1


def test_version_selection_and_change_detection_do_not_shuffle_content(inputs):
    decisions_df = QUERIES["content_change_decisions"](inputs.spark, inputs.data_dir)
    served_df = inputs.served_files
    version_dfs = archive.find_changed_versions(served_df), archive.get_latest_versions(
        served_df
    )
    for df in (decisions_df, *version_dfs):
        assert get_shuffled_or_sorted_columns(df) & {"content", "source_object"} == {
            "source_object"
        }
    assert re.search(r"sha2.*\n.*BroadcastHashJoin.*LeftSemi", plan_of(decisions_df))


def test_poll_window_does_not_shuffle_or_sort_payloads(inputs):
    changed_df = silver.find_changed_polls(
        feeds.with_canonical_form(inputs.api_responses)
    )
    assert get_shuffled_or_sorted_columns(changed_df) & {
        "body",
        "canonical_json",
        "content_hash",
    } == {"content_hash"}


def test_scd2_build_shuffles_snapshot_rows_once(inputs):
    spec = silver.POPULATION_HISTORY
    df = feeds.explode_population_records(
        feeds.with_population_records(inputs.api_responses)
    )
    schedule_df = checkpoint_dataframe(
        history.build_snapshot_schedule(df, spec.version, spec.scope)
    )
    assert get_shuffle_keys(
        history.build_scd2_from_snapshots(df, schedule_df, spec)
    ) == [", ".join(spec.row_key)]


def test_data_dictionary_shuffles_each_column_separately(spark, lake):
    rows = [("a", 0.0, None), ("a", -0.0, None), ("", None, None), (None, None, None)]
    lake.table("silver.filled").write(
        make_df(spark, "copies string, value double, note int", rows)
    )
    lake.table("gold.empty").write(make_df(spark, "year int", []))
    layer_tables.publish(lake, "narrow")
    dictionary_df = layer_tables.data_dictionary(spark.newSession(), "narrow")
    assert sorted(get_shuffle_keys(dictionary_df)) == [
        "copies",
        "note",
        "value",
        "year",
    ]
    expected = [
        ("silver", "filled", "copies", 4, 1, 2),
        ("silver", "filled", "value", 4, 2, 1),
        ("silver", "filled", "note", 4, 4, 0),
        ("gold", "empty", "year", 0, 0, 0),
    ]
    assert_same_rows(dictionary_df, expected)


@pytest.mark.parametrize(
    "name",
    ["listing_entries", "listing_page_audit"],
)
def test_parsing_avoids_shuffles_and_python_udfs(inputs, name):
    plan = plan_of(QUERIES[name](inputs.spark, inputs.data_dir))
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    [
        "best_year_by_snapshot",
        "content_change_decisions",
        "manifest_report",
        "observations_described",
        "sector_best_year_leaders",
        "snapshot_change_volume",
        "snapshot_parity",
    ],
)
def test_queries_avoid_single_partitions_cross_joins_and_python_udfs(inputs, name):
    plan = plan_of(QUERIES[name](inputs.spark, inputs.data_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)
