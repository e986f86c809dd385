"""Test that jobs over all snapshots keep each non-skewed series in one size-bounded partition."""

from __future__ import annotations

import re
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.helpers import (
    AQE_CONF,
    assert_same_rows,
    day,
    make_df,
    plan_of,
    run_duckdb_query,
    settings,
)
from vintagelake.errors import ConfigError
from vintagelake.models import revision_risk
from vintagelake.operators import history
from vintagelake.operators.grouping import in_whole_groups
from vintagelake.operators.joins import HOT_KEY_ROWS_SETTING
from vintagelake.plans import monitoring, revisions
from vintagelake.plans.datasets import OBSERVATIONS
from vintagelake.queries import all_queries
from vintagelake.queries.context import Inputs
from vintagelake.sources.inputs import RAW_OBSERVATIONS_SCHEMA
from vintagelake.sources.scratch import StagingArea

QUERIES = all_queries()
TASK_ROWS = 200
SERIES_TASKS = 8


@pytest.fixture(scope="module")
def skewed(tmp_path_factory, awkward):
    """Write synthetic snapshots with many short series, a null ID and a duplicate-heavy hot key."""
    copies_by_series = {f"PR{i}": 1 for i in range(40)} | {
        None: 1,
        " PR1 ": 1,
        "PR_HOT": 20,
    }
    rows = [
        {
            "series_id": series_id,
            "year": str(2023 + period_index // 5),
            "period": f"Q0{period_index % 5 + 1}",
            "value": (
                str(series_index + copy_index + snapshot * (period_index % 3))
                if (series_index + period_index) % 17
                else "-"
            ),
            "footnote_codes": None if (series_index + snapshot) % 7 else "R",
            "snapshot_ts": day(snapshot),
        }
        for snapshot in range(4)
        for series_index, (series_id, num_copies) in enumerate(copies_by_series.items())
        for period_index in range(10)
        for copy_index in range(num_copies)
        if (series_index + period_index + snapshot) % 6
    ]
    data_dir = tmp_path_factory.mktemp("skewed")
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "raw_observations.parquet")
    for name in ("raw_series", "raw_codes", "raw_periods", "raw_population"):
        pq.write_table(
            pq.read_table(f"{awkward}/{name}.parquet"), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def session(spark):
    """Yield a session with AQE partition coalescing and a per-task row limit of ``TASK_ROWS``."""
    session = spark.newSession()
    with settings(session, AQE_CONF | {HOT_KEY_ROWS_SETTING: str(TASK_ROWS)}):
        yield session


def run(session, query_name: str, data_dir: str):
    """Run a query and return its result, plus the plans of its Parquet writes and of the result."""
    original_write = DataFrameWriter.parquet
    plans = []

    def spy_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", spy_write):
        result_df = QUERIES[query_name](session, data_dir)
    return result_df, [*plans, plan_of(result_df)]


def filter_plans_partitioned_by_series(plans: list[str]) -> list[str]:
    """Return plans that shuffle unaggregated rows by series into ``SERIES_TASKS`` partitions."""
    exchange_pattern = (
        rf"hashpartitioning\(series_id#\d+, {SERIES_TASKS}\), REPARTITION_BY_NUM"
    )
    return [
        plan
        for plan in plans
        if re.search(rf"{exchange_pattern}.*\n(?!.*Aggregate)", plan)
    ]


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_partition_size_stays_bounded_as_input_grows(session, count):
    df = session.range(count).withColumn("group", F.floor(F.col("id") / 4))
    partitioned_df = in_whole_groups(
        df, ["group"], lambda subset_df: subset_df.select(F.spark_partition_id())
    )
    partition_sizes = [
        row["count"]
        for row in partitioned_df.groupBy(partitioned_df[0]).count().collect()
    ]
    assert sum(partition_sizes) == count and max(partition_sizes) < 1.5 * TASK_ROWS


def test_partition_count_accounts_for_row_weights(session):
    def explode_copies(subset_df):
        return subset_df.select(
            F.spark_partition_id().alias("task"), F.explode("copies")
        )

    df = session.range(400).withColumn("copies", F.array_repeat("id", 10))
    partitioned_df = in_whole_groups(
        df, ["id"], explode_copies, weight=F.size("copies")
    )
    partition_sizes = Counter(row.task for row in partitioned_df.collect())
    assert (
        partition_sizes.total() == 4_000 and len(partition_sizes) == 4_000 / TASK_ROWS
    )


def test_hot_key_is_partially_aggregated_before_shuffle(session):
    group_key = F.when(F.col("id") < 1_000, F.col("id") % 100).alias("group")
    df = session.range(3_000).select(group_key)
    counts_df = in_whole_groups(
        df, ["group"], lambda subset_df: subset_df.groupBy("group").count()
    )
    assert re.search(r"ENSURE_REQUIREMENTS.*\n.*partial_count", plan_of(counts_df))
    assert_same_rows(
        counts_df, [(None, 2_000), *((group_id, 10) for group_id in range(100))]
    )


def test_partitioning_by_non_key_column_raises(session, skewed):
    with pytest.raises(ConfigError, match="value"):
        OBSERVATIONS.profile(
            Inputs(session, skewed).raw_observations, together=["value"]
        )


@pytest.mark.parametrize(
    ("name", "steps"),
    [
        ("observation_rule_metrics", 1),
        ("observations_last_known", 1),
        ("curate_observations", 1),
        ("series_revision_summary", 1),
        ("history_apply_snapshot", 2),
        ("gold_refresh", 2),
    ],
)
def test_partitioning_by_series_preserves_query_results(session, skewed, name, steps):
    result_df, plans = run(session, name, skewed)
    assert len(filter_plans_partitioned_by_series(plans)) == steps
    assert_same_rows(result_df, run_duckdb_query(name, skewed))


def test_revision_features_reuse_curation_shuffle(session, skewed):
    result_df, plans = run(session, "revision_risk_model", skewed)
    (plan,) = filter_plans_partitioned_by_series(plans)
    post_shuffle_plan = plan.split("REPARTITION_BY_NUM")[0]
    assert "Window" in post_shuffle_plan and post_shuffle_plan.count("Exchange") == 1
    inputs = Inputs(session, skewed)
    expected_df = revision_risk.describe(OBSERVATIONS.curate(inputs.raw_observations))
    features_df = inputs.snapshots(then=revision_risk.describe)
    assert Counter(features_df.collect()) == Counter(expected_df.collect())
    assert not result_df.isEmpty()


def test_history_input_is_partitioned_by_series_for_curation(session, skewed):
    result_df, plans = run(session, "validate_answers", skewed)
    assert any("raw_rows" in plan for plan in filter_plans_partitioned_by_series(plans))
    assert_same_rows(result_df, run_duckdb_query("validate_answers", skewed))


def test_published_layers_are_independent_of_partitioning(spark, session, skewed):
    result_df, plans = run(session, "publish_layer_tables", skewed)
    assert len(filter_plans_partitioned_by_series(plans)) == 2
    assert_same_rows(
        result_df, QUERIES["publish_layer_tables"](spark.newSession(), skewed)
    )


def test_rows_are_deduplicated_across_snapshots_before_history_shuffle(session, skewed):
    shuffled_counts = []

    def spy_in_whole_groups(df, *args, **kwargs):
        shuffled_counts.append(df.filter("series_id = 'PR2'").count())
        return in_whole_groups(df, *args, **kwargs)

    with patch.object(history, "in_whole_groups", spy_in_whole_groups):
        QUERIES["publish_layer_tables"](session, skewed)
    curated_df = (
        Inputs(session, skewed)
        .snapshots()
        .filter("series_id = 'PR2'")
        .drop("snapshot_ts")
    )
    assert (
        shuffled_counts == [curated_df.distinct().count()]
        and shuffled_counts[0] < curated_df.count()
    )


def test_gold_refresh_deduplicates_rows_across_snapshots_before_staging(
    session, skewed
):
    original_keep = StagingArea.keep
    staged_counts = []

    def spy_keep(staging, df):
        staged_df = original_keep(staging, df)
        staged_counts.append(
            staged_df.filter("series_id = 'PR2' AND valid_rows > 0").count()
        )
        return staged_df

    with patch.object(StagingArea, "keep", spy_keep):
        QUERIES["gold_refresh"](session, skewed)
    curated_df = (
        Inputs(session, skewed)
        .snapshots()
        .filter("series_id = 'PR2'")
        .drop("snapshot_ts")
    )
    assert (
        staged_counts == [curated_df.distinct().count()]
        and staged_counts[0] < curated_df.count()
    )


def test_duplicate_key_detection_uses_one_shuffle_with_small_partitions(
    session, skewed
):
    result_df, (plan,) = run(session, "duplicate_observation_keys", skewed)
    regular_key_plan, hot_key_plan, _ = plan.split("FileScan")
    (num_partitions,) = re.findall(
        r"hashpartitioning\(series_id#\d+, (\d+)\), REPARTITION_BY_NUM",
        regular_key_plan,
    )
    assert (
        regular_key_plan.count("Exchange") == 1
        and int(num_partitions) > 3 * SERIES_TASKS
    )
    assert "partial_count" in hot_key_plan.split("Exchange")[-1]
    assert_same_rows(result_df, run_duckdb_query("duplicate_observation_keys", skewed))


@pytest.mark.parametrize("task_rows", [1, 20, 1_000])
def test_duplicate_key_edge_cases_are_independent_of_partitioning(session, task_rows):
    # Synthetic rows with deliberately malformed values.
    invalid_key_rows = [
        (None, "2024", "Q01", "1", None, day(1)),
        ("  ", "2024", "Q01", "1", None, day(1)),
        ("PR1", "2024.0", "Q01", "1", None, day(1)),
        ("PR1", "2024", "", "1", None, day(1)),
        ("PR2", "2024", "Q01", "1", None, None),
    ]
    rows = [
        *invalid_key_rows * 2,
        *[("PR3", "2024", "Q01", value, None, day(1)) for value in ("-", None)],
        *[("PR4", "2024", "Q01", str(i % 3), None, day(1)) for i in range(9)],
        ("PR5", "2024", "Q01", "0", None, day(1)),
        (" PR5 ", " 2024", "q01", "-0.0", "R", day(1)),
        ("PR5", "2024", "Q01", "NaN", None, day(1)),
        ("PR5", "2024", "Q01", "7", None, day(2)),
    ]
    expected = [
        (day(1), "PR3", 2024, "Q01", 2, 0, None, None),
        (day(1), "PR4", 2024, "Q01", 9, 3, 0.0, 2.0),
        (day(1), "PR5", 2024, "Q01", 3, 1, 0.0, 0.0),
    ]
    raw_df = make_df(session, RAW_OBSERVATIONS_SCHEMA, rows)
    with settings(session, {HOT_KEY_ROWS_SETTING: str(task_rows)}):
        assert_same_rows(monitoring.duplicate_observation_keys(raw_df), expected)
        assert monitoring.duplicate_observation_keys(raw_df.limit(0)).isEmpty()


def test_change_volume_reuses_curation_shuffle_and_sort(session, skewed):
    result_df, plans = run(session, "snapshot_change_volume", skewed)
    (plan,) = filter_plans_partitioned_by_series(plans)
    window_input_plan = plan.split("REPARTITION_BY_NUM")[0].split("Window")[-1]
    assert window_input_plan.count("Exchange") == window_input_plan.count("Sort [") == 1
    assert_same_rows(result_df, run_duckdb_query("snapshot_change_volume", skewed))


@pytest.mark.parametrize("task_rows", [1, 5, 1_000])
def test_change_volume_edge_cases_are_independent_of_partitioning(
    session, tmp_path, task_rows
):
    # Synthetic rows with deliberately malformed values. The day 3 snapshot has no valid rows.
    rows = [
        *[(None, "2024", "Q01", "1", None, day(n)) for n in (1, 2, 3)],
        *[("PR_BACK", "2024", "Q01", "1", None, day(n)) for n in (1, 4)],
        *[("PR_HOT", "2024", "Q01", "2", None, day(n)) for n in (1, 2, 4)] * 3,
        ("PR1", "2024", "Q01", "1", None, day(1)),
        (" PR1 ", "2024", "q01", "3", None, day(1)),
        ("PR1", "2024", "Q01", "3.0", "R", day(2)),
        ("PR1", "2024", "Q01", "-", "R", day(3)),
        ("PR1", "2024", "Q01", "4", "R", day(4)),
    ]
    expected = [
        (day(1), 3, 0, 0, 0, 0),
        (day(2), 0, 1, 0, 1, 1),
        (day(4), 1, 0, 1, 0, 1),
    ]
    raw_df = make_df(session, RAW_OBSERVATIONS_SCHEMA, rows)
    data_dir = str(tmp_path)
    raw_df.write.parquet(f"{data_dir}/raw_observations.parquet")
    with settings(session, {HOT_KEY_ROWS_SETTING: str(task_rows)}):
        assert_same_rows(QUERIES["snapshot_change_volume"](session, data_dir), expected)
        assert_same_rows(
            revisions.change_volume(Inputs(session, data_dir).snapshots()), expected
        )
