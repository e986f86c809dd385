"""Tests for approximate aggregate accuracy, model holdout performance and data leakage."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, run_duckdb_query
from vintagelake import Lake
from vintagelake.functions.times import utc_year
from vintagelake.models import forecast, revision_risk
from vintagelake.plans import audit
from vintagelake.plans.datasets import QUARTERS
from vintagelake.queries import checks, predictions
from vintagelake.queries.context import Inputs
from vintagelake.sources.scratch import checkpoint_dataframe

KEY = ["series_id", "year", "period"]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def curated(folder):
    return run_duckdb_query("curate_observations", folder).to_pandas()


@pytest.fixture(scope="module")
def quarters(curated):
    """Return the quarterly rows of each snapshot, oldest snapshot first."""
    return [
        snapshot_pdf
        for _, snapshot_pdf in curated[curated.period.isin(QUARTERS)].groupby(
            "snapshot_ts"
        )
    ]


@pytest.fixture(scope="module")
def model_lake(spark):
    """Patch ``Lake.scratch`` so that this module's queries write to one shared lake."""
    lake = Lake.scratch(spark)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Lake, "scratch", lambda _: lake)
        yield lake


def read_model_metrics(lake, model_name: str) -> dict:
    metrics_df = (
        lake.table(audit.MODEL_METRICS).read().filter(F.col("model") == model_name)
    )
    return dict(metrics_df.select("metric", "value").collect())


@pytest.fixture(scope="module")
def risks(spark, folder, model_lake):
    return predictions.revision_risk_model(spark, folder)


@pytest.fixture(scope="module")
def forecasts(spark, folder, model_lake):
    return predictions.series_forecast(spark, folder)


def test_approx_distinct_counts_are_within_five_percent(spark, folder, curated):
    profile = checks.approx_snapshot_profile(spark, folder).toArrow().to_pylist()
    assert len(profile) == curated.snapshot_ts.nunique()
    raw_row_counts = pd.read_parquet(
        f"{folder}/raw_observations.parquet"
    ).snapshot_ts.value_counts()
    for row in profile:
        assert row["raw_rows"] == raw_row_counts[row["snapshot_ts"]]
        snapshot_pdf = curated[curated.snapshot_ts == row["snapshot_ts"]]
        cumulative_pdf = curated[
            curated.snapshot_ts <= row["snapshot_ts"]
        ].drop_duplicates(KEY)
        estimates = (
            row["series_estimate"],
            row["key_estimate"],
            row["keys_so_far_estimate"],
        )
        assert estimates == pytest.approx(
            (snapshot_pdf.series_id.nunique(), len(snapshot_pdf), len(cumulative_pdf)),
            0.05,
        )


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder, quarters):
    series_pdf = run_duckdb_query("curate_series", folder).to_pandas()
    groups = (
        quarters[-1]
        .merge(series_pdf, on="series_id")
        .groupby(["measure_code", "duration_code"])
    )
    estimates = checks.approx_value_quantiles(spark, folder).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = sorted(groups.get_group((row.measure_code, row.duration_code)).value)
        count = len(values)
        assert (row.value_count, row.min_value, row.max_value) == (
            count,
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                values[max(min_rank - 1, 0)]
                <= estimate
                <= values[min(max_rank, count - 1)]
            )


def test_revised_values_get_higher_risk_scores(risks, quarters, model_lake):
    joined_pdf = quarters[-2].merge(quarters[-1], on=KEY)
    labels_pdf = joined_pdf[KEY].assign(
        revised=joined_pdf.value_x != joined_pdf.value_y
    )
    assert_same_rows(risks.drop("risk"), labels_pdf.to_dict("records"))

    scored_pdf = risks.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    num_revised = scored_pdf.revised.sum()
    num_unchanged = (~scored_pdf.revised).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.revised].mean() - (num_revised + 1) / 2
    ) / num_unchanged
    assert auc >= 0.7
    assert revision_risk.area_under_roc(risks) == pytest.approx(auc)
    assert read_model_metrics(model_lake, "revision_risk") == {
        "area_under_roc": pytest.approx(auc)
    }


def test_risk_scores_have_no_leakage_from_latest_snapshot(
    spark, folder, risks, curated
):
    is_latest = F.col("snapshot_ts") == curated.snapshot_ts.max().to_pydatetime()
    snapshots_df = (
        Inputs(spark, folder)
        .snapshots()
        .filter(~is_latest | (F.col("period") != "Q02"))
    )
    masked_df = snapshots_df.withColumn(
        "value", F.when(is_latest, -1.0).otherwise(F.col("value"))
    )
    rescored_df = revision_risk.score_holdout(
        checkpoint_dataframe(revision_risk.describe(masked_df))
    )
    joined_pdf = rescored_df.toPandas().merge(risks.toPandas(), on=KEY)
    assert len(joined_pdf) and joined_pdf.risk_x.to_numpy() == pytest.approx(
        joined_pdf.risk_y.to_numpy(), abs=1e-9
    )


def test_forecast_beats_last_value_baseline_for_most_series(
    forecasts, quarters, model_lake
):
    current_pdf = quarters[-1].sort_values(KEY)
    test_year = current_pdf.snapshot_ts.max().year - 1
    training_values = (
        current_pdf[current_pdf.year.between(1900, test_year - 1)]
        .groupby("series_id")
        .value
    )
    baselines = training_values.last()[training_values.size() >= 12].rename("baseline")
    expected_pdf = current_pdf[current_pdf.year == test_year][[*KEY, "value"]].merge(
        baselines, on="series_id"
    )
    assert_same_rows(forecasts.drop("forecast"), expected_pdf.to_dict("records"))

    forecasts_pdf = forecasts.toPandas().set_index("series_id")
    assert forecasts_pdf.forecast.map(math.isfinite).all()
    mae_pdf = (
        forecasts_pdf[["forecast", "baseline"]]
        .sub(forecasts_pdf.actual, axis=0)
        .abs()
        .groupby(level=0)
        .mean()
    )
    share_improved = (mae_pdf.forecast < mae_pdf.baseline).mean()
    assert share_improved >= 0.55
    assert (
        forecast.evaluate_forecasts(forecasts).first().share_improved == share_improved
    )
    assert (
        read_model_metrics(model_lake, "series_forecast")["share_improved"]
        == share_improved
    )


def test_forecasts_have_no_leakage_from_test_year_onward(spark, folder, forecasts):
    current_df = Inputs(spark, folder).current_quarters("snapshot_ts")
    test_year = utc_year("snapshot_ts") - 1
    masked_value = F.when(F.col("year") >= test_year, -1.0).otherwise(F.col("value"))
    recomputed_df = forecast.forecast_year(
        current_df.withColumn("value", masked_value), test_year
    )
    assert_same_rows(recomputed_df.drop("actual"), forecasts.drop("actual"))
