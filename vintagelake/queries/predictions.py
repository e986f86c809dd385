"""Queries that train models on the observations and return predictions on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagelake.functions.times import utc_year
from vintagelake.models import forecast, revision_risk
from vintagelake.plans import audit
from vintagelake.queries.context import Inputs
from vintagelake.sources.scratch import StagingArea
from vintagelake.sources.tables import Lake


def revision_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the revision risk of each value in the second-latest snapshot."""
    lake = Lake.scratch(spark)
    with StagingArea(spark) as staging:
        features = staging.keep(
            Inputs(spark, data_dir).snapshots(then=revision_risk.describe)
        )
        predictions = lake.table("gold.revision_risk").write(
            revision_risk.score_holdout(features)
        )
    metrics = {"area_under_roc": revision_risk.area_under_roc(predictions)}
    audit.record_metrics(lake, "revision_risk", metrics)
    return predictions


def series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts and actuals per series for the year before the latest snapshot."""
    current_quarters = Inputs(spark, data_dir).current_quarters("snapshot_ts")
    forecasts = forecast.forecast_year(current_quarters, utc_year("snapshot_ts") - 1)
    metrics = forecast.evaluate_forecasts(forecasts).first().asDict()
    audit.record_metrics(Lake.scratch(spark), "series_forecast", metrics)
    return forecasts
