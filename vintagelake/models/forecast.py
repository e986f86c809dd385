"""Forecast the next four quarters of each series.

A forecast is the last observed value plus three corrections: seasonality, trend and reversion to
the median. Their weights depend on the persistence of the series, since a rate is mean-reverting
and an index is not. The six weights are pooled across all series, because most are too short to
fit individually. They are fitted by predicting the last training year from the preceding years.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.plans.datasets import (
    FIRST_PLAUSIBLE_YEAR,
    OBSERVATION_KEY,
    QUARTERS,
    is_quarterly,
    quarter_index,
)
from vintagelake.sources.scratch import checkpoint_dataframe

MIN_TRAINING_ROWS = 12

_MIN_ROWS_TO_FIT = 8
_FEATURE_COUNT = 6
# Clip outlier residuals to this many mean absolute deviations when estimating seasonality.
_OUTLIER_DEVIATIONS = 3
# Downweight examples whose features or target exceed this multiple of the mean absolute step.
_FULL_WEIGHT_STEPS = 2
_RIDGE_PENALTY = 1.0


def forecast_year(observations: DataFrame, test_year: Column) -> DataFrame:
    """Return the ``forecast``, ``actual`` and ``baseline`` for each quarter of ``test_year``.

    The baseline is the last training value. No data from the test year onward leaks into a
    forecast, and series with fewer than twelve training rows are excluded.
    """
    examples = checkpoint_dataframe(_build_examples(observations, test_year))
    weights = _fit_ridge(
        examples.filter(~F.col("held_out") & (F.col("rows") >= _MIN_ROWS_TO_FIT))
    )
    correction = sum(
        F.col("features")[index] * weight for index, weight in enumerate(weights)
    )
    forecast = F.col("baseline") + F.col("step") * correction
    return examples.filter(
        F.col("held_out") & (F.col("rows") >= MIN_TRAINING_ROWS)
    ).select(
        *OBSERVATION_KEY,
        "actual",
        "baseline",
        F.when(_is_finite(forecast), forecast)
        .otherwise(F.col("baseline"))
        .alias("forecast"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors and the share of series beating the baseline."""
    actual = F.col("actual")
    errors = (
        F.avg(F.abs(F.col(name) - actual)).alias(name)
        for name in ("forecast", "baseline")
    )
    per_series = forecasts.groupBy("series_id").agg(*errors)
    return per_series.agg(
        F.count("*").alias("series"),
        F.avg("forecast").alias("forecast_error"),
        F.avg("baseline").alias("baseline_error"),
        F.avg((F.col("forecast") < F.col("baseline")).cast("int")).alias(
            "share_improved"
        ),
    )


def _build_examples(observations: DataFrame, test_year: Column) -> DataFrame:
    """Build features from series history for each quarter of the test year and the prior year.

    Years range from 1900 to the test year, so a window partition holds a few hundred rows at most.
    """
    year, target_year, past, time = map(F.col, ("year", "target_year", "past", "time"))
    ordered_window = Window.partitionBy("series_id", "target_year").orderBy("time")
    series_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    season = (time % len(QUARTERS)).cast("int")

    def last_observed(value: Column) -> Column:
        return F.last(F.when(past.isNotNull(), value), ignorenulls=True).over(
            series_window
        )

    def seasonal_effect(quarter: int) -> Column:
        # Dividing by count + 1 shrinks estimates based on few years toward zero.
        residual = F.when((season == quarter) & past.isNotNull(), F.col("capped"))
        total = F.coalesce(F.sum(residual).over(series_window), F.lit(0.0))
        return total / (F.count(residual).over(series_window) + 1)

    cap = _OUTLIER_DEVIATIONS * F.avg(F.abs("residual")).over(series_window)
    slope = F.regr_slope(past, time).over(series_window)
    trend_line = F.regr_intercept(past, time).over(series_window) + slope * time
    variance = F.var_pop("level").over(series_window)
    variance_ratio = F.try_divide(
        F.avg(F.col("move") ** 2).over(series_window), 2 * variance
    )
    with_components = (
        observations.filter(is_quarterly())
        .select(
            "*",
            F.posexplode(F.array(test_year, test_year - 1)).alias(
                "back", "target_year"
            ),
        )
        .filter(year.between(FIRST_PLAUSIBLE_YEAR, target_year))
        .withColumns(
            {
                "time": quarter_index(),
                "past": F.when(year < target_year, F.col("value")),
            }
        )
        .withColumn("residual", past - trend_line)
        .withColumn("capped", F.greatest(-cap, F.least("residual", cap)))
        .withColumn(
            "seasonal", F.array(*map(seasonal_effect, range(len(QUARTERS))))[season]
        )
        .withColumn("level", past - F.col("seasonal"))
        .withColumn("move", F.col("level") - F.lag("level").over(ordered_window))
        .withColumns(
            {
                "rows": F.count(past).over(series_window),
                "baseline": last_observed(past),
                "step": F.avg(F.abs("move")).over(series_window),
                "persistence": F.greatest(1 - variance_ratio, F.lit(0.0)),
                "season_shift": F.col("seasonal") - last_observed(F.col("seasonal")),
                "drift": slope * (time - last_observed(time)),
                "pull": F.percentile("level", 0.5).over(series_window)
                - last_observed(F.col("level")),
            }
        )
        .filter(year == target_year)
    )
    # Normalize by the mean absolute step so series of different scales can share weights.
    corrections = [
        F.try_divide(name, "step") for name in ("season_shift", "drift", "pull")
    ]
    features = [
        *corrections,
        *(correction * F.col("persistence") for correction in corrections),
    ]
    return with_components.select(
        *OBSERVATION_KEY,
        (F.col("back") == 0).alias("held_out"),
        F.col("value").alias("actual"),
        "rows",
        "baseline",
        "step",
        F.array(*features).alias("features"),
    )


def _fit_ridge(examples: DataFrame) -> list[float]:
    """Fit a weighted ridge regression. Spark sums the cross products; the driver solves a 6x7 matrix."""
    target = F.try_divide(F.col("actual") - F.col("baseline"), "step")
    terms = F.col("terms")
    max_abs_term = F.array_max(F.transform(terms, lambda term: F.abs(term)))
    damping = F.greatest(max_abs_term / _FULL_WEIGHT_STEPS, F.lit(1.0))
    weighted = (
        examples.select(F.array_append("features", target).alias("terms"))
        .filter(F.forall(terms, _is_finite))
        .withColumn("damping", damping)
        .select(F.transform(terms, lambda term: term / F.col("damping")).alias("terms"))
    )
    shape = _FEATURE_COUNT, _FEATURE_COUNT + 1
    sums = weighted.agg(
        *(F.sum(terms[i] * terms[j]) for i, j in np.ndindex(shape))
    ).first()
    products = np.array([total or 0.0 for total in sums]).reshape(shape)
    weights = np.linalg.solve(
        products[:, :-1] + _RIDGE_PENALTY * np.eye(_FEATURE_COUNT), products[:, -1]
    )
    # Round away floating-point noise from summation order so forecasts are reproducible.
    return weights.round(6).tolist()


def _is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")
