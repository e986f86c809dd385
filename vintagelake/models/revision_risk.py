"""Predict which published quarterly values will be revised in the next snapshot.

A logistic regression uses a value's age, footnotes and revision history as features. All are
categorical with bounded cardinality, so examples are first counted per feature combination
(``traits``). Training and scoring then run on those few weighted rows, not on every observation.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.functions.times import instant_of, utc_date
from vintagelake.operators.history import build_snapshot_schedule
from vintagelake.operators.joins import join_lookup
from vintagelake.plans.datasets import (
    OBSERVATION_KEY,
    QUARTERS,
    is_quarterly,
    quarter_index,
)
from vintagelake.sources.scratch import checkpoint_dataframe

# Ages up to this many quarters each get a category; older ones are bucketed by powers of two.
_EXACT_AGES = 12
_REVISION_COUNT_CAP = 3
_FOOTNOTE_CLASSES = 256
_HASHED_FEATURES = 1 << 12
_REGULARIZATION = 1e-5


def describe(snapshots: DataFrame) -> DataFrame:
    """Build the ``traits`` feature struct for curated observations; null for non-quarterly periods.

    Features use only current and earlier snapshots; only ``seen_next`` and ``revised`` look ahead.
    """
    key_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("snapshot_ts")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    snapshot_date = utc_date("snapshot_ts")
    age = F.col("age")
    recent_age = F.when(age <= _EXACT_AGES, F.greatest(age, F.lit(-1)))
    features = F.struct(
        recent_age.otherwise(_EXACT_AGES + F.floor(F.log2(age))).alias("age"),
        F.pmod(F.xxhash64("footnote_codes"), F.lit(_FOOTNOTE_CLASSES)).alias(
            "footnotes"
        ),
        "just_revised",
        F.least(
            F.count_if("just_revised").over(cumulative_window),
            F.lit(_REVISION_COUNT_CAP),
        ).alias("revisions"),
    )
    return snapshots.withColumns(
        {
            "age": F.year(snapshot_date) * len(QUARTERS)
            + F.quarter(snapshot_date)
            - 1
            - quarter_index(),
            "just_revised": F.lag("value").over(key_window) != F.col("value"),
            "revised": F.lead("value").over(key_window) != F.col("value"),
            "seen_next": F.lead("snapshot_ts").over(key_window),
        }
    ).select(
        "snapshot_ts",
        *OBSERVATION_KEY,
        F.when(is_quarterly(), features).alias("traits"),
        "seen_next",
        "revised",
    )


def score_holdout(features_df: DataFrame) -> DataFrame:
    """Return the ``risk`` score and ``revised`` label of each value in the second latest snapshot.

    The model is trained on earlier snapshots only; the latest is used only for holdout labels.
    Returns no rows with fewer than three snapshots. Materialize ``features_df``: it is read twice.
    """
    counts_df = checkpoint_dataframe(
        features_df.groupBy("snapshot_ts", "seen_next", "traits", "revised").count()
    )
    timestamps_df = counts_df.select(
        F.unix_micros("snapshot_ts").alias("at")
    ).distinct()
    latest_snapshots = timestamps_df.orderBy(F.desc("at")).take(3)
    holdout_ts = instant_of(
        latest_snapshots[1].at if len(latest_snapshots) == 3 else None
    )

    is_example = F.col("traits").isNotNull() & F.col("seen_next").isNotNull()
    is_holdout = is_example & (F.col("snapshot_ts") == holdout_ts)
    schedule_df = build_snapshot_schedule(counts_df, "snapshot_ts").withColumnRenamed(
        "following", "seen_next"
    )
    pre_holdout_df = counts_df.filter(is_example & (F.col("snapshot_ts") < holdout_ts))
    training_df = pre_holdout_df.join(
        schedule_df, ["snapshot_ts", "seen_next"], "left_semi"
    )

    risks_df = _fit_and_score(
        training_df, counts_df.filter(is_holdout).select("traits").distinct()
    )
    scored_df = join_lookup(
        features_df.filter(is_holdout),
        checkpoint_dataframe(risks_df),
        ["traits"],
        spread_by=OBSERVATION_KEY,
    )
    return scored_df.select(*OBSERVATION_KEY, "revised", "risk")


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Return the exact ROC AUC, counting ties as half, or ``None`` unless both labels occur."""
    counts_df = checkpoint_dataframe(
        scored_df.groupBy("risk", F.col("revised").cast("double")).count()
    )
    min_label, max_label = counts_df.agg(F.min("revised"), F.max("revised")).first()
    if min_label == max_label:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="revised", weightCol="count", numBins=0
    ).evaluate(counts_df)


def _fit_and_score(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Train on count-weighted examples and predict ``risk`` for each row of ``scoring_df``."""
    label = F.col("revised").cast("double").alias("label")
    weighted_df = checkpoint_dataframe(
        training_df.groupBy("traits", label).agg(F.sum("count").alias("weight"))
    )
    min_label, max_label = weighted_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_df.withColumn(
            "risk", F.lit(0.5 if min_label is None else min_label)
        )

    feature_cols = weighted_df.schema["traits"].dataType.names
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES,
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARIZATION, tol=1e-4
    )
    model = estimator.fit(
        hasher.transform(weighted_df.select("traits.*", "label", "weight"))
    )
    scored_df = model.transform(
        hasher.transform(scoring_df.select("traits", "traits.*"))
    )
    return scored_df.select("traits", vector_to_array("probability")[1].alias("risk"))
