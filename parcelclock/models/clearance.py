"""Predict which reported routes will be absent from the next daily export."""

from collections import Counter

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.models.folds import predict_out_of_fold
from parcelclock.operators.joins import flag_members
from parcelclock.operators.route_days import (
    deduplicate_partitioned_by_route,
    latest_date,
)
from parcelclock.plans.progress import get_listed_routes, with_deadline

# Decay half-lives in days; using several lets the model compare recent and long-term behaviour.
_HALF_LIVES = (1, 4, 28)


def predict_clearance(
    plan: DataFrame, perf: DataFrame, delay: DataFrame, daily_perf: DataFrame
) -> DataFrame:
    """Return each route in the filled plan with its out-of-fold ``probability`` of ``cleared``.

    The daily export is used only for labels.
    """
    features_df = _build_features(plan, perf, delay)
    routes = flag_members(
        features_df, get_listed_routes(daily_perf), ["route"], "listed"
    )
    is_cleared = ~F.col("listed")
    labelled_df = routes.withColumn("label", is_cleared.cast("double"))
    scored_df = predict_out_of_fold(
        labelled_df, F.col("route"), _fit_predict_logistic_regression
    )
    return scored_df.select("route", is_cleared.alias("cleared"), "fold", "probability")


def _build_features(plan: DataFrame, perf: DataFrame, delay: DataFrame) -> DataFrame:
    """Build per-route features for delay recency, delay severity and remedies that are due."""
    period_end = latest_date(perf)
    age_days = F.greatest(F.datediff("period_end", "dt"), F.lit(0))
    weights = [F.pow(F.lit(0.5), age_days / half_life) for half_life in _HALF_LIVES]
    gap = F.asinh("gap_pct")
    missed = F.asinh("missed_qty")
    past_due = (F.col("due_dt") <= F.col("period_end")).cast("double")
    aggs_by_source = {
        "plan": (
            with_deadline(plan),
            [F.log(F.count("*")), F.max(weights[1]), F.avg(past_due)],
        ),
        "perf": (
            deduplicate_partitioned_by_route(perf),
            [
                *map(F.sum, weights),
                F.sum(weights[1] * gap),
                F.avg(gap),
                F.max_by(gap, "dt"),
            ],
        ),
        "delay": (
            deduplicate_partitioned_by_route(delay),
            [F.sum(weights[0]), F.sum(weights[1] * missed)],
        ),
    }
    routes, feature_cols = None, []
    for source, (source_df, aggs) in aggs_by_source.items():
        named_aggs = {f"{source}_{index}": agg for index, agg in enumerate(aggs)}
        summary_df = (
            source_df.withColumn("period_end", period_end)
            .groupBy("route")
            .agg(*(agg.alias(name) for name, agg in named_aggs.items()))
        )
        routes = (
            summary_df if routes is None else routes.join(summary_df, "route", "left")
        )
        feature_cols += [F.coalesce(name, F.lit(0.0)) for name in named_aggs]
    features = array_to_vector(F.array(*feature_cols))
    return routes.dropna(subset="route").select("route", features.alias("features"))


def _fit_predict_logistic_regression(
    training: DataFrame, labels: Counter, rows: DataFrame
) -> DataFrame:
    if len(labels) < 2:
        return rows.withColumn(
            "probability", F.lit((labels[1.0] + 1) / (labels.total() + 2))
        )
    # Iteratively reweighted least squares needs far fewer passes over the data than gradient methods.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, tol=1e-3, predictionCol="probability"
    )
    return estimator.fit(training).transform(rows)
