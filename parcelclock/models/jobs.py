"""Jobs that train and apply the models on the staged tables."""

from pyspark.sql import DataFrame, SparkSession

from parcelclock.models import clearance, forecast, profiles, remedies, wording
from parcelclock.plans.filling import fill_plan
from parcelclock.sources.tables import TableReader


def route_delay_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into six delay profiles based on the stages where they lose time.

    Profiles use each stage's share of the delay, so routes of different sizes can share a profile.
    """
    return profiles.cluster_delay_profiles(
        TableReader(spark, data_dir).current_by_route("stage_delay")
    )


def attainment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-week forecast of each route's on-time rate on the period's last seven days.

    Returns one row per observed route-day in that week, with the actual rate and a forecast based
    only on earlier days.
    """
    return forecast.backtest(TableReader(spark, data_dir).current("route_perf"))


def attainment_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every route's on-time rate for the seven days after the period ends."""
    return forecast.forecast_future_days(
        TableReader(spark, data_dir).current("route_perf")
    )


def clearance_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the period's history to predict which reported routes drop out of the next export.

    Each route is scored by a logistic regression trained on the other folds.
    """
    reader = TableReader(spark, data_dir)
    exports = reader.read_all("route_perf", "stage_delay", "route_perf_daily")
    return clearance.predict_clearance(
        fill_plan(reader.read("action_plan")), *exports.values()
    )


def stage_from_action_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the stage that each remedy addresses, so that rows without a stage can be checked.

    A naive Bayes model is trained on the rows that have a stage, and every row gets an out-of-fold
    prediction.
    """
    return wording.predict_stages_from_text(
        TableReader(spark, data_dir).read("action_plan")
    )


def action_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much each remedy improves a route, compared with similar untreated routes.

    Returns one row per distinct remedy text, with its effect on the on-time rate in percentage
    points, a 95 percent confidence interval, and its effect on the probability that the route
    drops out of the exports.
    """
    reader = TableReader(spark, data_dir)
    plan = fill_plan(reader.read("action_plan"))
    return remedies.estimate_remedy_effects(plan, reader.current("route_perf"))
