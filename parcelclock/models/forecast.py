"""On-time rate forecasting.

Each route's rate fluctuates around its own baseline level, with occasional multi-day dips. The
forecast is that level (a median, for robustness to dips) plus the exponentially decayed latest
deviation. Routes with little or no history are shrunk towards a prior based on their origin and
destination cities.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.operators.joins import skew_safe_join
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    latest_per_key,
    filter_valid_rates,
)
from parcelclock.runtime import checkpoint, save_with_metrics

_CITY_COLUMNS = ("origin_city", "dest_city")

# Weight of the city-based prior, in equivalent days of route history.
_PRIOR_DAYS = 2
_DEFAULT_RATE_PCT = 100.0


def backtest(current_perf: DataFrame, days: int = 7) -> DataFrame:
    """Forecast the last ``days`` from all earlier ones: ``route, dt, actual_pct, forecast_pct``."""
    rates, last_day = _history(current_perf)
    is_held_out = F.unix_date("dt") > last_day - days
    target_df = rates.filter(is_held_out).withColumnRenamed(
        "attainment_pct", "actual_pct"
    )
    forecasts = forecast_rates(rates.filter(~is_held_out), target_df)
    return forecasts.select(*ROUTE_DAY_KEYS, "actual_pct", "forecast_pct")


def forecast_future_days(current_perf: DataFrame, days: int = 7) -> DataFrame:
    """Forecast each known route for ``days`` after the latest date: ``route, dt, forecast_pct``."""
    rates, last_day = _history(current_perf)
    routes = latest_per_key(rates, ["route"], "dt").select("route", *_CITY_COLUMNS)
    start_date, end_date = (
        F.date_from_unix_date(F.lit(last_day + offset)) for offset in (1, days)
    )
    target_df = routes.withColumn("dt", F.explode(F.sequence(start_date, end_date)))
    return forecast_rates(rates, target_df).select(*ROUTE_DAY_KEYS, "forecast_pct")


def forecast_rates(history: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add ``forecast_pct`` to ``target_df``, which holds routes, cities and dates after ``history``."""
    route_stats, global_stats = save_with_metrics(
        checkpoint,
        _summarize_routes(history),
        level=F.coalesce(F.avg("level"), F.lit(_DEFAULT_RATE_PCT)),
        persistence=F.try_divide(F.sum("carried"), F.sum("variation")),
    )
    df = target_df.join(route_stats.drop(*_CITY_COLUMNS), "route", "left")
    prior = F.lit(global_stats["level"])
    for city_col in _CITY_COLUMNS:
        effect = F.sum(F.col("level") - global_stats["level"]) / (
            F.count("*") + _PRIOR_DAYS
        )
        city_effects = route_stats.groupBy(city_col).agg(
            effect.alias(f"{city_col}_effect")
        )
        df = skew_safe_join(df, city_effects, [city_col], "left")
        prior += F.coalesce(f"{city_col}_effect", F.lit(0.0))

    level = (F.col("days") * F.col("level") + _PRIOR_DAYS * prior) / (
        F.col("days") + _PRIOR_DAYS
    )
    persistence = min(max(global_stats["persistence"] or 0.0, 0.0), 1.0)
    decayed_deviation = F.col("last_deviation") * F.pow(
        F.lit(persistence), F.datediff("dt", "last_dt")
    )
    forecast = F.coalesce(level + decayed_deviation, prior)
    clipped_forecast = F.least(F.greatest(forecast, F.lit(0.0)), F.lit(100.0))
    return df.select(*target_df.columns, clipped_forecast.alias("forecast_pct"))


def _history(current_perf: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid rates and their latest date, in days since the Unix epoch."""
    rates = filter_valid_rates(current_perf).select(
        *ROUTE_DAY_KEYS, *_CITY_COLUMNS, "attainment_pct"
    )
    rates, metrics = save_with_metrics(
        checkpoint, rates, last_day=F.max(F.unix_date("dt"))
    )
    return rates, metrics["last_day"] or 0


def _summarize_routes(history: DataFrame) -> DataFrame:
    """Compute each route's level, latest deviation and the sums for the AR(1) coefficient."""
    route_window = Window.partitionBy("route")
    date_window = route_window.orderBy("dt")
    deviation = F.col("deviation")
    prev_deviation = F.col("yesterday")
    is_consecutive = F.datediff("dt", F.lag("dt").over(date_window)) == 1
    return (
        history.withColumn("level", F.median("attainment_pct").over(route_window))
        .withColumn("deviation", F.col("attainment_pct") - F.col("level"))
        .withColumn(
            "yesterday", F.when(is_consecutive, F.lag(deviation).over(date_window))
        )
        .groupBy("route")
        .agg(
            *(F.max_by(name, "dt").alias(name) for name in (*_CITY_COLUMNS, "level")),
            F.count("*").alias("days"),
            F.max("dt").alias("last_dt"),
            F.max_by(deviation, "dt").alias("last_deviation"),
            F.sum(deviation * prev_deviation).alias("carried"),
            F.sum(prev_deviation * prev_deviation).alias("variation"),
        )
    )
