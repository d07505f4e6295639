"""Daily trends and anomaly detection for routes and cities.

All functions expect deduplicated rows, so each window holds at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.functions.numbers import total
from parcelclock.functions.stages import dominant_stage, fill_missing_stage
from parcelclock.layout import LAGGING_GAP
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    filter_valid_rates,
    get_task_columns,
)
from parcelclock.runtime import choose_task_count

# The city column for each route endpoint, and the stage handled by that city's branches and hub.
# Routing and line haul are not attributed to either endpoint.
_ENDPOINT_CITY_COLUMNS = ("origin_city", "dest_city")
_ENDPOINT_STAGES = {"branches": ["handover", "delivery"], "hub": ["hub_out", "hub_in"]}

# Scales scores based on median absolute deviation to match z-scores for normally distributed data.
_MAD_SCALE_FACTOR = 0.6745


def compute_rolling_attainment(
    current_perf: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each route-day's count and mean of on-time rates over trailing calendar days."""
    route_window = Window.partitionBy("route").orderBy("day")
    rolling_cols = []
    for days in window_sizes:
        frame = route_window.rangeBetween(1 - days, 0)
        rolling_cols.append(F.count("attainment_pct").over(frame).alias(f"days_{days}"))
        rolling_cols.append(F.avg("attainment_pct").over(frame).alias(f"mean_{days}"))
    return current_perf.withColumn("day", F.unix_date("dt")).select(
        *ROUTE_DAY_KEYS,
        "attainment_pct",
        *rolling_cols,
        F.lag("dt").over(route_window).alias("previous_dt"),
    )


def find_lagging_streaks(
    current_perf: DataFrame, last_date: Column, min_days: int = 3
) -> DataFrame:
    """Find streaks of consecutive lagging days. Those ending on ``last_date`` are ``ongoing``."""
    row_number = F.row_number().over(Window.partitionBy("route").orderBy("dt"))
    return (
        current_perf.filter(F.col("gap_pct") < LAGGING_GAP)
        .withColumn("spell", F.date_sub("dt", row_number))
        .groupBy("route", "spell")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            F.count("*").alias("days"),
            F.min("gap_pct").alias("worst_gap"),
            total("impact_qty").alias("impact_qty"),
        )
        .filter(F.col("days") >= min_days)
        .withColumn("ongoing", F.col("end_dt") == last_date)
        .drop("spell")
    )


def compute_stage_transitions(current_delay: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between dominant stages on consecutive days."""
    route_window = Window.partitionBy("route").orderBy("dt")
    transitions = current_delay.withColumn(
        "from_stage", fill_missing_stage(dominant_stage())
    ).select(
        "from_stage",
        F.lead("from_stage").over(route_window).alias("to_stage"),
        F.datediff(F.lead("dt").over(route_window), "dt").alias("days"),
    )
    from_stage_total = F.sum("transitions").over(Window.partitionBy("from_stage"))
    return (
        transitions.filter(F.col("days") == 1)
        .groupBy("from_stage", "to_stage")
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / from_stage_total)
    )


def detect_attainment_drops(
    current_perf: DataFrame, min_days: int = 10, threshold: float = -3.5
) -> DataFrame:
    """Return days whose modified z-score against the route's median is below ``threshold``."""
    route_window = Window.partitionBy("route")
    deviation = F.col("attainment_pct") - F.col("median_pct")
    baseline_cols = {
        "days": F.count("*").over(route_window),
        "median_pct": F.median("attainment_pct").over(route_window),
    }
    return (
        filter_valid_rates(current_perf)
        .withColumns(baseline_cols)
        .filter(F.col("days") >= min_days)
        .withColumn("mad", F.median(F.abs(deviation)).over(route_window))
        .withColumn("score", F.try_divide(_MAD_SCALE_FACTOR * deviation, "mad"))
        .filter(F.col("score") < threshold)
        .select(*ROUTE_DAY_KEYS, "attainment_pct", "median_pct", "mad", "score")
    )


def detect_city_incidents(
    current_perf: DataFrame,
    current_delay: DataFrame,
    *,
    factor: int = 3,
    min_routes: int = 3,
    lookback_days: int = 14,
    min_baseline_days: int = 7,
    tasks: int | None = None,
) -> DataFrame:
    """Return days when a city's delays in one stage exceed ``factor`` times their trailing mean."""
    joined = current_perf.join(
        current_delay, [*ROUTE_DAY_KEYS, *get_task_columns(current_perf)]
    )
    city_days = _aggregate_city_days(
        joined, tasks or choose_task_count(joined.sparkSession)
    )
    lookback_window = (
        Window.partitionBy("city", "stage")
        .orderBy(F.unix_date("dt"))
        .rangeBetween(-lookback_days, -1)
    )
    qty, baseline_days, baseline_qty = map(
        F.col, ("qty", "baseline_days", "baseline_qty")
    )
    return (
        city_days.withColumns(
            {
                "baseline_days": F.count("*").over(lookback_window),
                "baseline_qty": F.sum(qty).over(lookback_window),
            }
        )
        .filter((F.col("routes") >= min_routes) & (baseline_days >= min_baseline_days))
        .filter((qty > 0) & (qty * baseline_days > factor * baseline_qty))
        .withColumn("baseline_mean", baseline_qty / baseline_days)
        .drop("baseline_qty")
    )


def _aggregate_city_days(route_days: DataFrame, tasks: int) -> DataFrame:
    """Aggregate ``routes`` and ``qty`` by city, stage and date, partitioned by city.

    Rows are pre-aggregated within each partition, so even the busiest city shuffles few rows. An
    endpoint's two stages are shuffled as one row and exploded afterwards.
    """
    endpoint_structs = [
        F.struct(
            F.col(city_col).alias("city"),
            F.lit(endpoint_idx).alias("end"),
            *(
                F.col(f"{stages[endpoint_idx]}_qty").alias(site)
                for site, stages in _ENDPOINT_STAGES.items()
            ),
        )
        for endpoint_idx, city_col in enumerate(_ENDPOINT_CITY_COLUMNS)
    ]
    stage_structs = [
        F.struct(F.lit(stages)[F.col("end")].alias("stage"), F.col(site).alias("qty"))
        for site, stages in _ENDPOINT_STAGES.items()
    ]
    sum_aggs = [total(name).alias(name) for name in ("routes", *_ENDPOINT_STAGES)]
    return (
        route_days.select(
            *get_task_columns(route_days),
            "dt",
            F.lit(1).alias("routes"),
            F.inline(F.array(*endpoint_structs)),
        )
        .filter(F.col("city").isNotNull())
        .groupBy(*get_task_columns(route_days), "city", "end", "dt")
        .agg(*sum_aggs)
        .repartition(tasks, "city")
        .groupBy("city", "end", "dt")
        .agg(*sum_aggs)
        .select("city", "dt", "routes", F.inline(F.array(*stage_structs)))
        .select("city", "stage", "dt", "routes", "qty")
    )
