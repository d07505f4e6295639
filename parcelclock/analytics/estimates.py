"""Approximate aggregations using bounded-size sketches. Input rows are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.functions.dates import month_start, explode_periods
from parcelclock.functions.stages import unpivot_stages
from parcelclock.layout import STAGES
from parcelclock.operators.route_days import filter_valid_dates, filter_valid_route_days

# A theta sketch of 2^14 hashes takes 128 KB and has a standard error of 0.8 percent.
_SKETCH_LG_NOM_ENTRIES = 14
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def attainment_quantiles(perf: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate on-time rate quantiles per origin city and month, to within ``rank_error``."""
    rate = F.col("attainment_pct")
    quantiles = F.percentile_approx(
        rate, list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        filter_valid_dates(
            perf.filter(F.col("origin_city").isNotNull() & rate.isNotNull())
        )
        .groupBy("origin_city", month_start("dt").alias("month_start"))
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def build_delayed_route_sketches(delay: DataFrame) -> DataFrame:
    """Build a theta sketch of delayed routes per date and stage, as ``dt, stage, sketch``.

    Theta sketches retain the smallest hashes, so duplicates and row order do not affect their
    estimates. Routes are hashed first because sketches ignore empty strings.
    """
    route_hash = F.xxhash64("route")
    sketch_aggs = [
        F.theta_sketch_agg(
            F.when(F.col(stage.qty) > 0, route_hash), _SKETCH_LG_NOM_ENTRIES
        ).alias(stage.name)
        for stage in STAGES
    ]
    daily_sketches = filter_valid_route_days(delay).groupBy("dt").agg(*sketch_aggs)
    return daily_sketches.select(
        "dt", unpivot_stages(sketch=lambda stage: F.col(stage.name))
    )


def estimate_delayed_route_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct delayed routes per day, week and month."""
    route_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
    )
    return (
        sketches.select(
            "stage", "sketch", explode_periods("dt", "day", "week", "month")
        )
        .groupBy("grain", "period_start", "stage")
        .agg(route_count.alias("routes"))
        .filter(F.col("routes") > 0)
    )


def find_heavy_hitter_origins(
    perf: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Return origin cities with at least ``1 / share_denominator`` of all affected parcels.

    Map-side aggregation already yields one row per city, so exact sums cost no more than a sketch.
    """
    city_totals = (
        perf.filter(F.col("origin_city").isNotNull() & (F.col("impact_qty") > 0))
        .groupBy("origin_city")
        .agg(F.sum("impact_qty").alias("impact_estimate"))
    )
    with_total = city_totals.withColumn(
        "total_impact", city_totals.agg(F.sum("impact_estimate")).scalar()
    )
    return with_total.filter(
        F.col("impact_estimate") * share_denominator >= F.col("total_impact")
    )
