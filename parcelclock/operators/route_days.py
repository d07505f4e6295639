"""Deduplicate export rows to one row per route and date.

Exports contain duplicate and restated rows. A *route-day* is a route with a valid date, and its
*current row* is the one ingested last. Duplicates of a hot route-day are combined map-side, so
any number of them is cheap. After deduplication a route has at most one row per calendar day,
which bounds the size of every window partitioned by route.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelclock.functions.dates import parse_date
from parcelclock.functions.evaluation import pushdown_barrier
from parcelclock.operators.hot_keys import (
    TASK_COLUMN,
    PartitionPlan,
    aggregate_high_cardinality,
    has_hot_key,
    plan_partitions,
)
from parcelclock.operators.joins import semi_join

ROUTE_DAY_KEYS = ["route", "dt"]


def with_parsed_date(df: DataFrame) -> DataFrame:
    """Parse ``dt`` as a date, null if invalid, and keep the raw string as ``dt_text``."""
    return df.withColumns(
        {"dt_text": F.col("dt"), "dt": pushdown_barrier(parse_date(F.col("dt")))}
    )


def filter_valid_or_null_dates(df: DataFrame) -> DataFrame:
    """Keep rows whose date is valid or null, with ``dt`` parsed as a date."""
    is_valid_or_null = F.col("dt").isNotNull() | F.col("dt_text").isNull()
    return with_parsed_date(df).filter(is_valid_or_null).drop("dt_text")


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows whose date is valid, with ``dt`` parsed as a date."""
    return with_parsed_date(df).filter(F.col("dt").isNotNull()).drop("dt_text")


def filter_valid_route_days(df: DataFrame) -> DataFrame:
    """Keep rows with a valid date and a non-null route, including duplicates."""
    return filter_valid_dates(df.filter(F.col("route").isNotNull()))


def deduplicate_route_days(
    df: DataFrame, partition_plan: PartitionPlan | None = None
) -> DataFrame:
    """Keep each route-day's row with the highest ``row_no``, partitioned by ``partition_plan``."""
    return deduplicate_parsed_route_days(filter_valid_route_days(df), partition_plan)


def deduplicate_parsed_route_days(
    df: DataFrame, partition_plan: PartitionPlan | None = None
) -> DataFrame:
    """Like ``deduplicate_route_days``, for rows whose dates are already parsed."""
    latest_values = [
        F.max_by(n, "row_no").alias(n) for n in df.columns if n not in ROUTE_DAY_KEYS
    ]
    return aggregate_high_cardinality(
        df, ROUTE_DAY_KEYS, latest_values, "row_no", partition_plan
    )


def plan_route_partitions(*exports: DataFrame) -> PartitionPlan:
    """Build a partition plan that co-locates each route's current rows across all ``exports``."""
    return plan_partitions(
        [df.dropna(subset="route") for df in exports], "route", "row_no"
    )


def get_task_columns(df: DataFrame) -> list[str]:
    """Return the task column, if present, so joins and aggregations can keep the partitioning."""
    return [TASK_COLUMN] if TASK_COLUMN in df.columns else []


def deduplicate_partitioned_by_route(df: DataFrame) -> DataFrame:
    """Deduplicate route-days, partitioning by route to save per-route work a second shuffle.

    This sends all of a route's rows to one task, so it falls back to ``deduplicate_route_days``
    if any route is hot.
    """
    if has_hot_route(df):
        return deduplicate_route_days(df)
    next_dt = F.lead("dt").over(Window.partitionBy("route").orderBy("dt", "row_no"))
    flagged = filter_valid_route_days(df).withColumn(
        "superseded", F.col("dt").eqNullSafe(next_dt)
    )
    return flagged.filter(~F.col("superseded")).drop("superseded")


def has_hot_route(df: DataFrame) -> bool:
    """Return whether any route has too many export rows for one task."""
    return has_hot_key(df.filter(F.col("route").isNotNull()), ["route"])


def deduplicate_selected_route_days(
    df: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Semi-join to the route-days in ``selected_keys``, then keep the latest row of each."""
    return latest_per_key(
        semi_join(filter_valid_route_days(df), selected_keys, ROUTE_DAY_KEYS),
        ROUTE_DAY_KEYS,
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: str = "row_no"
) -> DataFrame:
    """Return, for each key, the row with the highest value in the unique column ``order``."""
    value_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(name, order).alias(name) for name in value_columns)
    )


def first_non_null(column: str, order: Column) -> Column:
    """Aggregate ``column`` to its first non-null value by ``order``, keeping the column name."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), order)).alias(column)


def get_distinct_dates(df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return an export's distinct valid dates, parsing each distinct string only once."""
    return filter_valid_dates(df.select(*group_keys, "dt").distinct()).distinct()


def latest_date(df: DataFrame) -> Column:
    """Return the date of an export's latest route-day as a scalar subquery."""
    date_strings = df.filter(F.col("route").isNotNull()).select("dt").distinct()
    return date_strings.agg(F.max(parse_date(F.col("dt")))).scalar()


def filter_valid_rates(df: DataFrame) -> DataFrame:
    """Keep rows whose on-time rate is between 0 and 100 inclusive."""
    return df.filter(F.col("attainment_pct").between(0, 100))


def filter_intercity(df: DataFrame) -> DataFrame:
    """Keep rows whose origin and destination cities differ."""
    return df.filter(F.col("origin_city") != F.col("dest_city"))
