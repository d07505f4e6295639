"""Alerts for routes that lag again after all their planned actions were due."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.layout import LAGGING_GAP
from parcelclock.operators.joins import anti_join
from parcelclock.operators.route_days import ROUTE_DAY_KEYS, filter_valid_route_days
from parcelclock.plans.progress import with_deadline
from parcelclock.runtime import materialize_temporarily
from parcelclock.streaming.changes import ChangeTable


def get_latest_deadlines(plan_df: DataFrame) -> DataFrame:
    """Return each route's latest deadline in the filled plan, with its province and owner."""
    latest = F.max(F.struct("due_dt", "row_no", "province", "owner"))
    return (
        with_deadline(plan_df)
        .dropna(subset=["route", "due_dt"])
        .groupBy("route")
        .agg(*(latest[name].alias(name) for name in ("due_dt", "province", "owner")))
    )


def get_lagging_days(perf_df: DataFrame) -> DataFrame:
    """Return the route and date of every lagging row, including duplicates."""
    return filter_valid_route_days(
        perf_df.filter(F.col("gap_pct") < LAGGING_GAP)
    ).select(*ROUTE_DAY_KEYS)


def append_alerts(
    alerts: ChangeTable, deadlines: DataFrame, days: DataFrame, batch_id: int
) -> None:
    """Append an alert for each lagging day after its route's deadline, unless one exists."""
    relapses_df = (
        days.distinct()
        .join(deadlines, "route")
        .withColumn("days_after_due", F.datediff("dt", "due_dt"))
        .filter(F.col("days_after_due") > 0)
        .select(*ROUTE_DAY_KEYS, "due_dt", "days_after_due", "province", "owner")
    )
    with materialize_temporarily(relapses_df) as batch_df:
        alerts.append(
            anti_join(
                batch_df, alerts.look_up(batch_df, ROUTE_DAY_KEYS), ROUTE_DAY_KEYS
            ),
            batch_id,
        )
