"""Incremental running totals for the network and for each pickup city.

Both store the contributing rows and apply only each micro-batch's delta to the totals. The totals
are written before the rows, so a batch replayed after a restart computes the same delta.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelclock.functions.dates import week_start
from parcelclock.functions.numbers import total
from parcelclock.functions.stages import stage_shares
from parcelclock.layout import LAGGING_GAP, STAGE_QUANTITIES
from parcelclock.operators.joins import anti_join
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    deduplicate_parsed_route_days,
    filter_valid_route_days,
)
from parcelclock.runtime import materialize_temporarily
from parcelclock.streaming.changes import ChangeTable

WINDOW_DAYS = 7
_WINDOW_SUM_COLUMNS = ("reports", *STAGE_QUANTITIES)
_BOARD_SUM_COLUMNS = ("route_days", "lagging_days", "impact_qty")


def select_delay_dedup_keys(delay_df: DataFrame) -> DataFrame:
    """Select the deduplication key of each valid delay row: date, route and stage quantities."""
    return filter_valid_route_days(delay_df).select(*ROUTE_DAY_KEYS, *STAGE_QUANTITIES)


def add_to_windows(
    reports: ChangeTable, windows: ChangeTable, rows: DataFrame, batch_id: int
) -> None:
    """Add previously unseen reports to the sliding windows that contain their dates.

    Pre-aggregating by day avoids exploding every input row into seven windows.
    """
    with materialize_temporarily(rows.distinct()) as batch_df:
        new_df = anti_join(
            batch_df, reports.look_up(batch_df, batch_df.columns), batch_df.columns
        )
        daily_df = _sum_by_keys(
            new_df.withColumn("reports", F.lit(1)), ["dt"], _WINDOW_SUM_COLUMNS
        )
        window_starts = F.explode(F.sequence(F.date_sub("dt", WINDOW_DAYS - 1), "dt"))
        windows.append(
            daily_df.select(window_starts.alias("window_start"), *_WINDOW_SUM_COLUMNS),
            batch_id,
        )
        reports.append(new_df, batch_id)


def aggregate_windows(changes: DataFrame) -> DataFrame:
    """Sum the deltas into one row per window."""
    return _sum_by_keys(changes, ["window_start"], _WINDOW_SUM_COLUMNS)


def unpivot_stages(windows: DataFrame) -> DataFrame:
    """Return one row per window and stage, with the stage's quantity and share."""
    stages_df = windows.select("window_start", "reports", stage_shares())
    return stages_df.select("window_start", "stage", "reports", "qty", "share")


def select_board_inputs(perf_df: DataFrame) -> DataFrame:
    """Select the columns the impact board needs from valid performance rows."""
    return filter_valid_route_days(perf_df).select(
        *ROUTE_DAY_KEYS, "row_no", "origin_city", "gap_pct", "impact_qty"
    )


def get_latest_route_days(rows: DataFrame) -> DataFrame:
    """Return the latest row for each route-day."""
    return deduplicate_parsed_route_days(rows)


def update_board(
    route_days: ChangeTable, board: ChangeTable, rows: DataFrame, batch_id: int
) -> None:
    """Retract the previous row and add the current row for each route-day in the batch.

    The retraction also corrects the old city's totals when a route-day's city changes.
    """
    with materialize_temporarily(get_latest_route_days(rows)) as batch_df:
        previous_df = route_days.look_up(batch_df, ROUTE_DAY_KEYS)
        current_df = get_latest_route_days(previous_df.unionByName(batch_df))
        board.append(
            _to_board_deltas(current_df, 1).union(_to_board_deltas(previous_df, -1)),
            batch_id,
        )
        route_days.append(batch_df, batch_id)


def aggregate_board(changes: DataFrame) -> DataFrame:
    """Sum the deltas per city and week. Fully retracted groups remain with zero route-days."""
    return _sum_by_keys(changes, ["origin_city", "week_start"], _BOARD_SUM_COLUMNS)


def _to_board_deltas(rows: DataFrame, sign: int) -> DataFrame:
    metrics = [F.lit(1), F.col("gap_pct") < LAGGING_GAP, F.col("impact_qty")]
    deltas = [
        (sign * metric.cast("bigint")).alias(name)
        for name, metric in zip(_BOARD_SUM_COLUMNS, metrics, strict=True)
    ]
    with_city_df = rows.dropna(subset="origin_city")
    return with_city_df.select(
        "origin_city", week_start("dt").alias("week_start"), *deltas
    )


def _sum_by_keys(
    rows: DataFrame, keys: list[str], sum_cols: tuple[str, ...]
) -> DataFrame:
    return rows.groupBy(*keys).agg(*(total(name).alias(name) for name in sum_cols))
