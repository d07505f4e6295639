"""The route reports: how each route performed, and which stages its delays came from.

The inputs are export rows with ``dt`` as text and an orderable ``row_no``. Reports stay numeric
until ``render`` turns rates and shares into percent text. Columns named in ``scope`` separate
independent runs, such as the folders of different desks: rows never match across them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelclock.functions.numbers import format_percent, total
from parcelclock.functions.stages import share_percent, stage_total
from parcelclock.layout import DAILY_SHEET, PERIOD_SHEET, STANDARD_LAYOUT, Layout, names
from parcelclock.operators import hot_keys
from parcelclock.operators.joins import flag_members, semi_join, skew_safe_join
from parcelclock.operators.ordering import (
    SLICE_COLUMN,
    sort_with_position,
    sort_keeping_groups,
    sorted_left_join,
    range_partitioned_left_join,
)
from parcelclock.operators.route_days import (
    ROUTE_DAY_KEYS,
    filter_valid_dates,
    filter_valid_or_null_dates,
    with_parsed_date,
)
from parcelclock.runtime import (
    fits_one_task,
    materialize,
    choose_task_count,
    save_with_metrics,
)
from parcelclock.sinks.sheets import Sheet

SOURCE_ORDER = ("row_no", "delay_row_no")
_SIDES = ("perf", "delay")
_KEYS_PER_SLICE = 20

# Gives every day's number eight digits. Those sort like the date and are far cheaper to write.
_EQUAL_WIDTH_DAY_OFFSET = 20_000_000


class RouteExports:
    """The two inputs of a route report, and all that must be known before they are joined.

    One pass over their keys tells the ``sizes`` of both, their numbers of ``unreadable`` dates, the
    dates that they cover, their hot keys and the number of ``tasks`` that their rows need.
    """

    def __init__(
        self,
        perf: DataFrame,
        delay: DataFrame,
        layout: Layout = STANDARD_LAYOUT,
        scope: Sequence[str] = (),
    ):
        self._perf = perf
        self._delay = delay
        self._layout = layout
        self._scope = scope
        estimates = [hot_keys.estimate_row_count(F.col(side)) for side in _SIDES]
        in_sample = F.col("sampled") & ~F.col("unreadable")
        census, totals = save_with_metrics(
            materialize,
            _collect_key_stats(perf, delay, scope),
            sizes=F.array(*map(total, _SIDES)),
            unreadable=F.array(
                *(total(F.when(F.col("unreadable"), F.col(s))) for s in _SIDES)
            ),
            days=F.collect_set(F.when(F.col("delay") > 0, F.unix_date("dt"))),
            sampled=F.count_if(in_sample),
            hot=F.count_if(in_sample & hot_keys.is_hot(*estimates)),
        )
        self.sizes = totals["sizes"]
        self.unreadable = totals["unreadable"]
        self.tasks = choose_task_count(perf.sparkSession, sum(self.sizes))
        self._slices = None if fits_one_task(sum(self.sizes)) else self.tasks
        self._delay_dates = (
            census.filter(F.col("delay") > 0).select(*scope, "dt").distinct()
        )
        self._delay_days = totals["days"]  # At most one number per calendar day.
        self._sample = census.filter(in_sample)
        self._sampled_keys = totals["sampled"]
        self._hot = None
        if totals["hot"]:
            self._hot = hot_keys.plan_salt_buckets(
                self._sample, [*scope, *ROUTE_DAY_KEYS], *estimates
            )

    def daily_rows(self) -> DataFrame:
        """Each performance row with every delay row of its date and route, or once without any.

        Rows with an unreadable date are left out. Null dates match each other, as do null routes.
        """
        return self._paired(
            filter_valid_or_null_dates(self._perf),
            filter_valid_or_null_dates(self._delay),
        )

    def period_rows(
        self, only: DataFrame | None = None, *, by_route: bool = False
    ) -> DataFrame:
        """Like ``daily_rows``, but only for the readable dates that occur in both inputs.

        With ``only``, just the rows for that table's dates and routes are joined. With
        ``by_route``, a route's rows follow each other unless a key is hot. They repeat the same
        names, so they take fewer bytes when they are stored or shuffled again.
        """
        sides = self._period_sides()
        if only is not None:
            sides = [
                semi_join(side, only, [*self._scope, *ROUTE_DAY_KEYS]) for side in sides
            ]
        return self._paired(*sides, together=self._route_runs() if by_route else ())

    def ordered_daily_rows(self) -> DataFrame:
        """``daily_rows`` sorted as the exports list them."""
        return sort_with_position(
            self.daily_rows(), [*self._scope, *SOURCE_ORDER], self._slices
        )

    def ordered_period_rows(self) -> DataFrame:
        """``period_rows`` in period order. Without hot keys, one shuffle joins and sorts."""
        bounds = self._slice_bounds() if self._hot is None else None
        if not bounds:
            return sort_period_rows(self.period_rows(), self._scope, self._slices)
        return sorted_left_join(*self._keyed_sides(), "_key", bounds, SOURCE_ORDER)

    def period_rows_by_date(self) -> DataFrame:
        """``period_rows`` in even partitions that each hold a range of dates, to be stored so."""
        bounds = self._slice_bounds() if self._hot is None else None
        if not bounds:
            return self.period_rows().repartitionByRange(
                self.tasks, "dt", *SOURCE_ORDER
            )
        return range_partitioned_left_join(*self._keyed_sides(), "_key", bounds).drop(
            "_key", SLICE_COLUMN
        )

    def ordered_by_horizon(self) -> tuple[DataFrame, DataFrame]:
        """Ordered daily and period rows from one join and sort. ``horizon`` must be in scope."""
        is_period = F.col("horizon") == "period"
        flagged = flag_members(
            filter_valid_or_null_dates(self._perf),
            self._delay_dates,
            [*self._scope, "dt"],
            "covered",
        )
        accepted = flagged.filter(F.col("covered") | ~is_period)
        order = [
            *self._scope,
            *_conditional_date_route_sort_keys(is_period),
            *SOURCE_ORDER,
        ]
        # Many small reports cost by the file, so their few bytes must not decide on the tasks.
        paired = self._paired(accepted, filter_valid_or_null_dates(self._delay))
        ordered = sort_with_position(paired, order, self.tasks)
        return ordered.filter(~is_period), ordered.filter(is_period)

    def _period_sides(self) -> list[DataFrame]:
        perf = filter_valid_dates(self._perf).filter(
            F.unix_date("dt").isin(self._delay_days)
        )
        if self._scope:
            perf = skew_safe_join(
                perf, self._delay_dates, [*self._scope, "dt"], "left_semi"
            )
        return [perf, filter_valid_dates(self._delay)]

    def _keyed_sides(self) -> list[DataFrame]:
        sides = self._reported_columns(*self._period_sides())
        perf, delay = (side.withColumn("_key", self._period_key()) for side in sides)
        return [perf, delay.drop(*self._scope, *ROUTE_DAY_KEYS)]

    def _reported_columns(self, perf: DataFrame, delay: DataFrame) -> list[DataFrame]:
        delay_fields = self._layout.roles["stage_delay"].fields
        return [
            perf.select(*self._scope, "row_no", *names(self._layout.perf_fields)),
            delay.select(
                *self._scope,
                F.col("row_no").alias("delay_row_no"),
                *names(delay_fields),
            ),
        ]

    def _paired(
        self, perf: DataFrame, delay: DataFrame, together: Sequence[Column] = ()
    ) -> DataFrame:
        left, right = self._reported_columns(perf, delay)
        keys = [*self._scope, *ROUTE_DAY_KEYS]
        # Both sides grow alike, and their files compress too well for their size to rule out a
        # broadcast that would not fit in memory.
        right = right.hint("merge")
        return hot_keys.salted_left_join(
            left, right, keys, self._hot, sum(self.sizes), together
        )

    def _route_runs(self) -> list[Column]:
        """The route, and the date too where the route is null or hot, so that those are spread."""
        route = F.col("route")
        rows = hot_keys.estimate_row_count(F.sum("perf") + F.sum("delay"))
        sizes = (
            self._sample.dropna(subset="route").groupBy(route).agg(rows.alias("rows"))
        )
        hot = [
            name
            for name, _ in sizes.filter(F.col("rows") > hot_keys.PIECE_ROWS).collect()
        ]
        return [route, F.when(route.isNull() | route.isin(hot), F.col("dt"))]

    def _period_key(self) -> Column:
        """A text that tells keys apart and sorts as the period report does, null routes last."""
        route = F.coalesce(F.concat(F.lit("0"), "route"), F.lit("1"))
        day = (F.unix_date("dt") + _EQUAL_WIDTH_DAY_OFFSET).cast("string")
        return F.concat_ws("\0", *self._scope, day, route)

    def _slice_bounds(self) -> list[str]:
        """Keys that cut the period report into even slices, from a few sampled keys for each."""
        step = max(self._sampled_keys // (_KEYS_PER_SLICE * self.tasks), 1)
        keys = self._sample.dropna(subset="dt").select(self._period_key().alias("key"))
        drawn = keys.filter(F.xxhash64("key") % step == 0).collect()
        return sorted(key for (key,) in drawn)[_KEYS_PER_SLICE::_KEYS_PER_SLICE]


def format_report_rows(rows: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Add each stage's share of the row's delays, and show shares and rates as percent text."""
    whole = stage_total(layout.stages)
    points = {f.name: F.col(f.name) for f in layout.perf_fields if f.dtype == "double"}
    points |= {
        stage.share: share_percent(F.col(stage.qty), whole) for stage in layout.stages
    }
    return rows.withColumns(
        {name: format_percent(value) for name, value in points.items()}
    )


def sort_period_rows(
    rows: DataFrame, scope: Sequence[str] = (), slices: int | None = None
) -> DataFrame:
    """``period_rows`` sorted by date, then route, then as the exports list them."""
    return sort_with_position(rows, [*scope, *_period_sort_keys()], slices)


def sort_period_rows_keeping_groups(
    rows: DataFrame, groups: Sequence[str], sizes: DataFrame, slices: int | None = None
) -> DataFrame:
    """Like ``in_period_order``, but each group lies in one slice. ``sizes`` has their ``count``."""
    return sort_keeping_groups(rows, groups, sizes, _period_sort_keys(), slices)


def build_daily_sheet(ordered: DataFrame, layout: Layout = STANDARD_LAYOUT) -> Sheet:
    """Ordered daily rows, ready to be written."""
    return Sheet(DAILY_SHEET, layout.report_fields, format_report_rows(ordered, layout))


def build_period_sheet(ordered: DataFrame, layout: Layout = STANDARD_LAYOUT) -> Sheet:
    """Ordered period rows, ready to be written."""
    return Sheet(
        PERIOD_SHEET, layout.report_fields, format_report_rows(ordered, layout)
    )


def _collect_key_stats(
    perf: DataFrame, delay: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Both inputs' rows per date, and per route for a sample. Each text is read as a date once."""
    sampled = hot_keys.is_sampled("row_no")
    marks = {"sampled": sampled, "route": F.when(sampled, F.col("route"))}
    sides = {"perf": perf.withColumns(marks), "delay": delay.withColumns(marks)}
    keys = [*scope, *ROUTE_DAY_KEYS, "sampled"]
    unreadable = F.col("dt").isNull() & F.col("dt_text").isNotNull()
    return (
        with_parsed_date(hot_keys.count_rows_per_key(sides, keys))
        .groupBy(*keys, unreadable.alias("unreadable"))
        .agg(*(F.sum(side).alias(side) for side in _SIDES))
    )


def _period_sort_keys() -> list[Column | str]:
    return ["dt", F.asc_nulls_last("route"), *SOURCE_ORDER]


def _conditional_date_route_sort_keys(applies: Column) -> list[Column]:
    return [F.when(applies, F.col(name)).asc_nulls_last() for name in ("dt", "route")]
