"""Test job thresholds, tie-breaking and window boundaries with hand-computed cases."""

from parcelclock.analytics import jobs as analytics
from parcelclock.plans import jobs as plans
from parcelclock.quality import jobs as quality
from tests.made_up import day, write_tables
from tests.support import assert_same_rows, current_release_dir


def make_route_day_rows(**days_by_route):
    return [
        {"route": route, "dt": day(n)}
        for route, days in days_by_route.items()
        for n in days
    ]


def cast_date_to_string(df):
    return df.withColumn("dt", df.dt.cast("string"))


def test_incident_requires_three_routes_seven_baseline_days_and_over_triple_the_mean(
    spark, tmp_path
):
    # City -> (baseline days with 3 parcels each, parcel count per route on day 15).
    cities = {
        "incident": ([1, *range(9, 15)], [4, 3, 3]),
        "just three times": (range(8, 15), [3, 3, 3]),
        "two routes": (range(8, 15), [50, 50]),
        "six days in reach": ([0, *range(9, 15)], [50, 50, 50]),
    }
    rows = [
        {
            "origin_city": city,
            "route": f"{city}{route}",
            "dt": day(n),
            "handover_qty": qty,
        }
        for city, (baseline_days, last_day_quantities) in cities.items()
        for n, quantities in [
            *((n, [3]) for n in baseline_days),
            (15, last_day_quantities),
        ]
        for route, qty in enumerate(quantities)
    ]
    data_dir = write_tables(tmp_path, route_perf=rows, stage_delay=rows)
    incidents_df = analytics.city_incident_days(spark, data_dir)
    assert_same_rows(
        cast_date_to_string(incidents_df),
        [("incident", "handover", day(15), 3, 10, 7, 3.0)],
    )


def test_pareto_cuts_off_at_80_percent_and_breaks_ties_by_route_name(spark, tmp_path):
    missed_by_route = {"b": 10, "a": 10, "z": 70, "c": 10, "none": 0}
    rows = [
        {"dt": day(0), "route": route, "missed_qty": qty}
        for route, qty in missed_by_route.items()
    ]
    assert_same_rows(
        analytics.missed_parcel_pareto(spark, write_tables(tmp_path, stage_delay=rows)),
        [
            ("z", 70, 1, 0.7, True),
            ("a", 10, 2, 0.8, True),
            ("b", 10, 3, 0.9, False),
            ("c", 10, 4, 1.0, False),
        ],
    )


def test_time_to_clear_skips_days_without_exports_and_counts_censored_cases_at_risk(
    spark, tmp_path
):
    perf = make_route_day_rows(
        a=[0, 5], b=[0, 2], c=[0, 2, 5], d=[0, 2, 5], never_measured=[2]
    )
    plan = [
        {"dt": day(0), "route": r, "core_stage": "路由"}
        for r in [*"aabcd", "never_measured"]
    ]
    assert_same_rows(
        plans.time_to_clear_curve(
            spark, write_tables(tmp_path, route_perf=perf, action_plan=plan)
        ),
        [("routing", 2, 4, 1, 0, 3 / 4), ("routing", 5, 3, 1, 2, 3 / 4 * 2 / 3)],
    )


def test_nearest_measurement_is_within_seven_days_and_prefers_earlier_on_ties(
    spark, tmp_path
):
    perf = make_route_day_rows(
        tie=[8, 12], later=[7, 12], before=[3], after=[17], far=[2, 18], measured=[10]
    )
    plan = [{"dt": day(10), "route": route} for route in {row["route"] for row in perf}]
    data_dir = write_tables(tmp_path, route_perf=perf, action_plan=plan)
    assert_same_rows(
        plans.plan_nearest_measurement(spark, data_dir).select("route", "offset_days"),
        [("tie", -2), ("later", 2), ("before", -7), ("after", 7), ("far", None)],
    )


def test_forward_fill_leaks_cross_problem_boundaries_and_treat_empty_string_as_value(
    spark, tmp_path
):
    plan = [
        {"owner": "above all problems"},
        {},
        {"province": "甲", "route": "a"},
        {"route": "b", "owner": ""},
        {},
        {"route": "c"},
    ]
    assert_same_rows(
        plans.plan_fill_leaks(spark, write_tables(tmp_path, action_plan=plan)),
        [(3, "owner", 1, True), (6, "owner", 4, False)],
    )


def test_each_row_either_passes_validation_or_is_quarantined(spark, tmp_path):
    key = {"dt": day(0), "route": "a"}
    perf = [key | {"attainment_pct": rate} for rate in (0, 100, -0.01, 100.01, None)]
    delay = [key | {"hub_in_qty": qty} for qty in (0, -1, None)]
    data_dir = write_tables(tmp_path / "data", route_perf=perf, stage_delay=delay)
    assert_same_rows(
        quality.input_quarantine(spark, data_dir, tmp_path).drop("src_file"),
        [
            ("route_perf", 3, ["rate_out_of_range"]),
            ("route_perf", 4, ["rate_out_of_range"]),
            ("stage_delay", 2, ["negative_count"]),
            ("stage_delay", 3, ["no_stage_figures"]),
        ],
    )
    release_dir = current_release_dir(spark, tmp_path, "input_quarantine")
    for table, valid_row_nos in (("route_perf", [1, 2, 5]), ("stage_delay", [1])):
        input_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        assert_same_rows(
            spark.read.parquet(f"{release_dir}/{table}"),
            input_df[input_df.row_no.isin(valid_row_nos)],
        )


def test_route_counts_as_recurring_only_after_a_review_cleared_it(spark, tmp_path):
    plan = [
        {"dt": day(0), "route": "back"},
        {"route": "late"},
        {"dt": day(1), "route": "back"},
    ]
    perf = make_route_day_rows(back=[0, 9, 9], late=[1], other=[4])
    daily = make_route_day_rows(back=[10], late=[10])
    data_dir = write_tables(
        tmp_path, route_perf=perf, route_perf_daily=daily, action_plan=plan
    )
    assert_same_rows(
        cast_date_to_string(plans.review_replay(spark, data_dir)),
        [
            (None, day(1), 2, 1, 1, 0),
            (None, day(4), 2, 0, 2, 0),
            (None, day(9), 2, 1, 1, 1),
            (None, day(10), 2, 2, 0, 1),
        ],
    )
