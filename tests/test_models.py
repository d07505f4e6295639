"""Test models for accuracy on held-out data and for data leakage."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelclock.functions.dates import parse_date
from parcelclock.models import forecast, jobs
from parcelclock.models.folds import predict_out_of_fold
from parcelclock.models.remedies import estimate_remedy_effects
from parcelclock.operators.route_days import filter_valid_rates
from parcelclock.plans.filling import fill_plan
from parcelclock.sources.tables import TableReader
from tests.made_up import day, write_tables
from tests.support import assert_same_rows, sql_rows

VALID_RATES_SQL = "(FROM current_perf WHERE attainment_pct BETWEEN 0 AND 100)"
TEST_WEEK_PREDICATE = f"day > (SELECT max(day) - 7 FROM {VALID_RATES_SQL})"


def test_assigns_each_delayed_route_to_nearest_centroid(spark, data_dir):
    rows = jobs.route_delay_profiles(spark, data_dir).collect()
    delay_totals = sql_rows(
        data_dir,
        "SELECT route, sum(greatest(COLUMNS('^[^m].*_qty$'), 0)) FROM current_delay GROUP BY 1",
    )
    expected = {
        route: [q / sum(qtys) for q in qtys]
        for route, *qtys in delay_totals
        if sum(qtys)
    }
    assert {row.route: row.shares for row in rows} == expected
    centroids = {row.profile: row.centre for row in rows}
    assert set(centroids) <= set(range(6))
    for row in rows:
        distances = {
            n: np.linalg.norm(np.subtract(row.shares, c)) for n, c in centroids.items()
        }
        assert row.centre == centroids[row.profile]
        assert distances[row.profile] == pytest.approx(min(distances.values()))


def test_profiles_explain_most_of_the_variance(spark, sample_dir):
    rows = jobs.route_delay_profiles(spark, sample_dir).collect()
    shares, centroids = (
        np.array([row[name] for row in rows]) for name in ("shares", "centre")
    )
    assert ((shares - centroids) ** 2).sum() <= 0.4 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_forecasts_every_row_in_test_week(spark, data_dir):
    rows = jobs.attainment_forecast(spark, data_dir).collect()
    query = f"SELECT route, day, attainment_pct FROM {VALID_RATES_SQL} WHERE {TEST_WEEK_PREDICATE}"
    assert_same_rows([row[:3] for row in rows], sql_rows(data_dir, query))
    assert all(0 <= row.forecast_pct <= 100 for row in rows)


def test_forecast_beats_median_baseline(spark, sample_dir):
    rows = jobs.attainment_forecast(spark, sample_dir).collect()
    query = f"SELECT median(attainment_pct) FROM {VALID_RATES_SQL} WHERE NOT {TEST_WEEK_PREDICATE}"
    [(median,)] = sql_rows(sample_dir, query)
    total_abs_error = sum(abs(row.actual_pct - row.forecast_pct) for row in rows)
    assert total_abs_error <= 0.9 * sum(abs(row.actual_pct - median) for row in rows)


def test_forecast_has_no_leakage_from_test_week(spark, small_dir):
    rates_df = filter_valid_rates(TableReader(spark, small_dir).current("route_perf"))
    in_test_week = F.col("dt") > rates_df.agg(F.max("dt")).first()[0] - timedelta(7)
    perturbed_rate = F.when(in_test_week, 1.0).otherwise(F.col("attainment_pct"))
    assert_same_rows(
        forecast.backtest(rates_df.withColumn("attainment_pct", perturbed_rate)).drop(
            "actual_pct"
        ),
        forecast.backtest(rates_df).drop("actual_pct"),
    )


def test_future_forecast_matches_backtest(spark, small_dir):
    rates_df = filter_valid_rates(TableReader(spark, small_dir).current("route_perf"))
    rates_df = rates_df.withColumns(
        {"origin_city": F.lit("a"), "dest_city": F.lit("b")}
    )
    history_df = rates_df.filter(
        F.col("dt") <= rates_df.agg(F.max("dt")).first()[0] - timedelta(7)
    )
    forecast_df = forecast.forecast_future_days(history_df)
    assert forecast_df.count() == 7 * history_df.select("route").distinct().count()
    backtest_df = (
        forecast.backtest(rates_df)
        .join(history_df, "route", "left_semi")
        .drop("actual_pct")
    )
    assert_same_rows(
        forecast_df.join(backtest_df, ["route", "dt"], "left_semi"), backtest_df
    )


def test_predicts_clearance_probability_for_every_reported_route(spark, data_dir):
    rows = jobs.clearance_prediction(spark, data_dir).collect()
    query = "SELECT DISTINCT route, route NOT IN (FROM still_listed) FROM plan WHERE route NOT NULL"
    assert_same_rows([row[:2] for row in rows], sql_rows(data_dir, query))
    assert all(0 <= row.probability <= 1 for row in rows)
    assert len({row.fold for row in rows}) > 1


def test_clearance_prediction_meets_auc_threshold(spark, sample_dir):
    rows = jobs.clearance_prediction(spark, sample_dir).collect()
    pos_scores, neg_scores = (
        [r.probability for r in rows if r.cleared is c] for c in (True, False)
    )
    auc = (np.sign(np.subtract.outer(pos_scores, neg_scores)).mean() + 1) / 2
    assert auc >= 0.75


def test_predicts_stage_for_every_action(spark, data_dir):
    rows = jobs.stage_from_action_text(spark, data_dir).collect()
    action_rows_query = "SELECT row_no FROM action_plan WHERE action NOT NULL"
    query = f"SELECT row_no, stage FROM plan WHERE row_no IN ({action_rows_query})"
    assert_same_rows([row[:2] for row in rows], sql_rows(data_dir, query))
    assert all(row.predicted_stage for row in rows)


def test_stage_classifier_meets_accuracy_threshold(spark, sample_dir):
    rows = jobs.stage_from_action_text(spark, sample_dir).dropna().collect()
    assert np.mean([row.named_stage == row.predicted_stage for row in rows]) >= 0.7


def test_stage_classifier_handles_only_two_classes(spark, tmp_path):
    samples = [("运输", "更换车队"), ("派签", "补招快递员")] * 20
    plan = [
        {"core_stage": stage, "action": f"{text}{n}"}
        for n, (stage, text) in enumerate(samples)
    ]
    rows = jobs.stage_from_action_text(
        spark, write_tables(tmp_path, action_plan=plan)
    ).collect()
    assert [row.predicted_stage for row in rows] == [row.named_stage for row in rows]


def test_out_of_fold_prediction_has_no_label_leakage(spark):
    def flag_seen_labels(train_df, labels, holdout_df):
        assert sorted(labels) == sorted(row.label for row in train_df.collect())
        return holdout_df.withColumn("seen", F.col("label").isin(*labels))

    df = spark.range(60).withColumnRenamed("id", "label")
    scored_df = predict_out_of_fold(df, F.col("label"), flag_seen_labels)
    assert_same_rows(scored_df.select("label", "seen"), [(n, False) for n in range(60)])


def test_separates_treatment_effect_from_mean_reversion(spark, tmp_path):
    rng = random.Random(6)
    true_effects = {"增开班车": 6.0, "每日复盘": 0.0, None: 0.0}
    perf, plan = [], []
    for i in range(900):
        route, pre_rate = f"r{i}", rng.uniform(50, 90)
        remedy = rng.choice(list(true_effects)) if pre_rate < 70 else None
        post_rate = (pre_rate + 90) / 2 + true_effects[remedy] + rng.gauss(0, 1)
        for offset, rate in [(0, pre_rate), (14, post_rate)]:
            row = {
                "route": route,
                "dt": day(offset),
                "attainment_pct": rate,
                "gap_pct": rate - 95,
            }
            perf.append(row)
        if remedy:
            plan.append(
                {"route": route, "action": f"1. {remedy}（8:00前）", "due_date": day(9)}
            )
    input_dir = write_tables(tmp_path, route_perf=perf, action_plan=plan)
    rows = jobs.action_causal_effect(spark, input_dir).collect()
    assert {row.remedy for row in rows} == set(true_effects) - {None}
    for row in rows:
        assert row.treated_change > 12
        assert row.effect == pytest.approx(true_effects[row.remedy], abs=0.6)
        assert row.low_95 < row.effect < row.high_95 < row.effect + 1


def test_detects_effect_despite_attrition_of_improved_routes(spark, tmp_path):
    rng = random.Random(7)
    perf, plan = [], []
    for i in range(900):
        route, is_treated = f"r{i}", i % 3 == 0
        # The remedy lifts half of the treated routes by 12 points; half of those leave the exports.
        post_rate = (
            70 + rng.gauss(0, 1) + 12 * (rng.random() < (0.6 if is_treated else 0.1))
        )
        for offset, rate in [(0, 70), (14, post_rate)][: 1 if post_rate > 82 else 2]:
            perf.append(
                {
                    "route": route,
                    "dt": day(offset),
                    "attainment_pct": rate,
                    "gap_pct": -25,
                }
            )
        if is_treated:
            plan.append({"route": route, "action": "增开班车", "due_date": day(9)})
    input_dir = write_tables(tmp_path, route_perf=perf, action_plan=plan)
    [row] = jobs.action_causal_effect(spark, input_dir).collect()
    assert row.matched_cases == row.cases
    assert row.low_95 < 6 < row.high_95 < row.low_95 + 2
    assert row.clearing_effect == pytest.approx(0.25, abs=2 * row.clearing_std_error)


@pytest.mark.parametrize("days", [-28, 28])
def test_placebo_deadlines_show_no_effect(spark, large_dir, days):
    tables = TableReader(spark, large_dir)
    shifted_due_date = F.date_add(parse_date(F.col("due_date")), days).cast("string")
    plan_df = fill_plan(tables.read("action_plan")).withColumn(
        "due_date", shifted_due_date
    )
    rows = (
        estimate_remedy_effects(plan_df, tables.current("route_perf"))
        .dropna()
        .collect()
    )
    assert len(rows) > 30
    assert abs(np.mean([row.effect for row in rows])) < np.mean(
        [row.std_error for row in rows]
    )
    assert sum(not row.low_95 < 0 < row.high_95 for row in rows) <= 0.1 * len(rows)


def test_chronic_routes_are_not_matched_to_controls_with_transient_dips(
    spark, tmp_path
):
    # Attainment rates for an earlier week and for the weeks before and after the deadline week.
    trajectories = {
        "reported": (70, 70, 70),
        "chronic": (70, 70, 70),
        "unlucky": (90, 70, 90),
    }
    perf = [
        {
            "route": f"{cohort}{n}",
            "dt": day(offset),
            "attainment_pct": rate,
            "gap_pct": rate - 95,
        }
        for cohort, rates in trajectories.items()
        for offset, rate in zip((0, 7, 21), rates, strict=True)
        for n in range(5)
    ]
    plan = [
        {"route": f"reported{n}", "action": "复盘", "due_date": day(16)}
        for n in range(5)
    ]
    input_dir = write_tables(tmp_path, route_perf=perf, action_plan=plan)
    [row] = jobs.action_causal_effect(spark, input_dir).collect()
    assert (row.matched_cases, row.effect) == (5, 0)
