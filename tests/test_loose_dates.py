"""Test free-form date parsing."""

from datetime import date, datetime

from parcelclock.quality.jobs import free_form_dates
from tests.made_up import write_tables
from tests.support import assert_same_rows, sql_rows

REFERENCE_DATE = date(2024, 1, 10)


def test_infers_missing_year_from_context(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        route_perf=[{"dt": "Dec 30", "landed_at": datetime(2022, 1, 3)}, {}],
        action_plan=[{"dt": "1月2日"}, {"dt": "2023-12-28"}, {"due_date": "1月2日"}],
    )
    assert_same_rows(
        free_form_dates(spark, input_dir).drop("text"),
        [
            ("route_perf", 1, "dt", date(2021, 12, 30), "Mon d"),
            ("action_plan", 1, "dt", None, "unreadable"),
            ("action_plan", 2, "dt", date(2023, 12, 28), "yyyy-M-d"),
            ("action_plan", 3, "due_date", date(2024, 1, 2), "M月d日"),
        ],
    )


def test_matches_strict_parser_on_valid_dates(spark, data_dir):
    parsed_df = free_form_dates(spark, data_dir).filter("source_table = 'route_perf'")
    parsed_dates = dict(parsed_df.select("row_no", "dt").collect())
    strict_dates = sql_rows(data_dir, "SELECT row_no, day FROM perf WHERE dt NOT NULL")
    assert len(parsed_dates) == len(strict_dates)
    assert all(parsed_dates[row_no] == day for row_no, day in strict_dates if day)
