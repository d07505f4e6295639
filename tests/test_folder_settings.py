"""Test folder run settings and staging on two synthetic desks that share a route."""

import json

import pytest

from parcelclock.errors import SettingsError
from parcelclock.folders import jobs
from parcelclock.folders.settings import Settings
from parcelclock.layout import get_headers, names
from parcelclock.plans.jobs import plan_forward_fill
from parcelclock.sinks.releases import VersionedOutput
from tests.brute_force import ROLES
from tests.made_up import (
    csv_bytes,
    day,
    make_export_file_rows,
    sheet_xml,
    workbook_bytes,
    write_tables,
)
from tests.support import assert_same_rows, current_release_dir, read_csv_report


def records(role, *rows):
    spec = ROLES[role]
    cells = [[row.get(name) for name in names(spec.fields)] for row in rows]
    return [*[["标题"]] * spec.title_records, get_headers(spec.fields), *cells]


def write_input_folder(folder, gap, dt="2024-01-22", **plan_fields):
    """Return CSV bytes by path for all six inputs, covering the one route shared by every desk."""
    key = {"dt": dt, "route": "甲-乙"}
    files = {
        "省区1.csv": records(
            "action_plan", key | {"owner": "旧版", "reported_gap": "3%"}
        ),
        "省区2.csv": records("action_plan", key | {"core_stage": "路由"} | plan_fields),
        "全量线路.csv": records("all_routes", key | {"gap_bp": gap}),
    }
    for suffix in (".csv", "_20240122-0128.csv"):
        files[f"城市线路{suffix}"] = records("route_perf", key | {"gap_pct": gap})
        files[f"延误量{suffix}"] = records("stage_delay", key | {"routing_qty": -gap})
    return {f"{folder}/{name}": csv_bytes(rows) for name, rows in files.items()}


def load_settings(tmp_path, **overrides):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps({"report": "review", "convert": "no"} | overrides))
    return Settings.from_file(path)


def read_review_row(spark, output_dir):
    [folder] = current_release_dir(spark, output_dir, "review").glob(
        "reports/*/*/sheet=省区汇总"
    )
    header, [row] = read_csv_report(folder)
    return dict(zip(header, row, strict=True))


@pytest.fixture(scope="module")
def two_desks(tmp_path_factory):
    files = write_input_folder("a/report", -2, owner="张") | write_input_folder(
        "b/report", -7
    )
    return write_tables(
        tmp_path_factory.mktemp("desks"), export_files=make_export_file_rows(files)
    )


def test_single_staged_run_is_valid_job_input(spark, two_desks, tmp_path):
    jobs.export_table_staging(
        spark, two_desks, tmp_path, convert="no", folder="b/report"
    )
    plan_df = plan_forward_fill(
        spark, str(current_release_dir(spark, tmp_path, "staged_tables"))
    )
    assert_same_rows(plan_df.select("route", "owner"), [("甲-乙", None)])
    with pytest.raises(SettingsError, match="not from both"):
        jobs.export_table_staging(spark, two_desks, folder="b/report")


def test_applies_folder_names_name_limit_gap_divisor_and_worded_dates(spark, tmp_path):
    files = write_input_folder("a/汇总", -2, dt="Jan 22nd, 2024") | write_input_folder(
        "a/report", -7
    )
    files["a/汇总/城市线路_20240122.csv"] = files.pop("a/汇总/城市线路.csv")
    input_dir = write_tables(
        tmp_path / "data", export_files=make_export_file_rows(files)
    )
    overrides = {
        "folder_names": {"report": "汇总"},
        "daily_name_limit": 18,
        "gap_divisor": 100,
    }
    settings = load_settings(tmp_path, worded_dates=True, **overrides)
    manifest_df = jobs.strict_folder_run(spark, input_dir, tmp_path, settings)
    assert_same_rows(manifest_df.select("folder", "status"), [("a/汇总", "done")])
    review_row = read_review_row(spark, tmp_path)
    actual = [
        review_row[name]
        for name in ("GPT展示日期", "与第一差值（核实）", "与第一差值（全量）")
    ]
    assert actual == [day(0), "-2.00%", "-2.00%"]


def test_stopped_run_preserves_previous_report(spark, tmp_path):
    def run_with_gap(gap):
        files = write_input_folder("a/report", -2, reported_gap=gap)
        input_dir = write_tables(
            tmp_path / f"data{len(gap)}", export_files=make_export_file_rows(files)
        )
        return jobs.strict_folder_run(
            spark, input_dir, tmp_path, load_settings(tmp_path)
        ).first()[3:]

    assert run_with_gap("0.031") == ("done", 1, None, None, None, None)
    assert run_with_gap("3.1%") == (
        "stopped",
        None,
        "action_plan",
        "a/report/省区2.csv",
        1,
        "3.1%",
    )
    assert not list(current_release_dir(spark, tmp_path, "review").rglob("*.csv"))
    assert VersionedOutput(spark, tmp_path, "review").superseded() == []


def test_run_with_conversion_disabled_reuses_staged_csvs(spark, tmp_path):
    workbooks = {
        f"day/{ROLES[role].keyword}.xlsx": workbook_bytes(
            sheet_xml(records(role, {"dt": day(0)}))
        )
        for role in ("route_perf", "stage_delay")
    }
    input_dir = write_tables(
        tmp_path / "data", export_files=make_export_file_rows(workbooks)
    )
    manifests = [
        jobs.run_all_report_folders(
            spark, input_dir, tmp_path, Settings("daily", convert)
        ).first()
        for convert in ("no", "yes", "no")
    ]
    assert [run.report_rows for run in manifests] == [None, 1, 1]


@pytest.mark.parametrize(
    "values",
    [
        {"strict": "yes"},
        {"gap_divisor": 0},
        {"daily_name_limit": "15"},
        {"folder_names": {"day": "week"}},
        {"folder_names": {"month": "月"}},
    ],
)
def test_rejects_invalid_settings(tmp_path, values):
    with pytest.raises(SettingsError):
        load_settings(tmp_path, **values)
