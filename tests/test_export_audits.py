"""Test export file audits and table staging against a pure-Python reference implementation."""

from collections import Counter

from parcelclock.folders import jobs
from parcelclock.layout import names
from parcelclock.sources.tables import RUN_KEYS, TableReader
from tests import brute_force
from tests.brute_force import ROLES, read_date, parse_value
from tests.support import assert_same_rows, current_release_dir

SOURCES = ("csv", "xlsx")


def get_non_snapshot_exports(run):
    return [export for export in run.exports if not ROLES[export.role].snapshot]


def test_misfiled_export_audit(spark, data_dir):
    expected = []
    for run in brute_force.runs(data_dir, "csv"):
        for export in get_non_snapshot_exports(run):
            dates = Counter(
                filter(None, (read_date(row["dt"]) for row in export.rows()))
            )
            top_date_share = max(dates.values()) / dates.total() if dates else None
            if dates and (top_date_share >= 0.75) != (export.horizon == "daily"):
                file_info = (export.path, export.role, export.horizon)
                expected.append(
                    (*file_info, len(dates), min(dates), max(dates), top_date_share)
                )
    assert expected
    assert_same_rows(jobs.misfiled_export_audit(spark, data_dir), expected)


def test_overlapping_export_audit(spark, odd_dir):
    expected = []
    for run in brute_force.runs(odd_dir, "csv"):
        first_path_by_key = {}
        for export in get_non_snapshot_exports(run):
            route_days = {(read_date(row["dt"]), row["route"]) for row in export.rows()}
            keys = [
                (export.role, export.horizon, *day)
                for day in route_days
                if None not in day
            ]
            first_paths = [
                first_path_by_key.setdefault(key, export.path) for key in keys
            ]
            if overlaps := [path for path in first_paths if path != export.path]:
                expected.append(
                    (export.path, export.role, len(keys), len(overlaps), min(overlaps))
                )
    assert expected
    assert_same_rows(jobs.overlapping_export_audit(spark, odd_dir), expected)


def find_unparseable_cells(export, field):
    if field.dtype == "string" or field.header not in (export.header or ()):
        return []
    col_idx = export.header.index(field.header)
    return [
        (record_no, record[col_idx])
        for record_no, record in enumerate(export.records, start=1)
        if col_idx < len(record) <= len(export.header)
        if parse_value(record[col_idx], "string")
        and parse_value(record[col_idx], field.dtype) is None
    ]


def test_lost_figure_audit_reports_unparseable_cells(spark, data_dir):
    expected = [
        (export.path, source, export.role, field.name, len(invalid_cells))
        + (sum(text.startswith("=") for _, text in invalid_cells), *invalid_cells[0])
        for source in SOURCES
        for run in brute_force.runs(data_dir, source)
        for export in run.exports
        for field in ROLES[export.role].fields
        if (invalid_cells := find_unparseable_cells(export, field))
    ]
    assert expected
    assert_same_rows(jobs.lost_figure_audit(spark, data_dir), expected)


def test_staged_tables_contain_records_of_complete_runs_in_order(
    spark, data_dir, tmp_path
):
    manifest_df = jobs.export_table_staging(spark, data_dir, tmp_path)
    reader = TableReader(
        spark, str(current_release_dir(spark, tmp_path, "staged_tables")), by_run=True
    )
    runs = [
        (source, run)
        for source in SOURCES
        for run in brute_force.runs(data_dir, source)
    ]
    expected_manifest, row_offset = [], 0
    for table in sorted(brute_force.REQUIRED_INPUTS["report"]):
        columns, expected_rows = names(ROLES[table.removesuffix("_daily")].fields), []
        used_exports = {
            (source, export.path, run.folder): export
            for source, run in runs
            if table in brute_force.REQUIRED_INPUTS[run.kind] and not run.missing()
            for export in run.used(table)
        }
        for (source, path, folder), export in sorted(used_exports.items()):
            expected_manifest.append(
                (table, path, source, len(export.records), row_offset)
            )
            expected_rows += [
                (folder, source, *map(row.get, columns)) for row in export.rows()
            ]
            row_offset += len(export.records)
        staged_df = (
            reader.read_in_file_order(table)
            if table == "all_routes"
            else reader.read(table)
        )
        assert (
            staged_df.orderBy("row_no").select(*RUN_KEYS, *columns).collect()
            == expected_rows
        )
    assert_same_rows(manifest_df.drop("landed_at"), expected_manifest)
