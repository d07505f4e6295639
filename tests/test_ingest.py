"""Test ingestion of CSV files and Excel workbooks."""

import pytest

from parcelclock.folders import jobs
from parcelclock.layout import PERF_FIELDS, get_headers, names
from parcelclock.sources.catalog import catalog, read_landed_files
from parcelclock.streaming.jobs import stream_delay_file_ingest
from tests import brute_force
from tests.brute_force import ROLES
from tests.made_up import make_export_file_rows, sheet_xml, workbook_bytes, write_tables
from tests.support import assert_same_rows, current_release_dir

PERF_HEADER = ",".join(get_headers(PERF_FIELDS))


@pytest.fixture(scope="session")
def csv_runs(data_dir):
    return brute_force.runs(data_dir, "csv")


def read_staged_cells(spark, tmp_path, workbook: bytes) -> list[list[str]]:
    input_dir = write_tables(
        tmp_path / "data", export_files=make_export_file_rows({"day/a.xlsx": workbook})
    )
    rows = (
        jobs.workbook_staging(spark, input_dir, tmp_path / "out")
        .orderBy("record_no")
        .collect()
    )
    return [row.cells for row in rows]


@pytest.mark.parametrize(
    ("job", "role"),
    [(jobs.route_csv_ingest, "route_perf"), (stream_delay_file_ingest, "stage_delay")],
)
def test_ingests_typed_records(spark, data_dir, csv_runs, job, role):
    value_columns = names(ROLES[role].fields)[1:]
    expected = [
        (
            export.path,
            row["record_no"],
            export.horizon,
            row["dt"],
            brute_force.read_date(row["dt"]),
        )
        + tuple(row[name] for name in value_columns)
        for run in csv_runs
        for export in run.exports
        if export.role == role
        for row in export.rows()
    ]
    assert_same_rows(job(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "role"),
    [
        (jobs.plan_snapshot_ingest, "action_plan"),
        (jobs.network_snapshot_ingest, "all_routes"),
    ],
)
def test_loads_only_latest_snapshot(spark, data_dir, csv_runs, job, role):
    expected = [
        (
            export.path,
            row["record_no"],
            *(row[name] for name in names(ROLES[role].fields)),
        )
        for run in csv_runs
        if run.kind == "report"
        for export in run.used(role)
        for row in export.rows()
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_header_check(spark, data_dir, csv_runs):
    def check_header(export):
        if export.header is None:
            return False, None, None, None
        required = set(get_headers(ROLES[export.role].fields))
        actual = set(export.header)
        return (
            True,
            len(export.header),
            sorted(required - actual),
            sorted(actual - required),
        )

    expected = [
        (e.path, e.role, *check_header(e)) for run in csv_runs for e in run.exports
    ]
    assert_same_rows(jobs.header_check(spark, data_dir), expected)


def test_input_counts(spark, data_dir, csv_runs):
    groups = {}
    for run in csv_runs:
        for export in run.exports:
            groups.setdefault((run.folder, export.role, export.horizon), []).append(
                export
            )
    expected = [
        (
            *key,
            len(group),
            sum(not e.header for e in group),
            sum(len(e.records) for e in group),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(jobs.input_counts(spark, data_dir), expected)


def test_workbook_staging(spark, data_dir):
    expected = [
        (path, record_no, cells)
        for path, grid in brute_force.read_staged_grids(data_dir).items()
        for record_no, cells in enumerate(grid, start=1)
    ]
    assert_same_rows(jobs.workbook_staging(spark, data_dir), expected)


def test_reports_unreadable_files_and_records_with_extra_fields(spark, tmp_path):
    # The malformed files are synthetic.
    files = {
        "day/城市线路1.csv": PERF_HEADER.encode("gbk"),
        "day/城市线路2.csv": f'{PERF_HEADER}\n1,"never closed\n2,b'.encode(),
        "day/城市线路3.csv": b"\n\n",
        "day/城市线路4.csv": '日期,标准\na,b,c\n\n5" pipe,"x""y"z\n'.encode(),
    }
    input_dir = write_tables(
        tmp_path / "data", export_files=make_export_file_rows(files)
    )
    valid_df = jobs.route_csv_ingest(spark, input_dir, tmp_path)
    assert_same_rows(
        valid_df.select("record_no", "dt_text", "standard"), [(2, '5" pipe', 'x"yz')]
    )
    release_dir = current_release_dir(spark, tmp_path, "route_csv_ingest")
    rejected_df = spark.read.parquet(f"{release_dir}/records").dropna(subset="reason")
    assert_same_rows(
        rejected_df.select("file_path", "record_no", "reason"),
        [
            ("day/城市线路1.csv", None, "not UTF-8"),
            ("day/城市线路2.csv", None, "ends inside quotes"),
            ("day/城市线路3.csv", None, "no header record"),
            ("day/城市线路4.csv", 1, "more fields than the header"),
        ],
    )


def test_million_character_field_is_not_truncated(spark, tmp_path):
    text = 'a"b,\n' * 200_000
    escaped = text.replace('"', '""')
    files = {"day/城市线路.csv": f'日期,标准\n20240101,"{escaped}"'.encode()}
    df = jobs.route_csv_ingest(
        spark, write_tables(tmp_path, export_files=make_export_file_rows(files))
    )
    assert [row.standard for row in df.collect()] == [text]


def test_reads_all_cell_types_from_active_sheet(spark, tmp_path):
    sheet = """<sheetData>
      <row r="2">
        <c r="A2" t="s"><v>0</v></c><c r="B2"><v>9</v></c><c r="C2" s="2"><v>1.50</v></c>
        <c r="D2" s="1"><v>45292.75</v></c>
      </row>
      <row r="4">
        <c r="A4" t="b"><v>1</v></c><c r="B4" t="e"><v>#N/A</v></c>
        <c r="D4"><f>A1&amp;B1</f><v>3</v></c>
      </row>
      <row r="9"/>
    </sheetData><mergeCells><mergeCell ref="A2:B3"/></mergeCells>"""
    workbook = workbook_bytes(
        sheet_xml([["not active"]]),
        sheet,
        head='<bookViews><workbookView activeTab="1"/></bookViews>',
        sharedStrings="<si><r><t>线路</t></r><r><t>, a_x000D_</t></r><rPh><t>hint</t></rPh></si>",
        styles=(
            '<numFmts><numFmt numFmtId="164" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
            '<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/></cellXfs>'
        ),
    )
    assert read_staged_cells(spark, tmp_path, workbook) == [
        ["", "", "", ""],
        ["线路, a\r", "", "1.50", "2024-01-01 18:00:00"],
        ["", "", "", ""],
        ["True", "#N/A", "", "=A1&B1"],
    ]


def test_supports_1904_date_system(spark, tmp_path):
    workbook = workbook_bytes(
        "<sheetData><row><c><v>1</v></c></row></sheetData>",
        head='<workbookPr date1904="1"/>',
        styles='<cellXfs><xf numFmtId="14"/></cellXfs>',
    )
    assert read_staged_cells(spark, tmp_path, workbook) == [["1904-01-02 00:00:00"]]


def test_restaging_overwrites_staged_csv(spark, tmp_path):
    for text in ("first", "second"):
        read_staged_cells(spark, tmp_path, workbook_bytes(sheet_xml([[text], [""]])))
    csv_paths = list((tmp_path / "out").rglob("*.csv"))
    assert [path.read_bytes() for path in csv_paths] == [b'second\r\n""\r\n']
    assert csv_paths[0].match("workbook_staging/staged/day/a.csv")


def test_unreadable_workbook_is_recorded_in_index(spark, tmp_path):
    # Simulate an Excel lock file.
    assert read_staged_cells(spark, tmp_path, b"\x04desk") == []
    release_dir = current_release_dir(spark, tmp_path / "out", "workbook_staging")
    index_df = spark.read.parquet(f"{release_dir}/index")
    assert_same_rows(index_df.select("file_path", "copy_path"), [("day/a.xlsx", None)])


def test_corrupt_sheet_leaves_no_partial_csv(spark, tmp_path):
    # Synthetic corruption: the second row references a missing shared string.
    sheet = '<sheetData><row><c><v>1</v></c></row><row><c t="s"><v>7</v></c></row></sheetData>'
    assert read_staged_cells(spark, tmp_path, workbook_bytes(sheet)) == []
    assert list((tmp_path / "out/workbook_staging/staged/day").iterdir()) == []


def test_converts_only_new_and_changed_workbooks(spark, tmp_path):
    long_name = "长" * 80

    def stage_workbooks(**text_by_name):
        workbooks = {
            f"day/{n}.xlsx": workbook_bytes(sheet_xml([[t]]))
            for n, t in text_by_name.items()
        }
        files.update(workbooks)
        input_dir = write_tables(
            tmp_path / f"data{len(files)}", export_files=make_export_file_rows(files)
        )
        rows = jobs.workbook_staging(spark, input_dir, tmp_path).collect()
        cells = sorted(row.cells[0] for row in rows)
        return cells, {
            path.stem: path.stat().st_mtime_ns for path in tmp_path.rglob("*.csv")
        }

    files = {}
    _, old_mtimes = stage_workbooks(_same="1", changed="2")
    cells, new_mtimes = stage_workbooks(changed="3", **{long_name: "4"})
    assert cells == ["1", "3", "4"]
    assert {
        name for name in new_mtimes if new_mtimes[name] != old_mtimes.get(name)
    } == {"changed", long_name}
    assert "_same" in new_mtimes


def test_record_numbers_are_preserved_across_chunks(spark, tmp_path):
    csv_text = "\n".join(["影响量", *map(str, range(1, 3001))])
    input_dir = write_tables(
        tmp_path,
        export_files=make_export_file_rows({"day/城市线路.csv": csv_text.encode()}),
    )
    df = jobs.route_csv_ingest(spark, input_dir).select("record_no", "impact_qty")
    assert_same_rows(df, [(n, n) for n in range(1, 3001)])


def test_staging_prevents_path_traversal(spark, tmp_path):
    workbook = workbook_bytes(sheet_xml([["a"]]))
    files = {
        "../../../day/a.xlsx": workbook,
        "/day/a.xlsx": workbook,
        "day/a.xlsx": workbook,
    }
    input_dir = write_tables(
        tmp_path / "data", export_files=make_export_file_rows(files)
    )
    jobs.workbook_staging(spark, input_dir, tmp_path / "out")
    assert len(list((tmp_path / "out/workbook_staging/staged").rglob("a.csv"))) == 3


def test_catalog_preserves_special_characters_in_filesystem_paths(spark, tmp_path):
    folder = tmp_path / "in box" / "台 1" / "day"
    folder.mkdir(parents=True)
    for suffix in (" +%20a.csv", " +%20ab.csv", " +%20a.xlsx", ".CSV"):
        (folder / f"城市线路{suffix}").write_text("x")
    catalog_df = catalog(read_landed_files(spark, tmp_path / "in box"))
    assert_same_rows(
        catalog_df.select("folder", "file_name", "horizon", "roles"),
        [
            ("台 1/day", "城市线路 +%20a.csv", "daily", ["route_perf"]),
            ("台 1/day", "城市线路 +%20ab.csv", "period", ["route_perf"]),
            ("台 1/day", "城市线路 +%20a.xlsx", "daily", ["route_perf"]),
        ],
    )
