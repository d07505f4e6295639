"""Plain Python reference implementation of the folder jobs, used to verify the Spark results."""

import csv
import io
import math
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from xml.etree import ElementTree

import pyarrow.parquet as pq

from parcelclock.layout import (
    REVIEW_FIELDS,
    STAGES,
    STANDARD_LAYOUT,
    get_headers,
    names,
)
from tests.made_up import csv_bytes

ROLES = STANDARD_LAYOUT.roles
REPORT_COLUMNS = names(STANDARD_LAYOUT.report_fields)
REVIEW_COLUMNS = names(REVIEW_FIELDS)
REQUIRED_INPUTS = {
    "day": ["route_perf_daily", "stage_delay_daily"],
    "week": ["route_perf", "stage_delay"],
    "report": [*ROLES, "route_perf_daily", "stage_delay_daily"],
}
_NULL_PATTERN = re.compile(
    r"|NA|N/A|n/a|<NA>|#N/?A|#N/A N/A|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)"
)
_NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
_DATE_PATTERNS = [
    *(
        rf"(?P<y>\d{{4}}){sep}(?P<m>\d\d?){sep}(?P<d>\d\d?)"
        for sep in ("-", "/", r"\.")
    ),
    r"(?P<y>\d{4})(?P<m>\d\d)(?P<d>\d\d)",
    r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})",
]


def read_date(text: str | None) -> date | None:
    date_text = re.split("[ T]", (text or "").lstrip(" "))[0]
    for pattern in _DATE_PATTERNS:
        if (match := re.fullmatch(pattern, date_text, re.ASCII)) and match[
            "y"
        ] >= "1000":
            try:
                return date(*(int(match[part]) for part in "ymd"))
            except ValueError:
                return None
    return None


def parse_value(text: str | None, dtype: str):
    if text is None or _NULL_PATTERN.fullmatch(text):
        return None
    if dtype == "string":
        return text
    if not _NUMBER_PATTERN.fullmatch(text) or math.isinf(number := float(text)):
        return None
    return number if dtype == "double" else int(number) if number.is_integer() else None


def percent(points: float | None) -> str:
    return f"{math.nan if points is None else points: .2f}%"


@dataclass
class Export:
    """A CSV export file parsed for a single role."""

    path: str
    role: str
    header: list[str] | None
    records: list[list[str]]

    @classmethod
    def read(cls, path: str, role: str, content: bytes) -> "Export":
        sentinel = "the end"
        try:
            buffer = io.StringIO(
                f"{content.decode('utf-8-sig')}\n{sentinel}", newline=""
            )
        except UnicodeDecodeError:
            return cls(path, role, None, [])
        *records, last_record = filter(None, csv.reader(buffer))
        records = records[ROLES[role].title_records :]
        if last_record != [sentinel] or not records:
            return cls(path, role, None, [])
        return cls(path, role, records[0], records[1:])

    @property
    def horizon(self) -> str:
        return "daily" if len(self.path.rpartition("/")[2]) < 15 else "period"

    def rows(self) -> list[dict]:
        rows = []
        for record_no, record in enumerate(self.records, start=1):
            if len(record) <= len(self.header):
                padded = record + [None] * (len(self.header) - len(record))
                cells = dict(zip(self.header[::-1], padded[::-1], strict=True))
                fields = ROLES[self.role].fields
                row = {
                    f.name: parse_value(cells.get(f.header), f.dtype) for f in fields
                }
                rows.append(row | {"record_no": record_no})
        return rows


class ReferenceRun:
    """Computes the expected results for one folder from its CSV or workbook exports."""

    def __init__(self, folder: str, files: dict[str, bytes]):
        self.folder = folder
        self.kind = folder.rpartition("/")[2]
        self.exports = [
            Export.read(path, role.name, content)
            for path, content in sorted(files.items())
            for role in ROLES.values()
            if role.keyword in path.rpartition("/")[2]
        ]

    def used(self, name: str) -> list[Export]:
        role = name.removesuffix("_daily")
        readable = [
            export for export in self.exports if export.role == role and export.header
        ]
        if ROLES[role].snapshot:
            return readable[-1:]
        return [
            export
            for export in readable
            if (export.horizon == "daily") == (name != role)
        ]

    def rows(self, name: str) -> list[dict]:
        return [row for export in self.used(name) for row in export.rows()]

    def missing(self) -> list[str]:
        return sorted(
            name
            for name in REQUIRED_INPUTS[self.kind]
            if set(get_headers(ROLES[name.removesuffix("_daily")].fields))
            - {header for export in self.used(name) for header in export.header}
        )

    def daily(self) -> list[dict]:
        return _build_report(
            self.rows("route_perf_daily"), self.rows("stage_delay_daily")
        )

    def period(self) -> list[dict]:
        delay_rows = self.rows("stage_delay")
        delay_dates = {read_date(row["dt"]) for row in delay_rows} - {None}
        rows = [
            row
            for row in _build_report(self.rows("route_perf"), delay_rows)
            if row["dt"] in delay_dates
        ]
        return sorted(
            rows, key=lambda row: (row["dt"], row["route"] is None, row["route"] or "")
        )

    def review(self) -> list[dict]:
        period_rows = self.period()
        daily_rows = self.daily()
        network_rows = self.rows("all_routes")
        forward_filled = dict.fromkeys(REVIEW_COLUMNS)
        review_rows = []
        for plan_row in self.rows("action_plan"):
            forward_filled |= {
                name: value for name, value in plan_row.items() if value is not None
            }
            plan = forward_filled | {"dt": read_date(forward_filled["dt"])}
            gap = parse_value(plan["reported_gap"], "double")
            plan["reported_gap"] = percent(None if gap is None else gap * 100)
            period_matches = [
                r
                for r in period_rows
                if (r["dt"], r["route"]) == (plan["dt"], plan["route"])
            ]
            daily_matches = [r for r in daily_rows if r["route"] == plan["route"]]
            gaps = [r["gap_bp"] for r in network_rows if r["route"] == plan["route"]]
            plan["review_result"] = daily_matches and plan["route"] or "消除"
            for verified in _compute_metrics("verified", plan, period_matches):
                for reviewed in _compute_metrics("review", plan, daily_matches):
                    changes = (
                        _compute_gap_change(verified["verified_gap_pct"], bp)
                        for bp in gaps or [None]
                    )
                    review_rows += [
                        plan | verified | reviewed | change for change in changes
                    ]
        return review_rows


def runs(data_dir: str, source: str) -> list[ReferenceRun]:
    """Build a reference run for each job folder from its 'csv' or 'xlsx' files."""
    files = read_job_files(data_dir)
    csv_files = {
        path: content for path, content in files.items() if path.endswith(".csv")
    }
    if source == "xlsx":
        csv_files = {
            path: csv_bytes(grid) for path, grid in read_staged_grids(data_dir).items()
        }
    folders = sorted({path.rpartition("/")[0] for path in files})
    return [
        ReferenceRun(
            f, {p: c for p, c in csv_files.items() if p.rpartition("/")[0] == f}
        )
        for f in folders
    ]


def read_job_files(data_dir: str) -> dict[str, bytes]:
    return {
        row["file_path"]: row["content"]
        for row in pq.read_table(f"{data_dir}/export_files.parquet").to_pylist()
        if re.search(r"(^|/)(day|week|report)/[^/]*$", row["file_path"])
    }


def read_staged_grids(data_dir: str) -> dict[str, list[list[str]]]:
    return {
        path.removesuffix("xlsx")
        + "csv": _read_active_sheet(zipfile.ZipFile(io.BytesIO(content)))
        for path, content in read_job_files(data_dir).items()
        if path.endswith(".xlsx") and zipfile.is_zipfile(io.BytesIO(content))
    }


def _read_active_sheet(archive: zipfile.ZipFile) -> list[list[str]]:
    """Read a workbook's active sheet, assuming that styles 1 to 3 are the date styles."""
    xml = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    workbook_xml = archive.read("xl/workbook.xml").decode()
    rel_id = re.findall('r:id="(.*?)"', workbook_xml)['activeTab="1"' in workbook_xml]
    target = xml["xl/_rels/workbook.xml.rels"].find(f"*[@Id='{rel_id}']").get("Target")
    shared_strings = [
        "".join(item.itertext()) for item in xml.get("xl/sharedStrings.xml", [])
    ]
    cells = {}
    for default_row, row in enumerate(
        xml[f"xl/{target}"].find("{*}sheetData"), start=1
    ):
        for default_column, cell in enumerate(row):
            text = "".join(cell.itertext()).replace("_x005F_", "_")
            if cell.find("{*}f") is not None:
                text = "=" + cell.findtext("{*}f")
            elif cell.get("t") in ("s", "b"):
                text = (shared_strings if cell.get("t") == "s" else ["False", "True"])[
                    int(text)
                ]
            elif cell.get("s") in ("1", "2", "3"):
                text = str(datetime(1899, 12, 30) + timedelta(float(text)))
            column = (
                ord(cell.get("r")[0]) - ord("A") if cell.get("r") else default_column
            )
            cells[int(row.get("r", default_row)), column] = text
    max_row, max_column = (
        max((key[axis] for key in cells), default=0) for axis in (0, 1)
    )
    return [
        [cells.get((r, c), "") for c in range(max_column + 1)]
        for r in range(1, max_row + 1)
    ]


def _build_report(perf_rows: list[dict], delay_rows: list[dict]) -> list[dict]:
    def parse_and_filter_dates(rows: list[dict]) -> list[dict]:
        valid_rows = (row for row in rows if row["dt"] is None or read_date(row["dt"]))
        return [row | {"dt": read_date(row["dt"])} for row in valid_rows]

    delays_by_key, report = defaultdict(list), []
    for row in parse_and_filter_dates(delay_rows):
        delays_by_key[row["dt"], row["route"]].append(row)
    for left in parse_and_filter_dates(perf_rows):
        for right in delays_by_key[left["dt"], left["route"]] or [{}]:
            row = dict.fromkeys(REPORT_COLUMNS) | right | left
            total = sum(row[stage.qty] or 0 for stage in STAGES)
            for stage in STAGES:
                qty = math.nan if row[stage.qty] is None else row[stage.qty]
                row[stage.share] = percent(
                    qty / total * 100 if total else qty * math.inf
                )
            report.append(
                row | {n: percent(row[n]) for n in ("attainment_pct", "gap_pct")}
            )
    return report


def _compute_metrics(prefix: str, plan: dict, matches: list[dict]) -> list[dict]:
    by_keyword = {stage.keyword: stage for stage in STAGES}
    text = plan["core_stage"] or ""
    matched_stages = [
        by_keyword[k]
        for k in ("出港", "进港", "派签", "交件", "运输", "路由")
        if k in text
    ]
    qty = share = None
    if matched_stages and matches and plan["dt"] and plan["route"]:
        qty = next(
            (
                m[matched_stages[0].qty]
                for m in matches
                if m[matched_stages[0].qty] is not None
            ),
            None,
        )
        share = matches[0][matched_stages[0].share]
    return [
        {
            f"{prefix}_gap_pct": match.get("gap_pct"),
            f"{prefix}_missed_qty": match.get("missed_qty"),
            f"{prefix}_delay_qty": qty,
            f"{prefix}_delay_share": share,
        }
        for match in matches or [{}]
    ]


def _compute_gap_change(verified_gap: str | None, gap_bp: float | None) -> dict:
    current_gap = math.nan if gap_bp is None else gap_bp / 10000
    previous_gap = (
        0 if verified_gap in (None, " nan%") else float(verified_gap[:-1]) / 100
    )
    return {
        "network_gap": percent(current_gap * 100),
        "gap_change": percent((current_gap - previous_gap) * 100),
    }
