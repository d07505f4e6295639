"""Test data builders. All names, values and corrupt files in this module are synthetic."""

import csv
import io
import math
import random
import zipfile
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from parcelclock.layout import STAGE_QUANTITIES, STAGES, STANDARD_LAYOUT
from parcelclock.sources.tables import SCHEMAS

FIRST_DAY = date(2024, 1, 22)
INGESTED_AT = datetime(2024, 3, 1, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_CITIES = ["甲市", "乙市", "𠮷市", "ｚ市", "a", "A", "../x:y"]
_RESPONSIBLE_STAGES = ["路由", "派签、运输", "交件/出港/进港", "进港", "其他", "出 港"]
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def day(offset: int) -> str:
    """Return the ISO date string ``offset`` days after ``FIRST_DAY``, which is a Monday."""
    return (FIRST_DAY + timedelta(offset)).isoformat()


def to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build a staging table. Omitted source metadata gets defaults; other omitted columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    defaults = {"src_file": "export.csv", "landed_at": INGESTED_AT}
    numbered_rows = [
        defaults | {"row_no": n} | row for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_export_file_rows(files: dict[str, bytes]) -> list[dict]:
    """Build ``export_files`` rows from a mapping of file path to content."""
    return [{"file_path": path, "content": content} for path, content in files.items()]


def csv_bytes(records: Sequence[Sequence], **dialect) -> bytes:
    """Serialize records as UTF-8 CSV."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue().encode()


def sheet_xml(records: Sequence[Sequence]) -> str:
    """Serialize records as worksheet XML with inline string cells."""

    def format_cell(value) -> str:
        text = escape(
            "" if value is None else str(value), {"\r": "&#13;", "_x": "_x005F_x"}
        )
        return f'<c t="inlineStr"><is><t>{text}</t></is></c>'

    rows = ("".join(map(format_cell, record)) for record in records)
    return "<sheetData>" + "".join(f"<row>{row}</row>" for row in rows) + "</sheetData>"


def workbook_bytes(*sheets: str, head: str = "", **parts: str) -> bytes:
    """Build an XLSX file from worksheet XML and extra ``parts``, with ``head`` before the sheet list."""
    sheet_numbers = range(1, len(sheets) + 1)
    sheet_tags = "".join(f'<sheet name="tab{n}" r:id="r{n}"/>' for n in sheet_numbers)
    relationships = "".join(
        f'<Relationship Id="r{n}" Target="worksheets/{n}.xml"/>' for n in sheet_numbers
    )
    parts |= {
        f"worksheets/{n}": sheet for n, sheet in zip(sheet_numbers, sheets, strict=True)
    }
    workbook_xml = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{head}<sheets>{sheet_tags}</sheets></workbook>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        for name, xml in parts.items():
            archive.writestr(
                f"xl/{name}.xml", f'<part xmlns="{_SPREADSHEET_NS}">{xml}</part>'
            )
    return buffer.getvalue()


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables, using few routes and dates so that edge cases overlap."""
    generator = _EdgeCaseRowGenerator(seed)
    return {
        "route_perf": generator.numbered(
            [generator.perf(range(1, 22)) for _ in range(1500)]
        ),
        "stage_delay": generator.numbered(
            [generator.delay(range(21)) for _ in range(1400)]
        ),
        "route_perf_daily": generator.numbered(
            [generator.perf(range(21, 23)) for _ in range(50)]
        ),
        "stage_delay_daily": generator.numbered(
            [generator.delay(range(21, 23)) for _ in range(90)]
        ),
        "action_plan": generator.numbered(
            [{}, *(generator.plan(range(-9, 25)) for _ in range(300))]
        ),
        "all_routes": [generator.network() for _ in range(60)],
        "export_files": make_export_file_rows(generator.desks()),
    }


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def numbered(self, rows: list[dict]) -> list[dict]:
        """Assign row numbers from a negative start with small and large gaps, then shuffle the rows."""
        row_no = -40
        for row in rows:
            row_no += self._mostly(1, 3, 20_000, 10**10)
            row["row_no"] = row_no
        return self._random.sample(rows, len(rows))

    def perf(self, days: range) -> dict:
        origin = self._pick(*_CITIES)
        dest = self._pick(*_CITIES)
        rate = round(self._random.uniform(80, 95), 1)
        return self._arrival(days) | {
            "origin_city": self._mostly(origin, None, "", "乙市"),
            "dest_city": self._mostly(dest, None),
            "route": self._mostly(f"{origin}-{dest}", None, "", f" {origin}-{dest}"),
            "standard": self._mostly("T+2", "t+2", None, "=T+1"),
            "attainment_pct": self._mostly(
                rate, None, 0.0, 3.125, 100.0, 120.0, -1.0, math.nan
            ),
            "gap_pct": self._mostly(
                rate - 100, None, -10.0, -0.0, -0.001, -45.0, -31.0, math.inf
            ),
            "impact_qty": self._mostly(self._random.randint(1, 6), None, 0, -2),
        }

    def delay(self, days: range) -> dict:
        base_quantities = [
            self._mostly(self._random.randint(0, 4), None, -1, 0, 0, 300)
            for _ in STAGES
        ]
        quantities = self._mostly(
            base_quantities, [None] * 6, [0] * 6, [1, -1, 0, None, 0, 0], [-2, 0] * 3
        )
        keywords = self._random.sample([stage.keyword for stage in STAGES], 3)
        return self._arrival(days) | {
            "route": self._route(),
            "top3_stages": self._mostly(",".join(keywords), None, "", "路由、路由"),
            "missed_qty": self._mostly(self._pick(3, 40, 99, 100, 250), None, 0, -900),
            **dict(zip(STAGE_QUANTITIES, quantities, strict=True)),
        }

    def plan(self, days: range) -> dict:
        row = {
            "province": self._pick("北省", "南省", "", None, None),
            "dt": self._date_text(days),
            "route": self._mostly(
                self._route(), "甲市乙市", "甲-乙", "甲市到很远的地方"
            ),
            "reported_gap": self._pick(
                "-0.1", " .03125 ", "-3.1%", "1e-2", "1,200", "", "1e999"
            ),
            "reported_missed_qty": self._pick(3, 40, 100),
            "reported_delay_qty": self._pick(0, 1, 2),
            "reported_delay_share": self._pick("约62%", "0.5", "=G5/E5"),
            "core_stage": self._pick(*_RESPONSIBLE_STAGES),
            "main_site": self._pick("东库 ", "<西库> & _x0041_"),
            "action": self._pick(
                '落实"当日清",\n增开班车', "加人；加车（8:00前）\r\n", '"', " "
            ),
            "owner_dept": self._pick("调度组", "QC"),
            "owner": self._pick("专员01", "专员02"),
            "due_date": self._date_text(days),
        }
        return {
            name: value for name, value in row.items() if self._random.random() < 0.7
        }

    def network(self) -> dict:
        gap = self._mostly(self._pick(250.0, 250.6, -312.5, 0.0, -0.0), None, math.nan)
        return {"route": self._route(), "gap_bp": gap}

    def desks(self) -> dict[str, bytes]:
        """Generate CSV and XLSX exports keyed by path, with some files missing or corrupt."""
        stems = {
            "route_perf": ["城市线路", "城市线路+1% 00", "城市线路_20240122-0128"],
            "stage_delay": [
                "延误量",
                "各环节延误量 0122",
                "各环节延误量_20240122-0128",
            ],
            "action_plan": ["省区", "省区_v2"],
            "all_routes": ["全量线路", "全量线路_20240122-0128"],
        }
        files = {
            "day/说明.txt": b"",
            "x/day/old/城市线路.csv": b"a",
            "x/days/城市线路.csv": b"a",
        }
        for desk in ["甲 desk", "b+%20", "../up", "_c", "d/e", "f=1"]:
            for kind in ("day", "week", "report"):
                for role, role_stems in stems.items():
                    for stem in role_stems:
                        files |= self._export(f"{desk}/{kind}/{stem}", role)
        return files | {
            "f=1/day/城市线路延误量.csv": self._csv(self._records("route_perf"))
        }

    def _export(self, stem: str, role: str) -> dict[str, bytes]:
        csv_content = self._csv(self._records(role))
        xlsx_content = workbook_bytes(sheet_xml(self._records(role)))
        corrupt_csvs = [b"", csv_content + b'x,"open', "日期".encode("gbk"), b"\r\n\n"]
        return {
            stem
            + self._mostly(".csv", ".CSV"): self._mostly(csv_content, *corrupt_csvs),
            stem
            + ".xlsx": self._mostly(
                xlsx_content, xlsx_content[:200], workbook_bytes("<sheetData/>")
            ),
        }

    def _records(self, role: str) -> list[list]:
        row_factories = {
            "route_perf": self.perf,
            "stage_delay": self.delay,
            "action_plan": self.plan,
        }
        fields = list(STANDARD_LAYOUT.roles[role].fields)
        self._random.shuffle(fields)
        fields = self._mostly(fields, fields[1:], fields + fields[:1])
        records = [["标题,\n两行"]] if role == "action_plan" else []
        records.append(
            [field.header for field in fields] + self._pick([], ["备注", ""])
        )
        for _ in range(self._mostly(10, 0)):
            row = (
                row_factories[role](range(2))
                if role in row_factories
                else self.network()
            )
            row["route"] = self._pick("甲市-乙市", "𠮷市-甲市", "ｚ市-甲市", None)
            record = [
                self._mostly(row.get(f.name), "N/A", "12.0", "1.5", " 7 ")
                for f in fields
            ]
            records.append(
                self._mostly(record, record[:-1], record + ["x"] * 3, [], [None])
            )
        return records

    def _csv(self, records: list[list]) -> bytes:
        quoting = self._pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        content = csv_bytes(
            records, quoting=quoting, lineterminator=self._pick("\n", "\r\n")
        )
        return self._pick(b"", b"\xef\xbb\xbf") + self._pick(
            content, content.rstrip(b"\r\n")
        )

    def _arrival(self, days: range) -> dict:
        ingestion_lag = (
            timedelta(days=2) if self._random.random() < 0.003 else timedelta()
        )
        landed_at = self._mostly(
            INGESTED_AT + ingestion_lag, datetime(2024, 1, 25, 23, 59)
        )
        return {"dt": self._date_text(days), "landed_at": landed_at}

    def _date_text(self, days: range) -> str | None:
        d = FIRST_DAY + timedelta(self._pick(*days))
        variants = [
            f"{d}",
            f"{d:%Y%m%d}T1",
            f" {d.year}/{d.month}/{d.day} 8:30",
            f"{d:%Y.%m.%d}",
        ]
        text = self._pick(*variants, f"{d.month}/{d.day}/{d.year}")
        return self._mostly(
            text, None, None, "", "2024-02-30", "2024-1/5", "待补", f"{d}\n"
        )

    def _route(self) -> str | None:
        route = f"{self._pick(*_CITIES)}-{self._pick(*_CITIES)}"
        return self._mostly(route, None, "", "甲市-乙市 ")

    def _pick(self, *values):
        return self._random.choice(values)

    def _mostly(self, default, *edge_cases):
        return default if self._random.random() < 0.85 else self._pick(*edge_cases)
