"""XLSX serialization for the workbooks that this library writes.

Spark serializes rows to XML and parses cells back from it. Python only streams that XML into and
out of the zip archive, in chunks, so that no sheet is ever held in memory.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelclock.layout import PERCENT_TEXT
from parcelclock.sources.xlsx import (
    EPOCH_1900,
    PHANTOM_LEAP_DAY,
    Workbook,
    unescape_characters,
)

# Namespaces, content types and fixed parts of the Office Open XML format.
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_STYLES_XML = (
    f'<styleSheet xmlns="{_MAIN_NAMESPACE}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
_SHEET_START = (
    f'<worksheet xmlns="{_MAIN_NAMESPACE}">'
    '<sheetFormatPr defaultColWidth="16" defaultRowHeight="15"/><sheetData>'
)
_TEXT_CELL = ('<c t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>")
_NUMBER_CELL = ("<c><v>", "</v></c>")
_DATE_CELL = ('<c s="1"><v>', "</v></c>")
_BLANK_CELL = "<c></c>"
_CHUNK_BYTES = 1 << 20

# XLSX encodes illegal XML characters as _xHHHH_, so literal text of that form must be escaped too.
_ILLEGAL_XML_CHARS = r"\x00-\x08\x0b-\x1f\ufffe\uffff"
_ESCAPE_PATTERN = re.compile(
    rf"[{_ILLEGAL_XML_CHARS}]|_(?=x[0-9A-Fa-f]{{4}}[_{_ILLEGAL_XML_CHARS}])"
)
_ESCAPE_PRECHECK_PATTERN = (
    r"[\x00-\x08\x0b-\x1f\x{fffe}\x{ffff}]|_x"  # Fast pre-check, run in Arrow.
)


def row_xml(values: Column, dtypes: Column) -> Column:
    """Build a row's XML from arrays of values and types; counts and dates become native cells."""
    cells_xml = F.array_join(F.zip_with(values, dtypes, _cell_xml), "", _BLANK_CELL)
    return F.concat(F.lit("<row>"), cells_xml, F.lit("</row>"))


def cells(xml: Column) -> Column:
    """Parse ``row_xml`` output into cell strings: dates as ``yyyy-MM-dd``, blanks as empty strings."""
    fragments = F.split(xml, "</c>")
    return F.transform(F.slice(fragments, 1, F.size(fragments) - 1), _cell_text)


def extract_cell(xml: Column, index: int) -> Column:
    """Extract the cell at the zero-based ``index`` without decoding the others."""
    return _cell_text(
        F.substring_index(F.substring_index(xml, "</c>", index + 1), "</c>", -1)
    )


class WorkbookWriter:
    """Streams sheets sequentially into an XLSX zip archive."""

    def __init__(self, target: BinaryIO):
        self._archive = zipfile.ZipFile(
            target, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        )
        self._titles: list[str] = []

    def add_sheet(
        self, title: str, headers: Sequence[str], chunks: Iterable[pa.Array]
    ) -> None:
        """Append a sheet; each of ``chunks`` is an array of rows produced by ``row_xml``."""
        header_xml = "".join(escape(text).join(_TEXT_CELL) for text in headers)
        with self._archive.open(
            f"xl/{_sheet_part_name(len(self._titles))}", "w"
        ) as part:
            part.write(
                f"{_XML_DECLARATION}{_SHEET_START}<row>{header_xml}</row>".encode()
            )
            for rows in chunks:
                xml = pc.binary_join(
                    pa.ListArray.from_arrays([0, len(rows)], rows), ""
                )[0]
                if pc.match_substring_regex(xml, _ESCAPE_PRECHECK_PATTERN).as_py():
                    xml = pa.scalar(
                        _ESCAPE_PATTERN.sub(
                            lambda m: f"_x{ord(m[0]):04X}_", xml.as_py()
                        )
                    )
                part.write(xml.as_buffer())
            part.write(b"</sheetData></worksheet>")
        self._titles.append(title)

    def close(self) -> None:
        """Write the package metadata parts and close the archive."""
        for name, xml in _build_package_parts(self._titles).items():
            with self._archive.open(name, "w") as part:
                part.write(f"{_XML_DECLARATION}{xml}".encode())
        self._archive.close()


def iter_row_chunks(source: BinaryIO) -> Iterator[tuple[str, int, pa.Array]]:
    """Read a written workbook in chunks, yielding the sheet title, row offset and rows of each."""
    archive = zipfile.ZipFile(source)
    for title, part in Workbook(source).sheets.items():
        row_offset, remainder = 0, b""
        with archive.open(part) as xml:
            while chunk := xml.read(_CHUNK_BYTES):
                *rows, remainder = (remainder + chunk).split(b"</row>")
                rows = [
                    unescape_characters(row.decode()) if b"_" in row else row
                    for row in rows
                ]
                yield title, row_offset, pa.array(rows, "string")
                row_offset += len(rows)


def _cell_xml(text: Column, dtype: Column) -> Column:
    def wrap_in_tags(tags: tuple[str, str], content: Column) -> Column:
        return F.concat(F.lit(tags[0]), content, F.lit(tags[1]))

    date_serial = F.datediff(text.try_cast("date"), F.lit(EPOCH_1900.date()))
    escaped = text
    for character in "&<>":
        escaped = F.replace(escaped, F.lit(character), F.lit(escape(character)))
    return (
        F.when(dtype == "bigint", wrap_in_tags(_NUMBER_CELL, text))
        .when(dtype == PERCENT_TEXT, wrap_in_tags(_TEXT_CELL, text))
        .when(
            (dtype == "date") & (date_serial > PHANTOM_LEAP_DAY),
            wrap_in_tags(_DATE_CELL, date_serial),
        )
        .otherwise(wrap_in_tags(_TEXT_CELL, escaped))
    )


def _cell_text(xml: Column) -> Column:
    raw_value = text = F.regexp_extract(xml, ">([^<]*+)</[tv]>", 1)
    for character in "<>&":
        text = F.replace(text, F.lit(escape(character)), F.lit(character))
    date = F.date_add(F.lit(EPOCH_1900.date()), raw_value.try_cast("int")).cast(
        "string"
    )
    return F.when(xml.contains(_DATE_CELL[0]), date).otherwise(text)


def _sheet_part_name(index: int) -> str:
    return f"worksheets/sheet{index + 1}.xml"


def _build_package_parts(titles: Sequence[str]) -> dict[str, str]:
    parts = {_sheet_part_name(index): "worksheet" for index in range(len(titles))}
    parts["styles.xml"] = "styles"
    sheets_xml = "".join(
        f'<sheet name={quoteattr(title)} sheetId="{number}" r:id="rId{number}"/>'
        for number, title in enumerate(titles, start=1)
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part, part_type in {"workbook.xml": "sheet.main", **parts}.items()
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": _relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(parts),
        "xl/styles.xml": _STYLES_XML,
    }


def _relationships_xml(parts: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NAMESPACE}/{part_type}" Target="{part}"/>'
        for number, (part, part_type) in enumerate(parts.items(), start=1)
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{relationships}</Relationships>'
