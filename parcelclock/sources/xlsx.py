"""Read a workbook's cells as text. Runs on executors and reads values only, not styling."""

from __future__ import annotations

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

MAX_SHEET_ROWS = 1_048_576

# Errors raised by the zip and XML readers for corrupt, encrypted or non-XLSX files.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    ElementTree.ParseError,
    expat.ExpatError,
    LookupError,
    ValueError,
)

# IDs of the built-in date and time formats, including the East Asian ones.
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_DIGITS = "0123456789"
_SECONDS_PER_DAY = 86_400

# Serial number of 29 February 1900, a nonexistent date that Excel's 1900 date system counts.
PHANTOM_LEAP_DAY = 60
EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)


class Workbook:
    """An open ``.xlsx`` file. ``sheets`` maps sheet names to their XML parts, in tab order."""

    def __init__(self, source: BinaryIO):
        self._archive = zipfile.ZipFile(source)
        root = self._parse("xl/workbook.xml")
        self._ns = root.tag.removesuffix("workbook")
        parts_by_id = {
            rel.get("Id"): posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            for rel in self._parse("xl/_rels/workbook.xml.rels")
        }
        self.sheets = {
            sheet.get("name"): parts_by_id[value]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        tabs = [
            view.get("activeTab", 0)
            for view in root.iterfind("{*}bookViews/{*}workbookView")
        ]
        self._active = list(self.sheets)[int(tabs[0]) if tabs else 0]
        properties = root.iterfind("{*}workbookPr")
        self._from_1904 = any(
            entry.get("date1904") in ("1", "true") for entry in properties
        )
        self._strings = [
            self._text(item) for item in self._optional("xl/sharedStrings.xml")
        ]
        self._date_styles = _date_styles(self._optional("xl/styles.xml"))

    def active_rows(self) -> Iterator[list[str]]:
        """Yield the active sheet's rows, starting at A1 and padded to equal width.

        Blank cells and all but the top-left cell of a merged range are empty strings. The sheet is
        read twice, first for its metadata, so that only one row is held in memory at a time.
        """
        metadata, last_row_no = _SheetMetadata(), 0
        with self._archive.open(self.sheets[self._active]) as part:
            metadata.scan(part)
        for row_no, cells in self._held_rows():
            if row_no <= last_row_no:
                raise ValueError(f"row {row_no} comes after row {last_row_no}")
            yield from (
                metadata.fit([], blank_no)
                for blank_no in range(last_row_no + 1, row_no)
            )
            yield metadata.fit(cells, row_no)
            last_row_no = row_no

    def _held_rows(self) -> Iterator[tuple[int, list[str]]]:
        row_tag, row_no = f"{self._ns}row", 0
        with self._archive.open(self.sheets[self._active]) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag == row_tag:
                    row_no = int(element.get("r", row_no + 1))
                    if row_no > MAX_SHEET_ROWS:
                        raise ValueError(f"no sheet has a row {row_no}")
                    if len(element):
                        yield row_no, self._cells(element)
                    element.clear()

    def _cells(self, row: Element) -> list[str]:
        values: list[str] = []
        for cell in row:
            if address := cell.get("r"):
                values.extend([""] * (_parse_column_index(address) - len(values)))
            values.append(self._cell_text(cell))
        return values

    def _cell_text(self, cell: Element) -> str:
        formula = cell.findtext(f"{self._ns}f")
        if formula is not None:
            return f"={formula}"
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell))
        value = cell.findtext(f"{self._ns}v")
        if not value:
            return ""
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return self._date_text(value)
        return value

    def _text(self, item: Element) -> str:
        """Extract plain or rich text, excluding phonetic hints."""
        text_tag = f"{self._ns}t"
        runs = [item, *item.findall(f"{self._ns}r")]
        return unescape_characters(
            "".join([run.findtext(text_tag, "") for run in runs])
        )

    def _date_text(self, serial: str) -> str:
        days = float(serial)
        if not self._from_1904 and days < PHANTOM_LEAP_DAY:
            days += 1
        epoch = _EPOCH_1904 if self._from_1904 else EPOCH_1900
        try:
            return (
                epoch + timedelta(seconds=round(days * _SECONDS_PER_DAY))
            ).isoformat(" ")
        except OverflowError:
            return serial

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _optional(self, part: str) -> Element:
        return (
            self._parse(part) if part in self._archive.namelist() else Element("absent")
        )


class _SheetMetadata:
    """A sheet's width and merged ranges, needed for every row but only known after a full scan."""

    def __init__(self) -> None:
        self._width = self._column = 0
        self._merges: list[tuple[int, int, int, int]] = []
        self._open_merges: list[tuple[int, int, int, int]] = []

    def scan(self, part: BinaryIO) -> None:
        """Collect the width and merged ranges from the sheet's XML, skipping cell values."""
        parser = expat.ParserCreate()
        parser.StartElementHandler = self._note
        parser.ParseFile(part)
        self._merges.sort(reverse=True)

    def fit(self, cells: list[str], row_no: int) -> list[str]:
        """Pad a row and clear cells hidden by merges. Rows must be passed in ascending order."""
        cells += [""] * (self._width - len(cells))
        while self._merges and self._merges[-1][0] <= row_no:
            self._open_merges.append(self._merges.pop())
        self._open_merges = [merge for merge in self._open_merges if merge[1] >= row_no]
        for top, _, left, right in self._open_merges:
            covered = slice(left + (row_no == top), right + 1)
            cells[covered] = [""] * len(cells[covered])
        return cells

    def _note(self, tag: str, attributes: dict[str, str]) -> None:
        match tag.rpartition(":")[2]:
            case "c":
                self._column = (
                    max(self._column, _parse_column_index(attributes.get("r", ""))) + 1
                )
                self._width = max(self._width, self._column)
            case "row":
                self._column = 0
            case "mergeCell":
                corners = [attributes["ref"].split(":")[index] for index in (0, -1)]
                rows = [int(re.sub(r"\D", "", corner)) for corner in corners]
                self._merges.append((*rows, *map(_parse_column_index, corners)))


def unescape_characters(text: str) -> str:
    """Decode the ``_xHHHH_`` escape sequences used in workbook strings."""
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date[int(custom_format.attrib["numFmtId"])] = (
            re.search("(?i)[dmyhs]", code) is not None
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, xf in cell_styles
        if is_date.get(int(xf.get("numFmtId", 0)))
    }


def _parse_column_index(address: str) -> int:
    """Return the zero-based column index of a cell address such as 'AB12'."""
    column = 0
    for letter in address.rstrip(_DIGITS):
        column = column * 26 + ord(letter) - ord("A") + 1
    return column - 1
