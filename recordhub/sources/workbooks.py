"""Read all sheets of ``.xlsx`` workbooks (ECMA-376), which have no built-in Spark data source."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

import numpy as np
from pyspark.sql import DataFrame

from recordhub.sources import units
from recordhub.sources.folder import RawFolder
from recordhub.sources.parts import SplittableFormat
from recordhub.sources.xml_files import local_name
from recordhub.storage import Folder

REJECT_REASON = "unreadable"

# The magic bytes of a legacy .xls workbook, and the IDs of the built-in date formats.
_LEGACY_SIGNATURE = b"\xd0\xcf\x11\xe0"
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)}

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


def read_units(raw_folder: RawFolder) -> DataFrame:
    """Read units from all workbooks. Legacy and corrupt workbooks are skipped with a reason."""
    return SplittableFormat(
        "excel", REJECT_REASON, read_records, _plan_sheet_splits
    ).read_units(raw_folder)


def read_records(
    location: Folder, file_name: str, part: range | None = None
) -> Iterator[tuple]:
    """Yield the non-empty rows of each sheet, using its first row as the header."""
    with location.open(file_name) as stream:
        if stream.peek().startswith(_LEGACY_SIGNATURE):
            raise ValueError(
                "legacy .xls workbooks are not supported; save the file as .xlsx"
            )
        workbook = _Workbook(ZipFile(stream))
        sheets = (
            workbook.sheets if part is None else workbook.sheets[part.start : part.stop]
        )
        for sheet_name, member in sheets:
            rows = workbook.rows(member)
            header_row = next(rows, {})
            column_indices = range(max(header_row, default=-1) + 1)
            headers = [header_row.get(index, "") for index in column_indices]
            for row in rows:
                if any(row.values()):
                    cells = [row.get(index, "") for index in column_indices]
                    yield units.record(file_name, headers, cells, sheet_name)


def _plan_sheet_splits(location: Folder, file_name: str, split_bytes: int) -> range:
    """Plan one split per sheet. The format limits a sheet to about a million rows."""
    with location.open(file_name) as stream:
        return range(len(_Workbook(ZipFile(stream)).sheets) + 1)


class _Workbook:
    """Decodes cell values using a workbook's shared strings, styles and date system."""

    def __init__(self, archive: ZipFile) -> None:
        self.archive = archive
        root = fromstring(archive.read("xl/workbook.xml"))
        members_by_id, members_by_type = {}, {}
        for relationship in fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            member = posixpath.normpath(
                posixpath.join("/xl", relationship.get("Target"))
            ).lstrip("/")
            members_by_id[relationship.get("Id")] = members_by_type[
                posixpath.basename(relationship.get("Type"))
            ] = member
        self.sheets = [
            (sheet.get("name"), members_by_id[value])
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        ]
        self.strings = [
            _parse_rich_text(e)
            for e in self._elements(members_by_type.get("sharedStrings"), "si")
        ]
        self.date_styles = set(self._date_styles(members_by_type.get("styles")))
        self.counts_from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in root.iterfind("{*}workbookPr")
        )

    def rows(self, member: str) -> Iterator[dict[int, str]]:
        """Yield each row of a sheet as a mapping from column index to cell text."""
        for row in self._elements(member, "row"):
            cells, column_index = {}, -1
            for cell in row.iterfind("{*}c"):
                column_index = (
                    _parse_column_index(cell.get("r"))
                    if cell.get("r")
                    else column_index + 1
                )
                cells[column_index] = self._text(cell)
            yield cells

    def _elements(self, member: str | None, tag: str) -> Iterator[Element]:
        if member is not None:
            for _, element in iterparse(self.archive.open(member)):
                if local_name(element) == tag:
                    yield element
                    element.clear()

    def _date_styles(self, member: str | None) -> Iterator[str]:
        is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for stylesheet in self._elements(member, "styleSheet"):
            for custom_format in stylesheet.iterfind("{*}numFmts/{*}numFmt"):
                code = _FORMAT_LITERALS.sub(
                    "", custom_format.get("formatCode", "")
                ).lower()
                is_date_format[custom_format.get("numFmtId")] = (
                    "y" in code or "d" in code
                )
            for style_index, style in enumerate(
                stylesheet.iterfind("{*}cellXfs/{*}xf")
            ):
                if is_date_format.get(style.get("numFmtId")):
                    yield str(style_index)

    def _text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.iterfind("{*}is")))
        if not raw_value or cell_type in ("str", "e"):
            return raw_value
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return "true" if raw_value in ("1", "true") else "false"
        if cell_type == "d":
            return raw_value.partition("T")[0]
        if cell.get("s", "0") in self.date_styles and (
            cell_date := self._date(float(raw_value))
        ):
            return cell_date.isoformat()
        if raw_value.lstrip("-").isdigit():
            return str(int(raw_value))
        return np.format_float_positional(float(raw_value), trim="-")

    def _date(self, serial: float) -> date | None:
        # Excel's 1900 leap year bug: serial 60 is the nonexistent date 29 February 1900.
        epoch = date(1899, 12, 31 if serial < 60 else 30)
        if self.counts_from_1904:
            epoch = date(1904, 1, 1)
        in_range = 0 <= serial < (date.max - epoch).days + 1
        return epoch + timedelta(days=int(serial)) if in_range else None


def _parse_rich_text(element: Element) -> str:
    runs = [*element.iterfind("{*}t"), *element.iterfind("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_index(address: str) -> int:
    """Return the zero-based column index of a cell address, e.g. 27 for ``AB7``."""
    column_number = 0
    for letter in re.fullmatch(r"([A-Z]{1,3})[0-9]*", address)[1]:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1
