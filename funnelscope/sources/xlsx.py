"""Executor-side reader for the cell values of one sheet in an .xlsx (Office Open XML) workbook."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from funnelscope.functions.text import normalize_str

# Exceptions that reading a truncated, encrypted or otherwise corrupt archive can raise.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


class MissingSheetError(Exception):
    """The workbook has no sheet with the requested name."""


def read_rows(
    content: bytes, sheet: str
) -> Iterator[tuple[int, list[dict[str, str] | None]]]:
    """Yield ``(row_no, cells)`` for each non-empty row; missing cells are None.

    The sheet is matched by exact name, falling back to its normalized name. Formulas return their
    cached result. Cell formats are ignored, so dates are returned as Excel serial numbers.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_part, strings_part = _locate_parts(archive, sheet)
        shared_strings = (
            list(map(_text, _iter_elements(archive, strings_part, "si")))
            if strings_part
            else []
        )
        row_no = 0
        for row in _iter_elements(archive, sheet_part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells_by_column, col_no = {}, 0
            for cell in row.iterfind("{*}c"):
                col_no = _column_number(cell.get("r", "")) or col_no + 1
                kind, text = _parse_cell(cell, shared_strings)
                if text:
                    cells_by_column[col_no] = {"kind": kind, "text": text}
            if cells_by_column:
                yield row_no, [
                    cells_by_column.get(i) for i in range(1, max(cells_by_column) + 1)
                ]


def _locate_parts(archive: zipfile.ZipFile, sheet: str) -> tuple[str, str | None]:
    """Return the archive paths of the sheet and the shared strings table, if there is one."""
    rel_ids = {}
    for entry in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        ".//{*}sheet"
    ):
        attributes = {name.rpartition("}")[2]: value for name, value in entry.items()}
        rel_ids.setdefault(attributes["name"], attributes["id"])
    normalized_matches = (
        name for name in rel_ids if normalize_str(name) == normalize_str(sheet)
    )
    if (
        matched_name := sheet if sheet in rel_ids else next(normalized_matches, None)
    ) is None:
        raise MissingSheetError(sheet)

    parts, strings_part = {}, None
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.attrib["Id"]] = part
        if rel.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    return parts[rel_ids[matched_name]], (
        strings_part if strings_part in archive.namelist() else None
    )


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream a part's ``tag`` elements, clearing each so a sheet is never fully held in memory."""
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _column_number(address: str) -> int:
    """Return the 1-based column number of a cell address (28 for 'AB12'), or 0 if it is empty."""
    letters = address.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"{address} is not a cell address")
    return sum(
        (int(letter, 36) - 9) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _text(item: Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic guides."""
    runs = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return _unescape("".join(run.text or "" for run in runs))


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell(cell: Element, shared_strings: list[str]) -> tuple[str, str]:
    """Return the cell's ``(kind, text)``. The text is '' for an empty cell."""
    raw_value = cell.findtext("{*}v", "")
    match cell.get("t", "n"):
        case "inlineStr":
            return "text", "".join(map(_text, cell.iterfind("{*}is")))
        case "s":
            return "text", raw_value and shared_strings[int(raw_value)]
        case "str" | "e":
            return "text", _unescape(raw_value)
        case "b":
            return "bool", raw_value and (
                "TRUE" if raw_value.strip() in ("1", "true") else "FALSE"
            )
        case _:
            return "number", raw_value
