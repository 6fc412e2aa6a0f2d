"""Parse xlsx files into one row per cell, with its row and column index.

Spark has no spreadsheet reader, so each task parses its own files. Only that step runs in Python; headers
and prices are extracted from the resulting cells.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from operator import itemgetter
from typing import NamedTuple
from xml.etree.ElementTree import Element, fromstring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricedesk.memo import BoundedCache
from pricedesk.sources.zips import SimpleZipReader

# IDs of the built-in date formats: Western, then East Asian.
DATE_FORMAT_IDS = (
    14,
    15,
    16,
    17,
    22,
    27,
    28,
    29,
    30,
    31,
    36,
    50,
    51,
    52,
    53,
    54,
    57,
    58,
)

_CELL_SCHEMA = pa.schema(
    {
        "sheet": pa.string(),
        "row_idx": pa.int32(),
        "col_idx": pa.int32(),
        "text": pa.string(),
        "is_number": pa.bool_(),
        "n_rows": pa.int32(),
        "n_cols": pa.int32(),
    }
)
_NESTED_CELL_SCHEMA = pa.schema(
    map(_CELL_SCHEMA.field, ("row_idx", "col_idx", "text", "is_number"))
)
_CELLS_PER_BATCH = 50_000
_IGNORED_FORMAT_TOKENS = re.compile(
    r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|[\\_*].|general', re.IGNORECASE
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2}|FFF[EF])_")

_Cell = tuple[int, int, str | float]


class Workbook(NamedTuple):
    """A file's tab names and each parsed worksheet's non-empty (row, column, value) cells, or its parse error."""

    tabs: list[str]
    sheets: dict[str, list[_Cell]]
    problem: str | None = None


def scan_cells(files: DataFrame, top_rows: int | None = None) -> DataFrame:
    """Replace ``content`` with the first worksheet's cells: row_idx, col_idx, text, n_rows and n_cols.

    With ``top_rows``, the parsing task emits only that many leading rows, the last row and one cell of the last column.
    An unreadable file produces no rows.
    """
    return _scan_sheets(files, n_sheets=1, top_rows=top_rows).drop("sheet", "is_number")


def scan_all_sheets(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the cells of all worksheets: sheet, row_idx, col_idx, and text or number."""
    return _cast_cell_values(_scan_sheets(files, n_sheets=None)).drop(
        "n_rows", "n_cols"
    )


def inspect_files(files: DataFrame, keep: str | None = None) -> DataFrame:
    """Add n_sheets and first_sheet if ``content`` is readable, or the parse error as ``problem`` if it is not.

    If ``keep`` names a sheet, its ``cells`` are added too, which avoids parsing the file a second time.
    """
    schema = f"{files.schema.toDDL()}, n_sheets int, first_sheet string, problem string"
    schema += (
        f", cells array<{from_arrow_schema(_NESTED_CELL_SCHEMA).simpleString()}>"
        if keep
        else ""
    )
    return files.mapInArrow(partial(_inspect_batches, keep=keep), schema)


def explode_cells(inspected_files: DataFrame) -> DataFrame:
    """Explode the ``cells`` from ``inspect_files`` into one row per cell: row_idx, col_idx, and text or number."""
    return _cast_cell_values(
        inspected_files.select("*", F.inline("cells")).drop("cells")
    )


def read_workbook(content: bytes | None, n_sheets: int | None = 1) -> Workbook:
    """Parse a file's first ``n_sheets`` worksheets. Parse errors are returned in ``problem`` rather than raised."""
    with suppress(Exception):
        return _read_archive(SimpleZipReader(content), n_sheets)
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            return _read_archive(archive, n_sheets)
    except MemoryError:
        raise
    except Exception as error:
        return Workbook([], {}, f"{type(error).__name__}: {error}")


def _cast_cell_values(cells: DataFrame) -> DataFrame:
    text = F.col("text")
    is_number = F.col("is_number")
    typed_columns = {
        "text": F.when(~is_number, text),
        "number": F.when(is_number, text.cast("double")),
    }
    return cells.withColumns(typed_columns).drop("is_number")


def _scan_sheets(
    files: DataFrame, n_sheets: int | None, top_rows: int | None = None
) -> DataFrame:
    schema = f"{files.drop('content').schema.toDDL()}, {from_arrow_schema(_CELL_SCHEMA).toDDL()}"
    return files.mapInArrow(
        partial(_iter_cell_batches, n_sheets=n_sheets, top_rows=top_rows), schema
    )


def _iter_cell_batches(
    batches: Iterator[pa.RecordBatch], n_sheets: int | None, top_rows: int | None
) -> Iterator[pa.RecordBatch]:
    # Reruns and retries download the same file repeatedly, so cache the parsed sheets of recent small files.
    sheet_cache = BoundedCache(
        partial(_read_nonempty_sheets, n_sheets=n_sheets, top_rows=top_rows)
    )
    for batch in batches:
        passthrough, file_indices, sheets, cells, sheet_indices = (
            batch.drop_columns("content"),
            [],
            [],
            [],
            [],
        )
        for index, content in enumerate(batch["content"]):
            for sheet, sheet_cells in sheet_cache[content.as_py() or b""]:
                sheet_indices += [len(sheets)] * len(sheet_cells)
                cells += sheet_cells
                file_indices.append(index)
                sheets.append(sheet)
            if len(cells) >= _CELLS_PER_BATCH or (cells and index == len(batch) - 1):
                take_indices = pa.array(sheet_indices, pa.int32())
                names, *dimensions = (
                    pa.array(column).take(take_indices) for column in zip(*sheets)
                )
                keys = passthrough.take(file_indices).take(take_indices)
                parsed = pa.record_batch(
                    [names, *_build_cell_arrays(cells), *dimensions],
                    names=_CELL_SCHEMA.names,
                ).cast(_CELL_SCHEMA)
                yield pa.record_batch(
                    keys.columns + parsed.columns,
                    names=keys.column_names + parsed.column_names,
                )
                file_indices, sheets, cells, sheet_indices = [], [], [], []


def _read_nonempty_sheets(
    content: bytes, n_sheets: int | None, top_rows: int | None
) -> list[tuple[tuple[str, int, int], list[_Cell]]]:
    """Return each non-empty sheet's (name, n_rows, n_cols) and its cells, filtered as described in ``scan_cells``."""
    sheets = []
    for name, cells in read_workbook(content, n_sheets).sheets.items():
        if cells:
            last_row, rightmost = max(map(itemgetter(0), cells)), max(
                cells, key=itemgetter(1)
            )
            if top_rows is not None:
                cells = [
                    cell
                    for cell in cells
                    if not top_rows <= cell[0] < last_row or cell is rightmost
                ]
            sheets.append(((name, last_row + 1, rightmost[1] + 1), cells))
    return sheets


def _build_cell_arrays(cells: list[_Cell]) -> list[pa.Array]:
    """Build one Arrow array per field of ``_NESTED_CELL_SCHEMA``."""
    rows, columns, values = (list(map(itemgetter(i), cells)) for i in range(3))
    numeric_mask = [isinstance(value, float) for value in values]
    texts = [
        _format_number(value) if is_number else value
        for value, is_number in zip(values, numeric_mask)
    ]
    return list(
        map(pa.array, (rows, columns, texts, numeric_mask), _NESTED_CELL_SCHEMA.types)
    )


def _inspect_batches(
    batches: Iterator[pa.RecordBatch], keep: str | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results, cells, offsets = [], [], [0]
        for n_processed, content in enumerate(batch["content"], 1):
            tabs, sheets, problem = read_workbook(content.as_py())
            results.append((len(tabs) or None, next(iter(tabs), None), problem))
            cells += sheets.get(keep, ()) if keep else ()
            offsets.append(len(cells))
            if len(cells) >= _CELLS_PER_BATCH or n_processed == len(batch):
                n_sheets, first_sheets, problems = zip(*results)
                inspected = (
                    batch[n_processed - len(results) : n_processed]
                    .append_column("n_sheets", pa.array(n_sheets, pa.int32()))
                    .append_column("first_sheet", pa.array(first_sheets, pa.string()))
                    .append_column("problem", pa.array(problems, pa.string()))
                )
                cell_structs = pa.StructArray.from_arrays(
                    _build_cell_arrays(cells), _NESTED_CELL_SCHEMA.names
                )
                yield (
                    inspected.append_column(
                        "cells", pa.ListArray.from_arrays(offsets, cell_structs)
                    )
                    if keep
                    else inspected
                )
                results, cells, offsets = [], [], [0]


def _read_archive(
    archive: SimpleZipReader | zipfile.ZipFile, n_sheets: int | None
) -> Workbook:
    workbook_path = "xl/workbook.xml"
    if workbook_path not in archive.namelist():
        workbook_path = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
    ns, tab_ids, date_1904 = _OUTLINES[archive.read(workbook_path)]
    relationships = _read_relationships(archive, workbook_path)
    tabs = [(name, *relationships[tab_id]) for name, tab_id in tab_ids]
    worksheets = [
        (name, path) for name, rel_type, path in tabs if rel_type == "worksheet"
    ]
    if not worksheets:
        raise ValueError("no worksheet")

    parts = dict(relationships.values())
    string_items = (
        fromstring(archive.read(parts["sharedStrings"]))
        if "sharedStrings" in parts
        else ()
    )
    shared_strings = [
        _parse_string_item(item, f"{ns}t", f"{ns}r") for item in string_items
    ]
    date_styles = (
        _DATE_STYLES_CACHE[archive.read(parts["styles"]), ns]
        if "styles" in parts
        else set()
    )
    sheets = {
        name: _parse_nonempty_cells(
            fromstring(archive.read(path)), ns, shared_strings, date_styles, date_1904
        )
        for name, path in worksheets[:n_sheets]
    }
    return Workbook([name for name, _, _ in tabs], sheets)


def _parse_workbook_metadata(xml: bytes) -> tuple[str, list[tuple[str, str]], bool]:
    """Return a workbook's namespace, its tab names and relationship IDs, and whether it uses the 1904 date system."""
    workbook = fromstring(xml)
    ns = workbook.tag.removesuffix("workbook")
    tabs = [
        (tab.get("name"), value)
        for tab in workbook.iter(f"{ns}sheet")
        for attribute, value in tab.items()
        if attribute.endswith("}id")
    ]
    return (
        ns,
        tabs,
        any(
            settings.get("date1904") in ("1", "true")
            for settings in workbook.iter(f"{ns}workbookPr")
        ),
    )


def _read_relationships(
    archive: SimpleZipReader | zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the (type, path) of each part that ``part`` references, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return _RELATIONSHIPS_CACHE[
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels")), folder
    ]


def _parse_relationships(xml: bytes, folder: str) -> dict[str, tuple[str, str]]:
    return {
        relationship.get("Id"): (
            posixpath.basename(relationship.get("Type")),
            posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in fromstring(xml)
    }


def _parse_date_styles(xml: bytes, ns: str) -> set[str]:
    """Return the indices of the cell styles that format numbers as dates."""
    styles = fromstring(xml)
    is_date = dict.fromkeys(map(str, DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind(f"{ns}numFmts/{ns}numFmt"):
        letters = set(
            _IGNORED_FORMAT_TOKENS.sub("", custom_format.get("formatCode")).lower()
        )
        # Next to hours or seconds, 'm' means minutes.
        is_date[custom_format.get("numFmtId")] = bool(
            letters & {"d", "y"}
        ) or letters & {"h", "m", "s"} == {"m"}
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind(f"{ns}cellXfs/{ns}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _parse_nonempty_cells(
    sheet: Element,
    ns: str,
    shared_strings: list[str],
    date_styles: set[str],
    date_1904: bool,
) -> list[_Cell]:
    """Return (row, column, value) for each non-empty cell. A cell without a reference follows the previous one."""
    inline_tag, value_tag, text_tag, run_tag = (
        f"{ns}{name}" for name in ("is", "v", "t", "r")
    )
    row, cells = -1, []
    for row_element in sheet.iter(f"{ns}row"):
        row = int(row_element.get("r", row + 2)) - 1
        column = -1
        for cell in row_element:
            letters = cell.get("r", "").rstrip("0123456789")
            column = _COLUMN_INDEXES[letters] if letters else column + 1
            if not (0 <= row < 2**30 and 0 <= column < 2**30):
                raise ValueError(f"cell outside the sheet: row {row}, column {column}")
            cell_type, value = cell.get("t", "n"), ""
            if cell_type == "inlineStr":
                for item in cell.findall(inline_tag):
                    value += _parse_string_item(item, text_tag, run_tag)
            elif (raw := cell.findtext(value_tag)) and cell_type == "n":
                value = (
                    _format_serial_date(float(raw), date_1904)
                    if cell.get("s", "0") in date_styles
                    else float(raw)
                )
            elif raw:
                value = _decode_cell_text(cell_type, raw, shared_strings)
            if value != "":
                cells.append((row, column, value))
    return cells


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) % 32
    return number - 1


def _decode_cell_text(cell_type: str, raw: str, shared_strings: list[str]) -> str:
    """Return the text of a non-numeric cell, using '' for errors and the cached result for formulas."""
    if cell_type == "s":
        return shared_strings[int(raw)]
    if cell_type == "e":
        return ""
    if cell_type == "b":
        return str(raw in ("1", "true"))
    return raw.partition("T")[0] if cell_type == "d" else _unescape(raw)


def _parse_string_item(item: Element, text_tag: str, run_tag: str) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic guides."""
    text = item.findtext(text_tag, "")
    for run in item.findall(run_tag):
        text += run.findtext(text_tag, "")
    return _unescape(text) if "_x" in text else text


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _format_number(number: float) -> str:
    text = repr(number or 0.0)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


def _format_serial_date(serial: float, date_1904: bool) -> str:
    # The 1900 date system includes a nonexistent 29 February 1900, which shifts earlier dates by one day.
    epoch = date(1904, 1, 1) if date_1904 else date(1899, 12, 31 if serial < 60 else 30)
    try:
        return (epoch + timedelta(days=serial)).isoformat()
    except OverflowError:
        return ""


# Workbooks written by the same program differ in their sheets but usually share metadata parts, so cache those.
_OUTLINES = BoundedCache(_parse_workbook_metadata)
_COLUMN_INDEXES = BoundedCache(_column_index)
_RELATIONSHIPS_CACHE = BoundedCache(
    lambda key: _parse_relationships(*key), lambda key: sum(map(len, key))
)
_DATE_STYLES_CACHE = BoundedCache(
    lambda key: _parse_date_styles(*key), lambda key: sum(map(len, key))
)

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
