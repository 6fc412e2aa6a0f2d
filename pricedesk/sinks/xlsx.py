"""Serialize formatted cells to xlsx files.

Spark computes each cell's position, value, style and width; the Python task only renders the XML and zips it.
"""

from __future__ import annotations

import re
import struct
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from pricedesk.memo import BoundedCache

# Cell styles, all centred and with a thin border: name -> (number format, font, fill) in _STYLE_SHEET.
STYLES = {
    "text": (0, 0, 0),
    "header": (0, 1, 2),
    "price": (164, 0, 0),
    "integer": (1, 0, 0),
    "link": (0, 2, 0),
}

_SCHEMAS = "http://schemas.openxmlformats.org"
_RELATIONS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_NAMESPACES = f'xmlns="{_SCHEMAS}/spreadsheetml/2006/main" xmlns:r="{_RELATIONS}"'
_MEDIA_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
_INVALID_URL_CHARS = re.compile(r"[\x00-\x1f\ufffe\uffff]")

_CELL_FIELDS = (
    "tab",
    "sheet",
    "row_idx",
    "col_idx",
    "text",
    "number",
    "style",
    "width",
)
_Cell = tuple[int, str, int, int, str | None, float | None, str, int]
# A zip member: (local header and data, central directory entry prefix, file name).
_ZipMember = tuple[bytes, bytes, bytes]
_WORKBOOKS_PER_BATCH = 1000

# Zip record signatures and the header fields shared by all members: version 2.0, no flags, deflated, dated 1980-01-01.
_ZIP_HEADER = b"PK\3\4"
_ZIP_ENTRY = b"PK\1\2\x14\3"
_ZIP_END = b"PK\5\6"
_ZIP_SETTINGS = struct.pack("<5H", 20, 0, zlib.DEFLATED, 0, 1 << 5 | 1)

_STYLE_NUMBERS = {name: str(style_id) for style_id, name in enumerate(STYLES, 1)}
_STYLE_SHEET = (
    f'<styleSheet {_NAMESPACES}><numFmts><numFmt numFmtId="164" formatCode="0.0"/></numFmts><fonts>'
    '<font><sz val="11"/><name val="Calibri"/></font><font><b/><sz val="11"/><name val="Calibri"/></font>'
    '<font><u/><sz val="11"/><color rgb="FF0000FF"/><name val="Calibri"/></font></fonts><fills>'
    '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
    '<fill><patternFill patternType="solid"><fgColor rgb="FFD3D3D3"/></patternFill></fill></fills>'
    '<borders><border/><border><left style="thin"/><right style="thin"/><top style="thin"/><bottom style="thin"/>'
    "</border></borders><cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/>"
    + "".join(
        f'<xf numFmtId="{number_format}" fontId="{font}" fillId="{fill}" borderId="1" xfId="0" '
        'applyNumberFormat="1" applyAlignment="1"><alignment horizontal="center" vertical="center"/></xf>'
        for number_format, font, fill in STYLES.values()
    )
    + "</cellXfs></styleSheet>"
)


def pack_workbooks(workbooks: DataFrame) -> DataFrame:
    """Replace ``cells``, an array of (tab, sheet, row_idx, col_idx, text, number, style, width), with xlsx ``content``.

    ``tab`` sets the sheet order and ``sheet`` the sheet name. Each column takes the width of its widest
    cell, and a cell with style 'link' uses its text as the hyperlink target.
    """
    return workbooks.mapInArrow(
        _pack_batches, f"{workbooks.drop('cells').schema.toDDL()}, content binary"
    )


def serialize_workbook(cells: Iterable[_Cell]) -> bytes:
    """Serialize one workbook from cells with the fields listed in ``pack_workbooks``. The output is deterministic."""
    sheet_names, members = [], {}
    for name, sheet_cells in groupby(
        sorted(cells, key=itemgetter(0, 2, 3)), itemgetter(1)
    ):
        sheet_names.append(name)
        for path, xml in _build_sheet_parts(
            f"sheet{len(sheet_names)}.xml", sheet_cells
        ).items():
            members[path] = _build_zip_member(path, xml)
    return _build_zip(members | _FRAMES[tuple(sheet_names)])


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for start in range(0, len(input_batch), _WORKBOOKS_PER_BATCH):
            batch = input_batch.slice(start, _WORKBOOKS_PER_BATCH)
            cells = zip(
                *(
                    _to_python_list(batch["cells"].flatten().field(name))
                    for name in _CELL_FIELDS
                )
            )
            contents = [
                serialize_workbook(islice(cells, size))
                for size in batch["cells"].value_lengths().to_pylist()
            ]
            yield batch.drop_columns("cells").append_column(
                "content", pa.array(contents, pa.binary())
            )


def _to_python_list(column: pa.Array) -> list:
    """Convert an array to a list like ``to_pylist``, without creating an Arrow scalar for each value."""
    values = column.to_numpy(zero_copy_only=False).astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def _build_shared_members(names: tuple[str, ...]) -> dict[str, _ZipMember]:
    """Build the zip members that depend only on the sheet names."""
    sheets = list(enumerate(names, 1))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in sheets
    )
    relationships = [
        *(("worksheet", f"worksheets/sheet{n}.xml") for n, _ in sheets),
        ("styles", "styles.xml"),
    ]
    parts = {
        "xl/styles.xml": _STYLE_SHEET,
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f"<workbook {_NAMESPACES}><sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _relationships_xml(relationships),
        "[Content_Types].xml": _content_types_xml(
            [("sheet.main", "workbook.xml"), *relationships]
        ),
    }
    return {path: _build_zip_member(path, xml) for path, xml in parts.items()}


def _build_zip_member(path: str, xml: str) -> _ZipMember:
    """Deflate an XML part into a zip member that, unlike one written by ``zipfile``, can be reused across archives."""
    name = path.encode()
    document = (
        f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n{xml}'.encode()
    )
    data = zlib.compress(document, 1, -zlib.MAX_WBITS)
    header_fields = _ZIP_SETTINGS + struct.pack(
        "<3LH2x", zlib.crc32(document), len(data), len(document), len(name)
    )
    return _ZIP_HEADER + header_fields + name + data, _ZIP_ENTRY + header_fields, name


def _build_zip(members: dict[str, _ZipMember]) -> bytes:
    body, directory = b"", b""
    for _, (local_record, entry_prefix, name) in sorted(members.items()):
        directory += entry_prefix + struct.pack("<6x2L", 0o600 << 16, len(body)) + name
        body += local_record
    return (
        body
        + directory
        + struct.pack(
            "<4s4x2H2L2x", _ZIP_END, *[len(members)] * 2, len(directory), len(body)
        )
    )


def _build_sheet_parts(file_name: str, cells: Iterable[_Cell]) -> dict[str, str]:
    widths, rows, links = {}, [], []
    for row_idx, row_cells in groupby(cells, itemgetter(2)):
        row_number = str(row_idx + 1)
        rows.append(f'<row r="{row_number}">')
        for _, _, _, col_idx, text, number, style, width in row_cells:
            if width >= widths.get(col_idx, width):
                widths[col_idx] = width
            if style == "link" and text:
                links.append((_LETTERS[col_idx] + row_number, text))
            suffix = _TEXT_ENDS[text] if number is None else f"><v>{number!r}</v></c>"
            rows.append(
                f'<c r="{_LETTERS[col_idx]}{row_number}" s="{_STYLE_NUMBERS[style]}"{suffix}'
            )
        rows.append("</row>")
    columns_xml = "".join(
        f'<col min="{i + 1}" max="{i + 1}" width="{width}" customWidth="1"/>'
        for i, width in sorted(widths.items())
    )
    body = f"<cols>{columns_xml}</cols><sheetData>{''.join(rows)}</sheetData>"
    parts = {}
    if links:
        links_xml = "".join(
            f'<hyperlink ref="{address}" r:id="rId{n}"/>'
            for n, (address, _) in enumerate(links, 1)
        )
        body += f"<hyperlinks>{links_xml}</hyperlinks>"
        targets = [("hyperlink", _INVALID_URL_CHARS.sub("", url)) for _, url in links]
        parts[f"xl/worksheets/_rels/{file_name}.rels"] = _relationships_xml(targets)
    return parts | {
        f"xl/worksheets/{file_name}": f"<worksheet {_NAMESPACES}>{body}</worksheet>"
    }


def _text_cell_suffix(text: str | None) -> str:
    """Return the XML that follows the reference and style attributes of a text or empty cell."""
    if not text:
        return "/>"
    text = escape(_NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", text))
    return f' t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _column_letters(column: int) -> str:
    letters, quotient = "", column + 1
    while quotient:
        quotient, remainder = divmod(quotient - 1, 26)
        letters = chr(ord("A") + remainder) + letters
    return letters


def _relationships_xml(targets: list[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONS}/{kind}" Target={quoteattr(target)}'
        + (' TargetMode="External"/>' if kind == "hyperlink" else "/>")
        for rel_id, (kind, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">{relationships}</Relationships>'


def _content_types_xml(parts: list[tuple[str, str]]) -> str:
    types = "".join(
        f'<Override PartName="/xl/{path}" ContentType="{_MEDIA_TYPE}.{kind}+xml"/>'
        for kind, path in parts
    )
    return (
        f'<Types xmlns="{_SCHEMAS}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Default Extension="xml" ContentType="application/xml"/>{types}</Types>'
    )


_FRAMES = BoundedCache(_build_shared_members, len, capacity=256)
_TEXT_ENDS = BoundedCache(_text_cell_suffix)
_LETTERS = BoundedCache(_column_letters)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
