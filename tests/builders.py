"""Builders for test rows, HTML pages and workbooks. All data is synthetic."""

from __future__ import annotations

import io
import zipfile
from datetime import date, datetime, time, timedelta
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pricedesk import DEFAULT_RULES
from pricedesk.functions.entities import with_decoded_columns
from pricedesk.sources.schemas import SCHEMAS

SITE = "https://reports.example"
FRIDAY = date(2024, 1, 5)
DAILY_TITLE = DEFAULT_RULES.daily_title
WEEKLY_TITLE = DEFAULT_RULES.weekly_title
MONTHLY_TITLE = DEFAULT_RULES.monthly_title

FEEDS = [{"feed_id": 1, "site_root": SITE, "hub": "gulf"}]
MARKERS = [
    {
        "ordinal": 0,
        "cadence": "daily",
        "tenor": 0,
        "marker": "Prompt (당월)",
        "quote_no": "Q-0",
    },
    {
        "ordinal": 1,
        "cadence": "daily",
        "tenor": 1,
        "marker": "Second, month",
        "quote_no": "Q-1",
    },
    {
        "ordinal": 2,
        "cadence": "daily",
        "tenor": 2,
        "marker": ' Third "month" ',
        "quote_no": "007",
    },
    {
        "ordinal": 3,
        "cadence": "weekly",
        "tenor": 0,
        "marker": "Barge & rail",
        "quote_no": "Q-9",
    },
    {
        "ordinal": 4,
        "cadence": "monthly",
        "tenor": 0,
        "marker": "Term <agreed>, ¢",
        "quote_no": "Q-4",
    },
]
SHEET = [
    ["Weekly Market Report"],
    ["MARKET", "Toluene", "Benzene", "Benzene"],
    ["TYPE", "Spot", "Contract", "Spot"],
    [date(2023, 12, 29), 280, 330, 300, 304],
    [date(2024, 1, 4), 281, 330, 310, 316],
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    rows_by_table = {"feeds": FEEDS, "markers": MARKERS} | rows_by_table
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def load_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_dataframe(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def evaluate(spark, column_fn, values: list, data_type: str = "string") -> list:
    """Apply a column function to each value and return the results in input order."""
    input_df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    ).coalesce(1)
    result_df = with_decoded_columns(input_df, result=column_fn(F.col("value"))).select(
        "place", "result"
    )
    return [result for _, result in sorted(result_df.collect())]


def timestamp_at(day: date, seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after 06:00 on ``day``."""
    return datetime.combine(day, time(6)) + timedelta(seconds=seconds)


def run(run_id: int, day: date = FRIDAY, feed_id: int = 1, seconds: float = 0) -> dict:
    return {
        "run_id": run_id,
        "feed_id": feed_id,
        "run_date": day,
        "launched_at": timestamp_at(day, seconds),
    }


def fetch_fields(by: dict, url: str, seconds: float = 10, **fields) -> dict:
    """Build the fields common to captures and downloads, for a fetch ``seconds`` after the run ``by`` was launched."""
    keys = {name: by[name] for name in ("run_id", "feed_id", "run_date")}
    return (
        keys
        | {
            "url": url,
            "status": 200,
            "fetched_at": by["launched_at"] + timedelta(seconds=seconds),
        }
        | fields
    )


def capture(
    capture_id: int,
    html: str | None,
    role: str = "report",
    url: str = SITE,
    by=None,
    **fields,
) -> dict:
    return fetch_fields(
        by or run(1), url, capture_id=capture_id, role=role, html=html, **fields
    )


def download(
    download_id: int, content: bytes | None, url: str = SITE, by=None, **fields
) -> dict:
    return fetch_fields(
        by or run(1), url, download_id=download_id, content=content, **fields
    )


def price_entry(
    entry_id: int,
    day: date,
    price: float | None,
    ordinal: int = 0,
    feed_id: int = 1,
    **fields,
) -> dict:
    keys = {
        "entry_id": entry_id,
        "feed_id": feed_id,
        "run_date": day,
        "ordinal": ordinal,
    }
    return keys | {"price": price, "recorded_at": timestamp_at(day)} | fields


def page(*fragments: str) -> str:
    head = "<head><script>var d='1 Jan 1999',a='<a href=/x>Daily North America</a>'</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{''.join(fragments)}</body></html>"


def link(href: str | None, text: str) -> str:
    return f"<a>{text}</a>" if href is None else f'<a href="{escape(href)}">{text}</a>'


def paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def product_block(
    heading: str, gallon_lines: list[str], ton_lines: tuple[str, ...] = ()
) -> str:
    return paragraphs(
        heading,
        "Cents per gallon",
        *gallon_lines,
        "USD per metric ton (converted)",
        *ton_lines,
    )


def daily_page(*lines: str, published: str = "5 Jan 2024") -> str:
    return page(
        paragraphs(f"Published {published}"),
        product_block("Toluene (Gulf basis)", ["January 1.00 to 2.00"]),
        product_block(DEFAULT_RULES.heading, list(lines), ("January 927 to 942",)),
    )


def sheet_cells(sheet_id: int, grid: list[list]) -> list[dict]:
    return [
        {
            "sheet_id": sheet_id,
            "row_idx": row_idx,
            "col_idx": col_idx,
            "text": None if value is None else str(value),
        }
        for row_idx, values in enumerate(grid)
        for col_idx, value in enumerate(values)
    ]


def xlsx_from_grid(grid: list[list]) -> bytes:
    """Build a workbook whose first worksheet contains the given grid of strings, numbers and dates."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, date):
            return (
                f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
            )
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_cells(row_num: int, row: list) -> str:
        return "".join(
            render_cell(f"{letter}{row_num}", value)
            for letter, value in zip(ascii_uppercase, row)
        )

    return xlsx_from_xml(
        "".join(
            f'<row r="{row_num}">{render_cells(row_num, row)}</row>'
            for row_num, row in enumerate(grid, 1)
        )
    )


def xlsx_from_xml(
    rows_xml: str,
    shared_strings_xml: str = "",
    formats: tuple = (0, 14),
    from_1904: bool = False,
) -> bytes:
    """Build a workbook from row and shared string XML. ``formats`` gives each style a built-in ID or a format code.

    The first worksheet is stored as ``sheet2.xml``, so readers must follow the workbook's sheet order.
    """

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{n}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    format_ids = [
        fmt if isinstance(fmt, int) else 164 + index
        for index, fmt in enumerate(formats)
    ]
    custom_formats_xml = "".join(
        f"<numFmt numFmtId='{n}' formatCode='{code}'/>"
        for n, code in zip(format_ids, formats)
        if n >= 164
    )
    styles_xml = "".join(f'<xf numFmtId="{n}"/>' for n in format_ids)
    notes_xml = "<row><c><v>1</v></c></row>"
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Prices" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{custom_formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{notes_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def complete_run(launch: dict, low: float = 310.0) -> dict[str, list[dict]]:
    """Build input tables for a run that found and fetched all three reports. ``low`` sets the first daily quote."""
    base_id = launch["run_id"] * 10
    listing = page(
        link("/d", f"{DAILY_TITLE} - 5 Jan 2024"),
        link("/m", MONTHLY_TITLE),
        link("/old", DAILY_TITLE),
    )
    quotes = (
        f"January {low} to {low + 5}",
        "No trades",
        "February 308.50 to 312.50 DDP",
        "March 1,000 to 1,010",
    )
    notice = "Issued 2023-12-29. An average value of $3.10 per gallon led to a settlement price of $3.45 per gallon."
    pages = [
        (listing, "listing", f"{SITE}/list"),
        (
            page(
                link("/w9", f"{WEEKLY_TITLE} Issue 9"),
                link("/w", f"{WEEKLY_TITLE} Issue 10"),
            ),
            "search",
            f"{SITE}/find",
        ),
        (daily_page(*quotes, "April 300 to 301"), "report", f"{SITE}/d"),
        (
            page(link("/w.pdf", "Text"), link("/w.xlsx", "Tables")),
            "report",
            f"{SITE}/w",
        ),
        (page(paragraphs(notice)), "report", f"{SITE}/m"),
    ]
    return {
        "runs": [launch],
        "report_pages": [
            capture(base_id + index, *fields, by=launch)
            for index, fields in enumerate(pages)
        ],
        "workbooks": [
            download(base_id, xlsx_from_grid(SHEET), f"{SITE}/w.xlsx", launch)
        ],
    }


def union_tables(*datasets: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Concatenate the rows of several datasets by table name."""
    return {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for dataset in datasets
        for name in dataset
    }
