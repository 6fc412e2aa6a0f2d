"""Pure-Python reference implementation that builds each run's report with the stdlib HTML and XML parsers."""

from __future__ import annotations

import calendar
import io
import re
import zipfile
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple
from xml.dom.minidom import parseString

from tests.builders import DAILY_TITLE, MONTHLY_TITLE, WEEKLY_TITLE, load_rows

_MONTHS = [name.lower() for name in calendar.month_abbr]


class ExtractionRules(NamedTuple):
    """Extraction rules that tests can override."""

    daily_title: str = DAILY_TITLE
    heading: str = "benzene (houston, tx basis)"
    price_kind: str = "Spot"
    phrases: tuple[str, ...] = ("settlement price of", "average value of")


class Page(HTMLParser):
    """Parse an HTML page into its text and (href, text) links."""

    def __init__(self, html: str):
        super().__init__()
        self._nodes = [""]
        self._links = []
        self._in_link = False
        self.feed(html)
        self.close()
        self.text = "\n".join(filter(None, map(str.strip, self._nodes)))
        self.links = [
            (href, " ".join("".join(fragments).split()))
            for href, fragments in self._links
        ]

    def handle_starttag(self, tag, attrs):
        self._nodes.append("")
        if tag == "a":
            self._links.append(
                (
                    next(
                        (value or "" for name, value in attrs if name == "href"), None
                    ),
                    [],
                )
            )
            self._in_link = True

    def handle_endtag(self, tag):
        self._nodes.append("")
        self._in_link &= tag != "a"

    def handle_comment(self, data):
        self._nodes.append("")

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self._nodes[-1] += data
            if self._in_link:
                self._links[-1][1].append(data)


def parse_date(text: str) -> date | None:
    month_name_matches = re.findall(r"([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})", text)[
        :1
    ]
    candidates = [
        (y, _MONTHS.index(m.lower()), d)
        for d, m, y in month_name_matches
        if m.lower() in _MONTHS
    ]
    for parts in candidates + re.findall("([0-9]{4})-([0-9]{2})-([0-9]{2})", text)[:1]:
        year, month, day = map(int, parts)
        if (
            year
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        ):
            return date(year, month, day)
    return None


def date_text(text: str | None) -> str | None:
    return text and (
        f"{parsed_date:%Y%m%d}" if (parsed_date := parse_date(text)) else text[:10]
    )


def number(text: str | None) -> float | None:
    is_number = re.fullmatch(
        r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text or ""
    )
    return float(text) if is_number else None


@cache
def workbook_cells(content: bytes | None) -> dict[tuple[int, int], str]:
    """Return the non-empty cells of the first worksheet, keyed by (row, column)."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    targets = {
        r.getAttribute("Id"): r.getAttribute("Target")
        for r in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    first_sheet_path = targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    date_format_ids = {"14", "15"} | {
        f.getAttribute("numFmtId")
        for f in find_elements("xl/styles.xml", "numFmt")
        if "yy" in f.toxml()
    }
    format_ids = [
        xf.getAttribute("numFmtId")
        for xf in find_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    epoch = (
        date(1904, 1, 1)
        if b'date1904="1"' in archive.read("xl/workbook.xml")
        else date(1899, 12, 30)
    )

    cells = {}
    for cell in find_elements(f"xl/{first_sheet_path}", "c"):
        address = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v")
        if cell_type or not value:
            text = (
                shared_strings[int(value)] if cell_type == "s" else get_text(cell, "t")
            )
        elif format_ids[int(cell.getAttribute("s") or 0)] in date_format_ids:
            text = str(epoch + timedelta(days=int(float(value))))
        else:
            text = repr(float(value)).removesuffix(".0")
        if text:
            cells[int(address[1:]) - 1, ord(address[0]) - ord("A")] = text
    return cells


def extract_spot_rows(
    download: dict | None, price_kind: str = "Spot"
) -> list[tuple[str | None, float | None, float | None]]:
    """Return (label, low, high) for each row of a downloaded sheet, or an empty list if the sheet is unusable."""
    cells = (
        workbook_cells(download["content"])
        if download and download["status"] == 200
        else {}
    )
    if not cells:
        return []
    max_row, max_column = map(max, zip(*cells))
    labels = {
        row: text.lower()
        for (row, column), text in cells.items()
        if column == 0 and row < 20
    }
    market_row = max(
        (row for row, text in labels.items() if "market" in text), default=None
    )
    type_row = max(
        (row for row, text in labels.items() if "type" in text), default=max_row
    )
    product_columns = {
        column
        for (row, column), text in cells.items()
        if row == market_row and "Benzene" in text
    }
    spot_columns = {
        column
        for (row, column), text in cells.items()
        if row == type_row and price_kind in text
    }
    low_column = min(product_columns & spot_columns, default=max_column)
    rows = range(max_row + 1) if low_column < max_column else ()
    return [
        (
            cells.get((row, 0)),
            number(cells.get((row, low_column))),
            number(cells.get((row, low_column + 1))),
        )
        for row in rows
    ]


def periods(day: date) -> dict[str, date]:
    """Map each cadence due on ``day`` to its reference date."""
    weekdays = [
        d
        for d in calendar.Calendar().itermonthdates(day.year, day.month)
        if d.month == day.month and d.weekday() < 5
    ]
    contract_month = dict.fromkeys(weekdays[:5], day) | dict.fromkeys(
        weekdays[-3:], day + timedelta(days=15)
    )
    reference_dates = {"daily": day}
    if day.isoweekday() in (1, 5):
        reference_dates["weekly"] = day - timedelta(days=(day.isoweekday() + 2) % 7)
    if day in contract_month:
        reference_dates["monthly"] = contract_month[day].replace(day=1)
    return reference_dates


class RunReport:
    """Derive one run's report URLs and summary lines from its own captures and downloads."""

    def __init__(
        self,
        run: dict,
        fetches: list[dict],
        site_roots: dict[int, str],
        wording: ExtractionRules = ExtractionRules(),
    ):
        self.run = run
        self.site_roots = site_roots
        self.wording = wording
        self.fetches = sorted(
            fetches,
            key=lambda row: (
                row["fetched_at"],
                row.get("capture_id", row.get("download_id")),
            ),
        )

    def last(self, **filters) -> dict | None:
        return next(
            (
                row
                for row in reversed(self.fetches)
                if all(row.get(k) == v for k, v in filters.items())
            ),
            None,
        )

    def page(self, **filters) -> Page | None:
        html = (self.last(**filters) or {}).get("html")
        return None if html is None else Page(html)

    def address(self, href: str | None, feed_id: int) -> str | None:
        return (
            (self.site_roots.get(feed_id, "") if href[0] == "/" else "") + href
            if href
            else None
        )

    def url(self, cadence: str) -> str | None:
        title = {
            "daily": self.wording.daily_title,
            "weekly": WEEKLY_TITLE,
            "monthly": MONTHLY_TITLE,
        }[cadence].lower()
        index_page = self.page(role="search" if cadence == "weekly" else "listing")
        hits = [
            (href, text.lower())
            for href, text in (index_page.links if index_page else ())
            if title in text.lower()
        ]
        if cadence == "weekly":
            hits = [
                max(
                    (hit for hit in hits[:10] if hit[0]),
                    key=_issue_rank,
                    default=(None, ""),
                )
            ]
        return self.address(hits[0][0], self.run["feed_id"]) if hits else None

    def lines(self, cadence: str, period: date) -> list[tuple]:
        """Return (value, reference_date, actual_date, status) for each tenor."""
        url = self.url(cadence)
        report = self.page(role="report", url=url)
        text = report.text if report else None
        if cadence == "daily":
            means = compute_daily_means(text or "", self.wording.heading)
            if None in means:
                return [(None, date_text(text), date_text(text), "malformed")] * 3
            quotes = [
                (mean, date_text(text), date_text(text))
                for mean in (means + [None] * 3)[:3]
            ]
        elif cadence == "monthly":
            quotes = [
                (
                    _extract_contract_cents(text or "", self.wording.phrases),
                    f"{period:%Y%m%d}",
                    date_text(text),
                )
            ]
        else:
            workbook_hrefs = [
                href
                for href, label in (report.links if report else ())
                if href is not None and ".xlsx" in f"{href} {label}"
            ]
            workbook_url = workbook_hrefs and self.address(
                workbook_hrefs[0], self.last(role="report", url=url)["feed_id"]
            )
            rows = extract_spot_rows(
                self.last(role=None, url=workbook_url), self.wording.price_kind
            )
            label, low, high = (rows or [(None, None, None)])[-1]
            quotes = [
                (
                    None if None in (low, high) else (low + high) / 2,
                    f"{period:%Y%m%d}",
                    date_text(label),
                )
            ]
        return [(*quote, "missing" if quote[0] is None else "ok") for quote in quotes]


def _issue_rank(hit: tuple[str, str]) -> tuple[int, bool]:
    issue = int([*re.findall("issue ?([0-9]+)", hit[1]), 0][0])
    return issue * (issue < 2**63), bool(re.search("re(issue|vised)", hit[1]))


def compute_daily_means(
    text: str, heading: str = ExtractionRules().heading
) -> list[float | None]:
    heading = r"\s*".join(map(re.escape, heading.split()))
    blocks = re.findall(
        rf"(?is){heading}.*?cents per gallon(.*?)usd per metric ton \(converted\)", text
    )
    means = []
    for tokens in map(str.split, "".join(blocks[:1]).split("\n")):
        if range_match := re.match(
            "[A-Za-z]+ ([0-9,.]+) to ([0-9,.]+)", " ".join(tokens)
        ):
            bounds = [number(bound.replace(",", "")) for bound in range_match.groups()]
            means.append(None if None in bounds else (bounds[0] + bounds[1]) / 2)
    return means


def _extract_contract_cents(text: str, phrases: tuple[str, ...]) -> float | None:
    matches = re.findall(
        rf"({'|'.join(phrases)})\s*[$]([0-9]+|[0-9]+[.][0-9]+)\s*per gallon",
        text.lower(),
    )
    if not matches:
        return None
    _, amount = min(matches, key=lambda match: phrases.index(match[0]))
    return float((Decimal(amount) * 100).quantize(Decimal("0.01"), ROUND_HALF_UP))


@cache
def summary(
    data_dir: str,
    grace_seconds: float = float("inf"),
    wording: ExtractionRules = ExtractionRules(),
) -> list[dict]:
    """Compute each run's summary lines, ignoring fetches made more than ``grace_seconds`` after its launch."""
    site_roots = {
        feed["feed_id"]: feed["site_root"] for feed in load_rows(data_dir, "feeds")
    }
    markers = sorted(
        load_rows(data_dir, "markers"), key=lambda marker: marker["ordinal"]
    )
    fetches_by_run = group_rows(
        load_rows(data_dir, "report_pages") + load_rows(data_dir, "workbooks"), "run_id"
    )
    result = []
    for run in {run["run_id"]: run for run in load_rows(data_dir, "runs")}.values():
        run_fetches = [
            f
            for f in fetches_by_run[run["run_id"],]
            if (f["fetched_at"] - run["launched_at"]).total_seconds() <= grace_seconds
        ]
        report = RunReport(run, run_fetches, site_roots, wording)
        for cadence, period in periods(run["run_date"]).items():
            lines = report.lines(cadence, period)
            url = report.url(cadence)
            for marker in (
                marker for marker in markers if marker["cadence"] == cadence
            ):
                line = dict(
                    zip(
                        ("value", "reference_date", "actual_date", "status"),
                        lines[marker["tenor"]],
                    )
                )
                result.append(
                    run
                    | marker
                    | line
                    | {"url": url, "month": run["run_date"].replace(day=1)}
                )
    return result


def compute_current_summary(data_dir: str) -> list[dict]:
    """Return the summary lines of the latest run per feed and day."""
    feed_day_groups = group_rows(summary(data_dir), "feed_id", "run_date").values()
    latest_run_ids = {
        max((line["launched_at"], line["run_id"]) for line in lines)[1]
        for lines in feed_day_groups
    }
    return [line for line in summary(data_dir) if line["run_id"] in latest_run_ids]


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def select_columns(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in rows]
