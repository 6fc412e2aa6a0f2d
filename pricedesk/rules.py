"""Extraction rules for a publisher's pages and workbooks, and the schedule for each report."""

from __future__ import annotations

from dataclasses import dataclass

MONDAY = 0
FRIDAY = 4


@dataclass(frozen=True)
class Rules:
    """Extraction settings. The defaults extract US benzene prices; override them for another product."""

    # Link matching: the three report titles, the number of weekly links to rank, and how to identify a workbook link.
    daily_title: str = "Daily North America"
    weekly_title: str = "Global Aromatics - Weekly Market Report"
    monthly_title: str = "North America Aromatics - Benzene Contract Price"
    weekly_candidates: int = 10
    attachment_extension: str = ".xlsx"
    previous_edition_text: str = "Previous edition"

    # Daily report: the product heading, and the captions before and after its quote lines.
    heading: str = "Benzene (Houston, TX basis)"
    gallon_caption: str = "Cents per gallon"
    ton_caption: str = "USD per metric ton (converted)"

    # Weekly sheet: labels of the two header rows, the number of rows to search for them, and the series to extract.
    market_label: str = "MARKET"
    type_label: str = "TYPE"
    header_rows: int = 20
    product: str = "Benzene"
    price_kind: str = "Spot"

    # Monthly notice: the phrases that precede the price, in priority order, and the unit that follows it.
    price_phrases: tuple[str, ...] = ("settlement price of", "average value of")
    price_unit: str = "per gallon"

    # Schedule: weekdays for the weekly report line, and business days at month start and end for the monthly line.
    weekly_weekdays: tuple[int, ...] = (MONDAY, FRIDAY)
    month_first_days: int = 5
    month_last_days: int = 3

    def __post_init__(self) -> None:
        if self.header_rows < 1:
            raise ValueError(f"header_rows must be at least 1, not {self.header_rows}")
        if isinstance(self.price_phrases, str) or not self.price_phrases:
            raise ValueError("price_phrases must be a list of at least one phrase")
        object.__setattr__(self, "price_phrases", tuple(self.price_phrases))
        object.__setattr__(self, "weekly_weekdays", tuple(self.weekly_weekdays))


DEFAULT_RULES = Rules()
