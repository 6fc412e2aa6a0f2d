"""Date extraction, parsing and formatting. Nothing here depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricedesk.functions.columns import let, reusable
from pricedesk.functions.text import SPACE, normalize_whitespace

# The two date formats that publishers use, the date key format, and the length of the raw text
# prefix used as a fallback when a date cannot be parsed.
DAY_MONTH_YEAR = f"[0-9]{{1,2}}{SPACE}+[A-Za-z]{{3}}{SPACE}+[0-9]{{4}}"
ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
KEY_FORMAT = "yyyyMMdd"
RAW_DATE_LENGTH = 10

MONTH_NAMES = "january february march april may june july august september october november december".split()


def format_date_key(date: Column) -> Column:
    """Format the date as yyyyMMdd."""
    return F.date_format(date, KEY_FORMAT)


def parse_date_key(text: Column) -> Column:
    """Parse a yyyyMMdd key, returning null unless the entire text is a valid date."""
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), F.try_to_date(text, KEY_FORMAT))


@reusable
def find_date(text: Column) -> Column:
    """Extract the first date like '5 Jan 2024' if valid, falling back to the first like '2024-01-05', then null."""
    return F.coalesce(_extract_dmy_date(text), _extract_iso_date(text))


def detect_date_format(text: Column) -> Column:
    """Return the format that ``find_date`` matches: 'dmy', 'iso', or 'raw' for neither."""
    return (
        F.when(_extract_dmy_date(text).isNotNull(), "dmy")
        .when(_extract_iso_date(text).isNotNull(), "iso")
        .when(text.isNotNull(), "raw")
    )


@reusable
def normalize_date(text: Column) -> Column:
    """Return the text's date as yyyyMMdd, falling back to a prefix of the raw text as a hint for the reader."""
    return date_key_or_raw(find_date(text), text)


def date_key_or_raw(date: Column, text: Column) -> Column:
    """Format an already extracted date like ``normalize_date``, with the same raw text fallback."""
    return F.coalesce(format_date_key(date), F.substring(text, 1, RAW_DATE_LENGTH))


def month_number(label: Column) -> Column:
    """Map an English month name or three-letter abbreviation to 1-12, ignoring case. Return null otherwise."""
    month_labels = [*MONTH_NAMES, *(name[:3] for name in MONTH_NAMES)]
    position = F.find_in_set(F.lower(label), F.lit(",".join(month_labels)))
    return F.when(position > 0, (position - 1) % 12 + 1)


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds to add to a timestamp."""
    return F.make_dt_interval(secs=F.lit(seconds))


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a ``timestamp_ntz`` value."""
    elapsed_seconds = (timestamp - F.lit("0001-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )
    return F.floor(elapsed_seconds / width_seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` value to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def _extract_dmy_date(text: Column) -> Column:
    return let(
        F.regexp_extract(text, DAY_MONTH_YEAR, 0),
        lambda match: F.when(
            (match != "") & ~match.endswith("0000"),
            F.try_to_date(normalize_whitespace(match), "d MMM yyyy"),
        ),
    )


def _extract_iso_date(text: Column) -> Column:
    return let(
        F.regexp_extract(text, ISO_DATE, 0),
        lambda match: F.when(
            (match != "") & ~match.startswith("0000"), match.try_cast("date")
        ),
    )
