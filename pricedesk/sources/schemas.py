"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # One row per subscription to a publisher's site.
    "feeds": _table(feed_id=BIGINT, publisher=STRING, site_root=STRING, hub=STRING),
    # One row per report line item.
    "markers": _table(
        ordinal=BIGINT, cadence=STRING, tenor=INT, marker=STRING, quote_no=STRING
    ),
    # One row per report run for a feed and date.
    "runs": _table(
        run_id=BIGINT,
        feed_id=BIGINT,
        run_date=DATE,
        launched_at=TIMESTAMP,
        launched_by=STRING,
    ),
    # One row per web page fetch in a run.
    "report_pages": _table(
        capture_id=BIGINT,
        run_id=BIGINT,
        feed_id=BIGINT,
        run_date=DATE,
        url=STRING,
        role=STRING,
        status=INT,
        fetched_at=TIMESTAMP,
        html=STRING,
    ),
    # One row per download of a weekly issue's workbook in a run.
    "workbooks": _table(
        download_id=BIGINT,
        run_id=BIGINT,
        feed_id=BIGINT,
        run_date=DATE,
        url=STRING,
        status=INT,
        fetched_at=TIMESTAMP,
        content=BINARY,
    ),
    # Older weekly sheets whose source files were not retained, and their cells.
    "archived_sheets": _table(
        sheet_id=BIGINT, feed_id=BIGINT, run_date=DATE, url=STRING
    ),
    "sheet_cells": _table(sheet_id=BIGINT, row_idx=INT, col_idx=INT, text=STRING),
    # The desk's manually maintained price book: a change log in which later entries supersede earlier ones.
    "price_history": _table(
        entry_id=BIGINT,
        feed_id=BIGINT,
        run_date=DATE,
        ordinal=BIGINT,
        price=DOUBLE,
        reference_date=STRING,
        actual_date=STRING,
        recorded_at=TIMESTAMP,
    ),
    # Link checker results for report URLs.
    "redirects": _table(
        check_id=BIGINT, url=STRING, status=INT, moved_to=STRING, seen_at=TIMESTAMP
    ),
    # Manually assigned page type labels for a subset of report captures.
    "page_labels": _table(capture_id=BIGINT, kind=STRING),
    # A generic archive of web pages.
    "pages": _table(page_id=BIGINT, url=STRING, html=STRING),
}
