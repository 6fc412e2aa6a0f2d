"""Read a directory of past report emails and extract prices from their attached workbooks."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import UTC, datetime
from email.errors import MessageError

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricedesk.functions.columns import first_matching_case
from pricedesk.functions.numbers import plain_decimal
from pricedesk.operators.mail import WORKBOOK_MEDIA_TYPE
from pricedesk.operators.presentation import SUMMARY_SHEET
from pricedesk.sources.files import FileKind, try_path_key
from pricedesk.sources.mime import read_mail
from pricedesk.sources.xlsx import inspect_files, explode_cells

_MAIL_SCHEMA = pa.schema(
    {
        "sent_at": pa.timestamp("us"),
        "subject": pa.string(),
        "parts": pa.string(),
        "content": pa.binary(),
    }
)


def inspect_mails(files: DataFrame) -> DataFrame:
    """Add each email's dates, media types, summary sheet ``cells`` and, if it is invalid, a rejection ``reason``."""
    schema = f"{files.drop('content').schema.toDDL()}, {from_arrow_schema(_MAIL_SCHEMA, prefer_timestamp_ntz=True).toDDL()}"
    run_date = F.regexp_extract(
        "subject", r"([0-9]{4}-[0-9]{2}-[0-9]{2})\s*\z", 1
    ).try_cast("date")
    reason = first_matching_case(
        no_workbook=F.col("content").isNull(),
        unreadable_workbook=F.col("problem").isNotNull(),
        no_summary=F.col("first_sheet") != SUMMARY_SHEET,
        no_run_date=F.col("run_date").isNull(),
    )
    mails = inspect_files(
        files.mapInArrow(_parse_mail_batches, schema), keep=SUMMARY_SHEET
    )
    return (
        mails.withColumn("run_date", run_date)
        .withColumn("reason", reason)
        .drop("content")
    )


def mailed_prices(mails: DataFrame) -> DataFrame:
    """Pivot the cells from ``inspect_mails`` into one record per summary sheet row, excluding the header."""

    def pivot_cell(col_idx: int, value: Column) -> Column:
        return F.max(F.when(F.col("col_idx") == col_idx, value))

    keys = ["run_id", "run_date", "sent_at", "parts"]
    text = F.coalesce("text", plain_decimal(F.col("number")))
    cells = explode_cells(mails.select(*keys, "cells"))
    return (
        cells.filter("row_idx > 0")
        .groupBy(*keys, "row_idx")
        .agg(
            pivot_cell(0, text).alias("marker"),
            pivot_cell(1, text).alias("quote_no"),
            pivot_cell(2, F.col("number")).alias("value"),
            pivot_cell(3, text).alias("reference_date"),
            pivot_cell(4, text).alias("actual_date"),
        )
    )


def _parse_mail_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = pa.RecordBatch.from_pylist(
            [_parse_mail(raw.as_py()) for raw in batch["content"]], _MAIL_SCHEMA
        )
        passthrough = batch.drop_columns("content")
        yield pa.record_batch(
            passthrough.columns + parsed.columns,
            names=passthrough.column_names + parsed.column_names,
        )


def _parse_mail(raw: bytes) -> dict[str, datetime | str | bytes | None]:
    """Return an email's fields, or an empty dict if it cannot be parsed."""
    try:
        sent_at, subject, parts, workbook = read_mail(raw, WORKBOOK_MEDIA_TYPE)
        return {
            "sent_at": (
                sent_at.astimezone(UTC).replace(tzinfo=None)
                if sent_at and sent_at.tzinfo
                else sent_at
            ),
            "subject": subject,
            "parts": ",".join(parts),
            "content": workbook,
        }
    except (MessageError, ValueError, LookupError):
        return {}


# ``<run_id>.eml``: one record per row of the attached summary sheet. Emails with other file names are rejected.
MAIL_FILES = FileKind(
    extension="eml",
    key=("run_id",),
    facts="run_id bigint, run_date date, sent_at timestamp_ntz, parts string, problem string",
    schema=(
        "run_id bigint, row_idx int, run_date date, sent_at timestamp_ntz, parts string, marker string, "
        "quote_no string, value double, reference_date string, actual_date string"
    ),
    identify=lambda files: files.withColumn(
        "run_id", try_path_key("/([^/]*)[.]eml", "bigint")
    ),
    unpack=mailed_prices,
    inspect=inspect_mails,
    bulky=False,
)

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
