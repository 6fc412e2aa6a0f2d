"""Export the price book to CSV for downstream systems, and read those exports back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.functions.numbers import MISSING, fill_missing, finite_or_null
from pricedesk.sinks.tables import write_partitioned

FIELDS = {
    "feed_id": "bigint",
    "run_date": "date",
    "ordinal": "bigint",
    "marker": "string",
    "quote_no": "string",
    "price": "string",
    "reference_date": "string",
    "actual_date": "string",
}

# RFC 4180 quoting with whitespace preserved. Null is written as an empty field and '' as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_price_csv(price_book: DataFrame, out_dir: str) -> None:
    """Export to ``<out_dir>/price_book_csv``, partitioned by month, overwriting any previous export."""
    formatted_df = price_book.select(*FIELDS).withColumns(
        {
            "price": fill_missing(finite_or_null(F.col("price")).cast("string")),
            "month": F.date_format("run_date", "yyyy-MM"),
        }
    )
    overwrite_options = {"mode": "overwrite", "partitionOverwriteMode": "static"}
    write_partitioned(
        formatted_df,
        _export_path(out_dir),
        "month",
        "csv",
        **overwrite_options,
        **_CSV_OPTIONS,
    )


def read_price_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read an export losslessly. A header mismatch, malformed record or invalid price fails the job."""
    reader = spark.read.schema(
        ", ".join(f"{name} {data_type}" for name, data_type in FIELDS.items())
    ).options(**_CSV_OPTIONS)
    # With the default nullValue (the empty string), Spark would also read a quoted '' as null.
    null_sentinel = uuid.uuid4().hex
    df = reader.csv(
        _export_path(out_dir),
        nullValue=null_sentinel,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    )
    raw_price = F.col("price")
    parsed_price = F.coalesce(
        raw_price.try_cast("double"),
        F.raise_error(F.concat_ws(": ", F.lit("malformed price"), raw_price)),
    )
    return df.withColumn(
        "price", F.when(raw_price == MISSING, None).otherwise(parsed_price)
    ).select(*FIELDS)


def _export_path(out_dir: str) -> str:
    return f"{out_dir}/price_book_csv"
