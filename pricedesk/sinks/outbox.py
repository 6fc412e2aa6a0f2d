"""Outbox tables of items ready for delivery, partitioned by run date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedesk.operators.latest import get_latest_records
from pricedesk.sinks.cleanup import READER_GRACE_PERIOD, free_space
from pricedesk.sinks.snapshots import BY_RUN_DATE, SnapshotTable
from pricedesk.workspace import scratch_tables


def upsert_outbox(
    items: DataFrame, path: str, keys: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Upsert items by run date and ``keys``, and return the full outbox.

    An item replaces the existing row with its key unless that row is newer by ``order_cols``. Other rows are unchanged.
    """
    keys, schema = ["run_date", *keys], ", ".join(
        map(" ".join, [*items.dtypes, ("delivery", "int")])
    )
    table = SnapshotTable(items.sparkSession, path, schema, BY_RUN_DATE)
    with scratch_tables(items.sparkSession) as materialize:
        versioned_items = materialize(
            items.withColumn("delivery", F.lit(table.version + 1))
        )
        table.upsert(
            versioned_items,
            keys,
            lambda df: get_latest_records(df, keys, [*order_cols, "delivery"]),
        )
    free_space(path, [table], READER_GRACE_PERIOD)
    return table.read().drop("delivery")
