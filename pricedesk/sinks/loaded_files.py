"""Incremental ingestion of directory trees into a table, reading each file only once."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricedesk.operators.latest import get_latest_records
from pricedesk.sinks.cleanup import READER_GRACE_PERIOD, free_space
from pricedesk.sinks.snapshots import (
    BY_RUN_DATE,
    CompanionTable,
    PartitionSpec,
    SnapshotTable,
)
from pricedesk.sources.file_tree import (
    FILE_COLUMNS,
    FILE_SCHEMA,
    list_files,
    root_path,
    with_content,
)
from pricedesk.sources.files import FileKind, is_outside_date_range
from pricedesk.workspace import Store, scratch_tables


class FileIngestionTable:
    """The ``name`` table, partitioned by run date, and its ingestion log ``<name>_record`` with one row per file seen.

    Both are updated in one atomic commit, so a file is either logged with all its rows or still pending. A file
    replaces the rows of any earlier file with the same key; within a batch, the most recently modified file wins.
    Quarantined or deleted files leave existing rows unchanged.

    New rows are appended alongside existing data. The log tracks the date partition of each key, so the data table
    is read only for partitions in which rows are replaced.
    """

    def __init__(self, spark: SparkSession, out_dir: str, name: str, kind: FileKind):
        schema = f"{FILE_SCHEMA}, {kind.facts}, reason string, stored_on date, day date"
        self._name, self._kind = name, kind
        self._record = SnapshotTable(
            spark, f"{out_dir}/{name}_record", schema, PartitionSpec("day", "day")
        )

    def load(
        self,
        root: str,
        portion_bytes: int = 1 << 40,
        first: date = date.min,
        last: date = date.max,
    ) -> int:
        """Ingest files under ``root`` that are new or whose size or modification time changed, and return their count.

        Files are committed in batches of about ``portion_bytes``, so an interruption loses at most one batch. Each
        top-level directory belongs to a single batch, and each batch writes a date partition once.

        Run date directories before ``first`` or after ``last`` are pruned before listing. Data already ingested from
        them is retained, and their new files remain pending until a load covers those dates.
        """
        spark, kind = self._record.spark, self._kind
        with scratch_tables(spark) as materialize:
            listed_files = list_files(
                spark,
                root,
                kind.extension,
                materialize,
                is_outside_date_range(first, last),
            )
            pending_files = materialize(
                kind.identify(
                    listed_files.join(self._record.read(), FILE_COLUMNS, "left_anti")
                )
            )
            n_files, n_bytes = pending_files.agg(F.count("*"), F.sum("n_bytes")).first()
            n_batches = n_files and max(1, math.ceil(n_bytes / portion_bytes))
            top_level_dir = F.substring_index(
                "path", "/", root_path(spark, root).count("/") + 2
            )
            for batch_id in range(n_batches):
                self._load(
                    pending_files.filter(
                        F.pmod(F.xxhash64(top_level_dir), F.lit(n_batches)) == batch_id
                    ),
                    root,
                )
        free_space(
            self._record.path, [self._record, self._table()], READER_GRACE_PERIOD
        )
        return n_files

    def rows(self) -> DataFrame:
        """Return the rows ingested from the current file for each key."""
        return self._table().read()

    def files(self) -> DataFrame:
        """Return the last known state of every file seen, with a ``reason`` if it was quarantined."""
        return self._record.read().drop("stored_on", "day")

    def quarantine(self) -> DataFrame:
        """Return the quarantined files. A corrected file is released from quarantine on the next load."""
        return self.files().filter("reason is not null")

    def _table(self) -> CompanionTable:
        return CompanionTable(self._record, self._name, self._kind.schema, BY_RUN_DATE)

    def _load(self, files: DataFrame, root: str) -> None:
        kind = self._kind
        ingestion_log = self._record
        table = self._table()
        has_key = F.forall(
            F.array(*map(F.isnotnull, kind.key)), lambda is_not_null: is_not_null
        )
        with scratch_tables(ingestion_log.spark) as materialize:
            keyed_files = files.filter(has_key).withColumn(
                "reason", F.lit(None).cast("string")
            )
            if kind.inspect:
                keyed_files = materialize(kind.inspect(with_content(keyed_files, root)))
            latest_files = self._standing(
                keyed_files.filter("reason is null"), materialize
            )
            rows = kind.unpack(
                latest_files if kind.inspect else with_content(latest_files, root)
            ).select(table.schema.names)

            if dates := table.dates_of(latest_files):
                table.extend(
                    rows,
                    dates,
                    self._displaced(latest_files, materialize) if table.dates else None,
                    not kind.bulky,
                )

            misnamed_files = files.filter(~has_key).withColumn(
                "reason", F.lit("bad_name")
            )
            previous_entries = (
                ingestion_log.read()
                .join(files, "path", "left_semi")
                .select("path", "stored_on", "day")
            )
            previous_entries = (
                materialize(previous_entries)
                if ingestion_log.dates
                else previous_entries
            )
            entries = keyed_files.unionByName(
                misnamed_files, allowMissingColumns=True
            ).join(previous_entries.drop("day"), "path", "left")
            stored_on = F.when(F.col("reason").isNull(), F.col("run_date")).otherwise(
                F.col("stored_on")
            )
            entries = entries.withColumns(
                {
                    "stored_on": stored_on,
                    "day": F.coalesce("run_date", F.to_date("modified_at")),
                }
            )
            ingestion_log.swap(
                entries.select("path", "day").union(previous_entries.drop("stored_on")),
                ["path"],
                entries,
                table.as_note(),
            )

    def _displaced(self, latest_files: DataFrame, materialize: Store) -> DataFrame:
        """Return the keys and dates of the rows that these files replace.

        The result is materialized so that Spark has accurate size statistics for this small dataset.
        """
        keys = list(self._kind.key)
        previous_entries = (
            self._record.read()
            .dropna(subset="stored_on")
            .join(latest_files, keys, "left_semi")
        )
        return materialize(
            previous_entries.withColumn("run_date", F.col("stored_on"))
            .select(*{*keys, "run_date"})
            .distinct()
        )

    def _standing(self, valid_files: DataFrame, materialize: Store) -> DataFrame:
        latest_files = get_latest_records(
            valid_files, self._kind.key, ("modified_at", "path")
        )
        return valid_files.join(
            materialize(
                valid_files.select("path").join(latest_files, "path", "left_anti")
            ),
            "path",
            "left_anti",
        )
