"""Cleanup of a store's superseded data directories.

The library deletes only data written by the running application, so a wrong path or corrupt manifest cannot cause
it to delete anything else. Directories from earlier executions are listed for the store's owner to delete.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import timedelta
from typing import Protocol

from pyspark.sql import SparkSession

from pricedesk.workspace import resolve_hadoop_path

DELETABLE_LIST = "_deletable.txt"
# How long a snapshot opened before an update remains readable after it. Jobs can override this default.
READER_GRACE_PERIOD = timedelta(hours=1)


class Table(Protocol):
    """A persisted table whose updates leave superseded directories to clean up."""

    spark: SparkSession

    def drop_superseded(self, grace_period: timedelta) -> list[str]:
        """Delete this application's directories unused for ``grace_period``; return those of other applications."""


def free_space(
    store_dir: str, tables: Sequence[Table], grace_period: timedelta = timedelta()
) -> list[str]:
    """Delete this application's directories that no table version has referenced for ``grace_period``.

    Expired directories of other applications are returned and written to ``<store_dir>/_deletable.txt``, one per line.
    Expired directories contain no live rows, so cleanup is safe to interrupt and a later call resumes it.
    """
    deletable_dirs = [
        directory
        for table in tables
        for directory in table.drop_superseded(grace_period)
    ]
    fs, path = resolve_hadoop_path(tables[0].spark, f"{store_dir}/{DELETABLE_LIST}")
    if deletable_dirs or fs.exists(path):
        stream = fs.create(path)
        try:
            stream.write(
                "".join(f"{directory}\n" for directory in deletable_dirs).encode()
            )
        finally:
            stream.close()
    if deletable_dirs:
        logging.getLogger(__name__).warning(
            "%d folders of earlier launches can be deleted: see %s",
            len(deletable_dirs),
            path,
        )
    return deletable_dirs
