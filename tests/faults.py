"""Fault injection helpers: simulate job crashes and task failures, and corrupt files that a job should not read."""

import os
from collections.abc import Iterable
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame

from pricedesk.sinks import manifests
from pricedesk.sinks.snapshots import SnapshotTable


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def crash_at_commit(commit_number: int):
    """Crash the nth table update (1-based) after it writes its files but before it commits."""
    return crash_at_call(SnapshotTable, "_commit", commit_number)


def crash_at_deletion(deletion_number: int):
    """Crash before the nth deletion (1-based) of a superseded folder."""
    return crash_at_call(manifests.TableFolder, "delete", deletion_number)


def crash_at_call(target_class: type, method_name: str, call_number: int):
    """Patch a method to raise SimulatedCrash instead of running its nth call (1-based)."""
    call_counter = count(1)
    original = getattr(target_class, method_name)

    def call_or_crash(*args):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args)

    return patch.object(target_class, method_name, call_or_crash)


def simulate_restart():
    """Simulate an application restart by resetting the set of folders written so far."""
    return patch.object(manifests, "_own_folders", set())


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt files but preserve their size and timestamps, so a job only notices if it reads them."""
    files = list(files)
    assert files
    for file in files:
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)
