"""Storage for run validation verdicts and the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricedesk.operators.gating import PASSED, flag_runs
from pricedesk.sinks.snapshots import CompanionTable, PartitionSpec, SnapshotTable
from pricedesk.workspace import scratch_tables

_RUN_SCHEMA = "run_id bigint, feed_id bigint, run_date date, launched_at timestamp_ntz, verdict string"
_FILTER_BY_TABLE = {
    "released_runs": "released",
    "quarantined_runs": f"verdict != '{PASSED}'",
    "relaunch_queue": "relaunch",
}


class RunVerdictStore:
    """The ``run_verdicts`` table, committed atomically with released_runs, quarantined_runs and relaunch_queue."""

    def __init__(self, spark: SparkSession, out_dir: str):
        schema = f"{_RUN_SCHEMA}, released boolean, relaunch boolean"
        partition_spec = PartitionSpec("month", "run_date", monthly=True)
        self.verdicts = SnapshotTable(
            spark, f"{out_dir}/run_verdicts", schema, partition_spec
        )

    def table(self, name: str) -> CompanionTable:
        """Return one of the three derived tables by name."""
        return CompanionTable(self.verdicts, name, _RUN_SCHEMA)

    def admit(self, validated_runs: DataFrame) -> None:
        """Upsert ``validate_runs`` rows and recompute the flags of all runs in the affected monthly partitions."""
        with scratch_tables(validated_runs.sparkSession) as materialize:
            validated_runs = materialize(validated_runs)
            months, commit_metadata = self.verdicts.dates_of(validated_runs), {}
            retained_runs = (
                self.verdicts.read(months)
                .join(validated_runs, "run_id", "left_anti")
                .select(validated_runs.columns)
            )
            flagged_runs = materialize(flag_runs(retained_runs.union(validated_runs)))
            for name, condition in _FILTER_BY_TABLE.items():
                table = self.table(name)
                table.replace(months, flagged_runs.filter(condition))
                commit_metadata |= table.as_note()
            self.verdicts.replace(months, flagged_runs, commit_metadata)
