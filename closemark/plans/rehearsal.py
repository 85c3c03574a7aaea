"""Run jobs against a snapshot in a temporary deployment, without modifying the source data."""

import math
import uuid
from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.layers.bronze import TICKET_COLUMNS
from closemark.plans.daily_job import run_daily
from closemark.plans.deployment import (
    DEFAULT_CATALOG,
    Deployment,
    with_processing_timestamp,
)
from closemark.scratch import new_scratch_path
from closemark.session import run_in_parallel
from closemark.snapshot import LiveSnapshot, Snapshot
from closemark.sources.landing import write_files_to_folder
from closemark.sources.schemas import INPUT_TABLE_SCHEMAS
from closemark.sources.tables import StoredTable, TableSpec


def export_data_folder(
    deployment: Deployment, tickets: DataFrame, data_dir: str
) -> None:
    """Copy a deployment's history, its landed price files and the pending ``tickets`` to a new data folder."""
    source = LiveSnapshot(deployment)
    target = Snapshot(deployment.spark, data_dir)
    for name in INPUT_TABLE_SCHEMAS:
        df = (
            tickets.select(*TICKET_COLUMNS)
            if name == "trade_batch"
            else source.read(name)
        )
        df.write.parquet(target.path(name))


class Rehearsal(Deployment):
    """A new deployment in the shared folder, whose ``stored`` tables start as those of the snapshot."""

    def __init__(self, snapshot: Snapshot, stored: Collection[TableSpec] = ()):
        spark = snapshot.spark
        prefix = f"{DEFAULT_CATALOG}_{uuid.uuid4().hex[:12]}"
        super().__init__(
            spark, new_scratch_path(spark, "rehearsal"), schema_prefix=prefix
        )
        self.snapshot = snapshot
        self.run_time = snapshot.run_time
        self.set_up()
        run_in_parallel(
            spark,
            *(
                partial(self.table(spec).adopt, *snapshot.stored_at(spec))
                for spec in stored
            ),
        )

    @property
    def tickets(self) -> DataFrame:
        """The pending trade batch."""
        return self.snapshot.read("trade_batch")

    def clock(self) -> datetime:
        """Return the fixed run time so that results are reproducible."""
        return self.run_time

    def land_price_files(self) -> "Rehearsal":
        write_files_to_folder(
            self.snapshot.read("price_files"), self.landing_folder, "file_name"
        )
        return self

    def store_scattered(
        self, spec: TableSpec, df: DataFrame, num_files: int = 6
    ) -> None:
        """Write a table as small files to simulate fragmentation from repeated small writes.

        Each task splits its own rows into files, sized so that the largest partition has about ``num_files`` or more.
        """
        by_partition = (
            df.groupBy(spec.partitioning.value) if spec.partitioning else df.groupBy()
        )
        max_partition_rows = by_partition.count().agg(F.max("count")).first()[0] or 1
        df = with_processing_timestamp(df, spec, self.run_time)
        self.table(spec).replace(
            df, arranged=True, rows_per_file=math.ceil(max_partition_rows / num_files)
        )


def run_recovery_drill(
    deployment: Rehearsal, unreachable: Collection[TableSpec]
) -> None:
    """Fail the daily job with a simulated outage of the ``unreachable`` tables, then rerun it on the partial state."""
    try:
        run_daily(
            _OutageDeployment(deployment, unreachable),
            deployment.tickets,
            run_time=deployment.run_time,
        )
    except _SimulatedOutageError:
        run_daily(deployment, deployment.tickets, run_time=deployment.run_time)
    else:
        raise RuntimeError(
            "The outage did not stop the job, so the drill shows nothing."
        )


class _SimulatedOutageError(RuntimeError):
    """The failure injected by a recovery drill."""


class _OutageDeployment(Deployment):
    """A view of an existing deployment that raises an error when an ``unreachable`` table is accessed."""

    def __init__(self, deployment: Deployment, unreachable: Collection[TableSpec]):
        super().__init__(
            deployment.spark,
            deployment.root,
            deployment.catalog,
            deployment.schema_prefix,
        )
        self._unreachable = unreachable

    def table(self, spec: TableSpec) -> StoredTable:
        if spec in self._unreachable:
            raise _SimulatedOutageError(f"{self.name_of(spec)} cannot be reached.")
        return super().table(spec)
