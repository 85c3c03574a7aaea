"""Record completed runs in the audit log."""

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closemark.session import create_local_df, measure
from closemark.sources.tables import StoredTable

RUNS_PER_COMPACTION = 50


class LayerMetrics(NamedTuple):
    rows_in: int
    rows_out: int
    rejects: int = 0
    duplicates: int = 0


def append_run(
    audit_table: StoredTable,
    metrics: Mapping[str, LayerMetrics],
    catalog: str,
    env: str,
    run_date: str,
    run_time: datetime,
) -> str:
    """Append one audit row per layer in a single write and return the generated run ID."""
    run_id = str(uuid.uuid4())
    run_time = run_time.astimezone(timezone.utc)
    run_metadata = {
        "run_id": run_id,
        "catalog": catalog,
        "run_ts": run_time,
        "env": env,
        "run_date": run_date or run_time.date().isoformat(),
    }
    rows = [
        {**run_metadata, "task": layer, "schema": layer, **counts._asdict()}
        for layer, counts in metrics.items()
    ]
    audit_table.append(
        create_local_df(audit_table.spark, rows, audit_table.spec.schema).coalesce(1)
    )
    return run_id


def last_run_time(audit_df: DataFrame, catalog: str) -> datetime | None:
    """Return the timestamp of the catalog's latest completed run, or None if it has no runs."""
    return (
        audit_df.filter(F.col("catalog") == catalog)
        .agg(F.max("run_ts"))
        .toArrow()[0][0]
        .as_py()
    )


def is_compaction_due(audit_df: DataFrame, catalog: str) -> bool:
    """Return True on every 50th run of the catalog, counting distinct run IDs rather than audit rows."""
    run_count = measure(
        audit_df.filter(F.col("catalog") == catalog).select("run_id").distinct(),
        runs=F.count("*"),
    ).runs
    return run_count > 0 and run_count % RUNS_PER_COMPACTION == 0
