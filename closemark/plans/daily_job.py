"""Daily job: bronze, silver, gold, audit logging and periodic compaction.

To recover from a failure, rerun the job. Bronze is upserted by key, downstream layers are derived from it, and
the audit log is only written once all three layers have succeeded.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from closemark.audit import log
from closemark.audit.reports import get_run_report
from closemark.layers.tables import DATA_TABLES, RUN_AUDIT
from closemark.plans.bronze_job import (
    BronzeCounts,
    load_bronze_tables,
    publish_bronze_reports,
)
from closemark.plans.deployment import Deployment
from closemark.plans.gold_job import GoldCounts, unmarked
from closemark.plans.refresh_job import catch_up, rebuild
from closemark.plans.silver_job import SilverCounts
from closemark.session import run_in_parallel, utc_now
from closemark.sources.tables import TARGET_FILE_BYTES, Compaction, TableSpec

DEFAULT_ENV = "dev"


def run_daily(
    deployment: Deployment,
    tickets_df: DataFrame,
    env: str = DEFAULT_ENV,
    run_date: str = "",
    run_time: datetime | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Load the landing folder and ``tickets_df``, refresh downstream layers, and return the run's audit rows.

    ``env`` and ``run_date`` only label the audit rows; they do not filter the data.

    An ``incremental`` run produces the same rows, apart from processing timestamps, but only recomputes data
    loaded since the last completed run. It uses load time as its watermark, so run a full refresh after
    changing a rule or backfilling rows with older load times.
    """
    run_time = (run_time or utc_now()).astimezone()
    audit_table = deployment.table(RUN_AUDIT)
    csv_rows = load_bronze_tables(deployment, tickets_df, run_time)
    if incremental and (
        last_run := log.last_run_time(audit_table.read(), deployment.catalog)
    ):
        refresh_downstream = partial(
            catch_up,
            deployment,
            min(last_run + timedelta.resolution, run_time),
            run_time,
        )
    else:
        refresh_downstream = partial(rebuild, deployment, run_time)
    run_in_parallel(
        deployment.spark,
        refresh_downstream,
        partial(publish_bronze_reports, deployment),
    )
    row_counts = deployment.count(
        *DATA_TABLES, tickets=tickets_df, unmarked=unmarked(deployment)
    )
    layer_counts = {
        "bronze": BronzeCounts.of(csv_rows, row_counts),
        "silver": SilverCounts.of(row_counts),
        "gold": GoldCounts.of(row_counts),
    }
    metrics = {layer: counts.metrics for layer, counts in layer_counts.items()}
    run_id = log.append_run(
        audit_table, metrics, deployment.catalog, env, run_date, run_time
    )
    if log.is_compaction_due(audit_table.read(), deployment.catalog):
        compact_data_tables(deployment)
        audit_table.compact()
    return get_run_report(audit_table.read(), run_id)


def compact_data_tables(
    deployment: Deployment, target_bytes: int = TARGET_FILE_BYTES
) -> dict[TableSpec, Compaction]:
    """Compact small files in the seven data tables."""
    actions = (
        partial(deployment.table(spec).compact, target_bytes) for spec in DATA_TABLES
    )
    return dict(zip(DATA_TABLES, run_in_parallel(deployment.spark, *actions)))
