"""Audit log reports for one or more deployments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closemark.audit.log import RUNS_PER_COMPACTION, LayerMetrics
from closemark.operators.lookup import Lookup
from closemark.operators.ranking import deduplicate_by_precedence
from closemark.operators.running import with_row_number

TASKS = ("bronze", "silver", "gold")


def get_run_report(audit_df: DataFrame, run_id: str) -> DataFrame:
    """Return a run's audit rows, one per task, sorted by task name."""
    return (
        audit_df.filter(F.col("run_id") == run_id)
        .repartition(1)
        .sortWithinPartitions("task")
    )


def get_recent_runs(audit_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recent audit rows across all catalogs. The row limit may include only part of a run."""
    recent_df = audit_df.orderBy(F.desc("run_ts"), "run_id", "task").limit(limit)
    return recent_df.select("run_id", "task", *LayerMetrics._fields, "run_ts")


def get_latest_runs(audit_df: DataFrame) -> DataFrame:
    """Return the rows of each catalog's latest run. ``all_layers`` is true if it logged all three tasks."""
    all_tasks_expr = " AND ".join(f"bool_or(task = '{task}')" for task in TASKS)
    runs_df = audit_df.groupBy("catalog", "run_id").agg(
        F.max("run_ts").alias("last_ts"), F.expr(all_tasks_expr).alias("all_layers")
    )
    latest_df = deduplicate_by_precedence(
        runs_df, ["catalog"], ["last_ts", "run_id"]
    ).drop("last_ts")
    metrics_df = audit_df.select(
        "catalog", "task", "run_id", *LayerMetrics._fields, "run_ts"
    )
    return (
        Lookup(latest_df, ["catalog", "run_id"])
        .attach(metrics_df)
        .orderBy("catalog", "task")
    )


def get_compaction_due_runs(
    audit_df: DataFrame, interval: int = RUNS_PER_COMPACTION
) -> DataFrame:
    """Return the runs after which compaction is due, with their per-catalog run numbers."""
    runs_df = audit_df.groupBy("catalog", "run_id").agg(F.min("run_ts").alias("run_ts"))
    numbered_df = with_row_number(
        runs_df, ["catalog"], ["run_ts", "run_id"], "run_number"
    )
    return numbered_df.filter(F.col("run_number") % interval == 0).select(
        "catalog", "run_number", "run_id", "run_ts"
    )


def detect_run_drift(
    audit_df: DataFrame, baseline_runs: int = 7, page_runs: int = 4096
) -> DataFrame:
    """Compare each run's silver metrics with those of preceding runs in the same catalog.

    A reject spike is a reject rate above twice the pooled rate of the preceding ``baseline_runs`` runs. An
    input drop is an input row count below half that of the previous run.

    The window is partitioned into pages of ``page_runs`` runs to avoid processing a whole catalog in one task.
    The last runs of each page are replicated into the next page to provide its baseline.
    """
    if not 0 < baseline_runs <= page_runs:
        raise ValueError(
            "The baseline needs at least one run, and has to fit on a page."
        )
    runs_df = audit_df.filter("task = 'silver'").select(
        "run_id", "catalog", "run_ts", "rows_in", "rejects"
    )
    page_expr = f"number DIV {page_runs}"
    overlap_page_expr = f"(number + {baseline_runs}) DIV {page_runs}"
    paged_df = with_row_number(
        runs_df, ["catalog"], ["run_ts", "run_id"], "number"
    ).withColumn("page", F.expr(f"explode(sequence({page_expr}, {overlap_page_expr}))"))
    page_window = Window.partitionBy("catalog", "page").orderBy("number")
    baseline_window = page_window.rowsBetween(-baseline_runs, -1)
    with_baseline_df = paged_df.withColumns(
        {
            "previous_rows_in": F.lag("rows_in").over(page_window),
            "baseline_rows": F.sum("rows_in").over(baseline_window),
            "baseline_rejects": F.sum("rejects").over(baseline_window),
        }
    )
    rates_df = with_baseline_df.filter(f"page = {page_expr}").selectExpr(
        "run_id",
        "catalog",
        "run_ts",
        "rows_in",
        "previous_rows_in",
        "if(rows_in > 0, rejects / rows_in, NULL) AS reject_rate",
        "if(baseline_rows > 0, baseline_rejects / baseline_rows, NULL) AS baseline_rate",
    )
    return rates_df.selectExpr(
        "*",
        "(reject_rate > 2 * baseline_rate) IS TRUE AS reject_spike",
        "(rows_in < previous_rows_in / 2) IS TRUE AS input_drop",
    )
