"""Queries over a data folder's audit log."""

from pyspark.sql import DataFrame, SparkSession

from closemark.audit import reports
from closemark.snapshot import open_snapshot


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent audit rows, to verify that the last run was logged."""
    return reports.get_recent_runs(open_snapshot(spark, data_dir).read("run_audit"))


def latest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layer metrics of each deployment's latest run, and whether it completed all layers."""
    return reports.get_latest_runs(open_snapshot(spark, data_dir).read("run_audit"))


def compaction_due_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that should have triggered compaction: every 50th run of each deployment."""
    return reports.get_compaction_due_runs(
        open_snapshot(spark, data_dir).read("run_audit")
    )


def audit_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's reject rate and input row count with preceding runs and flag sudden changes."""
    return reports.detect_run_drift(open_snapshot(spark, data_dir).read("run_audit"))
