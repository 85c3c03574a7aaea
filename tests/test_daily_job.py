"""End-to-end tests for the daily job: audit counts, failure recovery and table maintenance."""

import uuid
from pathlib import Path

import pytest

from closemark.audit.log import LayerMetrics, append_run
from closemark.layers import tables
from closemark.layers.bronze import NoTickersError
from closemark.plans import queries
from closemark.plans.bronze_job import PRICE_COVERAGE, RAW_TRADES_PROFILE
from closemark.plans.daily_job import run_daily
from closemark.plans.deployment import Deployment
from closemark.plans.refresh_job import build_if_absent
from closemark.plans.rehearsal import Rehearsal
from closemark.plans.silver_job import REJECTION_SUMMARY
from closemark.snapshot import DEFAULT_RUN_TIME, Snapshot
from tests.builders import frame, load_time, raw_trades, ticket, make_window_csv
from tests.helpers import (
    LAYER_RESULTS,
    assert_layers_match_sql,
    assert_same_rows,
    collect_records,
    collect_rows,
    run_sql,
    run_reference_sql,
    stop_before_publishing,
)


def expected_bronze_tables(folder, **stored):
    return {
        "market_prices_raw": run_reference_sql(folder, "bronze_prices_load", **stored),
        "trades_raw": run_reference_sql(folder, "bronze_trades_load", **stored),
    }


def test_run_logs_three_audit_rows_with_same_run_id(spark, any_dir):
    audit_df = queries.daily_run(spark, any_dir)
    counts = run_reference_sql(any_dir, "daily_run_counts")
    assert_same_rows(
        audit_df.filter("schema = task").select(*counts.column_names), counts
    )
    (run,) = collect_records(audit_df.drop("schema", *counts.column_names).distinct())
    assert uuid.UUID(run.pop("run_id"))
    assert run == {
        "catalog": "workspace",
        "env": "dev",
        "run_date": "2026-01-10",
        "run_ts": DEFAULT_RUN_TIME,
    }


def test_rerun_recovers_from_failure_at_each_table(spark, odd_dir):
    rehearsal = Rehearsal(
        Snapshot(spark, odd_dir), tables.HISTORY_TABLES
    ).land_price_files()
    audit_count_before = rehearsal.read(tables.RUN_AUDIT).count()
    for spec in tables.PUBLISHED_TABLES:
        with stop_before_publishing(spec):
            run_daily(rehearsal, rehearsal.tickets, run_time=rehearsal.run_time)
    run_daily(rehearsal, rehearsal.tickets, run_time=rehearsal.run_time)

    assert rehearsal.read(tables.RUN_AUDIT).count() == audit_count_before + 3
    bronze = expected_bronze_tables(odd_dir)
    assert_layers_match_sql(rehearsal, odd_dir, **bronze)
    for report in (PRICE_COVERAGE, RAW_TRADES_PROFILE, REJECTION_SUMMARY):
        assert_same_rows(
            rehearsal.table(report).read(),
            run_reference_sql(odd_dir, report.name, **bronze),
        )


def test_incremental_run_processes_rows_loaded_by_failed_run(spark, odd_dir):
    rehearsal = Rehearsal(
        Snapshot(spark, odd_dir), tables.BRONZE_TABLES
    ).land_price_files()
    rebuilt_at, failed_at, finished_at = (
        load_time(number) for number in (1000, 1001, 1002)
    )
    build_if_absent(rehearsal, rebuilt_at)
    append_run(
        rehearsal.table(tables.RUN_AUDIT),
        {"gold": LayerMetrics(0, 0)},
        rehearsal.catalog,
        "dev",
        "",
        rebuilt_at,
    )

    with stop_before_publishing(tables.SILVER_QUARANTINE):
        run_daily(rehearsal, rehearsal.tickets, run_time=failed_at, incremental=True)
    audit_df = run_daily(
        rehearsal, rehearsal.tickets.limit(0), run_time=finished_at, incremental=True
    )

    bronze = {
        spec.name: rehearsal.read(spec).toArrow() for spec in tables.BRONZE_TABLES
    }
    assert_layers_match_sql(rehearsal, odd_dir, **bronze)
    assert_same_rows(
        rehearsal.table(REJECTION_SUMMARY).read(),
        run_reference_sql(odd_dir, "rejection_summary", **bronze),
    )
    counts = run_reference_sql(odd_dir, "daily_run_counts")
    downstream_counts = [row for row in collect_rows(counts) if "bronze" not in row]
    assert_same_rows(
        audit_df.filter("task <> 'bronze'").select(*counts.column_names),
        downstream_counts,
    )
    timestamps_df = (
        rehearsal.table(tables.GOLD_PNL).read().select("_gold_processed_at").distinct()
    )
    assert_same_rows(timestamps_df, [(rebuilt_at,), (failed_at,)])


def test_first_run_publishes_eight_documented_tables(spark, odd_dir):
    empty_tables = {
        name: run_sql(odd_dir, f"SELECT * FROM {name} LIMIT 0")
        for name in ("market_prices_raw", "trades_raw")
    }
    bronze = expected_bronze_tables(odd_dir, **empty_tables)
    downstream_tables = [
        run_reference_sql(odd_dir, name, **bronze) for name in LAYER_RESULTS.values()
    ]
    row_counts = [
        table.num_rows for table in (*bronze.values(), *downstream_tables)
    ] + [3]
    column_counts = [9, 9, 9, 11, 11, 12, 7, 11]
    expected = [
        (spec.layer, spec.name, row_count, column_count, column_count, spec.comment)
        for spec, row_count, column_count in zip(
            tables.PUBLISHED_TABLES, row_counts, column_counts
        )
    ]
    assert_same_rows(queries.first_run_bootstrap(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "files",
    [{}, {"misnamed.csv": make_window_csv({5: 1}), "AAA.US_20260301_20260309.csv": ""}],
)
def test_run_fails_before_writing_when_landing_folder_has_no_tickers(
    spark, deployment, files
):
    for name, text in files.items():
        Path(deployment.landing_folder, name).write_text(text)
    with pytest.raises(NoTickersError):
        run_daily(deployment, raw_trades(spark, [ticket()]))
    assert not any(deployment.table(spec).exists() for spec in tables.PUBLISHED_TABLES)


def test_fiftieth_run_in_catalog_triggers_compaction(spark, deployment):
    Path(deployment.landing_folder, "AAA.US_20260301_20260509.csv").write_text(
        make_window_csv({5: 1, 40: 2, 70: 3})
    )
    previous_runs = [
        {"run_id": str(number), "catalog": deployment.catalog} for number in range(48)
    ] * 2
    audit = deployment.table(tables.RUN_AUDIT)
    audit.append(
        frame(
            spark,
            audit.spec.schema,
            [*previous_runs, {"run_id": "x", "catalog": "another"}],
        )
    )

    def run_and_count_trade_files(trade_id):
        audit_df = run_daily(
            deployment,
            raw_trades(spark, [ticket(trade_id)]),
            "prod",
            "quarter end",
            load_time(71),
        )
        assert_same_rows(
            audit_df.select("env", "run_date"), [("prod", "quarter end")] * 3
        )
        return len(deployment.table(tables.BRONZE_TRADES).read().inputFiles())

    deployment.table(tables.BRONZE_TRADES).append(
        raw_trades(spark, [ticket("T0", loaded=70)])
    )
    assert [run_and_count_trade_files("T1"), run_and_count_trade_files("T2")] == [2, 1]


def test_quantity_sum_overflow_does_not_fail_run(spark, deployment):
    Path(deployment.landing_folder, "AAA.US_20260301_20260309.csv").write_text(
        make_window_csv({5: 100})
    )
    max_qty_trades = [
        ticket(f"T{n}", side=side, qty=str(2**63 - 1))
        for n, side in enumerate(["BUY", "BUY", "SELL"])
    ]
    run_daily(deployment, raw_trades(spark, max_qty_trades))
    assert_same_rows(
        deployment.read(tables.GOLD_POSITIONS),
        [("A", "AAA.US", 2**63 - 1, None, 99.0, 3)],
    )


def test_incremental_run_completes_interrupted_rebuild(spark, deployment):
    Path(deployment.landing_folder, "AAA.US_20260301_20260309.csv").write_text(
        make_window_csv({5: 100})
    )
    run_daily(deployment, raw_trades(spark, [ticket()]), run_time=load_time(10))
    with stop_before_publishing(tables.GOLD_POSITIONS):
        run_daily(
            deployment, raw_trades(spark, [ticket(book="B")]), run_time=load_time(11)
        )
    run_daily(
        deployment, raw_trades(spark, []), run_time=load_time(12), incremental=True
    )
    assert_same_rows(
        deployment.read(tables.GOLD_POSITIONS), [("B", "AAA.US", 10, 10, 99.0, 1)]
    )


def test_set_up_registers_existing_tables_in_new_catalog(spark, deployment):
    deployment.table(tables.BRONZE_TRADES).append(raw_trades(spark, [ticket()]))
    reopened = Deployment(
        spark, deployment.root, deployment.catalog, f"{deployment.catalog}_again"
    ).set_up()
    assert (
        reopened.read(tables.BRONZE_TRADES).count()
        == deployment.set_up().read(tables.BRONZE_TRADES).count()
        == 1
    )


def test_rejects_sql_injection_and_path_traversal_in_catalog_name(spark, tmp_path):
    with pytest.raises(ValueError):
        Deployment(spark, str(tmp_path), "../a; b")


def test_compaction_preserves_rows_in_all_data_tables(spark, odd_dir):
    report = collect_records(queries.compact_tables(spark, odd_dir))
    assert len(report) == 7
    for row, spec in zip(report, tables.DATA_TABLES):
        name = row["table_name"]
        expected = (
            run_sql(odd_dir, f"SELECT * FROM {name}")
            if name.endswith("_raw")
            else run_reference_sql(odd_dir, name)
        )
        partitions_df = spark.createDataFrame(
            expected.select(spec.partitioning.columns)
        )
        assert (row["rows_before"], row["rows_after"], row["rows_changed"]) == (
            expected.num_rows,
            expected.num_rows,
            0,
        )
        assert (
            row["files_before"]
            > row["files_after"]
            == partitions_df.select(spec.partitioning.value).distinct().count()
        )
