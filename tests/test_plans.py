"""Physical plan checks for performance problems that small datasets would not expose."""

import re

import pytest

from closemark.snapshot import Snapshot
from tests.helpers import get_executed_plan


@pytest.fixture
def snapshot(spark, data_dir):
    return Snapshot(spark, data_dir)


@pytest.mark.parametrize(
    "result", ["quarantine", "clean_trades", "trade_pnl", "positions", "returns"]
)
def test_core_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    snapshot, result
):
    plan = get_executed_plan(getattr(snapshot, result))
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_validation_does_not_shuffle(snapshot):
    assert "hashpartitioning" not in get_executed_plan(snapshot.quarantine)


def test_versions_are_partially_deduplicated_before_single_shuffle(snapshot):
    plan = get_executed_plan(snapshot.clean_trades)
    _, map_side_plan = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .*Partial", map_side_plan)


def test_trade_pnl_scans_trades_once(snapshot):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[trade_id", get_executed_plan(snapshot.trade_pnl)
            )
        )
        == 1
    )


def test_trade_pnl_adds_no_extra_shuffle(snapshot):
    assert get_executed_plan(snapshot.trade_pnl).count("Exchange hashpartitioning") == 1


def test_price_history_join_and_search_share_one_codegen_stage(snapshot, either_scale):
    plan_lines = get_executed_plan(snapshot.trade_pnl).split("Join", 1)[0].splitlines()
    stage_ids = [
        re.search(r"- (\*\(\d+\))?", line)[1]
        for line in plan_lines
        if re.search("close_date|_at#", line)
    ]
    assert stage_ids and set(stage_ids) == {re.search(r"\*\(\d+\)", plan_lines[-1])[0]}


def test_closes_scan_uses_column_pruning_and_predicate_pushdown(snapshot):
    scan = re.search(
        r"FileScan parquet \[(.*?)\].*PushedFilters: \[(.*)",
        get_executed_plan(snapshot.closes),
    )
    assert re.findall(r"(\w+)#", scan[1]) == ["ticker", "date", "close", "_ingested_at"]
    assert "IsNotNull(close)" in scan[2]
