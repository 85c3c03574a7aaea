"""Fault injection and review sampling tests: sample sizes, uniformity and independence from partitioning."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closemark.layers import silver
from closemark.layers.bronze import TICKET_COLUMNS
from closemark.operators import sampling
from closemark.quality import faults, quarantine, queries
from closemark.snapshot import Snapshot
from tests.builders import raw_trades, ticket
from tests.helpers import (
    assert_same_rows,
    collect_records,
    collect_rows,
    run_reference_sql,
)


def assert_near_share(hits, trials, rate):
    assert abs(hits - trials * rate) <= 5 * math.sqrt(trials * rate * (1 - rate)) + 1


def split_injected(df):
    rows = collect_rows(df)
    return (
        [row[:-1] for row in rows if row[-1] is injected] for injected in (False, True)
    )


def test_fields_are_corrupted_independently_at_configured_rates(spark):
    count = 20_000
    rows = collect_records(
        faults.inject_faults(raw_trades(spark, [ticket(f"T{i}") for i in range(count)]))
    )
    expected_rates = [
        (lambda row: row["trade_id"] is None, 0.10),
        (lambda row: row["trade_id"] == "", 0.045),
        (lambda row: row["trade_id"] == row["source_trade_id"], 0.855),
        (lambda row: row["version"] is None, 0.05),
        (lambda row: row["symbol"] == "ZZZZ.US", 0.05),
        (lambda row: row["side"] is None, 0.25),
        (lambda row: row["side"] == "garbage", 0.25),
        (lambda row: row["qty"] in ("abc", "ten", " "), 0.05),
        (lambda row: row["qty"] in ("0", "-50", "-1"), 0.05),
        (lambda row: row["price"] in ("$50", "n/a", "--"), 0.05),
        (
            lambda row: bool(
                re.fullmatch(r"-\d\d?\.\d\d|0\.00|-100\.00", row["price"])
            ),
            0.05,
        ),
        (lambda row: row["trade_ts"] in ("not-a-date", "2026-13-40", ""), 0.05),
        (lambda row: row["side"] is None and row["trade_id"] is None, 0.025),
        (lambda row: row["book"] == "A", 1),
    ]
    for predicate, rate in expected_rates:
        assert_near_share(sum(map(predicate, rows)), count, rate)


def test_fault_injection_uses_latest_valid_raw_row_of_each_clean_trade(spark, odd_dir):
    clean_trades = run_reference_sql(odd_dir, "silver_trades_clean").select(
        ["trade_id", "book"]
    )
    assert_same_rows(
        queries.inject_faults(spark, odd_dir).select("source_trade_id", "book"),
        clean_trades,
    )
    latest_versions = silver.get_latest_valid_versions(
        Snapshot(spark, odd_dir).checked_trades
    )
    assert_same_rows(
        faults.inject_faults(latest_versions, faults={}),
        latest_versions.select("trade_id", *TICKET_COLUMNS),
    )


def test_corrections_are_sampled_without_replacement(spark, any_dir):
    def get_unchanged_fields(row):
        return row[0], row[2], row[3], row[6], row[7]

    originals, injected = split_injected(queries.inject_corrections(spark, any_dir))
    assert_same_rows(
        originals, Snapshot(spark, any_dir).raw_trades.select(*TICKET_COLUMNS)
    )
    eligible = Counter(
        get_unchanged_fields(row) for row in originals if row[0] and row[1] == 1
    )
    v2_counts, v3_counts = (
        Counter(get_unchanged_fields(row) for row in injected if row[1] == version)
        for version in (2, 3)
    )
    assert (v2_counts.total(), v3_counts.total()) == (
        len(originals) * 15 // 180,
        v2_counts.total() // 5,
    )
    assert (
        v2_counts.total() + v3_counts.total() == len(injected)
        and v3_counts <= v2_counts <= eligible
    )
    assert all(
        1 <= int(row[4]) <= 5000 and 50 <= float(row[5]) <= 500 and row[5][-3] == "."
        for row in injected
    )


def test_duplicates_are_exact_copies_of_rows_with_an_id(spark, any_dir):
    originals, injected = split_injected(queries.inject_duplicates(spark, any_dir))
    assert_same_rows(
        originals, Snapshot(spark, any_dir).raw_trades.select(*TICKET_COLUMNS)
    )
    assert len(set(injected)) < len(injected) == len(originals) * 20 // 180
    assert set(injected) <= {row for row in originals if row[0]}


@pytest.mark.parametrize(("eligible", "corrections", "copies"), [(0, 0, 0), (2, 2, 11)])
def test_injection_counts_with_few_eligible_rows(spark, eligible, corrections, copies):
    tickets = raw_trades(spark, [ticket(None)] * 100 + [ticket()] * eligible)
    assert faults.inject_corrections(tickets).filter("injected").count() == corrections
    assert faults.inject_duplicates(tickets).filter("injected").count() == copies


def test_review_sample_contains_up_to_twenty_quarantined_rows_per_reason(
    spark, any_dir
):
    columns = ["rejection_reason", *TICKET_COLUMNS]
    rejected = collect_rows(
        run_reference_sql(any_dir, "silver_trades_quarantine").select(columns)
    )
    sample = queries.quarantine_review_sample(spark, any_dir).toArrow()
    assert Counter(collect_rows(sample.select(columns))) <= Counter(rejected)
    reason_counts = Counter(row[0] for row in rejected)
    expected = [
        (reason, i + 1, count)
        for reason, count in reason_counts.items()
        for i in range(min(count, 20))
    ]
    assert_same_rows(
        sample.select(["rejection_reason", "draw_no", "reason_rows"]), expected
    )


@pytest.mark.parametrize(
    "draw",
    [
        faults.inject_faults,
        faults.inject_corrections,
        faults.inject_duplicates,
        quarantine.review_sample,
    ],
)
def test_sampling_depends_on_seed_but_not_on_partitioning(
    spark, odd_dir, request, draw
):
    quarantine_df = Snapshot(spark, odd_dir).quarantine
    baseline = Counter(collect_rows(draw(quarantine_df)))
    assert baseline != Counter(collect_rows(draw(quarantine_df, seed=7)))
    request.getfixturevalue("as_if_huge")
    assert baseline == Counter(
        collect_rows(
            draw(quarantine_df.repartition(5).sortWithinPartitions(F.desc("price")))
        )
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: sampling.with_random_row_number(df, 1, "place").filter(
            "place <= 1000"
        ),
        lambda df: sampling.sample_with_replacement(df, 1000, 1),
        lambda df: sampling.sample_per_group(df, ["grp"], 5, 1, "place"),
    ],
    ids=["without replacement", "with replacement", "per group"],
)
def test_duplicate_rows_are_sampled_in_proportion_to_their_count(spark, draw):
    df = spark.range(6000).selectExpr(
        "id % 200 AS grp", "if(id < 2000, NULL, id) AS value"
    )
    sample = collect_records(draw(df))
    assert len(sample) == 1000
    assert_near_share(sum(row["value"] is None for row in sample), 1000, 1 / 3)


def test_random_row_numbers_are_unique_across_many_duplicates(spark):
    numbered = sampling.with_random_row_number(
        spark.range(250_001).selectExpr("'same' AS value"), 1, "place"
    )
    assert collect_rows(
        numbered.selectExpr("count(*)", "count(DISTINCT place)", "max(place)")
    ) == [(250_001,) * 3]
