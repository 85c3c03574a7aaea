"""Tests for running aggregates over ordered groups, checked against plain Python loops."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from closemark.operators.running import (
    BLOCK_COLUMN,
    last_before,
    min_after,
    sum_before,
    with_row_number,
    with_running_aggregates,
    with_running_aggregates_in_blocks,
)
from tests.builders import frame
from tests.helpers import assert_same_rows, collect_rows

SCHEMA = "key string, position int, value bigint"


@pytest.fixture
def rows():
    """Return skewed rows: a hot null key, a hot key with long runs of null values, and many small groups."""
    rng = random.Random(3)
    keys = [None] * 200 + ["sparse"] * 150 + [f"k{i % 60}" for i in range(150)]
    null_rates = {"sparse": 0.97}
    return [
        (
            key,
            position,
            None if rng.random() < null_rates.get(key, 0.2) else rng.randint(-9, 9),
        )
        for key, position in zip(keys, rng.sample(range(1000), len(keys)))
    ]


def test_running_aggregates_match_python_reference(spark, either_scale, rows):
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        for index, row in enumerate(group):
            preceding, following = (
                [r[2] for r in window if r[2] is not None]
                for window in (group[:index], group[index + 1 :])
            )
            expected.append(
                (
                    *row,
                    sum(preceding),
                    preceding[-1] if preceding else None,
                    min(following, default=None),
                )
            )

    value = F.col("value")
    aggregates = dict(
        total=sum_before(value), last=last_before(value), least=min_after(value)
    )
    assert_same_rows(
        with_running_aggregates(
            frame(spark, SCHEMA, rows), ["key"], ["position"], **aggregates
        ),
        expected,
    )


def test_skewed_groups_are_split_into_small_blocks(spark, as_if_huge, rows):
    result = with_running_aggregates_in_blocks(
        frame(spark, SCHEMA, rows), ["key"], ["position"], n=sum_before(F.lit(1))
    )
    assert (
        max(
            size
            for *_, size in collect_rows(result.groupBy("key", BLOCK_COLUMN).count())
        )
        < 70
    )


def test_global_row_number_orders_nulls_first(spark, either_scale, rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    numbered = with_row_number(
        frame(spark, SCHEMA, rows), [], ["key", "position"], "number"
    )
    assert_same_rows(
        numbered, [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    )


def test_row_number_handles_empty_input(spark, either_scale):
    assert with_row_number(
        frame(spark, SCHEMA, []), ["key"], ["position"], "number"
    ).isEmpty()
