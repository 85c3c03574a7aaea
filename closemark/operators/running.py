"""Running totals, row numbers and related window aggregates over ordered groups of any size.

A plain window processes a whole group in one task. To handle skew, oversized groups are first range-partitioned
into blocks of consecutive rows. The window runs within each block, and its result is combined with a carry-over
from the other blocks, computed from a summary with one row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closemark.operators.lookup import null_safe_join
from closemark.operators.skew import find_hot_keys
from closemark.scratch import materialize
from closemark.session import SHUFFLE_PARTITIONS

BLOCK_COLUMN = "_block"

# A function with the same signature as with_running_aggregates_in_blocks.
AddRunningFn = Callable[..., DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows in a group, excluding the current row.

    ``fold`` aggregates values within a window, ``summarize`` aggregates a block's (value, position) pairs
    in any order, and ``combine`` merges the within-block result with the carry-over from other blocks.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def frame(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Sum the preceding rows; 0 for the first row of a group."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda values, _: F.sum(values),
        combine=lambda within_block, carry: F.coalesce(within_block, F.lit(0))
        + F.coalesce(carry, F.lit(0)),
    )


def sum_after(value: Column) -> RunningAggregate:
    """Sum the following rows; 0 for the last row of a group."""
    return replace(sum_before(value), looks_ahead=True)


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value from the preceding rows."""
    return RunningAggregate(
        value,
        fold=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, position: F.max_by(
            values, F.when(values.isNotNull(), position)
        ),
        combine=F.coalesce,
    )


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum value over the following rows."""
    return RunningAggregate(
        value,
        fold=F.min,
        summarize=lambda values, _: F.min(values),
        combine=F.least,
        looks_ahead=True,
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and sorted by ``order``, which must be unique within a group.

    The sort is ascending with nulls first. Null keys are grouped like any other value.
    """
    return with_running_aggregates_in_blocks(rows, keys, order, **columns).drop(
        BLOCK_COLUMN
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number per group. With no keys, rows are numbered globally."""
    if not keys:
        return _with_global_row_number(rows, order, output_col)
    numbered_df = with_running_aggregates(
        rows, keys, order, **{output_col: sum_before(F.lit(1))}
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + 1)


def with_running_aggregates_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but keep ``BLOCK_COLUMN``, which ascends with each group's sort order."""
    return apply_per_group(
        rows, keys, lambda df, add_running: add_running(df, keys, order, **columns)
    )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, AddRunningFn], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that computes one or more running aggregates within groups of ``keys``.

    The transform receives complete groups and a function that adds running aggregates. It may split each group
    into a few subgroups, e.g. by side. Skew is detected once, and non-skewed groups are shuffled once.
    """
    rows = materialize(rows)
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return transform(rows.repartition(*keys), _add_running_unskewed)
    unskewed_df = transform(
        rows.filter(~hot_keys.matches).repartition(*keys), _add_running_unskewed
    )
    return unskewed_df.unionByName(
        transform(rows.filter(hot_keys.matches), _add_running_skewed)
    )


def _add_running_unskewed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    single_block_df = rows.withColumns(
        {BLOCK_COLUMN: F.lit(0), **{name: F.lit(None) for name in columns}}
    )
    return _aggregate_within_blocks(single_block_df, keys, order, columns)


def _add_running_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    return _aggregate_within_blocks(
        _split_into_blocks(rows, keys, order, columns), keys, order, columns
    )


def _aggregate_within_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    def build_running_column(name: str, aggregate: RunningAggregate) -> Column:
        within_block = aggregate.fold(aggregate.value).over(
            aggregate.frame([*keys, BLOCK_COLUMN], order)
        )
        return aggregate.combine(within_block, F.col(name))

    return blocks_df.withColumns(
        {
            name: build_running_column(name, aggregate)
            for name, aggregate in columns.items()
        }
    )


def _split_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Assign each row a block ID and initialize each aggregate column with the carry-over from other blocks."""
    # Range boundaries are sampled, so materialize the blocks to keep them consistent across both uses.
    partitioned_df = rows.repartitionByRange(
        SHUFFLE_PARTITIONS.of(rows.sparkSession), *keys, *order
    )
    blocks_df = materialize(
        partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )
    summary_df = blocks_df.groupBy(*keys, BLOCK_COLUMN).agg(
        *(
            aggregate.summarize(aggregate.value, F.struct(*order)).alias(name)
            for name, aggregate in columns.items()
        )
    )
    carry_df = summary_df.withColumns(
        {
            name: aggregate.fold(F.col(name)).over(
                aggregate.frame(keys, [BLOCK_COLUMN])
            )
            for name, aggregate in columns.items()
        }
    )
    # Safe to broadcast: a few rows per hot key plus one per range boundary, both bounded by the shuffle partition count.
    return null_safe_join(blocks_df, F.broadcast(carry_df), [*keys, BLOCK_COLUMN])


def _with_global_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global row number without a window, using the sorted partitions as blocks."""
    # monotonically_increasing_id stores the partition ID in the upper bits and the row index in the lower 33.
    local_row_number = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    blocks_df = materialize(
        rows.orderBy(*order).withColumns(
            {BLOCK_COLUMN: F.spark_partition_id(), output_col: local_row_number}
        )
    )
    block_sizes = dict(blocks_df.groupBy(BLOCK_COLUMN).count().collect())
    offsets = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
            initial=0,
        )
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return blocks_df.withColumn(
        output_col, F.col(output_col) + F.get(offset_array, BLOCK_COLUMN)
    ).drop(BLOCK_COLUMN)
