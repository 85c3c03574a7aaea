import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from closemark.llm import queries
from closemark.llm.sharding import Permutation, shard_rows, write_shards
from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, with_clashing_columns


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_invertible(size):
    permutation = Permutation(size, seed=3)
    positions = permutation.position_of(np.arange(size))
    assert (
        sorted(positions)
        == permutation.number_at(positions).tolist()
        == list(range(size))
    )


def test_permutation_handles_large_ranges_without_lookup_table():
    permutation = Permutation(10**15)
    indices = np.array([0, 10**15 - 1])
    assert (permutation.number_at(permutation.position_of(indices)) == indices).all()
    with pytest.raises(ValueError):
        permutation.position_of(indices + 1)


def test_positions_are_uncorrelated_with_indices_neighbours_and_other_seeds():
    indices = np.arange(20_000)
    positions, other_positions = (
        Permutation(len(indices), seed).position_of(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([positions, indices, np.roll(positions, 1), other_positions])[
                0, 1:
            ]
        ).max()
        < 0.03
    )


def test_sample_shard_assignments_match_permutation(spark, data_dir, documents):
    positions = (
        Permutation(len(documents)).position_of(np.arange(len(documents))).tolist()
    )
    expected = [
        (
            doc_id,
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
            "rows",
            position % 40,
            position // 40,
            None,
            index,
        )
        for index, ((doc_id, text), position) in enumerate(
            zip(sorted(documents), positions)
        )
    ]
    assert_same_rows(queries.document_shards(spark, data_dir), expected)


def test_sharding_edge_case_rows_is_independent_of_partitioning(spark, either_scale):
    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (1, "x" * 1_000_000),
        (2, "tie"),
        *[(2, "copy")] * 20,
    ]
    baseline, repartitioned = (
        shard_rows(
            with_clashing_columns(frame(spark, input_rows).repartition(n_partitions)), 4
        )
        for input_rows, n_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert_same_rows(baseline, repartitioned)
    assert_same_rows(
        baseline.select("doc_id", "text", "key"), [(*row, "extra") for row in rows]
    )
    assert sorted(collect_rows(baseline.select("slot", "shard"))) == [
        divmod(position, 4) for position in range(len(rows))
    ]


def test_sharding_sorts_only_keys(spark, data_dir):
    plan = get_executed_plan(queries.document_shards(spark, data_dir))
    assert "partitioning" not in plan and plan.count("ArrowEvalPython") == 1


def test_slots_are_written_to_expected_file_and_row_offset(spark, tmp_path):
    write_shards(
        shard_rows(frame(spark, [(n, str(n)) for n in range(31)]), 3),
        str(tmp_path / "shards"),
        4,
    )
    for position, index in enumerate(Permutation(31).number_at(np.arange(31))):
        slot, shard = divmod(position, 3)
        (file,) = (tmp_path / "shards" / f"shard={shard}" / f"file={slot // 4}").glob(
            "*.parquet"
        )
        assert pq.read_table(file)["text"][slot % 4].as_py() == str(index)


def test_empty_input(spark):
    assert shard_rows(frame(spark, []), 3).collect() == []
