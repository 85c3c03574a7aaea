"""Tests that a batch of many archives is processed in parallel tasks."""

from unittest import mock

from closemark.sources import archives
from tests.builders import make_bulk_csv, zipped


def test_zip_directories_are_read_with_one_task_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    for number in range(4 * num_cores):
        (tmp_path / f"{number}.zip").write_bytes(
            zipped({"s.txt": make_bulk_csv(f"S{number}", {5: 1})})
        )
    original_plan_runs = archives._plan_runs
    task_count = spark.sparkContext.accumulator(0)

    def count_and_plan(*args):
        task_count.add(1)
        return original_plan_runs(*args)

    with mock.patch.object(archives, "_plan_runs", count_and_plan):
        bars_df, _ = archives.extract_archives(
            archives.list_archives(spark, str(tmp_path))
        )
    assert task_count.value == num_cores and bars_df.count() == 4 * num_cores
