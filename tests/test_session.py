"""The shared folder, and running actions side by side."""

import threading
from unittest import mock

import pytest

from closemark.scratch import new_scratch_path, get_scratch_root
from closemark.session import run_in_parallel


def make_fake_session(master: str, checkpoint_dir: str | None):
    """Return a mock SparkSession, since no cluster is available in tests."""
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_configured_directory():
    spark = make_fake_session("yarn", "hdfs://cluster/scratch/")
    assert new_scratch_path(spark, "a").startswith(
        "hdfs://cluster/scratch/closemark-a-"
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session(master, None))


def test_run_in_parallel_waits_for_other_actions_before_raising(spark):
    failed, results = threading.Event(), []

    def fail():
        failed.set()
        raise KeyError

    with pytest.raises(KeyError):
        run_in_parallel(
            spark,
            fail,
            lambda: results.append(failed.wait() and spark.range(3).count()),
        )
    assert results == [3]
