"""Tests for working directories and concurrent job execution."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starmill.threads import run_concurrently
from starmill.workspace import cached, materialize, get_shared_folder


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_small_batch_is_cached_as_one_partition_and_unpersisted(spark):
    with cached(spark.range(100).groupBy(F.col("id") % 50).count()) as batch_df:
        assert batch_df.select(F.spark_partition_id()).distinct().count() == 1
    assert not batch_df.is_cached
    assert (
        spark.conf.get("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        == "false"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_job_waits_for_dependencies(spark):
    completed = []
    jobs = {
        "slow": lambda: completed.append(spark.range(5).count()),
        "next": lambda: list(completed),
    }
    assert run_concurrently(spark, jobs, after={"next": ["slow"]})["next"] == [5]


def test_failure_cancels_pending_jobs(spark):
    completed = []
    jobs = {"broken": lambda: 1 / 0, "next": lambda: completed.append("next")}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, jobs, after={"next": ["broken"]})
    assert not completed
