"""Tests for the shared checkpoint directory and concurrent actions."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ledgerloom import session
from ledgerloom.operators.counting import materialize_counted


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.new_workspace(spark, "job").startswith(f"{checkpoint_dir}/job-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert (
        b"ReliableCheckpointRDD"
        in session.materialize(spark.range(3)).rdd.toDebugString()
    )


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_materialize_counted_returns_dataframe_and_matching_row_count(spark):
    df, even_count = materialize_counted(spark.range(9), col("id") % 2 == 0)
    assert (df.count(), even_count) == (9, 5)
    assert materialize_counted(spark.range(9).limit(0))[1] == 0


def test_all_actions_finish_before_an_error_is_raised(spark):
    results = []
    actions = [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, actions)
    assert results == [3]
