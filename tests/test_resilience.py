"""Jobs tolerate executor loss because intermediate data is kept in shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.plans import simulate_executor_loss
from tillwise.errors import ConfigurationError
from tillwise.registry import QUERIES
from tillwise.runtime.scratch import get_shared_folder


@pytest.mark.parametrize("name", ["product_pareto"])
def test_job_survives_executor_loss_after_each_write(spark, messy, monkeypatch, name):
    def write_then_lose_executor(writer, path, original_write=DataFrameWriter.parquet):
        original_write(writer, path)
        simulate_executor_loss(spark)

    expected = collect_sorted_rows(QUERIES[name](spark, messy))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executor)
    assert_rows_equal(QUERIES[name](spark, messy), expected)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
