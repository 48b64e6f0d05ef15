"""Fault-tolerance tests: operators must not depend on state stored only on an executor."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import value_counts
from tests.support.plans import simulate_executor_loss
from tillwise.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.source_mix, queries.archived_pages, queries.near_duplicate_classes],
)
def test_operator_tolerates_executor_loss_after_every_write(
    spark, tiny, monkeypatch, query
):
    def write_then_lose_executor(writer, path, original_write=DataFrameWriter.parquet):
        original_write(writer, path)
        simulate_executor_loss(spark)

    expected = value_counts(query(spark, tiny))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose_executor)
    assert value_counts(query(spark, tiny)) == expected
