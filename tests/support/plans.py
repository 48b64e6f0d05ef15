"""Inspect Spark query plans, override session config and simulate executor failures."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_UNSCALABLE_PLAN_PATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python in a task": r"EvalPython|InPandas|InArrow",
    "a window over a whole table": r"\bWindow \[.*\]\n.*(?:Sort .*\n.*)?Exchange SinglePartition",
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_scaling_issues(df: DataFrame) -> list[str]:
    """Detect keyless joins, Python UDFs, unpartitioned windows and broadcast hints in the plan."""
    plan = get_physical_plan(df)
    issues = [
        issue
        for issue, pattern in _UNSCALABLE_PLAN_PATTERNS.items()
        if re.search(pattern, plan)
    ]
    if "strategy=broadcast" in df._jdf.queryExecution().optimizedPlan().toString():
        issues.append("a broadcast of unchecked size")
    return issues


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store = jvm_sc.statusStore()
    records_by_stage = {}
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        num_completed = 0
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            attempts = status_store.stageData(stage_id, False, None, False, None)
            # Long-running sessions evict skipped stages first; these wrote no shuffle records.
            if attempts.nonEmpty():
                attempt = attempts.last()
                records_by_stage[stage_id] = attempt.shuffleWriteRecords()
                num_completed += attempt.status().name() == "COMPLETE"
        assert (
            num_completed >= status_store.job(job_id).numCompletedStages()
        ), "a stage that ran is not counted"
    return sum(records_by_stage.values())


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
