"""Test that every query with a SQL definition matches it and has a scalable plan."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql
from tests.support.plans import find_scaling_issues
from tillwise.definitions import get_sql_definition
from tillwise.plans import queries as plans
from tillwise.registry import QUERIES, TOPICS, Query, discover_queries

QUERIES_WITH_SQL = {
    name: query
    for name, query in {**QUERIES, **discover_queries(plans)}.items()
    if get_sql_definition(query)
}
# Drill-downs are intermediate steps of the metrics, whose tests cover them on the other datasets.
CASES = [
    (name, dataset)
    for name in QUERIES_WITH_SQL
    for dataset in (
        ["messy"] if name in TOPICS["drilldown"] else ["sample", "messy", "empty"]
    )
]


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def check_query(query: Query, folder: str) -> None:
        assert_matches_sql(query(spark, folder), get_sql_definition(query), folder)

    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (name, dataset): pool.submit(
            check_query, QUERIES_WITH_SQL[name], request.getfixturevalue(dataset)
        )
        for name, dataset in (item.callspec.params["case"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_definition(comparisons, case):
    comparisons[case].result()


def test_plan_check_detects_scaling_issues(spark):
    df = spark.range(10)
    assert find_scaling_issues(df.groupBy("id").count()) == []
    assert find_scaling_issues(df.join(df.toDF("other"), F.col("id") < F.col("other")))
    assert find_scaling_issues(df.select(F.rank().over(Window.orderBy("id"))))
    assert find_scaling_issues(df.join(df.hint("broadcast"), "id"))
