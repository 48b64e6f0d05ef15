"""Test data quality checks beyond comparison with their SQL definitions."""

from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.tables import write_tables
from tillwise.metrics import members, revenue
from tillwise.operators.aggregates import aggregate_revenue, union_by_name
from tillwise.quality import queries
from tillwise.sources.dataset import load


def test_lookalike_labels_map_to_most_frequent_spelling(spark, tmp_path):
    # The misspellings are synthetic test data.
    sites = ["0", "0", "0", "0 ", "０", "00", "web", "web", "WEB", "", None]
    cities = ["Émulm", "Émulm", "E\u0301mulm", "emulm", "Emulme"]
    folder = write_tables(
        tmp_path,
        order_record=[{"website_name": site} for site in sites],
        member_info=[{"city": city} for city in cities],
    )
    expected = [
        ("order_record", "website_name", "0 ", 1, "0"),
        ("order_record", "website_name", "０", 1, "0"),
        ("order_record", "website_name", "WEB", 1, "web"),
        ("member_info", "city", "E\u0301mulm", 1, "Émulm"),
        ("member_info", "city", "emulm", 1, "Émulm"),
    ]
    assert_rows_equal(queries.lookalike_labels(spark, folder), expected)


def test_reconciliation_matches_metric_tables(spark, messy):
    data = load(spark, messy)
    regions_df = revenue.region_revenue(data.orders, data.members)
    overview_df = revenue.revenue_overview(data.orders, data.members)
    total_revenue = F.col("member_revenue") + F.col("not_member_revenue")
    tables = {
        "revenue_overview": overview_df.withColumn("revenue", total_revenue),
        "store_revenue": revenue.store_revenue(data.orders),
        "source_revenue": revenue.source_revenue(data.orders),
        "hourly_revenue": revenue.hourly_revenue(data.orders),
        "region_shipping": regions_df.filter("type = 'shipping'"),
        "region_member": regions_df.filter("type = 'member'"),
        "member_revenue_info": members.member_revenue_info(data.orders, data.members),
    }
    metrics_df = union_by_name(
        df.withColumn("metric", F.lit(name)) for name, df in tables.items()
    )
    expected_df = aggregate_revenue(metrics_df, "date", "metric").filter("revenue <> 0")
    actual_df = queries.metric_reconciliation(spark, data).filter("shown_revenue <> 0")
    assert_rows_equal(
        actual_df.select("date", "metric", "shown_revenue"),
        collect_sorted_rows(expected_df),
    )
