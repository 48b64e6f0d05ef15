"""Tenant jobs that read a folder of Parquet tables and write results to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.channels import STORE_SITE
from tillwise.plans import incremental
from tillwise.plans.refresh import refresh, refresh_tenant
from tillwise.quality.audit import dataset_profile
from tillwise.runtime.scratch import scratch_scope
from tillwise.sinks.folder import FolderSink
from tillwise.sources.dataset import Dataset
from tillwise.sources.readers import FolderSource

SELECT_ORDER_CHANGES = """
    SELECT change_id, order_id, date, source, revenue
    FROM order_change
    WHERE op = :op AND source <> :skip AND revenue >= :minimum
"""
CREATE_SITE_TOTALS = """
    CREATE TABLE site_totals (label STRING, date DATE, revenue DECIMAL(28, 2), orders BIGINT)
    USING parquet
"""
INSERT_SITE_TOTALS = """
    INSERT INTO site_totals
    SELECT :label, date, coalesce(sum(revenue), 0), count(order_id)
    FROM order_record
    WHERE website_name = :site AND date IS NOT NULL
    GROUP BY date
"""
