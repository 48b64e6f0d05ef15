from pyspark.sql import functions as F

from tests.support.plans import settings
from tillwise.llm.lookups import skew_join


def test_skew_join_spreads_hot_key_across_partitions_without_losing_rows(spark):
    skewed_key = F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id"))
    skewed_df = spark.range(40_000).withColumn("key", skewed_key)
    lookup_df = spark.range(1000).select("id", F.col("id").cast("string").alias("name"))
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        joined_df = skew_join(skewed_df, F.col("key"), lookup_df, spread=F.col("id"))
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("name"))
            .collect()
        )
    assert (
        sum(row[1] for row in partition_counts) == 40_000
        and sum(row[2] for row in partition_counts) == 36_100
    )
    assert max(row[1] for row in partition_counts) < 20_000
