"""K-means segmentation of purchasing members."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.channels import is_store
from tillwise.functions.money import sum_or_zero
from tillwise.operators.aggregates import get_latest_date
from tillwise.operators.filters import filter_identified_member_orders
from tillwise.runtime.scratch import materialize

_SPEND_FEATURE_INDEX = 2


def member_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster members on standardized recency, frequency, spend and online share.

    Counts and amounts are log-transformed so that a few outliers don't each form a segment.
    Segments are numbered in ascending order of spend.
    """
    member_stats = materialize(
        filter_identified_member_orders(orders)
        .groupBy("member_id")
        .agg(
            F.max("date").alias("date"),
            F.count("*").alias("order_rows"),
            sum_or_zero("revenue").alias("revenue"),
            F.avg((~is_store()).cast("double")).alias("online_share"),
        )
    )
    recency = F.datediff(get_latest_date(member_stats), "date").alias("recency_days")
    members = member_stats.select(
        "member_id", recency, "order_rows", "revenue", "online_share"
    )
    if members.isEmpty():
        return members.withColumn("segment", F.lit(0))
    log_spend = F.log1p(F.greatest("revenue", F.lit(0)))
    features = F.array("recency_days", F.log1p("order_rows"), log_spend, "online_share")
    vectorized = members.withColumn("point", array_to_vector(features))
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    scaled = scaler.fit(vectorized).transform(vectorized)
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(scaled)
    cluster_spends = [
        (center[_SPEND_FEATURE_INDEX], i)
        for i, center in enumerate(model.clusterCenters())
    ]
    segment_ids = F.lit(
        [sorted(cluster_spends).index(cluster) for cluster in cluster_spends]
    )
    return model.transform(scaled).select(
        *members.columns, F.get(segment_ids, "prediction").alias("segment")
    )
