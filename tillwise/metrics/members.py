"""Member metrics: buyer demographics, order intervals and daily activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.lists import EMPTY_LIST
from tillwise.functions.members import (
    NEW_MEMBER_DAYS,
    age_band,
    age_on,
    days_since_registration,
    is_new_member,
)
from tillwise.metrics.revenue import (
    SITE_DAY_KEYS,
    aggregate_member_days,
    aggregate_member_site_days,
)
from tillwise.operators.aggregates import (
    union_and_sum,
    count_copies,
    summed_order_measures,
)
from tillwise.operators.expansion import repeat_rows
from tillwise.operators.filters import drop_nulls, member_orders
from tillwise.operators.rosters import build_id_lists
from tillwise.operators.windows import previous_date

DEMOGRAPHICS = ["gender", "age_group", "is_new_member"]


def member_revenue_info(
    orders: DataFrame,
    members: DataFrame,
    new_member_days: int = NEW_MEMBER_DAYS,
    site_days: DataFrame | None = None,
) -> DataFrame:
    """Aggregate daily spend per member and channel, with gender, age band and new-member status.

    Demographics are as of the order date. Buyers without a profile or gender are excluded, and
    unknown ages are grouped under a null age band.
    """
    return with_demographics(
        aggregate_member_days(orders, site_days), members, new_member_days
    )


def with_demographics(
    member_days: DataFrame, members: DataFrame, new_member_days: int = NEW_MEMBER_DAYS
) -> DataFrame:
    """Build `member_revenue_info` from the output of `aggregate_member_days`."""
    return (
        drop_nulls(with_profile(member_days, members), "gender")
        .withColumn("age_group", age_band(age_on()))
        .withColumn(
            "is_new_member", is_new_member(days_since_registration(), new_member_days)
        )
        .groupBy("date", "is_online", "member_id", *DEMOGRAPHICS)
        .agg(*summed_order_measures(F.col("copies")))
    )


def with_profile(df: DataFrame, members: DataFrame) -> DataFrame:
    """Left-join each row to its member's distinct profiles, with duplicate counts in ``copies``."""
    registrations = members.withColumnRenamed("date", "register_date")
    profiles = count_copies(
        registrations, "member_id", "gender", "birth_date", "register_date"
    )
    return df.join(profiles, "member_id", "left")


def member_order_interval(
    orders: DataFrame, site_days: DataFrame | None = None
) -> DataFrame:
    """Compute the days between each member order and the previous one, overall and per site.

    Only a member's first order per day and site can have a nonzero interval, so the windows run on
    daily aggregates in `compute_order_day_gaps`, which are then expanded to one row per order.
    """
    is_first = F.col("position") == 0
    overall_interval = F.when(is_first, F.datediff("date", "previous_date")).otherwise(
        0
    )
    site_interval = F.when(
        is_first, F.datediff("date", "previous_site_date")
    ).otherwise(0)
    gaps = compute_order_day_gaps(orders, site_days)
    is_single_order = F.col("order_rows") == 1
    single_orders = gaps.filter(is_single_order).withColumn("position", F.lit(0))
    expanded_orders = repeat_rows(
        gaps.filter(~is_single_order), "order_rows", "position"
    )
    return single_orders.unionByName(expanded_orders).select(
        *SITE_DAY_KEYS,
        "member_id",
        F.when(_has_member_and_date(), overall_interval).alias("interval_all"),
        F.when(_has_member_date_and_site(), site_interval).alias("interval"),
    )


def compute_order_day_gaps(
    orders: DataFrame, site_days: DataFrame | None = None
) -> DataFrame:
    """Return ``order_rows`` and the previous overall and site order dates per member, day and site.

    A member's same-day orders are sorted by order id, then by site. Rows with a null key are
    retained and have no previous order.
    """
    member_site_days = (
        aggregate_member_site_days(orders, with_measures=False)
        if site_days is None
        else site_days
    )
    member_window = Window.partitionBy("member_id").orderBy(
        *map(F.asc_nulls_last, ["date", "first_order", "website_name"])
    )
    previous_site_date = previous_date("member_id", "website_name")
    return member_site_days.select(
        "member_id",
        *SITE_DAY_KEYS,
        "order_rows",
        F.when(_has_member_and_date(), F.lag("date").over(member_window)).alias(
            "previous_date"
        ),
        F.when(_has_member_date_and_site(), previous_site_date).alias(
            "previous_site_date"
        ),
    )


def daily_members(
    orders: DataFrame, members: DataFrame, overview: DataFrame
) -> DataFrame:
    """Return text lists of registrants and buyers for each day and site in the revenue overview.

    A buyer is listed once per order. Each list is a single value, which Spark limits to 2 GB;
    `daily_member_activity` returns the same data as rows, without that limit.
    """
    list_columns = {"registered_members": "registrations", "consumed_members": "orders"}
    buyers = orders.select("member_id", "date")
    id_lists = build_id_lists(
        daily_member_activity(orders, members),
        SITE_DAY_KEYS,
        "member_id",
        list_columns,
        buyers,
    )
    return overview.join(id_lists, SITE_DAY_KEYS, "left").select(
        *SITE_DAY_KEYS,
        "member_count",
        *(F.coalesce(name, F.lit(EMPTY_LIST)).alias(name) for name in list_columns),
    )


def daily_member_activity(orders: DataFrame, members: DataFrame) -> DataFrame:
    """Count ``registrations`` and member ``orders`` per day, site and member."""
    keys = [*SITE_DAY_KEYS, "member_id"]
    registrations = drop_nulls(members, *keys).select(
        *keys, F.lit(1).alias("registrations")
    )
    purchases = drop_nulls(member_orders(orders), *keys).select(
        *keys, F.lit(1).alias("orders")
    )
    return union_and_sum([registrations, purchases], keys)


def _has_member_and_date() -> Column:
    return F.col("member_id").isNotNull() & F.col("date").isNotNull()


def _has_member_date_and_site() -> Column:
    return _has_member_and_date() & F.col("website_name").isNotNull()
