"""Registry of streaming jobs and the tenant source tables that each one reads."""

from collections.abc import Callable

from tillwise.sources.streams import StreamingDataset
from tillwise.streaming import matching, members, products, revenue
from tillwise.streaming.live import PartitionLayout, LiveTable

Job = Callable[[StreamingDataset, PartitionLayout], LiveTable]

JOBS: dict[str, Job] = {
    "revenue_overview": lambda dataset, _: revenue.revenue_overview(
        dataset.orders(), dataset.members()
    ),
    "hourly_revenue": lambda dataset, layout: revenue.hourly_revenue(
        dataset.orders(), layout
    ),
    "store_revenue": lambda dataset, layout: revenue.store_revenue(
        dataset.orders(arrival=True), layout
    ),
    "member_order_days": lambda dataset, layout: members.member_order_days(
        dataset.orders(), layout
    ),
    "member_visits": lambda dataset, layout: members.member_visits(
        dataset.orders(), layout
    ),
    "member_profiles": lambda dataset, layout: members.member_profiles(
        dataset.fixed.table("member_info"), dataset.table("member_change"), layout
    ),
    "item_sales": lambda dataset, layout: products.item_sales(
        dataset.lines(), dataset.fixed.catalog, dataset.fixed.items, layout
    ),
    "product_pairs": lambda dataset, layout: products.product_pairs(
        dataset.lines(), layout
    ),
    "source_sales": lambda dataset, layout: matching.source_sales(
        dataset.orders(arrival=True), dataset.lines(arrival=True), layout
    ),
}
