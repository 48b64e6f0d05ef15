"""Column expressions for an order's sales channel: in-store or online."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel site name for all physical stores. It must match exactly: "0 " is an online site.
STORE_SITE = "0"


def is_store(site_col: str = "website_name") -> Column:
    """Return whether the site equals ``STORE_SITE``; never null."""
    return F.col(site_col).eqNullSafe(STORE_SITE)


def is_online(site_col: str = "website_name") -> Column:
    """Return the ``is_online`` flag. A null site is treated as online."""
    return (~is_store(site_col)).alias("is_online")
