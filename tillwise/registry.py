"""Registry of all queries that run on a tenant's tables, keyed by topic and name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise.drilldown import inputs, members, products, revenue
from tillwise.metrics import queries as metrics
from tillwise.mining import queries as mining
from tillwise.models import queries as models
from tillwise.quality import queries as quality
from tillwise.reports import queries as reports
from tillwise.sketches import queries as sketches

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


TOPICS = {
    "metrics": discover_queries(metrics),
    "quality": discover_queries(quality),
    "reports": discover_queries(reports),
    "mining": discover_queries(mining),
    "sketches": discover_queries(sketches),
    "models": discover_queries(models),
    "drilldown": discover_queries(inputs, revenue, members, products),
}
QUERIES = {
    name: query for queries in TOPICS.values() for name, query in queries.items()
}
