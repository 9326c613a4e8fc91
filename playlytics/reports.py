"""Registry of all dataset queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlytics.analytics import queries as analytics
from playlytics.maintenance import queries as maintenance
from playlytics.marts import queries as marts
from playlytics.models import queries as models
from playlytics.plans import queries as plans
from playlytics.quality import queries as quality
from playlytics.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (streaming, plans, marts, quality, maintenance, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
"""The public functions defined in each package's ``queries`` module."""
