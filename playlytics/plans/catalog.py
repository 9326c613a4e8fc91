"""Persist and restore a warehouse's catalog entries across jobs, with or without a metastore."""

from pyspark.sql import SparkSession

from playlytics.marts.views import MART_DATABASE, publish_views
from playlytics.sources.warehouse import Warehouse
from playlytics.topics import LISTENS, TOPICS


def publish(warehouse: Warehouse, mart_database: str = MART_DATABASE) -> dict[str, str]:
    """Register the three tables and five views in the catalog, and update the warehouse manifest.

    Returns:
        A mapping from each table and view to its SQL identifier.
    """
    tables = {topic.name: warehouse.table(topic) for topic in TOPICS}
    for table in tables.values():
        table.register()
    views = publish_views(warehouse.spark, tables[LISTENS.name].name, mart_database)
    warehouse.record(mart_database=mart_database)
    return {name: table.name for name, table in tables.items()} | views


def reopen(spark: SparkSession, root: str) -> dict[str, str]:
    """Register the published tables and views of the warehouse at ``root`` in this session.

    The tables include all days loaded by any job. No data is copied or modified.
    """
    warehouse = Warehouse.open(spark, root)
    mart_database = warehouse.manifest.read().get("mart_database")
    if mart_database is None:
        raise FileNotFoundError(f"no warehouse was published in {root}")
    return publish(warehouse, mart_database)


def unpublish(warehouse: Warehouse, identifiers: dict[str, str]) -> None:
    """Drop the given catalog entries but keep the data, so :func:`reopen` can restore them."""
    for name in identifiers.values():
        is_table = name.startswith(f"{warehouse.database}.")
        warehouse.spark.sql(f"DROP {'TABLE' if is_table else 'VIEW'} {name}")
