"""End-to-end pipeline from the broker to the marts, run as one bounded job."""

import datetime as dt
from collections.abc import Sequence

from playlytics.marts.views import MART_DATABASE, publish_views
from playlytics.plans.load import Loader
from playlytics.session import run_concurrently
from playlytics.sources.broker import MessageSource
from playlytics.sources.stage import Stage
from playlytics.sources.warehouse import Warehouse
from playlytics.streaming.ingest import ingest
from playlytics.streaming.runner import DRAIN
from playlytics.topics import LISTENS, TOPICS, Topic


def run_flow(
    source: MessageSource,
    stage: Stage,
    warehouse: Warehouse,
    start_date: dt.date,
    end_date: dt.date,
    topics: Sequence[Topic] = TOPICS,
    mart_database: str = MART_DATABASE,
) -> dict[str, str]:
    """Ingest ``source`` into the stage, load the inclusive date range and publish the marts.

    Checkpoints and the high-water mark check make reruns idempotent.

    Returns:
        A mapping from each mart to its SQL identifier.
    """
    spark = warehouse.spark
    ingest(source, stage, topics, DRAIN)
    listen_table = warehouse.table(LISTENS)
    listen_table.register()
    loader = Loader(stage.read, warehouse)
    run_concurrently(
        spark, lambda topic: loader.catch_up(topic, end_date, start_date), topics
    )
    return publish_views(spark, listen_table.name, mart_database)
