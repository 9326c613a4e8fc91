"""Data quality reports for a dataset."""

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators.combine import union_topics
from playlytics.quality import names, tables
from playlytics.sources.dataset import Dataset
from playlytics.topics import LISTENS, PAGE_VIEWS


def stage_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values per topic, staged day and field."""
    dataset = Dataset(spark, data_dir)
    return union_topics(lambda topic: tables.stage_completeness(dataset.staged(topic)))


def core_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid keys, duplicate events and invalid durations per day in warehouse listens."""
    return tables.listen_audit(Dataset(spark, data_dir).core(LISTENS))


def listen_page_view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged listens with ``Play`` page views, counting daily matches and mismatches."""
    dataset = Dataset(spark, data_dir)
    return tables.play_reconciliation(
        dataset.staged(LISTENS), dataset.staged(PAGE_VIEWS)
    )


def artist_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map artist names that differ only in case, spacing or Unicode form to a canonical name."""
    return names.artist_spelling_variants(Dataset(spark, data_dir).core(LISTENS))


def username_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames shared by multiple accounts, which the users mart counts as one listener."""
    return names.username_collisions(Dataset(spark, data_dir).staged(LISTENS))
