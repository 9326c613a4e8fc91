"""Migrate a warehouse to another location or storage format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from playlytics.session import run_concurrently
from playlytics.sources.files import Location
from playlytics.sources.warehouse import Warehouse
from playlytics.topics import TOPICS, Topic


def migrate(source: Warehouse, target: Warehouse) -> None:
    """Copy all rows from ``source`` to ``target`` and verify them, without modifying ``source``.

    A table is marked complete once verified. An interrupted migration can be resumed, and a rerun
    does not overwrite days loaded into ``target`` after the migration.
    """
    spark = source.spark
    if Location(spark, source.root).uri == Location(spark, target.root).uri:
        raise ValueError("a warehouse cannot be migrated onto itself")
    state_dir = Location(spark, target.root) / "_migrated"
    if not state_dir.exists() and not all(
        target.table(topic).read().isEmpty() for topic in TOPICS
    ):
        raise ValueError(f"{target.root} already holds a warehouse")
    (state_dir / "begun").touch()
    target.record()

    def migrate_table(topic: Topic) -> None:
        source_table = source.table(topic)
        target_table = target.table(topic)
        if unfinished := source_table.journal.unfinished_days():
            raise ValueError(
                f"finish the load of {min(unfinished)} into {source_table.name} first"
            )
        target_table.create_or_replace(source_table.read())
        verify_copy(source_table.read(), target_table.read())
        (state_dir / topic.name).touch()

    pending_topics = [
        topic for topic in TOPICS if not (state_dir / topic.name).exists()
    ]
    run_concurrently(spark, migrate_table, pending_topics)


def verify_copy(source: DataFrame, target: DataFrame) -> None:
    """Raise ``ValueError`` unless both DataFrames contain the same rows, including duplicates.

    Row checksums are summed within each task, so a correct copy is verified without shuffling rows.
    Rows are only compared on a checksum mismatch, to report how many differ.
    """
    signed = source.withColumn("_sign", lit(1)).unionByName(
        target.withColumn("_sign", lit(-1))
    )
    if _checksums_match(signed, source.columns):
        return
    count_diffs = signed.groupBy(*source.columns).agg(F.sum("_sign").alias("_sign"))
    if mismatch_count := count_diffs.filter(col("_sign") != 0).count():
        raise ValueError(
            f"the copy differs from the original in {mismatch_count} distinct rows"
        )


def _checksums_match(signed: DataFrame, columns: Sequence[str]) -> bool:
    """Check whether both sides match on row count and sums of two 64-bit hashes of ``columns``."""
    # xxhash64 skips nulls, so add null flags to detect a value that moved into a null column.
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    hashes = (
        xxhash64(lit(seed), *hash_inputs).cast("decimal(20)") for seed in range(2)
    )
    sign = col("_sign")
    return not any(
        signed.agg(F.sum(sign), *(F.sum(sign * digest) for digest in hashes)).first()
    )
