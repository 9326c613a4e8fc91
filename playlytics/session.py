"""Spark session setup and shared scratch storage for intermediate results."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from playlytics.sources.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_PACKAGE_ARCHIVE = "playlytics-sources.zip"
_SHIPPING = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(app_name: str) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playlytics-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = Location(spark, shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.make_temporary_folder()
    return folder.path


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it even if it is not installed."""
    pkg_dir = Path(__file__).parent
    with _SHIPPING:
        is_shipped = any(
            name.endswith(_PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
        )
        # If the package is not a directory, it is in an archive that spark-submit already shipped.
        if is_shipped or not pkg_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in pkg_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(pkg_dir.parent).as_posix(), source.read_bytes()
                )
        folder = Location(spark, scratch_folder(spark, "code"))
        spark.sparkContext.addPyFile(
            folder.publish(_PACKAGE_ARCHIVE, buffer.getvalue()).uri
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` over the checkpointed data."""
    checkpointed_df = checkpoint(rows)
    metrics_df = checkpointed_df.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return checkpointed_df, metrics_df.first().asDict()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool and return the results in input order.

    A failure does not interrupt the other jobs. Once all have finished, any failures are raised
    together as an ``ExceptionGroup``.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    failures = [
        future.exception() for future in futures if future.exception() is not None
    ]
    if failures:
        raise ExceptionGroup(f"{len(failures)} of {len(futures)} jobs failed", failures)
    return [future.result() for future in futures]
