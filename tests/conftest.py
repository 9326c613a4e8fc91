"""Shared Spark session and dataset fixtures."""

import os
import threading
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from playlytics.operators.skew import MIN_HOT_ROWS_SETTING
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session with a time zone far from UTC and a low hot-key threshold."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        MIN_HOT_ROWS_SETTING: "100",
    }
    conf = SparkConf().setMaster("local[*]").setAll(list(settings.items()))
    session = SparkSession.builder.config(conf=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder with the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual(data_root: Path) -> str:
    """The baseline dataset: typical traffic with some dirty data."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root: Path) -> str:
    """A dataset with enough accounts for model evaluation."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile(usual: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The baseline dataset with injected nulls, hot keys and heavy duplication."""
    return datasets.write_variant(
        usual, tmp_path_factory.mktemp("hostile"), datasets.hostile
    )


@pytest.fixture(scope="session")
def empty(usual: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset whose tables have no rows."""
    return datasets.write_variant(
        usual, tmp_path_factory.mktemp("empty"), lambda rows: []
    )


@pytest.fixture
def losing_executors(spark) -> Iterator[None]:
    """Simulate executor loss by removing shuffle output and cached blocks twice a second."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss() -> None:
        # Limit the number of failures so that jobs can finish even on a slow machine.
        for _ in range(12):
            if stop_event.wait(0.5):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
