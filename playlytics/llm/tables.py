"""Read corpus tables (Parquet files or directories under one root) and checkpoint intermediates."""

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators.skew import stored_bytes
from playlytics.session import checkpoint


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` without repartitioning."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table whose rows are expensive to process, with enough partitions to use all cores.

    Only tables made up of a few small files are repartitioned, by their first column.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if len(df.inputFiles()) >= cores or stored_bytes(df) >= cores * split_bytes:
        return df
    return df.repartition(cores, df.columns[0])


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete upstream shuffle files to free disk for the next shuffle."""
    checkpointed = checkpoint(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed
