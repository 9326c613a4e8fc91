"""Folders of columnar files with a known schema, usually partitioned by day."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from playlytics.sources.files import Location
from playlytics.sources.literals import empty_dataframe

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
"""Spark's placeholder for a null partition value in a folder name."""

STREAM_LOG = "_spark_metadata"
"""The metadata log folder where a streaming file sink records its committed files."""

_FILE_METADATA_SCHEMA = "struct<file_path: string, file_size: long, row_index: long>"

Partition = Row | Mapping[str, object]
"""Partition values, keyed by column name."""


class TableFolder:
    """A table stored as a folder of files, Parquet by default. Assumes one writer at a time.

    Rows are rebalanced on write, which coalesces a small partition into one file and splits a
    large one across multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format

    def read(self) -> DataFrame:
        """Read the table's current rows, or return an empty DataFrame if nothing was written yet.

        Reading from the table root excludes any uncommitted files from a streaming sink.
        """
        return self._read(self.location)

    def read_partition(self, partition: Partition) -> DataFrame:
        """Read one partition without listing the files of other partitions.

        ``partition`` may omit trailing partition columns.
        """
        return self._read(self._locate(partition), basePath=self.location.path)

    def read_paths(self, paths: Sequence[str], with_origin: bool = False) -> DataFrame:
        """Read the files or partition folders at ``paths``, relative to the table root.

        ``with_origin`` adds a ``_metadata`` column with each row's source file and row index.
        """
        if not paths:
            metadata = [
                lit(None).cast(_FILE_METADATA_SCHEMA).alias("_metadata")
            ] * with_origin
            return empty_dataframe(self.spark, self.schema).select("*", *metadata)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        df = reader.load(
            [f"{self.location.path}/{path}" for path in paths], self.file_format
        )
        metadata = struct(
            "_metadata.file_path", "_metadata.file_size", "_metadata.row_index"
        )
        return df.select(
            *self.schema.names, *[metadata.alias("_metadata")] * with_origin
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, "overwrite", partitionOverwriteMode="static")

    def copy_from(self, source_df: DataFrame) -> None:
        """Overwrite the table from a scan of an identically partitioned one, without a shuffle."""
        self._write(
            source_df, "overwrite", rebalance=False, partitionOverwriteMode="static"
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, "append")

    def replace_partitions(
        self,
        rows: DataFrame,
        empty_partitions: Iterable[Partition] = (),
        rebalance: bool = True,
    ) -> None:
        """Dynamically overwrite the partitions present in ``rows``, leaving the others unchanged.

        Args:
            rows: The complete new contents of the affected partitions.
            empty_partitions: Partitions that no longer have any rows and must be truncated.
            rebalance: Disable to skip the shuffle if each task already holds few partitions.
        """
        self._write(rows, "overwrite", rebalance, partitionOverwriteMode="dynamic")
        self.vacate(self._locate(partition) for partition in empty_partitions)

    def vacate(self, partition_folders: Iterable[Location]) -> None:
        """Truncate the given leaf partitions by overwriting them with an empty DataFrame."""
        for folder in partition_folders:
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
            empty_df.write.save(folder.path, self.file_format, "overwrite")

    def _read(self, folder: Location, **options: str) -> DataFrame:
        if not folder.exists():
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.load(folder.path, self.file_format, self.schema, **options)
        return df.select(*self.schema.names)

    def _write(
        self, rows: DataFrame, mode: str, rebalance: bool = True, **options: str
    ) -> None:
        self._refuse_foreign_content()
        rows = rows.select(*self.schema.names)
        if rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = (
            rows.write.mode(mode).options(**options).partitionBy(*self.partition_by)
        )
        writer.save(self.location.path, self.file_format)

    def _refuse_foreign_content(self) -> None:
        """Reject a path containing unrelated files or a streaming sink log to prevent data loss."""
        names = self.location.names()
        if STREAM_LOG in names:
            raise ValueError(
                f"{self.location.path} belongs to a stream; work on a copy of it"
            )
        expected_prefix = f"{self.partition_by[0]}=" if self.partition_by else "part-"
        for name in names:
            if not name.startswith((expected_prefix, "_", ".")):
                raise ValueError(
                    f"{self.location.path} holds {name}, which is not of this table"
                )

    def _locate(self, partition: Partition) -> Location:
        segments = (
            f"{name}={NULL_PARTITION if partition[name] is None else partition[name]}"
            for name in self.partition_by
            if name in partition
        )
        return self.location / "/".join(segments)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> TableFolder:
    """Write ``rows`` as a table at ``path``, overwriting any existing version."""
    folder = TableFolder(rows.sparkSession, path, rows.schema, partition_by)
    folder.overwrite(rows)
    return folder
