"""File system operations that Spark's readers and writers do not provide."""

import copy
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._hadoop_path = self._hadoop_path.suffix(f"/{name}")
        return child

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self) -> None:
        """Create an empty marker file and its parent folders, unless the file already exists."""
        self._file_system.createNewFile(self._hadoop_path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match the glob ``pattern``."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def read(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, name: str, content: bytes) -> "Location":
        """Atomically write a small file to this folder by renaming a temporary file."""
        temp = self / f".{uuid.uuid4().hex}"
        target = self / name
        with closing(self._file_system.create(temp._hadoop_path, False)) as stream:
            stream.write(content)
        if target.exists() or not self._file_system.rename(
            temp._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)
        return target

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
