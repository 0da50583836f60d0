"""Hadoop file system helpers, and the shared folder for intermediate results."""

from __future__ import annotations

import logging
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


class StoragePath:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        statuses = self._files.globStatus((self / pattern)._hadoop_path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, contents: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small text file atomically, by writing a temporary file and renaming it."""
        temp_path = StoragePath(self._spark, f"{self.path}.{unique_name('draft')}")
        temp_path.write_bytes(text.encode())
        if self.exists() or not self._files.rename(
            temp_path._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"{self.path} was written by another job")

    def remove(self) -> None:
        """Recursively delete this folder. Use only on folders that the running job created."""
        self._files.delete(self._hadoop_path, True)


class ScratchFolder(StoragePath):
    """A temporary subfolder of the shared folder, deleted on close or application exit."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, f"{get_shared_folder(spark)}/{unique_name('scratch')}")
        self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to this folder as Parquet and read it back."""
        target_path = f"{self.path}/{unique_name('rows')}"
        rows.write.parquet(target_path)
        return self._spark.read.schema(rows.schema).parquet(target_path)

    def close(self) -> None:
        """Delete the folder. DataFrames backed by it can no longer be read."""
        self.remove()
        self._files.cancelDeleteOnExit(self._hadoop_path)


def unique_name(prefix: str) -> str:
    """Return a file name that is unique across jobs and retries."""
    return f"{prefix}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on a single machine may leave it unset and gets a temporary folder. Its own settings
    are not changed.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _temporary_folder()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if given, otherwise a unique path for the job under the shared folder."""
    folder = (
        str(output) if output else f"{get_shared_folder(spark)}/{unique_name(job_name)}"
    )
    _log.info("%s stores its tables in %s", job_name, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so it is computed only once.

    Downstream queries then benefit from column pruning, tolerate executor loss, and are planned
    using the actual data size.
    """
    return ScratchFolder(rows.sparkSession).hold(rows)


@cache
def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="slotcast-")
    _log.warning("spark.checkpoint.dir is not set, so intermediates go to %s", folder)
    return folder
