"""Minimal wrappers around the Hadoop FileSystem API, for any file system Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Write option that makes Spark create a _SUCCESS marker in the output directory on completion.
SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class StoragePath:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory contains Spark's ``_SUCCESS`` marker."""
        return self._system.exists(self._path.suffix("/_SUCCESS"))

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]


class ManagedDirectory(StoragePath):
    """A directory to be created and owned by the current run. The path must not exist yet.

    Only managed directories can be deleted, which protects pre-existing data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path = path

    def keep_until_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
