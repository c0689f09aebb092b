"""Marker files and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


def _open(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _open(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _open(spark, location)
    return file_system.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    file_system, path = _open(spark, location)
    return file_system.getContentSummary(path).getLength()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = _open(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file. This is effectively atomic, since an empty file cannot be partially written."""
    file_system, path = _open(spark, location)
    file_system.create(path, True).close()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    file_system, path = _open(spark, location)
    if not file_system.rename(path, _open(spark, new_location)[1]):
        raise OSError(f"Could not rename {location} to {new_location}")


def mark_finished(spark: SparkSession, folder: str, source: str = "") -> None:
    """Write a completion marker for ``source`` in ``folder``. Spark does not write ``_SUCCESS`` in every mode."""
    touch(spark, f"{folder}/{_FINISHED}{source}")


def is_finished(spark: SparkSession, folder: str, source: str = "") -> bool:
    return exists(spark, f"{folder}/{_FINISHED}{source}")


class ManagedFolder:
    """A directory created and owned by this run. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._file_system, self._path = _open(spark, location)
        if self._file_system.exists(self._path):
            raise FileExistsError(location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)
