"""File and folder utilities for Hadoop-compatible file systems."""

from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Spark's success marker can be disabled, so this library writes its own commit marker.
_COMMITTED = "_COMMITTED"
_SPARKS_MARKER = "_SUCCESS"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local(path: str | None) -> bool:
    """Return whether a qualified path is on the local file system."""
    return urlparse(path or "").scheme in ("", "file")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a commit marker to record that a write to the folder completed."""
    touch(spark, f"{folder}/{_COMMITTED}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a commit marker from this library or another Spark job."""
    markers = (
        _resolve(spark, f"{folder}/{name}") for name in (_COMMITTED, _SPARKS_MARKER)
    )
    return any(file_system.exists(marker) for file_system, marker in markers)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, unless the file already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


class ManagedFolder:
    """A temporary folder created and owned by this process, and deleted when the process exits."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
