"""Folder operations using the session's Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")

# Reader options. Hadoop's checksumming local file system cannot open a name with a colon, which some tickers have.
WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Folder:
    """A folder on any file system that Spark can read. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(path)
        self._storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._storage.makeQualified(hadoop_path)

    @property
    def address(self) -> str:
        """The fully qualified path, including scheme and host."""
        return self._path.toString()

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._storage.exists(self._path_type(self._path, name))

    def create(self) -> None:
        self._storage.mkdirs(self._path)

    def entries(self) -> list[str]:
        """Return the sorted names of the folder's non-hidden entries."""
        statuses = self._storage.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def read_text(self, name: str) -> str:
        stream = self._storage.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. An existing file is never overwritten."""
        temp_path = self._path_type(self._path, f".{uuid.uuid4().hex}")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path_type(self._path, name)
        if self._storage.exists(target_path) or not self._storage.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"Another writer has already added {target_path.toString()}."
            )
