"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size of this folder in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Create the file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self.exists() and self._files.rename(temp_path, self._path)

    def remove_tree(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
