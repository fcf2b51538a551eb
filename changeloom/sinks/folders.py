"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via Hadoop's FileSystem API, so any URI scheme Spark writes to works."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._new_path(self._path, name))

    def size(self, name: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._files.getContentSummary(
            self._new_path(self._path, name)
        ).getLength()

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, folder: "Folder", new_name: str) -> None:
        """Move a file or directory within the same file system. The target must not exist."""
        source = self._new_path(self._path, name)
        target = self._new_path(folder._path, new_name)
        self._files.mkdirs(folder._path)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"another writer has created {target}")
