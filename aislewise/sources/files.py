"""Small-file I/O and directory listing on any file system accessible to the cluster."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object store path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self._files.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths in this folder that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (entry.getPath().toString() for entry in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match, if any, without fetching the other names."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_bytes(self) -> bytes:
        """Read the file as bytes."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the file as UTF-8 text."""
        return self.read_bytes().decode()

    def create(self, chunks: Iterable[bytes]) -> None:
        """Create the file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.part")
        stream = self._files.create(temp_path, False)
        try:
            for chunk in chunks:
                stream.write(chunk)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(self._path.toString())

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or []


class TemporaryFolder(SharedPath):
    """A temporary folder that is deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/scratch-{uuid4().hex}"
        super().__init__(spark, self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_entry(self, name: str) -> None:
        """Delete a file or subfolder from this folder."""
        self._files.delete(self._path.suffix(f"/{name}"), True)
