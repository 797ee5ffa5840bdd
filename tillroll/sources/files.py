"""Basic file operations on any file system that Spark can read."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the folder's total size in bytes, including subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def move_to(self, destination: Location) -> None:
        """Rename this path to ``destination``, which must not already exist."""
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise FileExistsError(destination._path.toString())

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class ManagedFolder(Location):
    """A new folder with a random name. These are the only folders that the library removes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)
