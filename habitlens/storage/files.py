"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, depending on the path's scheme.

    Existing files are never overwritten.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(self._root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path of a file or subfolder."""
        return f"{self._root}/{name}"

    def uri(self) -> str:
        """Return the folder's fully qualified URI, for non-Spark clients."""
        return (
            self._fs.makeQualified(self._path_class(self._root)).toUri().toASCIIString()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._fs.exists(self._resolve(name))

    def names_in(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, excluding those Spark treats as hidden."""
        if not self.exists(subfolder):
            return []
        entries = self._fs.listStatus(self._resolve(subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        parent, _, _ = name.rpartition("/")
        temp_name = f"{parent}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(
                f"could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def remove(self, subfolder: str) -> None:
        """Delete a subfolder recursively. Callers should only delete folders they created."""
        if self.exists(subfolder) and not self._fs.delete(
            self._resolve(subfolder), True
        ):
            raise OSError(f"could not remove {self.path(subfolder)}")

    def _resolve(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
