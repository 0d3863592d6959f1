"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem clients, so local, HDFS and object-store paths all
work. Use them only for path operations and small metadata files, not for bulk data.
"""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return str(self.path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{str(self).rstrip('/')}/{name}")

    def _open(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self))
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, fs.makeQualified(path)

    def qualified(self) -> "Location":
        """Return the fully qualified location, including the file system scheme."""
        return Location(self.spark, self._open()[1].toString())

    def uri(self) -> str:
        """Return the path as a URI, with special characters escaped."""
        return self._open()[1].toUri().toString()

    def hidden_sibling(self, suffix: str) -> "Location":
        """Return a dot-prefixed sibling path that Spark's readers ignore."""
        _, path = self._open()
        return (
            Location(self.spark, path.getParent().toString())
            / f".{path.getName()}.{suffix}"
        )

    def exists(self) -> bool:
        """Return whether this exact path exists, without glob expansion."""
        fs, path = self._open()
        return fs.exists(path)

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, has any matches."""
        fs, path = self._open()
        return bool(fs.globStatus(path))

    def size(self) -> int:
        """Return the file size in bytes."""
        fs, path = self._open()
        return fs.getFileStatus(path).getLen()

    def child_names(self) -> list[str]:
        """Return the names in this directory, or an empty list if it does not exist."""
        fs, path = self._open()
        children = fs.listStatus(path) if fs.exists(path) else []
        return [child.getPath().getName() for child in children]

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        fs, path = self._open()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write UTF-8 text using `write_bytes`."""
        self.write_bytes(text.encode())

    def copy(self, target: "Location") -> "Location":
        """Copy a file to ``target`` on any file system and return it. The target must not exist."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        conf = self.spark._jsc.hadoopConfiguration()
        file_util.copy(*self._open(), *target._open(), False, False, conf)
        return target

    def rename(self, target: "Location") -> None:
        """Move to ``target``, failing if it already exists."""
        fs, path = self._open()
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        if not fs.rename(path, target._open()[1]):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this path. Use only for paths created by the current run."""
        fs, path = self._open()
        if fs.delete(path, True):
            fs.cancelDeleteOnExit(path)

    def remove_at_exit(self) -> None:
        """Delete this path on application exit. Use only for paths created by the current run."""
        fs, path = self._open()
        fs.deleteOnExit(path)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted on application exit."""
        fs, path = self._open()
        if fs.exists(path):
            raise FileExistsError(f"{self} exists already")
        fs.mkdirs(path)
        fs.deleteOnExit(path)
