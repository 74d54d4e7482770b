"""Path operations on any file system the cluster supports, using Spark's Hadoop client."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A local or remote file or folder. Intended for listings and small control files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def handles(self):
        """Return the Hadoop `FileSystem` and `Path` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        fs, path = self.handles()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self.handles()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self.handles()
        fs.mkdirs(path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names`, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        fs, path = self.handles()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def files(self) -> Iterator[tuple[str, list[str], int]]:
        """Recursively yield (URI, relative path parts, byte size) for all files, even hidden ones."""
        fs, path = self.handles()
        depth = fs.makeQualified(path).depth()
        listing = fs.listFiles(path, True)
        while listing.hasNext():
            status = listing.next()
            uri = status.getPath().toUri()
            path_parts = uri.getPath().split("/")[1:]
            yield uri.toString(), path_parts[depth:] or path_parts[-1:], status.getLen()

    def head(self, n_bytes: int) -> bytes:
        """Read the first `n_bytes` of the file, decompressing it if it is gzipped."""
        fs, path = self.handles()
        stream = fs.open(path)
        try:
            if self.path.endswith(".gz"):
                stream = getattr(self.spark._jvm, "java.util.zip.GZIPInputStream")(
                    stream
                )
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def _matches(self, pattern: str):
        fs, path = (self / pattern).handles()
        return fs.globStatus(path) or []

    def move_to(self, target: Location) -> None:
        """Move to `target` with a single rename, without overwriting an existing target."""
        fs, path = self.handles()
        if target.exists() or not fs.rename(path, target.handles()[1]):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        fs, path = self.handles()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create a file atomically; raise `FileExistsError` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.pending")
        fs, path = temp_file.handles()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)
