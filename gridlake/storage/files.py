"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options that suppress the `_SUCCESS` marker file.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Writer options for many small files, to avoid a `.crc` file for each on local or mounted disks.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class StoragePath:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified URI."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified URI with special characters percent-encoded."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of segments in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def entry_count(self) -> int:
        """Return the number of entries in this folder, or 0 if it does not exist."""
        return len(self._system.listStatus(self._path)) if self.exists() else 0

    def folder_names(self) -> list[str]:
        """Return the subfolder names, or an empty list if this folder does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this folder."""
        self.make_folder()
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(temp_path, (self / name)._path):
            raise OSError(f"could not create {self.location}/{name}")

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        self._system.mkdirs(self._path)

    def new_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subfolder."""
        folder = self / f"{prefix}-{uuid4().hex}"
        folder.make_folder()
        return folder

    def temporary_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self.new_folder(prefix)
        self._system.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[StoragePath]:
        """Yield a uniquely named subfolder that is deleted when the context exits."""
        folder = self.new_folder(prefix)
        try:
            yield folder
        finally:
            self._system.delete(folder._path, True)
