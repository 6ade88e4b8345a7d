"""File operations that Spark's readers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on storage shared by the whole cluster."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.location

    def resolved(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._file_system().makeQualified(self._path()).toString()

    def exists(self) -> bool:
        return self._file_system().exists(self._path())

    def is_file(self) -> bool:
        return self._file_system().getFileStatus(self._path()).isFile()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self._path())
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or the total size of this directory."""
        return self._file_system().getContentSummary(self._path()).getLength()

    def make_folder(self) -> None:
        self._file_system().mkdirs(self._path())

    def read_text(self) -> str:
        stream = self._file_system().open(self._path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory. Fails if the file already exists."""
        temp_file = self / f"_draft-{uuid4().hex}"
        stream = self._file_system().create(temp_file._path(), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        file_system = self._file_system()
        file_system.mkdirs(target._path().getParent())
        if not file_system.rename(self._path(), target._path()):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def temporary_folder(self) -> Iterator[SharedPath]:
        """Yield a unique subdirectory path and delete it on exit."""
        temp_dir = self / f"temporary-{uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._file_system().delete(temp_dir._path(), True)

    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.location)

    def _file_system(self):
        return self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())
