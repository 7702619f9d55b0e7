"""Small-file operations on the cluster's file system (local, HDFS or object store)."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers would expand them."""
        return re.sub(r"([\[\]{}*?\\])", r"\\\1", self.uri)

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI (scheme and host), which resolves identically on every node."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch a single string, "{<folder>/a,<folder>/b}", to avoid several JVM calls per file.
        statuses = self._file_system.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.qualified_uri}/")[1:])

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the file as UTF-8 text. Raises ``ValueError`` if the content is corrupt."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise ValueError(f"{self.uri} does not match its checksum") from error
            raise
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        temp_path = SharedPath(
            self.spark, f"{self.uri.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )


class ScratchFolder(SharedPath):
    """A new, uniquely named temporary folder, deleted on application exit at the latest.

    It is the only kind of path that the library deletes, and it cannot be pointed at existing data.
    """

    def __init__(self, parent: SharedPath, purpose: str) -> None:
        super().__init__(
            parent.spark, (parent / f"scratch-{purpose}-{uuid.uuid4().hex}").uri
        )
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
