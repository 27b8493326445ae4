"""File operations within a directory, on any Hadoop file system configured for Spark."""

import threading
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

# Unlike HDFS, a local rename overwrites an existing file, so renames are serialized across threads.
_CREATE_LOCK = threading.Lock()


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self._path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self._path}/{name}"

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._hadoop_path(self._path)).isDirectory()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._hadoop_path(self._path)).getLength()

    def sha256(self, name: str) -> str:
        """Return a file's SHA-256 hex digest, reading in chunks to support any file size."""
        digest_utils = getattr(self._jvm, "org.apache.commons.codec.digest.DigestUtils")
        with closing(self._files.open(self._at(name))) as stream:
            return digest_utils.sha256Hex(stream)

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes())

    def create(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Returns False and changes nothing if it already exists."""
        return self._create(name, lambda stream: stream.write(content))

    def copy(self, name: str, target: "Folder", new_name: str) -> bool:
        """Stream a file of any size into `target`, with the same guarantees as `create`."""
        with closing(self._files.open(self._at(name))) as source:
            return target._create(new_name, source.transferTo)

    def _create(self, name: str, write_content: Callable) -> bool:
        temp_path = self._at(f".{uuid.uuid4().hex}.tmp")
        with closing(self._files.create(temp_path, False)) as stream:
            write_content(stream)
        with _CREATE_LOCK:
            created = not self.exists(name) and self._files.rename(
                temp_path, self._at(name)
            )
        if not created:
            self._files.delete(temp_path, False)
        return created

    def _at(self, name: str):
        return self._hadoop_path(self.path_of(name))
