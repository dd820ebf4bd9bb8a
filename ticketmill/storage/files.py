"""Directory listings and small control files, accessed through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(path)
        self._files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(jvm_path).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry under this directory."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether this directory, or its entry ``name``, exists."""
        return self._files.exists(self._resolve(name))

    def create(self, name: str = "") -> None:
        """Create this directory, or its subdirectory ``name``, if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this directory or its subdirectory ``name``; empty if it does not exist."""
        if not self.exists(name):
            return []
        # Fetch all paths from the JVM as one string to avoid four Py4J round trips per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._resolve(name))
        )
        listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self.child(new_name))
        if not self._files.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only on entries that the caller created."""
        self._files.delete(self._resolve(name), True)

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._resolve(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _resolve(self, name: str):
        return self._hadoop_path(self.child(name))
