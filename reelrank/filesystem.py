"""File utilities that work on any Hadoop-compatible file system configured in Spark."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A local, HDFS or object-store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a file in this directory. Return False if it already exists."""
        tmp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(tmp_path, False)) as stream:
            stream.write(text.encode())
        if not self.holds(name) and self._files.rename(
            tmp_path, self._new_path(self._path, name)
        ):
            return True
        self._files.delete(tmp_path, False)
        if not self.holds(name):
            raise OSError(f"could not create {name} in {self.uri()}")
        return False

    def names(self) -> list[str]:
        """List the entry names in this directory, non-recursively."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def any_file_name(self) -> str:
        """Return any non-hidden file name under this path or glob, or an empty string if none."""
        for match in self._files.globStatus(self._path) or []:
            file_iter = self._files.listFiles(match.getPath(), True)
            while file_iter.hasNext():
                name = file_iter.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    return name
        return ""

    def size(self) -> tuple[int, int]:
        """Return the total size in bytes and the file count under this path."""
        summary = self._files.getContentSummary(self._path)
        return summary.getLength(), summary.getFileCount()

    def fingerprint(self) -> str:
        """Return the URI with the total size and latest modification time of matching paths."""
        matches = self._files.globStatus(self._path) or []
        size = sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )
        last_modified = max(
            (match.getModificationTime() for match in matches), default=0
        )
        return f"{self.uri()}?bytes={size}&changed={last_modified}"


class ScratchDirectory(HadoopPath):
    """A uniquely named directory under `parent`. This is the only path type that can be removed."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)

    def reveal(self, name: str) -> None:
        """Rename `_<name>` to `<name>`, making it visible to Spark's file listing."""
        hidden = self._new_path(self._path, f"_{name}")
        visible = self._new_path(self._path, name)
        if not self._files.rename(hidden, visible):
            raise OSError(f"could not rename _{name} in {self.location}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
