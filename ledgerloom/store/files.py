"""Path operations and small JSON file I/O on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``. Methods take full paths."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def stamps(self, directory: str) -> dict[str, list[int]]:
        """Map each file name in a directory to its size in bytes and modification time."""
        return {
            status.getPath().getName(): [status.getLen(), status.getModificationTime()]
            for status in self._system.listStatus(self._path(directory))
        }

    def local_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the file system is not locally mounted."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or directory to ``new_path``, which must not already exist."""
        if self.exists(new_path):
            raise FileExistsError(f"{new_path} already exists.")
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not move {path} to {new_path}.")

    def read_json(self, path: str) -> dict | None:
        """Read a JSON file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, document: dict) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
