"""Atomic, sequentially numbered writes backed by a commit log.

Every write goes to a new directory and is committed once it has an entry in ``_log``. A job that
fails midway therefore leaves its table unchanged and can safely be rerun. Nothing is overwritten
or deleted, so concurrent readers are unaffected. Each table can list its ``obsolete`` directories
for a separate retention job to clean up.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerloom.store.files import FileSystem


@dataclass(frozen=True)
class Commit:
    """A commit's sequence number, data directory and writer-supplied metadata."""

    number: int
    folder: str
    notes: dict


class CommitFolders:
    """A table's commits, stored as ``root/<number>-<random>``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)

    def count(self) -> int:
        """Count commits using exponential search, which relies on contiguous commit numbers."""
        commit_count, step = 0, 1
        while self.files.exists(self._entry(commit_count + step)):
            commit_count, step = commit_count + step, 2 * step
        while step := step // 2:
            commit_count += step * self.files.exists(self._entry(commit_count + step))
        return commit_count

    def newest(self) -> Commit:
        """Return the latest commit."""
        if not (number := self.count()):
            raise FileNotFoundError(f"Nothing complete is stored in {self.root}.")
        entry = self.files.read_json(self._entry(number))
        return Commit(number, f"{self.root}/{entry['folder']}", entry["notes"])

    def all_folders(self) -> list[str]:
        """List the directories of all writes, including uncommitted ones."""
        return [
            f"{self.root}/{name}"
            for name in self.files.names(self.root)
            if name[0].isdigit()
        ]

    @contextmanager
    def new(self, **metadata: object) -> Iterator[Commit]:
        """Yield a pending commit with a unique path, and log it with ``metadata`` on success."""
        number = self.count() + 1
        dir_name = f"{number:06d}-{uuid.uuid4().hex[:8]}"
        yield Commit(number, f"{self.root}/{dir_name}", metadata)
        self.files.write_json(
            self._entry(number), {"folder": dir_name, "notes": metadata}
        )

    def _entry(self, number: int) -> str:
        return f"{self.root}/_log/{number:06d}.json"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any join or union."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)
