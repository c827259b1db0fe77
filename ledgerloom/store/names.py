"""Snapshots published at stable paths, so that any reader can open them without this library.

A snapshot is written under ``_versions`` and published under its alias only once complete. On a
mounted file system the alias is a symlink that is swapped atomically. Elsewhere the old folder is
moved to ``_versions`` and the new one to the alias path. If the process crashes between those two
renames, the alias is missing until the job is rerun; it never exposes partial or mixed data where
renames are atomic, as in HDFS. Nothing is deleted: ``obsolete`` lists what a retention job may
remove.
"""

import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, when, xxhash64

from ledgerloom.store.files import FileSystem


class PathAliases:
    """Snapshot aliases under ``root``. Supports one writer per alias at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self._mounted_at = self.files.local_path(root)

    @property
    def are_links(self) -> bool:
        """Whether aliases are symlinks, so that several can point to one folder."""
        return self._mounted_at is not None

    def names(self) -> list[str]:
        """List the published aliases in sorted order."""
        return [
            name for name in self.files.names(self.root) if not name.startswith("_")
        ]

    def folder(self, name: str) -> str:
        """Resolve an alias to its current folder. A symlink target stays valid after a swap."""
        if self.are_links and (link := Path(self._mounted_at, name)).is_symlink():
            name = link.readlink()
        return f"{self.root}/{name}"

    def new_version(self) -> str:
        """Return an unused path for one snapshot, or for several in subfolders."""
        return f"{self.root}/_versions/{uuid.uuid4().hex}"

    def serve(self, name: str, folder: str) -> None:
        """Publish a fully written folder, at or below a ``new_version`` path, as ``name``."""
        if self.are_links:
            temp_link = Path(self._mounted_at, f"_{uuid.uuid4().hex}")
            temp_link.symlink_to(folder.removeprefix(f"{self.root}/"))
            temp_link.replace(Path(self._mounted_at, name))
            return
        path = f"{self.root}/{name}"
        backup_path = self.new_version()
        try:
            if self.files.exists(path):
                self.files.rename(path, backup_path)
            self.files.rename(folder, path)
        finally:
            if not self.files.exists(path) and self.files.exists(backup_path):
                self.files.rename(backup_path, path)

    def obsolete(self) -> list[str]:
        """List failed or superseded versions. Call only while no job is writing."""
        prefix = f"{self.root}/_versions/"
        in_use = {
            self.folder(name).removeprefix(prefix).split("/")[0]
            for name in self.names()
        }
        return [
            prefix + name for name in self.files.names(prefix) if name not in in_use
        ]


def fingerprint(rows: DataFrame | Column) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows, as a string.

    ``rows`` may also be a column of ``row_hash`` values, where null excludes a row.
    """
    hash_col = row_hash(rows) if isinstance(rows, DataFrame) else rows
    return F.sum(hash_col.cast("decimal(28,0)")).cast("string")


def row_hash(df: DataFrame, empty_as_null: bool = False) -> Column:
    """Hash all columns of a row, optionally treating empty strings as null.

    Null flags are included because Spark's hash skips nulls. Maps are cast to strings because
    Spark cannot hash them.
    """
    values = []
    for name, dtype in df.dtypes:
        value = df[name].cast("string") if "map<" in dtype else df[name]
        values.append(
            when(value != "", value) if empty_as_null and dtype == "string" else value
        )
    return xxhash64(*values, *map(isnull, values))
