"""A Parquet table with upserts by key, whose cost scales with the update, not the table size."""

import json
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, percentile_approx
from pyspark.sql.types import StructType

from ledgerloom.operators.keyed import get_latest_per_key, filter_by_keys
from ledgerloom.operators.running import with_bisect_right
from ledgerloom.store.folders import CommitFolders, empty_dataframe

DELETED_COLUMN = "_deleted"
PARTITION_BYTES_SETTING = "spark.ledgerloom.partitionBytes"
DEFAULT_PARTITION_BYTES = 1 << 30

_WRITE, _PARTITION = "_write", "partition"
_MIN_LONG = -(1 << 63)


@dataclass
class _Partition:
    """A range partition beginning at ``start``, with its folder sizes in bytes, oldest first."""

    start: int
    folders: dict[str, int] = field(default_factory=dict)

    def has_outgrown(self, target_bytes: int) -> bool:
        """Return whether it reached twice the target and is new or grew enough for a rewrite."""
        base, *deltas = self.folders.values()
        return base + sum(deltas) >= 2 * target_bytes and (
            not deltas or 2 * sum(deltas) >= base
        )


class KeyedTable:
    """A range-partitioned, merge-on-read table that returns the latest row for each key.

    An upsert adds a delta folder to each affected partition, and a lookup reads only the partitions
    containing its keys. When a partition exceeds ``max_folders``, its newer folders are compacted;
    a large folder is rewritten only after a comparable volume of changes. Partitions split as they
    grow.

    Args:
        position: Integer expression, derived from the keys, used for range partitioning. Defaults
            to the first key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: StructType | str,
        position: Column | None = None,
        max_folders: int = 10,
    ):
        self._spark = spark
        self._keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._position = (col(keys[0]) if position is None else position).cast("long")
        self._max_folders = max_folders
        self._writes = CommitFolders(spark, root)

    @property
    def exists(self) -> bool:
        """Whether the table has any commit, even an empty one."""
        return self._writes.count() > 0

    @property
    def progress(self) -> int:
        """The highest committed step, or 0 if there is none."""
        return self._state()[1]

    def replace(self, df: DataFrame, step: int = 0) -> None:
        """Overwrite the table with ``df``. Faster than ``upsert`` when most rows have changed."""
        partitions, progress = self._state()
        self._update(
            [_Partition(part.start) for part in partitions], df, max(step, progress)
        )

    def upsert(self, df: DataFrame, step: int = 0) -> None:
        """Atomically update rows with matching keys and insert the rest.

        Args:
            df: At most one row per key. A true ``DELETED_COLUMN`` value deletes the key.
            step: A positive number committed with the rows, so that a restarted job can check
                ``progress`` to see whether this update was already applied.
        """
        partitions, progress = self._state()
        self._update(partitions, df, max(step, progress))

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, applying any filters before resolving row versions.

        Args:
            matching: Semi-join against this DataFrame on all its columns. They must be key columns
                and include those needed to compute the position.
            where: Filter predicate. Once true for a key, it must stay true after every update.
        """
        partitions, _ = self._state()
        if matching is not None and len(partitions) > 1:
            indices = (
                self._located(matching, partitions)
                .select(_PARTITION)
                .distinct()
                .collect()
            )
            partitions = [partitions[index] for (index,) in indices]
        bases = [folder for part in partitions for folder in list(part.folders)[:1]]
        deltas = [folder for part in partitions for folder in list(part.folders)[1:]]
        if not bases:
            return empty_dataframe(self._spark, self._schema)

        if matching is not None:
            df = filter_by_keys(
                self._scan(bases + deltas, where), matching, "left_semi"
            )
            df = get_latest_per_key(df, self._keys, _WRITE) if deltas else df
        elif deltas:
            changes = self._scan(deltas, where)
            unchanged = filter_by_keys(
                self._scan(bases, where), changes.select(self._keys), "left_anti"
            )
            df = unchanged.unionByName(get_latest_per_key(changes, self._keys, _WRITE))
        else:
            df = self._scan(bases, where)
        return df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN, _WRITE)

    def obsolete(self) -> list[str]:
        """List folders from failed or superseded writes. Call only while no job is writing."""
        commits, obsolete = self._writes, []
        in_use = {
            f"{commits.root}/{name}"
            for part in self._state()[0]
            for name in part.folders
        }
        for folder in commits.all_folders():
            paths = {
                f"{folder}/{name}"
                for name in commits.files.names(folder)
                if "=" in name
            }
            obsolete += sorted(paths - in_use) if paths & in_use else [folder]
        return obsolete

    def _state(self) -> tuple[list[_Partition], int]:
        """Load the partitions and progress, which every commit records in full in its metadata."""
        try:
            metadata = self._writes.newest().notes
        except FileNotFoundError:
            return [_Partition(_MIN_LONG)], 0
        return [_Partition(**part) for part in metadata["partitions"]], metadata[
            "progress"
        ]

    def _update(
        self, partitions: list[_Partition], df: DataFrame, progress: int
    ) -> None:
        """Write the rows, then split and compact partitions as needed.

        Each of the three commits leaves a consistent table, so a crash between them is safe.
        """
        target_bytes = int(
            self._spark.conf.get(PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES))
        )
        updated = self._write(partitions, df, progress)
        if oversized := [part for part in updated if part.has_outgrown(target_bytes)]:
            boundaries, df = self._take_for_splitting(oversized, target_bytes)
            for boundary in sorted(boundaries):
                index = bisect_right(partitions, boundary, key=lambda part: part.start)
                # Quantiles of very large values are inexact and may fall in an unsplit partition.
                if (
                    partitions[index - 1].start < boundary
                    and not partitions[index - 1].folders
                ):
                    partitions.insert(index, _Partition(boundary))
            self._write(partitions, df, progress)
        if fragmented := [
            part for part in updated if len(part.folders) > self._max_folders
        ]:
            self._write(
                partitions, self._take_newer_folders(fragmented, partitions), progress
            )

    def _take_for_splitting(
        self, oversized: list[_Partition], target_bytes: int
    ) -> tuple[set[int], DataFrame]:
        """Clear the ``oversized`` partitions and return their split boundaries and rows."""
        has_deltas = any(len(part.folders) > 1 for part in oversized)
        folder_sizes = dict(
            part.folders.popitem() for part in oversized for _ in list(part.folders)
        )
        df = self._scan(list(folder_sizes))
        num_splits = sum(folder_sizes.values()) // target_bytes
        quantiles = [i / num_splits for i in range(1, num_splits)]
        boundaries = df.agg(
            percentile_approx(self._position, quantiles, 100 * num_splits)
        ).first()[0]
        df = get_latest_per_key(df, self._keys, _WRITE) if has_deltas else df
        return set(boundaries or ()), df.filter(~col(DELETED_COLUMN))

    def _take_newer_folders(
        self, fragmented: list[_Partition], partitions: list[_Partition]
    ) -> DataFrame:
        """Detach folders to compact from the ``fragmented`` partitions and return their rows."""
        folders = []
        for partition in fragmented:
            sizes = list(partition.folders.values())
            start_indices = (
                i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
            )
            for _ in sizes[next(start_indices, -2) :]:
                folders.append(partition.folders.popitem()[0])
        df = self._located(
            get_latest_per_key(self._scan(folders), self._keys, _WRITE), partitions
        )
        # Retain a tombstone for as long as an older folder may contain its key.
        has_older = (
            _array_literal([len(part.folders) for part in partitions])[col(_PARTITION)]
            > 0
        )
        return df.filter(has_older | ~col(DELETED_COLUMN))

    def _write(
        self, partitions: list[_Partition], df: DataFrame, progress: int
    ) -> list[_Partition]:
        """Append ``df``, commit ``partitions`` as the table state, and return the updated ones."""
        is_deleted = col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
        columns = [col(column.name).cast(column.dataType) for column in self._schema]
        fs, updated = self._writes.files, []
        with self._writes.new(progress=progress) as commit:
            output = df.select(
                *columns,
                is_deleted.alias(DELETED_COLUMN),
                lit(commit.number).alias(_WRITE),
            )
            if len(partitions) == 1:
                output.write.parquet(f"{commit.folder}/{_PARTITION}=0")
            else:
                rebalanced = self._located(output, partitions).hint(
                    "rebalance", _PARTITION
                )
                rebalanced.write.partitionBy(_PARTITION).parquet(commit.folder)
            for name in fs.names(commit.folder):
                if name.startswith(_PARTITION):
                    folder = f"{commit.folder}/{name}"
                    updated.append(partitions[int(name.split("=")[1])])
                    updated[-1].folders["/".join(folder.split("/")[-2:])] = fs.size(
                        folder
                    )
            commit.notes["partitions"] = list(map(asdict, partitions))
        return updated

    def _located(self, df: DataFrame, partitions: list[_Partition]) -> DataFrame:
        boundaries = [part.start for part in partitions[1:]]
        return with_bisect_right(
            df, _PARTITION, _array_literal(boundaries), self._position, len(boundaries)
        )

    def _scan(self, folders: list[str], where: Column | None = None) -> DataFrame:
        file_schema = (
            StructType([*self._schema])
            .add(DELETED_COLUMN, "boolean")
            .add(_WRITE, "integer")
        )
        paths = [f"{self._writes.root}/{folder}" for folder in folders]
        df = self._spark.read.schema(file_schema).parquet(*paths)
        return df if where is None else df.filter(where)


def _array_literal(values: list[int]) -> Column:
    """Build an array literal, sent to Spark as one value rather than element by element."""
    return from_json(lit(json.dumps(values)), "array<long>")
