"""A date-partitioned Parquet table that is overwritten one partition at a time."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgerloom.store.names import PathAliases, fingerprint

LATEST = "latest"

# The data files retain the date column, so any Parquet reader can load a partition on its own.
_PARTITION_COLUMN = "snapshot"
_METADATA_FILE = "_snapshot.json"


class DatedTable:
    """A table with one ``<name>_YYYYMMDD.parquet`` snapshot per date.

    ``<name>_latest.parquet`` serves the most recent date.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, date_column: str):
        self._spark = spark
        self._name = name
        self._date_column = date_column
        self._served = PathAliases(spark, root)

    def dates(self) -> list[str]:
        """Return the stored dates as ``YYYY-MM-DD``, oldest first."""
        pattern = re.compile(rf"{self._name}_(\d{{8}})\.parquet")
        matches = map(pattern.fullmatch, self._served.names())
        return [as_iso_date(match[1]) for match in matches if match]

    def location(self, day: str) -> str:
        """Return the stable path for a date or ``latest``."""
        return f"{self._served.root}/{self._file_name(day)}"

    def description(self, day: str) -> dict | None:
        """Return the stored metadata for a date or ``latest``, if any."""
        return self._served.files.read_json(f"{self.location(day)}/{_METADATA_FILE}")

    def obsolete(self) -> list[str]:
        """List the directories of failed or fully superseded writes."""
        return self._served.obsolete()

    def describe(self, df: DataFrame, or_empty: Iterable[str] = ()) -> dict[str, dict]:
        """Compute ``rows``, ``columns`` and ``fingerprint`` metadata per date, oldest first."""
        stats = df.groupBy(self._date_column).agg(count("*"), fingerprint(df)).collect()
        stats_by_date = dict.fromkeys(or_empty, (0, None)) | {
            day: rest for day, *rest in stats
        }
        for day in stats_by_date:
            if not isinstance(day, str) or as_iso_date(day) != day:
                raise ValueError(
                    f"{self._date_column} must be text like 2024-01-31, not {day!r}."
                )
        return {
            day: {
                "rows": row_count,
                "columns": df.schema.simpleString(),
                "fingerprint": checksum,
            }
            for day, (row_count, checksum) in sorted(stats_by_date.items())
        }

    def replace(self, df: DataFrame, metadata: Mapping[str, dict]) -> None:
        """Overwrite each given date's partition, unless its stored metadata is identical.

        ``metadata`` is the output of ``describe``, plus any extra fields that readers need.
        """
        changed_dates = [
            day for day in metadata if metadata[day] != self.description(day)
        ]
        for day, partition_dir in self._write(df, changed_dates).items():
            self._served.files.write_json(
                f"{partition_dir}/{_METADATA_FILE}", metadata[day]
            )
            self._served.serve(self._file_name(day), partition_dir)
        for latest_date in self.dates()[-1:]:
            self._serve_as_latest(latest_date)

    def read(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the given dates (all by default), merging schemas. Missing columns are null."""
        stored_dates = self.dates()
        root = self._served.root
        if not stored_dates:
            raise FileNotFoundError(f"Nothing complete is stored in {root}.")
        dates = stored_dates if dates is None else dates
        if missing := sorted(set(dates).difference(stored_dates)):
            raise FileNotFoundError(
                f"{root} holds no snapshot of {', '.join(missing)}."
            )
        return self._spark.read.parquet(
            *map(self._folder, dates), mergeSchema=len(dates) > 1
        )

    def _file_name(self, day: str) -> str:
        return f"{self._name}_{day.replace('-', '')}.parquet"

    def _folder(self, day: str) -> str:
        return self._served.folder(self._file_name(day))

    def _write(self, df: DataFrame, dates: Sequence[str]) -> dict[str, str]:
        """Write the rows for ``dates`` in one job and return each date's partition directory."""
        if not dates:
            return {}
        version_dir = self._served.new_version()
        date_column = col(self._date_column)
        output_df = df.filter(date_column.isin(*dates)).withColumn(
            _PARTITION_COLUMN, date_column
        )
        if len(dates) > 1:
            # Rebalance so that each task does not write a small file for every date.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(version_dir)
        partition_dirs = {
            day: f"{version_dir}/{_PARTITION_COLUMN}={day}" for day in dates
        }
        for partition_dir in partition_dirs.values():
            if not self._served.files.exists(partition_dir):
                df.limit(0).write.parquet(partition_dir)
        return partition_dirs

    def _serve_as_latest(self, day: str) -> None:
        snapshot_dir = self._folder(day)
        metadata = self.description(day)
        if metadata == self.description(LATEST):
            return
        if not self._served.are_links:
            snapshot_dir = self._served.new_version()
            self.read([day]).write.parquet(snapshot_dir)
            self._served.files.write_json(f"{snapshot_dir}/{_METADATA_FILE}", metadata)
        self._served.serve(self._file_name(LATEST), snapshot_dir)


def as_iso_date(day: str | date) -> str:
    """Normalize a date to ``YYYY-MM-DD``. Also accepts ``YYYYMMDD``."""
    return date.fromisoformat(str(day)).isoformat()
