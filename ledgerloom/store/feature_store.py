"""The store of member feature snapshots that models read from."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.store.dated import LATEST, DatedTable, as_iso_date

log = logging.getLogger(__name__)

METADATA_COLUMNS = ("row_id", "member_id", "feature_date", "pulled_at")


class EmptySnapshotError(ValueError):
    """Raised on an attempt to publish an empty feature table."""


@dataclass(frozen=True)
class Snapshot:
    """Metadata for the snapshot published for one date."""

    feature_date: str
    location: str
    row_count: int
    feature_columns: list[str]


def feature_columns(features: DataFrame) -> list[str]:
    """Return the feature column names, excluding identifier and metadata columns."""
    return [name for name in features.columns if name not in METADATA_COLUMNS]


class FeatureStore:
    """Stores one Parquet snapshot per UTC date at ``root/member_features_YYYYMMDD.parquet``.

    ``root/member_features_latest.parquet`` serves the most recent date, regardless of write order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = DatedTable(spark, root, "member_features", "feature_date")

    def publish(
        self, features: DataFrame, definition: dict | None = None
    ) -> list[Snapshot]:
        """Overwrite the snapshot of each ``feature_date`` present, leaving other dates untouched.

        Unchanged snapshots are not rewritten. Extra feature columns are preserved.
        Both errors below are raised before the store is modified.

        Args:
            definition: The feature definition, from ``FeatureOptions.definition``. Saved models
                cannot score a snapshot without one.

        Raises:
            EmptySnapshotError: The feature table is empty.
            ValueError: A column's type differs from its type in the latest snapshot.
        """
        stats_by_date = self._table.describe(features)
        if not stats_by_date:
            raise EmptySnapshotError(
                "Refusing to publish a feature table without rows."
            )
        self._require_stored_types(features)
        metadata = {
            day: stats | {"definition": definition}
            for day, stats in stats_by_date.items()
        }
        self._table.replace(features, metadata)

        columns, snapshots = feature_columns(features), []
        for day, stats in stats_by_date.items():
            row_count = stats["rows"]
            location = self.location(day)
            log.info(
                "Published %d rows to %s: %s", row_count, location, ", ".join(columns)
            )
            snapshots.append(Snapshot(day, location, row_count, columns))
        return snapshots

    def dates(self) -> list[str]:
        """Return the stored dates as ``YYYY-MM-DD``, oldest first."""
        return self._table.dates()

    def latest_date(self) -> str | None:
        """Return the date served as ``latest``, or None if the store is empty."""
        return max(self.dates(), default=None)

    def stored_date(self, version: str | date = LATEST) -> str:
        """Resolve ``latest``, a date, ``YYYY-MM-DD`` or ``YYYYMMDD`` to a stored snapshot date."""
        day = self.latest_date() if version == LATEST else as_iso_date(version)
        if day not in self.dates():
            raise FileNotFoundError(
                f"No snapshot of {version} is at {self.location(version)}."
            )
        return day

    def location(self, version: str | date = LATEST) -> str:
        """Return a snapshot's stable path, which any Parquet reader can load."""
        return self._table.location(str(version))

    def definition(self, version: str | date = LATEST) -> dict | None:
        """Return the feature definition published with a snapshot, if any."""
        return self._table.description(self.stored_date(version))["definition"]

    def obsolete(self) -> list[str]:
        """List the directories that are no longer referenced by any snapshot."""
        return self._table.obsolete()

    def read(self, version: str | date = LATEST) -> DataFrame:
        """Read one snapshot without scanning the others."""
        return self._table.read([self.stored_date(version)])

    def read_all(self) -> DataFrame:
        """Read all snapshots, merging schemas. Columns missing from a snapshot are null."""
        return self._table.read()

    def _require_stored_types(self, features: DataFrame) -> None:
        """Reject column type changes, which would break schema merging across snapshots."""
        stored_types = dict(self.read().dtypes) if self.dates() else {}
        for name, data_type in features.dtypes:
            if stored_types.get(name, data_type) != data_type:
                raise ValueError(
                    f"{name} is stored as {stored_types[name]}, not as {data_type}."
                )
