"""An append-only, partitioned Parquet table that deduplicates on write."""

from collections.abc import Iterable, Sequence
from datetime import date
from secrets import randbits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.store.files import FileSystem
from ledgerloom.store.folders import empty_dataframe


class LandingTable:
    """A table stored under ``root/<partition>=YYYY-MM-DD``, where ``period`` gives a row's date.

    Rows with equal ``keys`` must be exact duplicates. They then share a partition, so deduplication
    reads only the keys in the affected partitions, however late a duplicate arrives. This also
    makes appends idempotent, so an interrupted one can be retried. Supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: StructType,
        partition: str,
        period: Column,
    ):
        self._spark = spark
        self._root = root
        self._keys = list(keys)
        self._schema = schema
        self._partition = partition
        self._period = period

    def append_new(self, df: DataFrame, periods: Iterable[date]) -> None:
        """Append rows that are not stored yet. ``periods`` must cover every row in ``df``."""
        existing_keys = self.read(periods).select(*self._keys)
        new_rows = (
            df.select(*self._schema.names)
            .distinct()
            .join(existing_keys, self._keys, "left_anti")
        )
        rebalanced = new_rows.withColumn(self._partition, self._period).hint(
            "rebalance", self._partition
        )
        # With the default attempt ID, the commit would also pick up files left by a killed job.
        writer = rebalanced.write.option(
            "mapreduce.job.application.attempt.id", randbits(31)
        )
        writer.mode("append").partitionBy(self._partition).parquet(self._root)

    def read(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Read the given periods (all by default) without listing files in other partitions."""
        fs = FileSystem(self._spark, self._root)
        prefix = f"{self._root}/{self._partition}="
        if periods is None:
            paths = (f"{self._root}/{name}" for name in fs.names(self._root))
            folders = [path for path in paths if path.startswith(prefix)]
        else:
            folders = sorted(
                filter(fs.exists, {f"{prefix}{period}" for period in periods})
            )
        if not folders:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)
