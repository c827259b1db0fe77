"""Intermediate tables, stored in the shared directory so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.keyed import broadcast_if_small
from ledgerloom.session import configure, new_workspace

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BULK_WRITE_OPTIONS = {"compression": "zstd"}


class Scratch:
    """A scratch directory for one job's intermediate tables, deleted when its ``with`` block exits.

    Tables are stored as Parquet, which is smaller than a checkpoint and supports column pruning.
    """

    def __init__(self, spark: SparkSession, label: str):
        configure(spark)
        self._spark = spark
        self._folder = new_workspace(spark, label)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame, bulky: bool = False) -> DataFrame:
        """Materialize ``df`` as Parquet and clean up its shuffle files.

        Set ``bulky`` to use stronger compression for a large table.
        """
        path = f"{self._folder}/{next(self._numbers)}"
        with _temporarily_enable(self._spark, _SHUFFLE_CLEANUP_SETTING):
            df.write.options(**_BULK_WRITE_OPTIONS if bulky else {}).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def lookup_table(self, narrow_df: DataFrame) -> DataFrame:
        """Materialize like ``table``, adding a broadcast hint if the row count is small."""
        lookup_df = self.table(narrow_df)
        return broadcast_if_small(lookup_df, lookup_df.count())


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a boolean Spark setting for the duration of the block.

    Only a caller that found it disabled resets it, so concurrent threads cannot leave it enabled.
    """
    was_disabled = spark.conf.get(setting) == "false"
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(setting, "false")
