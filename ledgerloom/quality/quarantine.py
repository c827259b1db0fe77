"""Quarantine feature rows that fail a check, so that the valid rows can still be used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from ledgerloom.quality.checks import FEATURE_CHECKS, Check, with_violations
from ledgerloom.session import run_concurrently, materialize
from ledgerloom.store.dated import DatedTable


class Quarantine:
    """Two date-partitioned tables: unchanged ``clean`` rows, and ``failing`` rows with reasons."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.clean = DatedTable(
            spark, f"{root}/clean", "member_features", "feature_date"
        )
        self.failing = DatedTable(
            spark, f"{root}/quarantine", "failing_features", "feature_date"
        )

    def sort_out(
        self, snapshots: DataFrame, checks: Sequence[Check] = FEATURE_CHECKS
    ) -> DataFrame:
        """Route each row to exactly one of the tables, overwriting the input dates in both.

        Returns the quarantined rows for those dates.
        """
        checked = materialize(with_violations(snapshots, checks, by=["feature_date"]))
        dates = [day for (day,) in checked.select("feature_date").distinct().collect()]
        is_clean = size("violations") == 0
        clean = checked.filter(is_clean).drop("violations")
        failing = checked.filter(~is_clean)
        writes = [
            lambda: self.clean.replace(
                clean, self.clean.describe(clean, or_empty=dates)
            ),
            lambda: self.failing.replace(
                failing, self.failing.describe(failing, or_empty=dates)
            ),
        ]
        run_concurrently(self._spark, writes)
        return self.failing.read(dates) if dates else checked
