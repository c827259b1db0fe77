"""Persisted stream history, used to recompute results when events arrive late."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    pmod,
    sequence,
    timestamp_micros,
    to_date,
    unix_date,
    xxhash64,
)

from ledgerloom.functions.clock import MICROSECOND, time_bucket
from ledgerloom.operators.keyed import join_null_safe
from ledgerloom.store.keyed import KeyedTable

MEMBER_DAY_KEYS = ("day", "member_id")
_POSITIONS_PER_DAY = 1 << 24


def table_by_member_day(
    spark: SparkSession, root: str, extra_keys: Sequence[str], schema: str
) -> KeyedTable:
    """Create a table partitioned by an added ``day`` column, and by member within large days.

    A late row therefore adds at most one partition to its batch, however late it is.
    """
    member_bucket = pmod(xxhash64("member_id"), _POSITIONS_PER_DAY)
    position = unix_date("day").cast("long") * _POSITIONS_PER_DAY + member_bucket
    return KeyedTable(
        spark, root, [*MEMBER_DAY_KEYS, *extra_keys], f"day date, {schema}", position
    )


@dataclass(frozen=True)
class Touched:
    """The per-member time buckets, each of width ``reach``, that contain a batch's events.

    If an event affects others up to ``reach`` later, results in its own bucket and the next may
    change. Recomputing them also requires the events in the previous bucket.
    """

    slots: DataFrame
    reach: timedelta

    @classmethod
    def by(cls, batch: DataFrame, at: Column, reach: timedelta) -> "Touched":
        """Compute the time buckets of a materialized batch."""
        return cls(
            batch.select("member_id", time_bucket(at, reach).alias("_slot")), reach
        )

    def keep_near(self, events: DataFrame, at: str, slots_before: int) -> DataFrame:
        """Keep events in a batch's buckets, one bucket later, or up to ``slots_before`` earlier."""
        nearby_bucket = explode(sequence(col("_slot") - slots_before, col("_slot") + 1))
        buckets = self.slots.withColumn("_slot", nearby_bucket).distinct()
        bucketed_events = events.withColumn("_slot", time_bucket(col(at), self.reach))
        return join_null_safe(
            bucketed_events, buckets, buckets.columns, "left_semi"
        ).drop("_slot")

    def member_days(self, slots_before: int) -> DataFrame:
        """Return the (day, member) keys covering every event that ``keep_near`` can match."""
        bucket = col("_slot")
        width_micros = self.reach // MICROSECOND
        bounds = (
            (bucket - slots_before) * width_micros,
            (bucket + 2) * width_micros - 1,
        )
        days = sequence(*[to_date(timestamp_micros(bound)) for bound in bounds])
        return self.slots.select(explode(days).alias("day"), "member_id")


class EventHistory:
    """An event store with the schema of ``template_df``, deduplicated by member and ``key``."""

    def __init__(self, template_df: DataFrame, root: str, key: str, at: str):
        self._at = at
        self._columns = template_df.columns
        schema = ", ".join(map(" ".join, template_df.dtypes))
        self._table = table_by_member_day(template_df.sparkSession, root, [key], schema)

    def add(self, events: DataFrame) -> None:
        """Upsert a batch's events without reading existing ones."""
        deduplicated = events.select(*self._columns).distinct()
        self._table.upsert(deduplicated.withColumn("day", to_date(self._at)))

    def affected(self, buckets: Touched) -> DataFrame:
        """Return the stored events whose results the batch may change."""
        return self._near(buckets, slots_before=0)

    def context(self, buckets: Touched) -> DataFrame:
        """Return the stored events needed to recompute results for the ``affected`` events."""
        return self._near(buckets, slots_before=1)

    def _near(self, buckets: Touched, slots_before: int) -> DataFrame:
        events = self._table.read(matching=buckets.member_days(slots_before)).drop(
            "day"
        )
        return buckets.keep_near(events, self._at, slots_before)
