"""Sessionization of online banking logins that may arrive out of order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit, to_date

from ledgerloom.functions.clock import interval, time_bucket
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.timeline import with_session_start
from ledgerloom.session import materialize
from ledgerloom.store.keyed import DELETED_COLUMN
from ledgerloom.streaming.history import MEMBER_DAY_KEYS, table_by_member_day
from ledgerloom.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)

_START, _END = "session_start", "session_end"
_SCHEMA = (
    "member_id long, session_start timestamp, session_end timestamp, login_count long"
)


class LoginSessions(StreamJob):
    """Group each member's consecutive logins into a session when at most ``gap`` apart.

    Spark's session windows either drop late rows or emit all sessions with every batch, and sort a
    member's logins in one task. This job pre-aggregates each batch to one span per member and time
    bucket of width ``gap``, merges the spans with existing sessions, and writes only the changes.

    A session that crosses midnight is stored as one row per day and merged by ``read``. A batch
    therefore reads only its own (day, member) keys, even if a session never ends.
    """

    def __init__(self, logins: DataFrame, root: str, gap: timedelta = SESSION_GAP):
        super().__init__(
            logins.select("member_id", "login_date").dropna(), root, gap=str(gap)
        )
        self._gap = gap
        self._table = table_by_member_day(
            self._spark, f"{root}/sessions", [_START], _SCHEMA
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.progress > batch_id:
            return
        incoming = materialize(self._spans(batch))
        is_stored = isnotnull("is_stored")
        existing = self._table.read(incoming.select(*MEMBER_DAY_KEYS)).withColumn(
            "is_stored", lit(True)
        )
        spans = self._chained(union_all([incoming, existing]), MEMBER_DAY_KEYS)
        upserts = _merge_spans(
            spans, MEMBER_DAY_KEYS, bool_or(~is_stored).alias("grew")
        ).filter("grew")
        deletes = spans.filter(is_stored & (col(_START) != col("merged_start")))
        changes = union_all([upserts, deletes]).withColumn(
            DELETED_COLUMN, isnull("grew")
        )
        self._table.upsert(changes, step=batch_id + 1)

    def read(self) -> DataFrame:
        sessions = self._table.read().drop("day")
        gap = interval(self._gap)
        is_near_midnight = to_date(col(_START) - gap) < to_date(col(_END) + gap)
        spans = self._chained(sessions.filter(is_near_midnight), ["member_id"])
        return sessions.filter(~is_near_midnight).unionByName(
            _merge_spans(spans, ["member_id"])
        )

    def _spans(self, logins: DataFrame) -> DataFrame:
        """Aggregate logins by time bucket; logins within one ``gap`` always share a session."""
        login_time = col("login_date")
        bucketed = logins.withColumns(
            {"day": to_date(login_time), "slot": time_bucket(login_time, self._gap)}
        )
        spans = bucketed.groupBy(*MEMBER_DAY_KEYS, "slot").agg(
            F.min(login_time).alias(_START),
            F.max(login_time).alias(_END),
            count("*").alias("login_count"),
        )
        return spans.drop("slot")

    def _chained(self, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
        return with_session_start(
            spans, "merged_start", keys=keys, start=_START, end=_END, gap=self._gap
        )


def _merge_spans(
    spans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge spans into one row per session."""
    grouped = spans.groupBy(*keys, col("merged_start").alias(_START))
    return grouped.agg(
        F.max(_END).alias(_END), F.sum("login_count").alias("login_count"), *extra_aggs
    )
