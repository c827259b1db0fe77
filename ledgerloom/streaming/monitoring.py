"""Transaction monitoring over lookback windows: repeated NSF events and logins preceding debits.

Both jobs persist their events and recompute only the time ranges that a batch affects.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerloom.functions import rules
from ledgerloom.functions.clock import interval
from ledgerloom.operators.counting import materialize_counted
from ledgerloom.operators.keyed import union_all
from ledgerloom.operators.timeline import (
    TrailingWindow,
    with_latest_event,
    with_trailing_totals,
)
from ledgerloom.session import run_concurrently, materialize
from ledgerloom.sources.tables import of_active_members
from ledgerloom.store.keyed import KeyedTable
from ledgerloom.streaming.history import EventHistory, Touched
from ledgerloom.streaming.job import StreamJob

ALERT_PERIOD = timedelta(days=7)
ALERT_MIN_EVENTS = 3
LOGIN_LOOKBACK = timedelta(minutes=30)

_ID, _AT = "transaction_id", "transaction_date"
_TRANSACTION_SCHEMA = "transaction_id long, member_id long, transaction_date timestamp"


class NsfAlerts(StreamJob):
    """Alert on an active member's third or later insufficient-funds event within a week.

    A late event increases the counts of the events dated after it, and may turn them into alerts.
    """

    def __init__(self, transactions: DataFrame, members: DataFrame, root: str):
        events = (
            transactions.filter(rules.is_nsf_event())
            .select(_ID, "member_id", _AT)
            .dropna()
        )
        super().__init__(events, root)
        self._members = members
        self._events = EventHistory(events, f"{root}/events", _ID, _AT)
        schema = f"{_TRANSACTION_SCHEMA}, events_7d long"
        self._alerts = KeyedTable(self._spark, f"{root}/alerts", [_ID], schema)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(of_active_members(batch, self._members))
        buckets = Touched.by(incoming, col(_AT), ALERT_PERIOD)
        self._events.add(incoming)

        events, event_count = materialize_counted(self._events.context(buckets))
        windows = {"events_7d": TrailingWindow(lit(1), until=ALERT_PERIOD)}
        rolling_counts = with_trailing_totals(
            events,
            key="member_id",
            row_id=_ID,
            at=_AT,
            windows=windows,
            event_count=event_count,
        )
        alerts = rolling_counts.filter(col("events_7d") >= ALERT_MIN_EVENTS)
        self._alerts.upsert(buckets.keep_near(alerts, _AT, slots_before=0))

    def read(self) -> DataFrame:
        return self._alerts.read()


class WebDebitLogins(StreamJob):
    """As-of join each online debit to the member's latest login within 30 minutes, if any.

    A debit is written immediately and updated when its login arrives, however late.
    """

    def __init__(self, transactions: DataFrame, logins: DataFrame, root: str):
        debits = transactions.filter(rules.is_web_debit() & rules.is_unreversed())
        debits = debits.select(_ID, "member_id", _AT, "amount").dropna()
        logins = logins.select("member_id", "login_date").dropna()
        super().__init__(union_all([debits, logins]), root)
        self._debits = EventHistory(debits, f"{root}/debits", _ID, _AT)
        self._logins = EventHistory(
            logins, f"{root}/logins", "login_date", "login_date"
        )
        schema = f"{_TRANSACTION_SCHEMA}, amount decimal(15,2), login_date timestamp"
        self._matches = KeyedTable(self._spark, f"{root}/matches", [_ID], schema)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch)
        login_time = col("login_date")
        buckets = Touched.by(incoming, coalesce(_AT, login_time), LOGIN_LOOKBACK)
        writes = [
            lambda: self._debits.add(incoming.filter(login_time.isNull())),
            lambda: self._logins.add(incoming.filter(login_time.isNotNull())),
        ]
        run_concurrently(self._spark, writes)

        debits = self._debits.affected(buckets)
        logins = self._logins.context(buckets)
        matched = with_latest_event(
            debits, logins, key="member_id", row_id=_ID, at=_AT, event_at="login_date"
        )
        is_recent = login_time >= col(_AT) - interval(LOGIN_LOOKBACK)
        self._matches.upsert(
            matched.withColumn("login_date", when(is_recent, login_time))
        )

    def read(self) -> DataFrame:
        return self._matches.read()
