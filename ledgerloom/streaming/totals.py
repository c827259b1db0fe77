"""Running aggregates: account balances, member features and daily channel totals.

Each batch is pre-aggregated before the shuffle, so a hot account or member yields one row per task.
"""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    to_date,
    unix_date,
)

from ledgerloom.features import activity
from ledgerloom.functions.clock import as_utc
from ledgerloom.functions.money import LEDGER_ORDER, total_credits, total_debits
from ledgerloom.functions.rules import is_unreversed
from ledgerloom.operators.keyed import union_all
from ledgerloom.session import materialize
from ledgerloom.sources.tables import active_member_ids, of_real_members
from ledgerloom.store.keyed import KeyedTable
from ledgerloom.streaming.job import StreamJob

EVENT_FEATURES = (
    "has_direct_deposit",
    "login_freq_90d",
    "nsf_count_6m",
    "debit_swipe_delta",
)


class AccountBalances(StreamJob):
    """Track each account's latest balance in ledger order; backdated rows never overwrite it."""

    def __init__(self, transactions: DataFrame, root: str):
        latest = F.max(struct(*LEDGER_ORDER, "running_balance"))
        balances = (
            transactions.dropna(
                subset=["account_id", "transaction_date", "running_balance"]
            )
            .groupBy("account_id")
            .agg(
                latest["running_balance"].alias("balance"),
                latest["transaction_date"].alias("balance_at"),
                latest["transaction_id"].alias("transaction_id"),
                count("*").alias("txn_count"),
                F.min("running_balance").alias("lowest_balance"),
            )
        )
        super().__init__(balances, root)
        self._table = KeyedTable(
            self._spark, f"{root}/balances", ["account_id"], balances.schema
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch)

    def read(self) -> DataFrame:
        return self._table.read()


class ActivityFeatures(StreamJob):
    """Compute the four event-count features for a fixed ``as_of``, without imputing nulls.

    All members are aggregated and filtered on read, so a reactivated member keeps their history.
    """

    def __init__(
        self,
        transactions: DataFrame,
        logins: DataFrame,
        members: DataFrame,
        as_of: datetime,
        root: str,
    ):
        conditions = activity.build_counter_conditions(as_of)
        ledger_events = (
            activity.add_transaction_flags(transactions.filter(is_unreversed()))
            .filter(reduce(or_, conditions.values()))
            .select(
                "member_id",
                *[condition.alias(name) for name, condition in conditions.items()],
            )
        )
        is_recent = activity.LOGIN_LOOKBACK.holds(col("login_date"), as_of)
        login_events = logins.filter(is_recent).select(
            "member_id", lit(True).alias("logins")
        )
        features = (
            union_all([ledger_events, login_events])
            .groupBy("member_id")
            .agg(*[count_if(name).alias(name) for name in (*conditions, "logins")])
            .select("member_id", *activity.build_counter_features(*EVENT_FEATURES))
        )
        super().__init__(features, root, as_of=as_utc(as_of).isoformat())
        self._members = members
        self._table = KeyedTable(
            self._spark, f"{root}/features", ["member_id"], features.schema
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch)

    def read(self) -> DataFrame:
        return active_member_ids(self._members).join(
            self._table.read(), "member_id", "left"
        )


class ChannelTotals(StreamJob):
    """Aggregate real members' transactions by day and channel; a late row updates its own day.

    Joining the raw stream to members would skew a high-volume member's rows into one task. Each
    batch is therefore pre-aggregated per member before being joined and added to the stored totals.
    """

    _KEYS = ("txn_day", "channel_code")
    _TOTALS = ("txn_count", "credit_total", "debit_total")
    _SCHEMA = (
        "txn_day date, channel_code string, "
        "txn_count long, credit_total decimal(25,2), debit_total decimal(25,2)"
    )

    def __init__(self, transactions: DataFrame, members: DataFrame, root: str):
        valid_txns = transactions.filter(
            is_unreversed() & isnotnull("transaction_date")
        )
        day = to_date("transaction_date").alias("txn_day")
        super().__init__(
            valid_txns.select("member_id", day, "channel_code", "amount"), root
        )
        self._members = members
        epoch_day = unix_date("txn_day")
        self._table = KeyedTable(
            self._spark, f"{root}/totals", self._KEYS, self._SCHEMA, epoch_day
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.progress > batch_id:
            return
        member_totals = batch.groupBy("member_id", *self._KEYS).agg(
            count("*").alias("txn_count"),
            total_credits(col("amount")).alias("credit_total"),
            total_debits(col("amount")).alias("debit_total"),
        )
        batch_totals = materialize(
            self._sum(of_real_members(member_totals, self._members))
        )
        existing = self._table.read(matching=batch_totals.select(*self._KEYS))
        self._table.upsert(
            self._sum(batch_totals.unionByName(existing)), step=batch_id + 1
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _sum(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEYS).agg(
            *[F.sum(name).alias(name) for name in self._TOTALS]
        )
