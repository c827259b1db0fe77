"""Running balance analysis: reconciliation, average daily balances and overdrafts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from ledgerloom.functions.clock import LOOKBACK_DAYS, instant, lookback
from ledgerloom.functions.money import LEDGER_ORDER, last_non_null
from ledgerloom.functions.rules import holds, is_nsf_event
from ledgerloom.operators.running import with_running_aggregates


def reconcile_balances(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reconcile each account's running balances against its transactions and current balance.

    A break is a row whose balance differs from the previous balance plus its amount; if any of
    these is null, the row is not a break. Reversed rows are included because they affected the
    balance. ``difference`` is the current balance minus the last ledger balance.
    """
    balance = col("running_balance")
    entries = transactions.filter(
        isnotnull("account_id") & isnotnull("transaction_date")
    )
    entries = with_running_aggregates(
        entries.select("account_id", *LEDGER_ORDER, "amount", "running_balance"),
        ["account_id"],
        LEDGER_ORDER,
        # Wrap the balance in a struct so a null in the previous row is not skipped.
        previous={"before": struct(balance)},
    )
    is_break = balance != col("before.running_balance") + col("amount")
    first_break = F.min(when(is_break, struct(*LEDGER_ORDER)))
    ledger_summaries = entries.groupBy("account_id").agg(
        count("*").alias("txn_count"),
        count_if(is_break).alias("break_count"),
        first_break["transaction_id"].alias("first_break_id"),
        last_non_null("running_balance").alias("ledger_balance"),
    )
    return (
        accounts.join(ledger_summaries, "account_id", "left")
        .withColumn("difference", col("current_balance") - col("ledger_balance"))
        .select(*ledger_summaries.columns, "difference")
        .fillna(0, ["txn_count", "break_count"])
    )


def find_overdraft_episodes(transactions: DataFrame) -> DataFrame:
    """Return one row per run of consecutive negative-balance entries in an account.

    Uses gaps-and-islands: the episode ID is the count of preceding non-negative balances. The
    entry that ends an episode shares its ID, so one aggregation finds both the lowest balance
    and the recovery time.
    """
    is_overdrawn = col("running_balance") < 0
    entries = transactions.dropna(
        subset=["account_id", "transaction_date", "running_balance"]
    )
    entries = entries.select(
        "account_id",
        *LEDGER_ORDER,
        "running_balance",
        (is_overdrawn & is_nsf_event()).alias("is_nsf")
    )
    non_negative_flag = (~is_overdrawn).cast("int")
    numbered_entries = with_running_aggregates(
        entries,
        ["account_id"],
        LEDGER_ORDER,
        totals={"solvent_so_far": non_negative_flag},
        previous={"was_overdrawn": is_overdrawn},
    )
    first_entry = F.min(struct(*LEDGER_ORDER))
    return (
        numbered_entries.filter(is_overdrawn | col("was_overdrawn"))
        .groupBy(
            "account_id", (col("solvent_so_far") - non_negative_flag).alias("episode")
        )
        .agg(
            first_entry["transaction_id"].alias("first_transaction_id"),
            first_entry["transaction_date"].alias("started_at"),
            F.max(when(~is_overdrawn, col("transaction_date"))).alias("recovered_at"),
            count_if(is_overdrawn).alias("txn_count"),
            F.min("running_balance").alias("lowest_balance"),
            count_if("is_nsf").alias("nsf_count"),
        )
        .drop("episode")
    )


def compute_average_daily_balances(
    opening_balances: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each account's mean and minimum end-of-day balance for ``days`` days before ``as_of``.

    Balances carry forward until the next one, starting from ``opening_balance``; days with no
    known balance are excluded. Weighting balances by duration requires only one row per active
    day (at most ``days`` per account) and none for inactive days.
    """
    day_offset = datediff("transaction_date", instant(lookback(days).start(as_of)))
    closing_rows = (
        transactions.filter(
            day_offset.between(0, days - 1) & isnotnull("running_balance")
        )
        .groupBy("account_id", day_offset.alias("day"))
        .agg(last_non_null("running_balance").alias("balance"))
    )
    opening_rows = opening_balances.select(
        "account_id",
        "member_id",
        lit(-1).alias("day"),
        col("opening_balance").alias("balance"),
    )
    next_day = lead("day", default=days).over(
        Window.partitionBy("account_id").orderBy("day")
    )
    balance_intervals = opening_rows.unionByName(
        closing_rows, allowMissingColumns=True
    ).withColumn("length", next_day - greatest("day", lit(0)))

    balance = col("balance")
    duration = col("length")
    known_days = F.sum(when(balance.isNotNull(), duration).otherwise(0))
    return (
        balance_intervals.groupBy("account_id")
        .agg(
            bool_or(col("day") < 0).alias("has_start"),
            F.max("member_id").alias("member_id"),
            known_days.cast("int").alias("known_days"),
            F.sum(holds(balance < 0).cast("int") * duration)
            .cast("int")
            .alias("negative_days"),
            try_divide(F.sum(balance * duration).cast("double"), known_days).alias(
                "average_balance"
            ),
            F.min(when(duration > 0, balance)).alias("lowest_balance"),
        )
        .filter("has_start")
        .drop("has_start")
    )
