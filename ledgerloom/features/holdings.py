"""Member holdings features: tenure, product count and balance trend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, count_distinct, isnotnull

from ledgerloom.features.runs import Measure, Runs, RunAggregator
from ledgerloom.functions.clock import (
    LOOKBACK_DAYS,
    LookbackPeriod,
    lookback,
    full_days_between,
)
from ledgerloom.functions.money import ledger_order_struct, total
from ledgerloom.operators.keyed import look_up
from ledgerloom.sources.tables import non_test_member_ids

DAYS_PER_YEAR = 365.25

_ACCOUNT_RUN_KEYS = ["account_id", "as_of"]


def tenure_years(as_of: Column) -> Column:
    """Convert full days of membership to years (4 decimals). Negative for a future open date."""
    return bround(
        full_days_between(col("membership_open_date"), as_of) / DAYS_PER_YEAR, 4
    )


def opening_balances_from_extract(transactions: DataFrame, runs: Runs) -> DataFrame:
    """Compute first non-null running balance minus first non-null amount, per run and account."""
    return _compute_opening_balances(
        _build_first_value_aggregator(runs, period=None).per_run(
            transactions, "account_id"
        )
    )


def opening_balances_from_ledger(
    ledger: DataFrame, members: DataFrame, runs: Runs
) -> DataFrame:
    """Compute opening balances from the unreversed ``ledger`` rows in each run's lookback.

    Only non-test members are included. Rows are aggregated before the join to members, so the
    ledger itself is never shuffled.
    """
    aggregator = _build_first_value_aggregator(runs, lookback(LOOKBACK_DAYS))
    return _compute_opening_balances(
        aggregator.per_run(ledger, "account_id", only=non_test_member_ids(members))
    )


def with_opening_balances(
    accounts: DataFrame,
    opening_balances: DataFrame,
    runs: Runs,
    has_duplicate_ids: bool = False,
) -> DataFrame:
    """Join each run's accounts to their balance before the first transaction in the lookback.

    If that balance is unknown, ``from_transactions`` is false and the current balance is used.
    """
    return (
        look_up(
            runs.assign(accounts),
            opening_balances,
            _ACCOUNT_RUN_KEYS,
            has_duplicate_ids,
        )
        .withColumn("from_transactions", isnotnull("opening_balance"))
        .withColumn("opening_balance", coalesce("opening_balance", "current_balance"))
    )


def product_count() -> Column:
    """Return an aggregate expression that counts a member's distinct account types."""
    return count_distinct("account_type_code").alias("product_count")


def balance_trend() -> Column:
    """Return an aggregate expression for a member's total current minus total opening balance.

    The two are summed separately, so an account with a null current balance still contributes
    its opening balance. Despite its name, the feature is a total and not an average.
    """
    delta = total("current_balance") - total("opening_balance")
    return delta.cast("double").alias("avg_balance_trend")


def compute_account_features(balances: DataFrame, runs: Runs) -> DataFrame:
    """Compute ``product_count`` and ``avg_balance_trend`` per run and member from ``balances``."""
    return runs.aggregate(balances, "member_id", product_count(), balance_trend())


def _build_first_value_aggregator(
    runs: Runs, period: LookbackPeriod | None
) -> RunAggregator:
    columns = ("running_balance", "amount")
    measures = {
        name: Measure(ledger_order_struct(name), period, F.min) for name in columns
    }
    return RunAggregator(runs, "transaction_date", measures)


def _compute_opening_balances(first_values: DataFrame) -> DataFrame:
    opening_balance = col("running_balance.value") - col("amount.value")
    return first_values.select(
        *_ACCOUNT_RUN_KEYS, opening_balance.alias("opening_balance")
    )
