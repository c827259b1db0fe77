"""Aggregate expressions for exact monetary sums and first and last values in ledger order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from ledgerloom.schemas import MONEY_TOTAL

# Sort keys for an account's running balance.
LEDGER_ORDER = ("transaction_date", "transaction_id")


def total(amount: Column | str) -> Column:
    """Sum the amounts exactly, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def total_credits(amount: Column) -> Column:
    """Sum the positive amounts."""
    return total(when(amount > 0, amount))


def total_debits(amount: Column) -> Column:
    """Sum the absolute values of the negative amounts."""
    return total(when(amount < 0, -amount))


def ledger_order_struct(column: str) -> Column:
    """Wrap the column as ``value`` in a struct that sorts in ledger order, null dates last.

    The struct is null where the column is null, so ``min`` and ``max`` give the first and last
    non-null values. Unlike window functions, they support partial aggregation before the shuffle
    and can be re-aggregated.
    """
    is_undated = isnull("transaction_date").alias("is_undated")
    value = col(column)
    return when(
        value.isNotNull(), struct(is_undated, *LEDGER_ORDER, value.alias("value"))
    )


def last_non_null(column: str) -> Column:
    """Return the group's last non-null value in ledger order."""
    return F.max(ledger_order_struct(column))["value"]
