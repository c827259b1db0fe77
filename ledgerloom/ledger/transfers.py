"""Match the debit and credit legs of internal transfers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    to_date,
    when,
)

from ledgerloom.functions.money import LEDGER_ORDER
from ledgerloom.functions.rules import holds, is_internal_transfer
from ledgerloom.operators.running import with_running_aggregates

_TRANSFER_MATCH_KEYS = ("sender", "receiver", "size", "day")


def match_internal_transfers(transactions: DataFrame) -> DataFrame:
    """Classify each unreversed transfer leg as ``matched``, ``unmatched`` or ``incomplete``.

    Among legs with the same sender, receiver, absolute amount and date, the k-th debit matches
    the k-th credit. Numbering both sides prevents many-to-many fan-out on repeated transfers.
    """
    amount = col("amount")
    account_id = col("account_id")
    related_account_id = col("related_account_id")
    transfers = transactions.filter(is_internal_transfer())
    is_complete = (
        holds(amount != 0)
        & account_id.isNotNull()
        & related_account_id.isNotNull()
        & isnotnull("transaction_date")
    )
    incomplete_legs = transfers.filter(~is_complete).select(
        "transaction_id", "amount", lit("incomplete").alias("status")
    )

    is_debit = amount < 0
    legs = transfers.filter(is_complete).select(
        *LEDGER_ORDER,
        "amount",
        when(is_debit, account_id).otherwise(related_account_id).alias("sender"),
        when(is_debit, related_account_id).otherwise(account_id).alias("receiver"),
        F.abs(amount).alias("size"),
        to_date("transaction_date").alias("day"),
    )
    numbered_legs = with_running_aggregates(
        legs, [*_TRANSFER_MATCH_KEYS, "amount"], LEDGER_ORDER, totals={"k": lit(1)}
    )

    pair_window = Window.partitionBy(*_TRANSFER_MATCH_KEYS, "k").orderBy("amount")
    credit_id = lead("transaction_id").over(pair_window)
    debit_id = lag("transaction_id").over(pair_window)
    status = when(isnull("counterpart_id"), "unmatched").otherwise("matched")
    return (
        numbered_legs.withColumn("counterpart_id", coalesce(credit_id, debit_id))
        .select("transaction_id", "amount", status.alias("status"), "counterpart_id")
        .unionByName(incomplete_legs, allowMissingColumns=True)
    )
