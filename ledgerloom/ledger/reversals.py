"""Trace reversal chains back to their original transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when, zeroifnull

from ledgerloom.functions.money import total
from ledgerloom.functions.rules import is_unreversed
from ledgerloom.operators.graphs import resolve_pointer_chains
from ledgerloom.operators.keyed import look_up
from ledgerloom.schemas import MONEY_TOTAL


def trace_reversal_chains(transactions: DataFrame) -> DataFrame:
    """Return each reversal with its root transaction, depth and chain totals.

    ``net_amount`` sums the root and all its descendants. ``unreversed_amount`` is the same sum
    excluding reversed rows, as the extracts do. An entry with no root has status ``dangling`` if
    its chain references a missing transaction, or ``cycle`` if its chain loops.
    """
    amounts = transactions.select(
        "transaction_id",
        "reversal_transaction_id",
        col("amount").alias("net_amount"),
        when(is_unreversed(), col("amount")).alias("unreversed_amount"),
    )
    amount_columns = ("net_amount", "unreversed_amount")
    is_reversal = isnotnull("reversal_transaction_id")
    entries = resolve_pointer_chains(
        amounts.filter(is_reversal), "transaction_id", "reversal_transaction_id"
    )

    descendant_totals = entries.groupBy("end").agg(
        *[total(name).alias(name) for name in amount_columns]
    )
    roots = amounts.filter(~is_reversal).select(
        col("transaction_id").alias("end"), struct(*amount_columns).alias("root")
    )
    chain_totals = descendant_totals.join(roots, "end").select(
        "end",
        col("end").alias("root_transaction_id"),
        *[
            (col(name) + zeroifnull(f"root.{name}")).cast(MONEY_TOTAL).alias(name)
            for name in amount_columns
        ],
    )

    is_rooted = isnotnull("root_transaction_id")
    status = (
        when(is_rooted, "rooted").when(isnull("end"), "cycle").otherwise("dangling")
    )
    return look_up(entries.drop(*amount_columns), chain_totals, ["end"]).select(
        "transaction_id",
        status.alias("status"),
        "root_transaction_id",
        when(is_rooted, col("steps")).cast("int").alias("depth"),
        *amount_columns,
    )
