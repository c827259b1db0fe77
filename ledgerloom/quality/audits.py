"""Audit the source tables for rows that the extracts would drop, misattribute or receive late.

The ledger is always aggregated to one row per key before it is joined, so a member, account or
null key that covers a third of its rows does not skew the join.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.functions import clock, rules
from ledgerloom.functions.money import total
from ledgerloom.operators.keyed import union_all
from ledgerloom.schemas import MONEY_TOTAL
from ledgerloom.session import materialize
from ledgerloom.sources.tables import Sources

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
SKETCH_BITS = 14

PATTERNS = {"direct_deposit": rules.DIRECT_DEPOSIT_TERMS, "nsf": rules.NSF_TERMS}


def audit_foreign_keys(sources: Sources) -> DataFrame:
    """Report the checked count, violation count and lowest violating ID per foreign key rule."""
    member_ids = sources.members.select("member_id")
    owners = sources.accounts.select("account_id", F.col("member_id").alias("owner_id"))
    ledger = sources.transactions

    accounts = _count_per_key(sources.accounts, "account_id", "member_id")
    entries = _count_per_key(ledger, "transaction_id", "account_id", "member_id")
    entries = _join_referenced_table(
        _join_referenced_table(entries, "account_id", owners), "member_id", member_ids
    )
    reversal_key = "reversal_transaction_id"
    transfer_key = "related_account_id"
    reversals = _count_per_key(
        ledger.dropna(subset=reversal_key), "transaction_id", reversal_key
    )
    transfers = _count_per_key(
        ledger.filter("is_internal_transfer"), "transaction_id", transfer_key
    )
    reports = [
        _summarise_violations(
            _join_referenced_table(accounts, "member_id", member_ids),
            account_member=_is_orphan("member_id"),
        ),
        _summarise_violations(
            entries,
            txn_member=_is_orphan("member_id"),
            txn_account=_is_orphan("account_id"),
            txn_owner=F.col("member_id") != F.col("owner_id"),
        ),
        _summarise_violations(
            _join_referenced_table(
                reversals, reversal_key, ledger.select("transaction_id")
            ),
            reversal_target=_is_orphan(reversal_key),
        ),
        _summarise_violations(
            _join_referenced_table(transfers, transfer_key, owners),
            transfer_account=_is_orphan(transfer_key),
        ),
    ]
    return union_all(reports)


def _count_per_key(df: DataFrame, row_id: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("rows"), F.min(row_id).alias("first_id")
    )


def _join_referenced_table(
    df: DataFrame, foreign_key: str, referenced: DataFrame
) -> DataFrame:
    """Left join ``referenced``, matching its first column to ``foreign_key``."""
    referenced = referenced.withColumnRenamed(
        referenced.columns[0], f"found_{foreign_key}"
    )
    return df.join(
        referenced, F.col(foreign_key) == F.col(f"found_{foreign_key}"), "left"
    )


def _is_orphan(foreign_key: str) -> Column:
    return isnull(f"found_{foreign_key}")


def _summarise_violations(
    key_counts: DataFrame, **violation_conditions: Column
) -> DataFrame:
    """Return one report row per named rule. A rule skips rows where its condition is null."""
    results = [
        struct(
            lit(name).alias("rule_name"),
            zeroifnull(F.sum(when(violated.isNotNull(), F.col("rows")))).alias(
                "checked_count"
            ),
            zeroifnull(F.sum(when(violated, F.col("rows")))).alias("broken_count"),
            F.min(when(violated, F.col("first_id"))).alias("first_broken_id"),
        )
        for name, violated in violation_conditions.items()
    ]
    return key_counts.agg(array(*results).alias("lines")).select(inline("lines"))


def reconcile_extracts(
    sources: Sources, as_of: datetime, days: int = clock.LONG_LOOKBACK_DAYS
) -> DataFrame:
    """Total the source rows and amounts by outcome: ``extracted`` or the first exclusion reason."""
    members = sources.members
    is_real = rules.is_real_member()

    def reconcile_table(
        name: str, df: DataFrame, amount_column: str, outcome: Column
    ) -> DataFrame:
        per_member = df.groupBy("member_id", outcome.alias("own_outcome")).agg(
            count("*").alias("rows"), F.sum(amount_column).alias("money")
        )
        owners = members.select(
            "member_id", "is_test_account", lit(True).alias("is_member")
        )
        filters = {"no_member": F.col("is_member"), "test_member": is_real}
        return (
            per_member.join(owners, "member_id", "left")
            .withColumn(
                "outcome",
                _first_failed_condition(filters, otherwise=F.col("own_outcome")),
            )
            .groupBy(lit(name).alias("source_table"), "outcome")
            .agg(F.sum("rows").alias("row_count"), total("money").alias("money_total"))
        )

    member_outcome = _first_failed_condition(
        {"test_member": is_real, "status": rules.is_active_member()}
    )
    account_outcome = _first_failed_condition(
        {"status": rules.is_open_or_dormant_account()}
    )
    ledger_outcome = _first_failed_condition(
        {
            "reversed": rules.is_unreversed(),
            "outside_lookback": rules.in_lookback(as_of, days),
        }
    )
    member_summary = members.groupBy(
        lit("members").alias("source_table"), member_outcome.alias("outcome")
    ).agg(
        count("*").alias("row_count"), lit(None).cast(MONEY_TOTAL).alias("money_total")
    )
    return union_all(
        [
            member_summary,
            reconcile_table(
                "accounts", sources.accounts, "current_balance", account_outcome
            ),
            reconcile_table("txns", sources.transactions, "amount", ledger_outcome),
        ]
    )


def _first_failed_condition(
    conditions: Mapping[str, Column], otherwise: Column | str = "extracted"
) -> Column:
    failures = [
        when(~rules.holds(condition), reason)
        for reason, condition in conditions.items()
    ]
    return coalesce(*failures, lit(otherwise))


def audit_late_arrivals(
    transactions: DataFrame, days: int = clock.LOOKBACK_DAYS
) -> DataFrame:
    """Count, per month and channel, rows that arrived too late for their nightly run or any run."""
    expected_run = _next_run_date("transaction_date")
    actual_run = _next_run_date("created_date")
    delay = greatest(datediff(actual_run, expected_run), lit(0))
    never_seen = to_date("transaction_date") < date_sub(actual_run, days)
    return (
        transactions.dropna(subset=["transaction_date", "created_date"])
        .groupBy(
            clock.month_start("transaction_date").alias("month_start"), "channel_code"
        )
        .agg(
            count("*").alias("txn_count"),
            count_if(delay > 0).alias("late_count"),
            F.max(delay).alias("max_delay_days"),
            count_if(never_seen).alias("never_seen_count"),
        )
    )


def _next_run_date(column: str) -> Column:
    """Return the date of the first nightly run at or after the timestamp."""
    offset = timedelta(days=1) - clock.NIGHTLY_RUN_TIME - clock.MICROSECOND
    return to_date(F.col(column) + clock.interval(offset))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact null and blank counts and an approximate distinct count per table and column."""
    return union_all(
        _profile_table(df).select(lit(name).alias("source_table"), "*")
        for name, df in tables.items()
    )


def _profile_table(df: DataFrame) -> DataFrame:
    """Profile each column. Sketches run outside codegen, so other per-row work is done first."""
    derived_columns, profiles = {}, []
    for name, data_type in df.dtypes:
        hash_column = f"{name}_hash"
        blank_column = f"{name}_is_blank"
        # Hash so the sketch accepts any type and counts empty strings, which it otherwise skips.
        derived_columns[hash_column] = when(isnotnull(name), xxhash64(name))
        derived_columns[blank_column] = trim(name) == ""
        blank_count = (
            count_if(blank_column) if data_type == "string" else lit(0).cast("long")
        )
        distinct_estimate = hll_sketch_estimate(
            hll_sketch_agg(hash_column, SKETCH_BITS)
        )
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(hash_column)).alias("null_count"),
                blank_count.alias("blank_count"),
                distinct_estimate.alias("distinct_estimate"),
            )
        )
    stats = df.withColumns(derived_columns).agg(array(*profiles).alias("profiles"))
    return stats.select(inline("profiles"))


def audit_description_patterns(transactions: DataFrame) -> DataFrame:
    """Count the total and exclusive matches for each term of the two description patterns.

    Each term's most frequent matching description is included to help spot false positives.
    """
    search_terms = [term for terms in PATTERNS.values() for term in terms]
    description_counts = (
        transactions.filter(rules.description_matches(search_terms))
        .groupBy("description", "member_id")
        .agg(count("*").alias("rows"))
    )
    terms = array(
        *[col for pattern in PATTERNS.items() for col in _term_match_columns(*pattern)]
    )
    matches = materialize(
        description_counts.select("*", inline(terms)).filter("is_match")
    )

    keys = ["pattern_name", "term_number"]
    counts = matches.groupBy(*keys).agg(
        F.sum("rows").alias("match_count"),
        count_distinct("member_id").alias("member_count"),
        F.sum(when(F.col("is_sole"), F.col("rows"))).alias("sole_count"),
    )
    top_descriptions = (
        matches.groupBy(*keys, "description")
        .agg((-F.sum("rows")).alias("rarity"))
        .groupBy(*keys)
        .agg(
            F.min(struct("rarity", "description"))["description"].alias(
                "top_description"
            )
        )
    )
    placeholder = transactions.sparkSession.range(1).select(
        lit("").alias("description")
    )
    all_terms = placeholder.select(inline(terms)).select(*keys)
    return (
        all_terms.join(counts, keys, "left")
        .join(top_descriptions, keys, "left")
        .fillna(0)
    )


def _term_match_columns(pattern_name: str, terms: Sequence[str]) -> list[Column]:
    return [
        struct(
            lit(pattern_name).alias("pattern_name"),
            lit(number).alias("term_number"),
            rules.description_matches([term]).alias("is_match"),
            (~rules.description_matches([t for t in terms if t != term])).alias(
                "is_sole"
            ),
        )
        for number, term in enumerate(terms, start=1)
    ]
