"""Member engagement reports: recency, lapsed deposits, cohorts and active member counts.

Events are first aggregated to one row per member and day or month, which bounds each member's
row count and limits skew in joins and window functions.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    median,
    sequence,
    to_date,
    when,
    year,
)

from ledgerloom.functions import clock, rules
from ledgerloom.sources.tables import (
    Sources,
    active_member_ids,
    of_active_members,
    of_real_members,
)

INACTIVE_AFTER_DAYS = 90
# A direct deposit is regular after MIN_REGULAR_DEPOSIT_DAYS distinct deposit days. It lapses when
# the time since the last deposit exceeds LAPSE_GAP_MULTIPLIER times the median gap.
MIN_REGULAR_DEPOSIT_DAYS = 3
LAPSE_GAP_MULTIPLIER = 2

ACTIVITIES = ("login", "swipe", "direct_deposit")


def compute_member_recency(sources: Sources, as_of: datetime) -> DataFrame:
    """Find each active member's last initiated transaction and login, and flag inactivity."""
    as_of_ts = clock.instant(as_of)

    def get_last_event_times(
        events: DataFrame, time_column: str, alias: str
    ) -> DataFrame:
        return (
            events.filter(col(time_column) <= as_of_ts)
            .groupBy("member_id")
            .agg(F.max(time_column).alias(alias))
        )

    initiated_transactions = sources.transactions.filter(rules.is_member_initiated())
    days_inactive = clock.full_days_between(
        greatest("last_txn_at", "last_login_at"), as_of_ts
    )
    return (
        active_member_ids(sources.members)
        .join(
            get_last_event_times(
                initiated_transactions, "transaction_date", "last_txn_at"
            ),
            "member_id",
            "left",
        )
        .join(
            get_last_event_times(sources.logins, "login_date", "last_login_at"),
            "member_id",
            "left",
        )
        .withColumn("days_quiet", days_inactive.cast("int"))
        .withColumn("is_quiet", ~rules.holds(col("days_quiet") < INACTIVE_AFTER_DAYS))
    )


def detect_direct_deposit_lapses(
    transactions: DataFrame, members: DataFrame, as_of: datetime
) -> DataFrame:
    """Active members with a regular direct deposit, and whether it is overdue by its own rhythm."""
    as_of_ts, day = clock.instant(as_of), col("day")
    is_deposit = rules.is_unreversed() & rules.is_direct_deposit()
    deposit_days = (
        transactions.filter((col("transaction_date") <= as_of_ts) & is_deposit)
        .select("member_id", to_date("transaction_date").alias("day"))
        .distinct()
    )
    previous_deposit_day = lag(day).over(Window.partitionBy("member_id").orderBy(day))
    return (
        of_active_members(deposit_days, members)
        .withColumn("gap", datediff(day, previous_deposit_day))
        .groupBy("member_id")
        .agg(
            count("*").cast("int").alias("deposit_days"),
            F.max(day).alias("last_deposit_day"),
            median("gap").alias("usual_gap_days"),
            datediff(as_of_ts, F.max(day)).alias("days_since"),
        )
        .filter(col("deposit_days") >= MIN_REGULAR_DEPOSIT_DAYS)
        .withColumn(
            "lapsed", col("days_since") > LAPSE_GAP_MULTIPLIER * col("usual_gap_days")
        )
    )


def compute_cohort_activity(
    sources: Sources, as_of: datetime, months: int = 9
) -> DataFrame:
    """Compute the monthly activity rate of each join-year cohort over the last ``months`` months.

    A member is active in any month with a login or a member-initiated transaction.
    """
    end_month = clock.month_start(clock.instant(as_of))
    start_month = add_months(end_month, 1 - months)
    month = col("month_start")
    events = (
        sources.transactions.filter(rules.is_member_initiated())
        .select("member_id", col("transaction_date").alias("at"))
        .union(sources.logins.select("member_id", "login_date"))
        .filter((col("at") >= start_month) & (col("at") < add_months(end_month, 1)))
    )
    active_months = events.select(
        "member_id", clock.month_start("at").alias("month_start")
    ).distinct()

    open_date = col("membership_open_date")
    return (
        sources.members.filter(rules.is_real_member())
        .withColumn(
            "month_start",
            explode(sequence(start_month, end_month, expr("INTERVAL 1 MONTH"))),
        )
        .filter(open_date < add_months(month, 1))
        .join(
            active_months.withColumn("is_active", lit(True)),
            ["member_id", "month_start"],
            "left",
        )
        .groupBy(year(open_date).alias("cohort_year"), month)
        .agg(count("*").alias("member_count"), count("is_active").alias("active_count"))
        .withColumn("active_share", col("active_count") / col("member_count"))
    )


def count_active_members(
    sources: Sources,
    start_date: date,
    end_date: date,
    window_days: Sequence[int] = (1, 30, 90),
) -> DataFrame:
    """Count distinct non-test members per activity and day over each trailing window.

    Each active day starts an interval that ends before the member's next active day, which avoids
    double counting. Counts are exact and cost no more than approximate sketches, because the
    member filter already requires a shuffle.
    """
    day = col("day")
    report_date = col("activity_day")
    activity_days = _get_activity_days(
        sources, start_date - timedelta(days=max(window_days) - 1), end_date
    )
    next_active_day = lead(day).over(
        Window.partitionBy("member_id", "activity").orderBy(day)
    )
    intervals = (
        of_real_members(activity_days, sources.members)
        .withColumn("until", coalesce(next_active_day - 1, lit(end_date)))
        .groupBy("activity", day, "until")
        .count()
    )
    # Zero-count intervals act as a date spine, so days with no activity still appear.
    zero_count_intervals = sources.members.sparkSession.range(1).select(
        explode(lit(list(ACTIVITIES))), lit(start_date), lit(end_date), lit(0)
    )
    window_counts = {
        days: when(datediff(report_date, day) < days, col("count"))
        for days in window_days
    }
    return (
        intervals.union(zero_count_intervals)
        .withColumn("activity_day", explode(sequence(day, "until")))
        .filter(report_date >= start_date)
        .groupBy("activity", report_date)
        .agg(
            *[
                F.sum(window_counts[days].otherwise(0)).alias(f"members_{days}d")
                for days in window_days
            ]
        )
    )


def _get_activity_days(sources: Sources, start_date: date, end_date: date) -> DataFrame:
    login, swipe, deposit = ACTIVITIES
    activity_type = when(rules.is_debit_swipe(), swipe).when(
        rules.is_direct_deposit(), deposit
    )
    events = (
        sources.transactions.filter(rules.is_unreversed())
        .select(
            "member_id",
            activity_type.alias("activity"),
            col("transaction_date").alias("at"),
        )
        .union(sources.logins.select("member_id", lit(login), "login_date"))
        .filter((col("at") >= start_date) & (col("at") < end_date + timedelta(days=1)))
    )
    activity_days = events.select("member_id", "activity", to_date("at").alias("day"))
    return activity_days.dropna().distinct()
