"""Member spending metrics: cash flow, channels, merchant categories and card activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    grouping,
    lag,
    lead,
    lit,
    nullifzero,
    percentile_approx,
    row_number,
    sequence,
    when,
)

from ledgerloom.features.activity import SWIPE_PERIOD_DAYS
from ledgerloom.functions.clock import MICROSECOND, month_start
from ledgerloom.functions.money import total_credits, total_debits
from ledgerloom.functions.rules import CHANNELS, holds, is_debit_swipe, is_unreversed
from ledgerloom.operators.counting import materialize_counted
from ledgerloom.operators.timeline import TrailingWindow, with_trailing_totals
from ledgerloom.schemas import MONEY_TOTAL
from ledgerloom.sources.tables import (
    active_member_ids,
    of_active_members,
    of_real_members,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_monthly_cash_flow(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Compute inflow and outflow per active member and month, excluding internal transfers.

    Gaps between a member's first and last month are zero-filled, so ``net_change`` always
    compares consecutive calendar months.
    """
    amount = col("amount")
    month = col("month_start")
    external_txns = transactions.filter(
        is_unreversed() & ~holds(col("is_internal_transfer"))
    )
    monthly_totals = (
        external_txns.dropna(subset=["transaction_date", "amount"])
        .groupBy("member_id", month_start("transaction_date").alias("month_start"))
        .agg(
            count("*").alias("txn_count"),
            total_credits(amount).alias("inflow"),
            total_debits(amount).alias("outflow"),
        )
    )
    month_window = Window.partitionBy("member_id").orderBy(month)
    fill_end_month = coalesce(add_months(lead(month).over(month_window), -1), month)
    zero_filled_metrics = {
        name: when(col("month") == month, col(name)).otherwise(0)
        for name in ("txn_count", "inflow", "outflow")
    }
    net_flow = col("net_flow")
    return (
        of_active_members(monthly_totals, members)
        .withColumn("until", fill_end_month)
        .withColumn(
            "month", explode(sequence(month, "until", expr("INTERVAL 1 MONTH")))
        )
        .withColumns({**zero_filled_metrics, "month_start": col("month")})
        .withColumn("net_flow", (col("inflow") - col("outflow")).cast(MONEY_TOTAL))
        .withColumn(
            "net_change",
            (net_flow - lag(net_flow).over(month_window)).cast(MONEY_TOTAL),
        )
        .drop("until", "month")
    )


def compute_channel_mix(transactions: DataFrame, members: DataFrame) -> DataFrame:
    """Count each active member's transactions per channel and identify the most used channel."""
    channel = col("channel_code")
    count_columns = {code: f"{code.lower()}_count" for code in CHANNELS}
    counts = transactions.groupBy("member_id").agg(
        *[
            count_if(channel == code).alias(name)
            for code, name in count_columns.items()
        ],
        count_if(~holds(channel.isin(*CHANNELS))).alias("other_count"),
    )
    max_count = nullifzero(greatest(*count_columns.values()))
    main_channel = coalesce(
        *[
            when(col(count_columns[code]) == max_count, code)
            for code in sorted(CHANNELS)
        ]
    )
    member_counts = active_member_ids(members).join(counts, "member_id", "left")
    return member_counts.fillna(0).withColumn("main_channel", main_channel)


def get_top_spend_categories(
    transactions: DataFrame, members: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each active member's ``top_n`` merchant categories by card spend, with their shares.

    The member total, which includes uncategorized swipes, comes from the same aggregation and
    ranks first. This lets Spark apply the per-member row limit before the shuffle.
    """
    category = col("merchant_category_code")
    spend = col("spend")
    is_total = col("is_total")
    spending = (
        transactions.filter(is_debit_swipe())
        .groupingSets([["member_id", category], ["member_id"]], "member_id", category)
        .agg(
            count("*").alias("swipe_count"),
            total_debits(col("amount")).alias("spend"),
            (grouping(category) == 1).alias("is_total"),
        )
        .filter(is_total | category.isNotNull())
    )
    spend_window = Window.partitionBy("member_id").orderBy(
        is_total.desc(), spend.desc(), category
    )
    return (
        spending.withColumn("place", row_number().over(spend_window))
        .filter(col("place") <= 1 + top_n)
        .withColumn(
            "spend_share", spend.cast("double") / first(spend).over(spend_window)
        )
        .filter(~is_total)
        .transform(of_active_members, members)
        .select(
            "member_id",
            (col("place") - 1).alias("spend_rank"),
            category,
            "swipe_count",
            spend,
            "spend_share",
        )
    )


def compute_trailing_swipe_activity(
    transactions: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute trailing 30-day and prior 30-day card activity for each swipe by a real member."""
    swipes = transactions.filter(is_unreversed() & is_debit_swipe())
    swipes = swipes.select(
        "transaction_id", "member_id", "transaction_date", "amount"
    ).dropna()
    swipes, swipe_count = materialize_counted(of_real_members(swipes, members))

    # Add a microsecond to the bounds so a swipe exactly one period old falls within that period.
    period = timedelta(days=SWIPE_PERIOD_DAYS)
    windows = {
        "swipes_30d": TrailingWindow(lit(1), until=period + MICROSECOND),
        "spend_30d": TrailingWindow(-col("amount"), until=period + MICROSECOND),
        "swipes_prior_30d": TrailingWindow(
            lit(1), since=period + MICROSECOND, until=2 * period + MICROSECOND
        ),
    }
    return with_trailing_totals(
        swipes,
        key="member_id",
        row_id="transaction_id",
        at="transaction_date",
        windows=windows,
        event_count=swipe_count,
    ).select(
        "transaction_id",
        "member_id",
        "swipes_30d",
        col("spend_30d").cast(MONEY_TOTAL),
        "swipes_prior_30d",
        (col("swipes_30d") - col("swipes_prior_30d")).alias("swipe_delta"),
    )


def compute_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate absolute amount quantiles per channel and type using fixed-size sketches."""
    abs_amount = F.abs("amount")
    approx_quantiles = percentile_approx(
        abs_amount, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        transactions.dropna(subset="amount")
        .groupBy("channel_code", "transaction_type_code")
        .agg(
            count("*").alias("txn_count"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
            F.max(abs_amount).alias("max_size"),
        )
    )
