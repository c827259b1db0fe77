"""Transaction anomaly detection against per-member baselines.

Each transaction is compared with the member's other transactions on four features: amount, channel,
time of day and merchant. Each feature yields a surprisal, the natural log of the likelihood ratio
between the member's most typical value and the observed one. The anomaly score is their sum.
Baselines are smoothed towards a population prior, which prevents false positives for new members
and matters less as their history grows.

Baselines are stored as counts and sums, so fitting takes only a few aggregations and each row's
own contribution can be subtracted for leave-one-out scoring.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    hour,
    least,
    lit,
    ln,
    log1p,
    when,
    zeroifnull,
)

from ledgerloom.functions.rules import CHANNELS, is_unreversed
from ledgerloom.operators.keyed import join_null_safe, look_up, union_all
from ledgerloom.session import run_concurrently, materialize
from ledgerloom.sources.tables import Sources, of_real_members

# Weight of the population prior, as an equivalent number of the member's own rows.
PRIOR_ROWS = 5
HOURS_PER_BAND = 4
# Log amounts are modelled with a Student's t-distribution, with a minimum spread of about 10%.
DEGREES_OF_FREEDOM = 8
MIN_VARIANCE = 0.01
# About 1,000 times less likely than the member's most typical transaction.
ANOMALY_THRESHOLD = 7.0

REASONS = ("amount", "channel", "hour", "merchant")

_LOGIN = "login"
_MERCHANT_KEYS = ["member_id", "merchant_name"]
_CELL_KEYS = ["member_id", "kind", "band"]
_OUTPUT_COLUMNS = (
    "transaction_id",
    "member_id",
    "transaction_date",
    "channel_code",
    "amount",
)


def score_transactions(sources: Sources) -> DataFrame:
    """Compute anomaly scores for real members' unreversed transactions with a date and an amount.

    Logins also contribute to each member's time-of-day baseline.
    """
    transactions = _with_transaction_features(sources.transactions)
    aggregation_jobs = [
        lambda: materialize(
            of_real_members(
                _aggregate_cells(transactions, sources.logins), sources.members
            )
        ),
        lambda: materialize(
            of_real_members(_count_merchant_visits(transactions), sources.members)
        ),
    ]
    cells, visit_counts = run_concurrently(transactions.sparkSession, aggregation_jobs)

    surprisals = {reason: col(f"{reason}_surprise") for reason in REASONS}
    max_surprisal = greatest(*surprisals.values())
    main_reason = coalesce(
        *[when(surprisals[name] == max_surprisal, name) for name in REASONS]
    )
    return (
        look_up(
            transactions, _compute_merchant_surprisals(visit_counts), _MERCHANT_KEYS
        )
        .transform(join_null_safe, _build_member_baselines(cells), _CELL_KEYS, "inner")
        .withColumn("amount_surprise", _amount_surprisal())
        .withColumn("merchant_surprise", zeroifnull("merchant_surprise"))
        .withColumn("score", sum(surprisals.values()))
        .select(
            *_OUTPUT_COLUMNS,
            *surprisals.values(),
            "score",
            main_reason.alias("main_reason"),
            (col("score") >= ANOMALY_THRESHOLD).alias("is_unusual"),
        )
    )


def _with_transaction_features(transactions: DataFrame) -> DataFrame:
    """Add ``kind`` (channel and direction), ``band`` (hour bucket) and ``size`` (log amount)."""
    amount = col("amount")
    channel = col("channel_code")
    known_channel = when(channel.isin(*CHANNELS), channel).otherwise("other")
    kind = concat(known_channel, when(amount < 0, " debit").otherwise(" credit"))
    return (
        transactions.filter(is_unreversed())
        .dropna(subset=["member_id", "transaction_date", "amount"])
        .withColumns({"kind": kind, "band": _hour_band("transaction_date")})
        .withColumn("size", log1p(F.abs(amount)))
    )


def _hour_band(timestamp_col: str) -> Column:
    return floor(hour(timestamp_col) / HOURS_PER_BAND)


def _aggregate_cells(transactions: DataFrame, logins: DataFrame) -> DataFrame:
    """Aggregate counts and sums by member, kind and band, giving at most 102 rows per member."""
    logins = logins.dropna().withColumns(
        {"kind": lit(_LOGIN), "band": _hour_band("login_date")}
    )
    log_amount = col("size")
    return (
        union_all(
            [transactions.select(*_CELL_KEYS, log_amount), logins.select(*_CELL_KEYS)]
        )
        .groupBy(*_CELL_KEYS)
        .agg(
            count("*").alias("rows"),
            F.sum(log_amount).alias("sum"),
            F.sum(log_amount**2).alias("squares"),
        )
    )


def _with_population_stats(cells: DataFrame) -> DataFrame:
    """Add population-wide kind and band frequencies, and each kind's log-amount moments."""
    row_count = F.sum("rows")
    kind_stats = cells.groupBy("kind").agg(
        (row_count / cells.filter(col("kind") != _LOGIN).agg(row_count).scalar()).alias(
            "kind_share"
        ),
        (F.sum("sum") / row_count).alias("common_mean"),
        (F.sum("squares") / row_count).alias("common_square"),
    )
    band_stats = cells.groupBy("band").agg(
        (row_count / cells.agg(row_count).scalar()).alias("band_share")
    )
    # Safe to broadcast: there are at most 17 kinds and 6 bands.
    return cells.join(broadcast(kind_stats), "kind").join(broadcast(band_stats), "band")


def _build_member_baselines(cells: DataFrame) -> DataFrame:
    """Compute each cell's channel and hour surprisals, and the sums used to score amounts."""
    kind_window, band_window = (
        Window.partitionBy("member_id", name) for name in ("kind", "band")
    )
    member_stats = {
        "others_of_kind": F.sum("rows").over(kind_window) - 1,
        "others_in_band": F.sum("rows").over(band_window) - 1,
        "kind_sum": F.sum("sum").over(kind_window),
        "kind_squares": F.sum("squares").over(kind_window),
    }
    is_transaction = col("kind") != _LOGIN
    kind_weight = when(
        is_transaction, col("others_of_kind") + PRIOR_ROWS * col("kind_share")
    )
    band_weight = col("others_in_band") + PRIOR_ROWS * col("band_share")
    surprisals = {
        name: ln(F.max(weight).over(Window.partitionBy("member_id")) / weight)
        for name, weight in (
            ("channel_surprise", kind_weight),
            ("hour_surprise", band_weight),
        )
    }
    # Repartition by member so that all three windows share one shuffle.
    by_member = _with_population_stats(cells).repartition("member_id")
    return (
        by_member.withColumns(member_stats)
        .withColumns(surprisals)
        .filter(is_transaction)
    )


def _amount_surprisal() -> Column:
    """Score the log amount against the member's other transactions of the same kind."""
    log_amount = col("size")
    other_count = col("others_of_kind")
    mean = _smoothed_mean(col("kind_sum") - log_amount, other_count, col("common_mean"))
    mean_square = _smoothed_mean(
        col("kind_squares") - log_amount**2, other_count, col("common_square")
    )
    z_squared = (log_amount - mean) ** 2 / greatest(
        mean_square - mean**2, lit(MIN_VARIANCE)
    )
    return (DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_squared / DEGREES_OF_FREEDOM)


def _count_merchant_visits(transactions: DataFrame) -> DataFrame:
    with_merchant = transactions.dropna(subset="merchant_name")
    return with_merchant.groupBy(*_MERCHANT_KEYS).agg(count("*").alias("visits"))


def _compute_merchant_surprisals(visit_counts: DataFrame) -> DataFrame:
    """Compute surprisal from the share of a member's other visits to merchants at least as rare.

    A second charge at an unfamiliar merchant lowers the surprisal but does not reduce it to zero.
    """
    visits = col("visits")
    window = Window.partitionBy("member_id")
    # The histogram has fewer than sqrt(2 * total visits) rows per member.
    histogram = visit_counts.groupBy("member_id", visits).agg(
        F.sum(visits).alias("rows")
    )
    histogram = histogram.withColumns(
        {
            "as_rare": F.sum("rows").over(window.orderBy(visits)),
            "all": F.sum("rows").over(window),
        }
    )
    single_visit_rate = visit_counts.agg(
        (count_if(visits == 1) + 1) / (F.sum(visits) + 1)
    ).scalar()
    prior_share = least(visits * single_visit_rate, lit(1.0))
    share = _smoothed_mean(col("as_rare") - visits, col("all") - visits, prior_share)
    share = when(col("as_rare") < col("all"), share).otherwise(1.0)
    surprisals = histogram.select(
        "member_id", visits, ln(1 / share).alias("merchant_surprise")
    )
    return look_up(visit_counts, surprisals, ["member_id", "visits"]).drop("visits")


def _smoothed_mean(
    observed_sum: Column, observed_count: Column, prior_mean: Column
) -> Column:
    """Return the member's mean, shrunk towards the population mean when there are few rows."""
    return (observed_sum + PRIOR_ROWS * prior_mean) / (observed_count + PRIOR_ROWS)
