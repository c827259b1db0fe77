"""Update the three ledger features incrementally, without rescanning the lookback period."""

from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from ledgerloom.features import activity
from ledgerloom.features.activity import COUNTERS, TRANSACTION_FLAGS
from ledgerloom.functions import clock
from ledgerloom.functions.rules import holds, is_unreversed
from ledgerloom.ledger.feed import get_accepted_changes, parse_changes
from ledgerloom.operators.keyed import get_latest_per_key, union_all
from ledgerloom.session import run_concurrently, configure
from ledgerloom.sources.tables import active_member_ids
from ledgerloom.store.folders import Commit, CommitFolders
from ledgerloom.store.keyed import DELETED_COLUMN, KeyedTable

_JOURNAL_ENTRY_COLUMNS = (
    "change_id",
    "member_id",
    "transaction_date",
    *TRANSACTION_FLAGS,
)
_JOURNAL_SCHEMA = (
    "transaction_id long, change_id long, member_id long, transaction_date timestamp, "
    "is_direct_deposit boolean, is_nsf boolean, is_debit_swipe boolean, sign int, day date"
)
_COUNTERS_SCHEMA = ", ".join(f"{name} long" for name in ("member_id", *COUNTERS))
_FEATURES = ("has_direct_deposit", "nsf_count_6m", "debit_swipe_delta")
_DAY_TRANSACTION_KEYS = ("day", "transaction_id")


class ActivityState:
    """Per-member counters, backed by a journal of the underlying transactions.

    The journal is append-only: a change is recorded with sign 1, and the version it replaces is
    retracted with sign -1. Each nightly run adds its own entries to the counters and adjusts for
    older entries that have crossed a lookback boundary since the previous run. A run's entries
    and counters are committed atomically.

    Current entries are also indexed by transaction id and by day. A run reads only the partitions
    of those two tables that cover its changes and the lookback boundaries, not older journals.
    """

    def __init__(self, spark: SparkSession, root: str):
        configure(spark)
        self._spark = spark
        self._nights = CommitFolders(spark, f"{root}/nights")
        self._by_id = KeyedTable(
            spark, f"{root}/by_id", ["transaction_id"], _JOURNAL_SCHEMA
        )
        self._by_day = KeyedTable(
            spark,
            f"{root}/by_day",
            _DAY_TRANSACTION_KEYS,
            _JOURNAL_SCHEMA,
            unix_date("day"),
        )

    @property
    def as_of(self) -> datetime:
        """The timestamp of the last committed run. Raises if the state is uninitialized."""
        return datetime.fromisoformat(self._nights.newest().notes["as_of"])

    def start(self, transactions: DataFrame, as_of: datetime) -> None:
        """Initialize the counters from the ledger. No-op if the state already exists.

        Rows that match no counter at ``as_of`` are skipped, since they cannot match later.
        """
        if self._nights.count():
            return
        entries = _to_journal_entries(
            transactions.withColumn("change_id", lit(None).cast("long"))
        )
        matching_entries = entries.filter(
            reduce(or_, activity.build_counter_conditions(as_of).values())
        )
        self._store_night(
            as_of, matching_entries.withColumn("sign", lit(1)), carried=[]
        )

    def advance(self, feed: DataFrame, as_of: datetime) -> None:
        """Apply the change feed and advance to ``as_of``, ignoring replayed or stale changes.

        No-op if ``as_of`` is at or before the last committed run.
        """
        previous_as_of = self.as_of
        last_commit = self._nights.newest()
        if clock.as_utc(as_of) <= previous_as_of:
            return
        self._file_entries(last_commit)
        lookups = [
            lambda: self._by_id.read(matching=feed.select("transaction_id")),
            lambda: self._by_day.read(
                matching=_get_boundary_days(self._spark, previous_as_of, as_of)
            ),
        ]
        existing_entries, boundary_entries = run_concurrently(self._spark, lookups)
        carried = [
            self._counters(last_commit),
            _compute_counter_deltas(boundary_entries, as_of, previous_as_of),
        ]
        self._store_night(as_of, _build_change_entries(feed, existing_entries), carried)

    def features(self, members: DataFrame) -> DataFrame:
        """Return the three features per active member as of the last run, without imputation."""
        counters = self._counters(self._nights.newest())
        member_counters = active_member_ids(members).join(counters, "member_id", "left")
        return member_counters.select(
            "member_id", *activity.build_counter_features(*_FEATURES)
        )

    def _store_night(
        self, as_of: datetime, entries: DataFrame, carried: list[DataFrame]
    ) -> None:
        with self._nights.new(as_of=clock.as_utc(as_of).isoformat()) as commit:
            journal = entries.withColumn("day", to_date("transaction_date"))
            journal.write.parquet(f"{commit.folder}/journal")
            deltas = _compute_counter_deltas(self._journal(commit), as_of)
            counters = union_all([deltas, *carried]).groupBy("member_id")
            counters = counters.agg(*[F.sum(name).alias(name) for name in COUNTERS])
            counters.write.parquet(f"{commit.folder}/counters")
        self._file_entries(commit)

    def _file_entries(self, commit: Commit) -> None:
        """Upsert a commit's journal into the index tables. Safe to retry after an interruption."""
        stale_tables = [
            table
            for table in (self._by_id, self._by_day)
            if table.progress < commit.number
        ]
        if not stale_tables:
            return
        journal = self._journal(commit)
        is_new = col("sign") == 1
        countable_entries = journal.filter(
            isnotnull("day") & reduce(or_, map(col, TRANSACTION_FLAGS))
        )
        updates = {
            self._by_id: journal.filter(is_new),
            self._by_day: get_latest_per_key(
                countable_entries, _DAY_TRANSACTION_KEYS, "sign"
            ).withColumn(DELETED_COLUMN, ~is_new),
        }
        run_concurrently(
            self._spark,
            [partial(t.upsert, updates[t], commit.number) for t in stale_tables],
        )

    def _journal(self, commit: Commit) -> DataFrame:
        return self._spark.read.schema(_JOURNAL_SCHEMA).parquet(
            f"{commit.folder}/journal"
        )

    def _counters(self, commit: Commit) -> DataFrame:
        return self._spark.read.schema(_COUNTERS_SCHEMA).parquet(
            f"{commit.folder}/counters"
        )


def _to_journal_entries(transactions: DataFrame) -> DataFrame:
    flags = {flag: holds(is_unreversed() & col(flag)) for flag in TRANSACTION_FLAGS}
    return (
        activity.add_transaction_flags(transactions)
        .withColumns(flags)
        .select("transaction_id", *_JOURNAL_ENTRY_COLUMNS)
    )


def _build_change_entries(feed: DataFrame, existing_entries: DataFrame) -> DataFrame:
    """For each transaction with a newer change, emit the latest version and retract any old one."""
    changes = _to_journal_entries(get_accepted_changes(parse_changes(feed)))
    version = struct(*_JOURNAL_ENTRY_COLUMNS)
    is_change = isnull("sign")
    latest = (
        changes.unionByName(existing_entries, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            F.max(when(is_change, version)).withField("sign", lit(1)).alias("new"),
            F.max(when(~is_change, version)).withField("sign", lit(-1)).alias("old"),
        )
    )
    is_newer = isnotnull("new") & ~holds(col("old.change_id") >= col("new.change_id"))
    signed_entries = array_compact(array("new", "old"))
    return latest.filter(is_newer).select("transaction_id", inline(signed_entries))


def _compute_counter_deltas(
    entries: DataFrame, as_of: datetime, previous_as_of: datetime | None = None
) -> DataFrame:
    """Compute each entry's counter contributions at ``as_of``, minus any at ``previous_as_of``."""

    def get_contributions(run_time: datetime) -> dict[str, Column]:
        conditions = activity.build_counter_conditions(run_time)
        return {
            name: when(conditions[name], col("sign")).otherwise(0) for name in COUNTERS
        }

    deltas = get_contributions(as_of)
    if previous_as_of is not None:
        deltas = {
            name: deltas[name] - previous
            for name, previous in get_contributions(previous_as_of).items()
        }
    return entries.select("member_id", *[deltas[name].alias(name) for name in COUNTERS])


def _get_boundary_days(
    spark: SparkSession, previous_as_of: datetime, as_of: datetime
) -> DataFrame:
    """Return the days crossed by any lookback boundary between the two runs."""
    date_ranges = [
        sequence(lit(old_boundary.date()), lit(new_boundary.date()))
        for _, period in COUNTERS.values()
        for old_boundary, new_boundary in zip(
            period.edges(previous_as_of), period.edges(as_of), strict=True
        )
    ]
    return spark.range(1, numPartitions=1).select(
        explode(concat(*date_ranges)).alias("day")
    )
