"""As-of joins, trailing windows and sessionization, all without per-key range self-joins.

Each needs only a sort or an equi-join, even for a member with millions of events in one window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    inline,
    last,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from ledgerloom.functions.clock import MICROSECOND, instants, interval
from ledgerloom.operators.counting import materialize_counted
from ledgerloom.operators.keyed import join_null_safe, look_up, union_all
from ledgerloom.operators.running import (
    slice_count,
    with_bisect_right,
    with_running_aggregates,
)
from ledgerloom.session import materialize, rows_per_task


@dataclass(frozen=True)
class TrailingWindow:
    """The sum of ``value`` over the events whose age is at least ``since`` and below ``until``."""

    value: Column
    until: timedelta
    since: timedelta = timedelta(0)


def with_trailing_totals(
    events: DataFrame,
    *,
    key: str,
    row_id: str,
    at: str,
    windows: Mapping[str, TrailingWindow],
    event_count: int,
) -> DataFrame:
    """Add per-key totals over trailing windows relative to each event's timestamp.

    The cost does not depend on the number of events in a window. Regular keys take a single pass;
    hot keys use a method that shuffles more but can be spread across tasks. ``events`` should be
    materialized with non-null timestamps, and ``event_count`` be its row count or slightly more.
    """
    spark = events.sparkSession
    if event_count <= rows_per_task(spark):
        return _trailing_in_one_pass(events, key, at, windows)

    # There cannot be more hot keys than slices, so they are safe to broadcast.
    hot_keys = (
        events.groupBy(key)
        .count()
        .filter(col("count") > event_count / slice_count(spark))
    )
    hot_keys = broadcast(materialize(hot_keys.select(key)))
    regular, skewed = (
        join_null_safe(events, hot_keys, [key], how) for how in ("anti", "semi")
    )
    return _trailing_in_one_pass(regular, key, at, windows).unionByName(
        _trailing_from_deltas(skewed, key, row_id, at, windows)
    )


def with_latest_event(
    rows: DataFrame, events: DataFrame, *, key: str, row_id: str, at: str, event_at: str
) -> DataFrame:
    """Add the latest ``event_at`` at or before ``at`` among the events with the row's key.

    The result is null if there is no such event, or if the row's key or timestamp is null.
    """
    lookup = events.dropna(subset=[key, event_at]).select(
        key, col(event_at).alias(at), event_at
    )
    timeline, row_count = materialize_counted(_union_for_asof_join(rows, lookup))
    forward_filled = with_running_aggregates(
        timeline,
        [key],
        [at, "_asks", row_id],
        previous={event_at: col(event_at)},
        row_count=row_count,
    )
    return forward_filled.filter("_asks").select(*rows.columns, event_at)


def join_latest_version(
    rows: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    at: str,
    known_at: str,
    releases: Sequence[datetime],
) -> DataFrame:
    """Join each row to the latest version of its key that was known as of ``at``.

    Every ``known_at`` must be one of a few ``releases``, with at most one version per key in each.
    The effective version is resolved once per key and release that has rows. That leaves an
    equi-join, so the rows need no sorting by time, and inactive keys add no cost.
    """
    release_times = instants(sorted(releases))
    binned = with_bisect_right(
        rows, "_release", release_times, col(at), max_size=len(releases)
    )
    indexed_versions = versions.select(
        key,
        array_position(release_times, col(known_at)).cast("int").alias("_release"),
        struct(*versions.drop(key, known_at).columns).alias("_version"),
    )
    by_release = Window.partitionBy(key).orderBy("_release", "_asks")
    effective = (
        _union_for_asof_join(
            binned.select(key, "_release").distinct(), indexed_versions
        )
        .withColumn("_version", last("_version", ignorenulls=True).over(by_release))
        .filter("_asks")
    )
    return look_up(binned, effective, [key, "_release"]).select(
        *rows.columns, "_version.*"
    )


def with_session_start(
    spans: DataFrame,
    name: str,
    *,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta,
) -> DataFrame:
    """Add the start of each span's session: a sequence of spans no more than ``gap`` apart.

    One task handles all spans of a key, so pre-aggregate events to one span per ``gap`` interval.
    """
    by_start = Window.partitionBy(*keys).orderBy(start, end)
    expiry = F.max(end).over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(gap)
    session_start = when(expiry.isNull() | (col(start) > expiry), col(start))
    return spans.withColumn(name, session_start).withColumn(
        name, F.max(name).over(by_start)
    )


def _trailing_in_one_pass(
    events: DataFrame, key: str, at: str, windows: Mapping[str, TrailingWindow]
) -> DataFrame:
    """Compute totals by subtracting running sums, as Spark recomputes a sliding frame per row."""
    by_time = Window.partitionBy(key).orderBy("_micros")

    def running_sum(min_age: timedelta, value: Column) -> Column:
        frame = by_time.rangeBetween(
            Window.unboundedPreceding, -(min_age // MICROSECOND)
        )
        return zeroifnull(F.sum(value).over(frame))

    totals = {
        name: running_sum(window.since, window.value)
        - running_sum(window.until, window.value)
        for name, window in windows.items()
    }
    return (
        events.withColumn("_micros", unix_micros(at))
        .withColumns(totals)
        .drop("_micros")
    )


def _trailing_from_deltas(
    events: DataFrame,
    key: str,
    row_id: str,
    at: str,
    windows: Mapping[str, TrailingWindow],
) -> DataFrame:
    """Compute totals by adding each event's value on window entry and subtracting it on exit."""
    edges = sorted(
        {edge for window in windows.values() for edge in (window.since, window.until)}
    )

    def delta_at(age: timedelta) -> Column:
        delta_columns = [
            (window.value * ((age == window.since) - (age == window.until))).alias(name)
            for name, window in windows.items()
        ]
        return struct((col(at) + interval(age)).alias(at), *delta_columns)

    events, event_count = materialize_counted(events)
    deltas = events.select(key, row_id, inline(array(*map(delta_at, edges))))
    running_totals = with_running_aggregates(
        _union_for_asof_join(events, deltas),
        [key],
        [at, "_asks", row_id],
        totals={name: zeroifnull(name) for name in windows},
        row_count=event_count * (1 + len(edges)),
    )
    return running_totals.filter("_asks").select(*events.columns, *windows)


def _union_for_asof_join(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Union both sides, with an ``_asks`` flag that sorts ``rows`` after ``lookup`` on ties."""
    return union_all(
        [rows.withColumn("_asks", lit(True)), lookup.withColumn("_asks", lit(False))]
    )
