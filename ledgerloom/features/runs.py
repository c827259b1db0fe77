"""As-of timestamps for feature runs. A single query plan covers one run or many."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from ledgerloom.functions.clock import (
    MICROSECOND,
    LookbackPeriod,
    as_utc,
    instant,
    instants,
    run_instant,
)
from ledgerloom.operators.keyed import force_shuffle_join
from ledgerloom.operators.running import with_bisect_right

# Feature tables are keyed by member ID and as-of timestamp.
MEMBER_RUN_KEYS = ["member_id", "as_of"]


@dataclass(frozen=True)
class Measure:
    """An aggregate of non-null event values over a lookback ``period`` (unbounded if None).

    ``combine`` must support re-aggregating partial results, as ``sum``, ``min`` and ``max`` do.
    """

    value: Column
    period: LookbackPeriod | None
    combine: Callable[[Column], Column] = F.sum

    @classmethod
    def count(cls, condition: Column, period: LookbackPeriod | None) -> "Measure":
        """Create a measure that counts matching events. It is null, not 0, if none match."""
        return cls(when(condition, 1), period)


@dataclass(frozen=True)
class Runs:
    """One or more run timestamps. With ``exclude_future``, a run ignores rows dated after it."""

    instants: tuple[datetime, ...]
    exclude_future: bool = False

    @classmethod
    def at(cls, *as_of: datetime, exclude_future: bool = False) -> "Runs":
        """Create live runs, which include future-dated source rows by default."""
        return cls(tuple(sorted(set(map(as_utc, as_of)))), exclude_future)

    @classmethod
    def on_past_nights(cls, run_dates: Iterable[date]) -> "Runs":
        """Create nightly backfill runs, which exclude future rows to prevent data leakage."""
        return cls.at(*map(run_instant, run_dates), exclude_future=True)

    @property
    def is_single(self) -> bool:
        """Whether there is exactly one run."""
        return len(self.instants) == 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Replicate rows for each run, or filter to these runs if ``as_of`` already exists."""
        if "as_of" in df.columns:
            return df.filter(col("as_of").isin(*map(instant, self.instants)))
        if self.is_single:
            return df.withColumn("as_of", instant(self.instants[0]))
        return df.withColumn("as_of", explode(instants(self.instants)))

    def aggregate(self, df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
        """Aggregate by key and run.

        A single run shuffles on the key alone, so downstream joins can reuse the partitioning.
        """
        if self.is_single:
            return self.assign(df.groupBy(key).agg(*agg_exprs))
        return df.groupBy(key, "as_of").agg(*agg_exprs)

    def can_see(self, event_time: Column, *periods: LookbackPeriod | None) -> Column:
        """Build a time filter covering all runs' periods, with literal bounds for pushdown."""
        if not self.instants:
            return lit(False)
        in_range = lit(True)
        if None not in periods:
            in_range &= event_time >= instant(
                min(period.start(self.instants[0]) for period in periods)
            )
        if self.exclude_future:
            in_range &= event_time <= instant(self.instants[-1])
        return in_range


@dataclass(frozen=True)
class RunAggregator:
    """Computes named measures for all runs in one pass. ``at`` names the event time column."""

    runs: Runs
    at: str
    measures: Mapping[str, Measure]

    def per_run(
        self, events: DataFrame, key: str, only: DataFrame | None = None
    ) -> DataFrame:
        """Compute the measures for each key and run.

        Args:
            only: Include only events that match a row of this DataFrame on all its columns.
                Events are pre-aggregated before the join.
        """
        keys = [key] if only is None else [key, *only.columns]
        events = self._counted(events)
        value_exprs = {name: measure.value for name, measure in self.measures.items()}
        if only is None:
            values = events.select(
                key, self.at, *[value_exprs[name].alias(name) for name in value_exprs]
            )
        else:
            # Spark would push a semi join with a small table below the pre-aggregation.
            filter_keys = force_shuffle_join(only.distinct())
            values = self.condense(events, keys, value_exprs).join(
                filter_keys, only.columns
            )
        if self.runs.is_single:
            run_values = self.runs.assign(values)
        else:
            # Pre-aggregation leaves few rows even for a hot key. Repartitioning before exploding
            # by run lets Spark aggregate the exploded rows without shuffling them.
            run_values = self.copy_to_runs(
                self.condense(values, [key]).repartition(key)
            )

        event_time, as_of = col(self.at), col("as_of")
        if self.runs.exclude_future:
            run_values = run_values.filter(event_time <= as_of)
        agg_exprs = []
        for name, measure in self.measures.items():
            in_period = (
                lit(True)
                if measure.period is None
                else measure.period.holds(event_time, as_of)
            )
            agg_exprs.append(measure.combine(when(in_period, col(name))).alias(name))
        return self.runs.aggregate(run_values, key, *agg_exprs)

    def condense(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value_exprs: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Pre-aggregate rows by key and by interval between consecutive period boundaries.

        Args:
            value_exprs: The value expression for each measure. Defaults to the column of the same
                name. Spark uses sort aggregation for structs, so building them after the sort
                keeps the sorted rows narrower.
        """
        boundaries, value_exprs = self._edges(), value_exprs or {
            name: col(name) for name in self.measures
        }
        agg_exprs = [
            self.measures[name].combine(value_exprs[name]).alias(name)
            for name in value_exprs
        ]
        return (
            with_bisect_right(
                df, "_stretch", instants(boundaries), col(self.at), len(boundaries)
            )
            .groupBy(*keys, "_stretch")
            .agg(F.min(self.at).alias(self.at), *agg_exprs)
        )

    def copy_to_runs(self, df: DataFrame) -> DataFrame:
        """Add ``as_of``, exploding each row into one row per run whose periods may contain it."""
        run_times = self.runs.instants
        event_time = col(self.at)
        periods = [measure.period for measure in self.measures.values()]
        ends = [
            run_time + MICROSECOND for run_time in run_times if self.runs.exclude_future
        ]
        df = with_bisect_right(df, "_over", instants(ends), event_time, len(ends))
        if None in periods:
            df = df.withColumn("_begun", lit(len(run_times)))
        else:
            starts = [
                min(period.start(run_time) for period in periods)
                for run_time in run_times
            ]
            df = with_bisect_right(
                df, "_begun", instants(starts), event_time, len(run_times)
            )
        ended_count = col("_over")
        started_count = col("_begun")
        matching_runs = F.slice(
            instants(run_times), ended_count + 1, started_count - ended_count
        )
        return df.withColumn("as_of", explode(matching_runs)).drop("_over", "_begun")

    def _edges(self) -> list[datetime]:
        """Return the sorted, distinct period boundaries and cutoffs across all runs."""
        run_times = self.runs.instants
        periods = {measure.period for measure in self.measures.values()} - {None}
        boundaries = {
            boundary
            for run_time in run_times
            for period in periods
            for boundary in period.edges(run_time)
        }
        return sorted(
            boundaries
            | {
                run_time + MICROSECOND
                for run_time in run_times
                if self.runs.exclude_future
            }
        )

    def _counted(self, events: DataFrame) -> DataFrame:
        """Filter to events that may contribute to at least one measure."""
        event_time = col(self.at)
        measures = self.measures.values()
        in_range = self.runs.can_see(
            event_time, *[measure.period for measure in measures]
        )
        conditions = [
            self.runs.can_see(event_time, measure.period) & measure.value.isNotNull()
            for measure in measures
        ]
        return events.filter(in_range & reduce(or_, conditions))
