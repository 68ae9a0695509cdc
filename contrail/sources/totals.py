"""Incrementally maintained tables of exact distinct aircraft counts and means per time window.

Distinct counts are not additive, so a companion membership table tracks the aircraft already counted in each window.
Each load appends only the aircraft that are new to a window. Their count can then be added to the stored totals, as
can the partial aggregates used to compute the means.

State is kept in tables rather than in a streaming state store, so no watermark is needed, arbitrarily late rows are
counted, and windows unaffected by a load need no processing.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.joins import absent_from, prefilter_by_keys
from contrail.schemas import DOUBLE, LOAD_ID, LONG, STRING, TIMESTAMP, struct
from contrail.session import cached
from contrail.sources.tables import (
    REBUILT_LOAD,
    SLICE_LENGTH,
    CompactedTable,
    PartitionCoverage,
    PartitionOverwriteTable,
)


class TumblingWindowTotals:
    """Distinct aircraft counts (``count_name``) and ``means``, grouped by ``period`` and ``labels``.

    ``means`` maps each output column to the input column it averages. Each row also records the ``first_load`` and
    ``last_load`` that contributed to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str,
        means: Mapping[str, str],
        labels: Sequence[str] = (),
        count_name: str = "flight_count",
        slice_length: timedelta = SLICE_LENGTH,
    ):
        self._keys = [period, *labels]
        self._means = means
        self._count_name = count_name
        self._parts = {f"{mean}_sum": DOUBLE for mean in means} | {
            f"{mean}_count": LONG for mean in means
        }

        key_schema = struct(**{period: TIMESTAMP}, **dict.fromkeys(labels, STRING))
        metric_schema = struct(
            **{count_name: LONG},
            **dict.fromkeys(means, DOUBLE),
            first_load=LONG,
            last_load=LONG,
        )
        totals_schema = struct(key_schema, metric_schema, **self._parts)
        self._members = CompactedTable(
            spark,
            f"{path}_members",
            struct(key_schema, icao24=STRING),
            period,
            slice_length,
        )
        self._totals = PartitionOverwriteTable(
            spark, path, totals_schema, period, slice_length, regroup=True
        )

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the current totals for all windows, or for those at or after ``since``."""
        return self._totals.read(since).drop(LOAD_ID, *self._parts)

    def changed_by(self, df: DataFrame, load_id: int) -> DataFrame:
        """Return the totals inserted or updated by the latest load, whose input rows are ``df``."""
        return self._totals.read_covered(self._totals.coverage(df)).filter(
            F.col("last_load") == load_id
        )

    def append(self, df: DataFrame, load_id: int) -> None:
        """Merge a load into the totals, inserting new windows and updating existing ones. Replaying it is a no-op."""
        if self._totals.holds(load_id):
            return
        with cached(self._per_aircraft(df)) as aircraft_df:
            coverage = self._coverage(aircraft_df)
            if not coverage.slices:
                return
            self._members.compact(coverage.slices, before=load_id)
            self._members.append(
                self._by_period(self._newcomers(aircraft_df, coverage, load_id)),
                load_id,
            )

            deltas_df = self._entries(
                self._gains(aircraft_df, coverage, load_id), load_id
            )
            existing_df = self._totals.read_slices(coverage.slices).select(
                deltas_df.columns
            )
            self._totals.revise(
                coverage.slices, self._add_up(deltas_df.union(existing_df)), load_id
            )

    def replace(self, df: DataFrame) -> None:
        """Rebuild the totals from ``df``. Subsequent loads are merged as usual."""
        with cached(self._per_aircraft(df)) as aircraft_df:
            self._members.replace(self._by_period(aircraft_df))
            deltas_df = self._gains(
                aircraft_df, self._coverage(aircraft_df), REBUILT_LOAD
            )
            self._totals.replace(self._add_up(self._entries(deltas_df, REBUILT_LOAD)))

    def _per_aircraft(self, df: DataFrame) -> DataFrame:
        sums = [
            F.sum(input_col).alias(f"{mean}_sum")
            for mean, input_col in self._means.items()
        ]
        counts = [
            F.count(input_col).alias(f"{mean}_count")
            for mean, input_col in self._means.items()
        ]
        return df.groupBy(*self._keys, "icao24").agg(*sums, *counts)

    def _coverage(self, aircraft_df: DataFrame) -> PartitionCoverage:
        """Return the partitions and time range that a load must read from the membership and totals tables."""
        return self._members.coverage(aircraft_df)

    def _newcomers(
        self, aircraft_df: DataFrame, coverage: PartitionCoverage, load_id: int
    ) -> DataFrame:
        """Return the rows not counted by an earlier load. Only members matching this load's keys are shuffled."""
        if not self._members.location():
            return aircraft_df
        join_keys = [*self._keys, "icao24"]
        counted_df = self._members.read_covered(coverage).filter(
            F.col(LOAD_ID) != load_id
        )
        return absent_from(
            aircraft_df,
            prefilter_by_keys(counted_df, aircraft_df, join_keys),
            join_keys,
        )

    def _by_period(self, members_df: DataFrame) -> DataFrame:
        """Rebalance members by window to avoid small files. Spark splits any window too large for one task."""
        return members_df.hint("rebalance", self._members.time_column)

    def _gains(
        self, aircraft_df: DataFrame, coverage: PartitionCoverage, load_id: int
    ) -> DataFrame:
        """Return a load's deltas: partial aggregates for all its aircraft, plus a count of 1 for each new member."""
        new_members_df = self._members.read_load(load_id, coverage.slices).withColumn(
            self._count_name, F.lit(1)
        )
        return aircraft_df.withColumn(self._count_name, F.lit(0)).unionByName(
            new_members_df, allowMissingColumns=True
        )

    def _entries(self, deltas_df: DataFrame, load_id: int) -> DataFrame:
        load_cols = [F.lit(load_id).alias(name) for name in ("first_load", "last_load")]
        return deltas_df.select(*self._keys, self._count_name, *self._parts, *load_cols)

    def _add_up(self, partials_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in (self._count_name, *self._parts)]
        load_cols = [
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        ]
        totals_df = partials_df.groupBy(self._keys).agg(*sums, *load_cols)
        return totals_df.withColumns(
            {mean: F.try_divide(f"{mean}_sum", f"{mean}_count") for mean in self._means}
        )


class SlidingWindowTotals(TumblingWindowTotals):
    """Totals over windows of duration ``length`` that slide by ``step``. ``length`` must be a multiple of ``step``.

    The input's ``period`` column holds the start of each row's step, and membership is tracked per step. Only partial
    aggregates are exploded across overlapping windows, which avoids duplicating input rows.
    """

    def __init__(self, *args, step: timedelta, length: timedelta, **kwargs):
        super().__init__(*args, **kwargs)
        self._step = int(step.total_seconds())
        self._length = int(length.total_seconds())
        self._reach = self._length - self._step

    def _coverage(self, aircraft_df: DataFrame) -> PartitionCoverage:
        """Return the coverage of all steps that share a window with any step in the load."""
        steps_df = aircraft_df.select(
            F.unix_seconds(self._keys[0]).alias("step")
        ).distinct()
        expanded_steps_df = self._each_step(
            steps_df, F.col("step") - self._reach, F.col("step") + self._reach
        )
        return super()._coverage(expanded_steps_df)

    def _gains(
        self, aircraft_df: DataFrame, coverage: PartitionCoverage, load_id: int
    ) -> DataFrame:
        """Return a load's deltas for each sliding window.

        A step's partial aggregates apply to every window that contains it. A new member counts only in windows that
        do not already include the aircraft: those that start after its previous step and end before the next of its
        steps counted by an earlier load.
        """
        period, *labels = self._keys
        step = F.unix_seconds(period)
        is_new = F.col(LOAD_ID) == load_id
        # Each aircraft has at most one row per step, regardless of how many times it was observed.
        window_spec = Window.partitionBy(*labels, "icao24").orderBy(period)
        next_counted_step = F.min(F.when(~is_new, step)).over(
            window_spec.rowsBetween(1, self._length // self._step)
        )
        uncounted_range_cols = {
            "first_start": F.greatest(
                step - self._reach, F.lag(step).over(window_spec) + self._step
            ),
            "last_start": F.least(step, next_counted_step - self._length),
            self._count_name: F.lit(1),
        }
        new_members_df = (
            self._members.read_covered(coverage)
            .withColumns(uncounted_range_cols)
            .filter(is_new)
        )
        full_range_cols = {
            "first_start": step - self._reach,
            "last_start": step,
            self._count_name: F.lit(0),
        }
        window_ranges_df = (
            aircraft_df.withColumns(full_range_cols)
            .unionByName(new_members_df, allowMissingColumns=True)
            .filter(F.col("first_start") <= F.col("last_start"))
            .groupBy(*labels, "first_start", "last_start")
            .agg(
                *[F.sum(name).alias(name) for name in (self._count_name, *self._parts)]
            )
        )
        return self._each_step(
            window_ranges_df, F.col("first_start"), F.col("last_start")
        )

    def _each_step(self, df: DataFrame, start: Column, stop: Column) -> DataFrame:
        """Explode each row by step from ``start`` to ``stop`` (inclusive epoch seconds), setting the period column."""
        exploded_df = df.withColumn(
            "second", F.explode(F.sequence(start, stop, F.lit(self._step)))
        )
        return exploded_df.withColumn(self._keys[0], F.timestamp_seconds("second"))


def merge_action(load_id: int) -> Column:
    """Label each totals row as 'inserted', 'updated' or 'kept' by the latest load, ``load_id``."""
    was_inserted = F.col("first_load") == load_id
    was_modified = F.col("last_load") == load_id
    return (
        F.when(was_inserted, "inserted").when(was_modified, "updated").otherwise("kept")
    )
