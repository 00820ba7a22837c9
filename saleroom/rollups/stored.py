"""A materialized rollup: the table that builds, refreshes and streams write to and that every report reads."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from saleroom.functions.times import ALL_TIME, DAY, Period, as_utc, filter_by_period
from saleroom.rollups import upkeep
from saleroom.rollups.definitions import Rollup
from saleroom.rollups.upkeep import RefreshState
from saleroom.schemas import SALES
from saleroom.sources.batch import Batch
from saleroom.sources.snapshot import APPENDED, Part, Snapshot, days_in
from saleroom.sources.store import Store

# Nightly refresh policy: each run covers the day that ended one day earlier.
NIGHTLY_START_OFFSET = 2 * DAY
NIGHTLY_END_OFFSET = DAY


@dataclass(frozen=True)
class StoredRollup:
    """A materialized rollup of a store's sales. Refreshes are atomic and safe to retry.

    With `is_realtime`, reads aggregate the latest buckets from raw sales: those from `realtime_since` onward
    (default: the rollup's `complete_until` watermark), plus any not yet materialized. Reads never write data.
    """

    store: Store
    rollup: Rollup
    is_realtime: bool = False
    realtime_since: date | None = None

    def is_built(self) -> bool:
        return upkeep.is_built(self.store.snapshot(), self.rollup)

    def progress(self) -> RefreshState:
        """Return the state recorded by the last build, refresh or streaming micro-batch."""
        return RefreshState.of(self.store.snapshot(), self.rollup)

    def build(self, until: date | None = None) -> StoredRollup:
        """Materialize all buckets, or only those that end by the start of the day `until`."""
        self.store.commit(partial(upkeep.build, rollup=self.rollup, until=until))
        return self

    def built(self) -> StoredRollup:
        """Return this rollup, building it first if it does not exist in the store."""
        return self if self.is_built() else self.build()

    def refresh(
        self,
        run_time: datetime | None = None,
        start_offset: timedelta | None = None,
        end_offset: timedelta | None = None,
    ) -> list[date]:
        """Recompute the stale buckets in the refresh window and return their start dates.

        The window runs from the bucket of `run_time - start_offset` (inclusive) to the bucket of
        `run_time - end_offset` (exclusive); omitting an offset leaves that side unbounded. Refreshing either a
        daily rollup or the weekly rollup derived from it refreshes both, with the window measured in days.
        """
        if run_time is None and (start_offset, end_offset) != (None, None):
            raise ValueError("offsets need a run time to count back from")
        source = self.rollup.made_from or self.rollup
        start, end = (
            (
                None
                if offset is None
                else source.bucket_of((as_utc(run_time) - offset).date())
            )
            for offset in (start_offset, end_offset)
        )

        def apply_refresh(batch: Batch) -> dict:
            return {"refreshed": upkeep.refresh(batch, source, start, end)}

        return sorted(
            set(
                map(
                    self.rollup.bucket_of, self.store.commit(apply_refresh)["refreshed"]
                )
            )
        )

    def realtime(self, since: date | None = None) -> StoredRollup:
        """Return a real-time view of this rollup that includes sales not yet aggregated."""
        return replace(self, is_realtime=True, realtime_since=since)

    def summaries(self, period: Period = ALL_TIME) -> DataFrame:
        """Return one partial aggregate per group whose bucket starts in the period. Other partitions are not listed."""
        snapshot = self.store.snapshot()
        state = RefreshState.of(snapshot, self.rollup)
        if not self.is_realtime:
            return _read_stored_rollup(snapshot, self.rollup, period)
        source = self.rollup.made_from or self.rollup
        cutoff = source.bucket_of(self.realtime_since or state.complete_until)
        scan_period = Period(
            period.start, period.end and period.end + self.rollup.width
        )
        missing_buckets = state.stale - days_in(snapshot.parts(source.table))
        backfill_df = snapshot.read_days(
            SALES,
            source.days_of(bucket for bucket in missing_buckets if bucket < cutoff),
        )
        recent_parts = [
            part
            for part in snapshot.parts(SALES)
            if max(part.days, default=cutoff) >= cutoff
        ]
        recent_df = filter_by_period(
            snapshot.read_parts(SALES, recent_parts), Period(as_utc(cutoff))
        )
        realtime_df = source.summarise(
            source.relevant(filter_by_period(recent_df, scan_period)).unionByName(
                source.relevant(backfill_df)
            )
        )
        combined_df = filter_by_period(
            _read_stored_rollup(snapshot, source, scan_period),
            Period(end=as_utc(cutoff)),
            "bucket",
        ).unionByName(realtime_df)
        return filter_by_period(
            self.rollup.merge(combined_df) if self.rollup.made_from else combined_df,
            period,
            "bucket",
        )

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the final metrics for the buckets that start in the period."""
        return self.rollup.finish(self.summaries(period))


def _read_stored_rollup(
    snapshot: Snapshot, rollup: Rollup, period: Period
) -> DataFrame:
    """Read the materialized partial aggregates, merging only the days with uncompacted streaming appends."""
    table = rollup.table

    def read_parts(parts: list[Part]) -> DataFrame:
        return filter_by_period(
            snapshot.read_parts(table, parts), period, "bucket"
        ).select(*table.columns)

    period_parts = [
        part for part in snapshot.parts(table) if any(map(period.contains, part.days))
    ]
    appended_days = days_in(part for part in period_parts if part.origin == APPENDED)
    compacted_df = read_parts(
        [part for part in period_parts if part.days.isdisjoint(appended_days)]
    )
    if not appended_days:
        return compacted_df
    return compacted_df.unionByName(
        rollup.merge(
            read_parts([part for part in period_parts if part.days & appended_days])
        )
    )
