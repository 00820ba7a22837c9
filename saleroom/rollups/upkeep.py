"""Rollup maintenance within a batch: full builds, refreshes and incremental updates.

A rollup is a store table partitioned by day. A refresh overwrites the days whose sales changed. Late-arriving sales
in a stream touch nearly every day, so each micro-batch appends only its own partial aggregates, which are periodically
compacted into the daily partitions. A derived rollup is updated in the same batch as its source.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from saleroom.functions.times import Period, as_utc, days_of, filter_by_period
from saleroom.rollups.definitions import ROLLUPS, Rollup
from saleroom.schemas import SALES
from saleroom.sources.batch import Batch
from saleroom.sources.snapshot import APPENDED, Part, Snapshot, days_in

MERGE_AFTER_BATCHES = 64


@dataclass(frozen=True)
class RefreshState:
    """The refresh progress of a rollup.

    Buckets at or after the `complete_until` watermark are missing or incomplete. `stale` holds the buckets that were
    out of date as of the sales table's change number `change`. Later changes have not been processed.
    """

    change: int = 0
    complete_until: date = date.min
    stale: frozenset[date] = frozenset()

    @classmethod
    def of(cls, snapshot: Snapshot, rollup: Rollup) -> RefreshState:
        """Load the state of a rollup, or of its source if it is derived."""
        if not is_built(snapshot, rollup):
            raise LookupError(f"{rollup.name} has not been built in {snapshot.root}")
        metadata = snapshot.marks[(rollup.made_from or rollup).name]
        stale = frozenset(map(date.fromisoformat, metadata["stale"]))
        return cls(
            metadata["change"], date.fromisoformat(metadata["complete_until"]), stale
        )

    def note(self, batch: Batch, rollup: Rollup) -> None:
        previous = batch.after.marks.get(rollup.name, {})
        stale = sorted(map(str, self.stale))
        metadata = previous | {
            "change": self.change,
            "complete_until": str(self.complete_until),
            "stale": stale,
        }
        if metadata != previous:
            batch.marks[rollup.name] = metadata


def is_built(snapshot: Snapshot, rollup: Rollup) -> bool:
    return rollup.name in snapshot.marks


def build(batch: Batch, rollup: Rollup, until: date | None = None) -> None:
    """Materialize all buckets, or only those that end by the start of the day `until`."""
    if source := rollup.made_from:
        if not is_built(batch.after, source):
            build(batch, source, until)
        batch.rewrite(
            rollup.table,
            batch.before.parts(rollup.table),
            rollup.merge(batch.after.read(source.table)),
        )
        batch.marks[rollup.name] = {"made_from": source.name}
        # Updating the source's metadata forces a commit conflict with any concurrent change to the source.
        batch.marks[source.name] = batch.after.marks[source.name] | {
            "derived": rollup.name
        }
        return

    sales_df = batch.before.sales
    last_change = batch.before.last_change(SALES)
    cutoff = until and as_utc(rollup.bucket_of(until))
    summaries_df = rollup.summarise(filter_by_period(sales_df, Period(end=cutoff)))
    parts = batch.rewrite(rollup.table, batch.before.parts(rollup.table), summaries_df)
    pending_buckets = frozenset(
        map(
            rollup.bucket_of,
            days_of(filter_by_period(sales_df, Period(cutoff))) if cutoff else (),
        )
    )
    RefreshState(
        last_change, cutoff.date() if cutoff else _latest_bucket(parts), pending_buckets
    ).note(batch, rollup)
    for derived in _derived_rollups(batch, rollup):
        build(batch, derived)


def refresh(
    batch: Batch, rollup: Rollup, start: date | None = None, end: date | None = None
) -> set[date]:
    """Recompute the stale buckets in [`start`, `end`) and return their start dates.

    Stale buckets are identified from the store's manifest, so no other sales are read. Buckets outside the window
    stay stale until a wider refresh covers them.
    """
    snapshot = batch.before
    state = RefreshState.of(batch.after, rollup)
    stale = state.stale.union(
        map(rollup.bucket_of, snapshot.days_changed(SALES, since=state.change))
    )
    to_refresh = {
        bucket
        for bucket in stale
        if (start is None or start <= bucket) and (end is None or bucket < end)
    }
    parts = []
    if to_refresh:
        parts = _overwrite_buckets(
            batch,
            rollup,
            to_refresh,
            rollup.summarise(snapshot.read_days(SALES, rollup.days_of(to_refresh))),
        )
        for derived in _derived_rollups(batch, rollup):
            buckets = set(map(derived.bucket_of, to_refresh))
            source_df = batch.after.read_days(rollup.table, derived.days_of(buckets))
            _overwrite_buckets(batch, derived, buckets, derived.merge(source_df))
    watermark = max(state.complete_until, end or _latest_bucket(parts))
    RefreshState(snapshot.last_change(SALES), watermark, stale - to_refresh).note(
        batch, rollup
    )
    return to_refresh


def update_rollup(batch: Batch, rollup: Rollup, sales_df: DataFrame) -> None:
    """Build or refresh a rollup from the stored sales, then append the aggregates of the new sales in `sales_df`.

    The new sales were either inserted by this batch or come from a stream that is never persisted.
    """
    source = rollup.made_from or rollup
    if not is_built(batch.after, rollup):
        build(batch, rollup)
    refresh(batch, source)
    summaries_df = _add(batch, source, source.summarise(sales_df))
    for derived in _derived_rollups(batch, source):
        _add(batch, derived, derived.merge(summaries_df))
    watermark = max(
        RefreshState.of(batch.after, source).complete_until,
        _latest_bucket(batch.written[source.name]),
    )
    RefreshState(batch.after.last_change(SALES), watermark).note(batch, source)


def _add(batch: Batch, rollup: Rollup, summaries_df: DataFrame) -> DataFrame:
    if len(batch.after.parts(rollup.table, APPENDED)) >= MERGE_AFTER_BATCHES:
        _compact_appended_parts(batch, rollup)
    return batch.append(rollup.table, summaries_df, main_days=())


def _overwrite_buckets(
    batch: Batch, rollup: Rollup, buckets: Collection[date], summaries_df: DataFrame
) -> list[Part]:
    if not days_in(batch.after.parts(rollup.table, APPENDED)).isdisjoint(buckets):
        _compact_appended_parts(batch, rollup)
    return batch.rewrite(
        rollup.table, batch.after.parts_on(rollup.table, buckets), summaries_df
    )


def _compact_appended_parts(batch: Batch, rollup: Rollup) -> None:
    table, snapshot = rollup.table, batch.after
    parts = snapshot.parts_on(table, days_in(snapshot.parts(table, APPENDED)))
    batch.rewrite(table, parts, rollup.merge(snapshot.read_parts(table, parts)))


def _derived_rollups(batch: Batch, source: Rollup) -> Iterator[Rollup]:
    return (
        rollup
        for rollup in ROLLUPS.values()
        if rollup.made_from == source and is_built(batch.after, rollup)
    )


def _latest_bucket(parts: Iterable[Part]) -> date:
    """Return the start of the latest bucket. It may be incomplete, so an unbounded run's watermark stops there."""
    return max(days_in(parts), default=date.min)
