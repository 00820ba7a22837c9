"""Snapshot of a store's tables as of a committed batch."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count

from saleroom.functions.times import (
    ALL_TIME,
    DAY_COLUMN,
    Period,
    filter_by_period,
    filter_by_days,
    utc_day,
)
from saleroom.schemas import Table
from saleroom.sources.parquet import (
    SHARD_COLUMN,
    day_partition,
    finest_shard,
    empty_table,
    read_by_day,
    read_plain,
    read_table,
)
from saleroom.sources.tables import Tables

ADOPTED = "adopted"
APPENDED = "appended"
MERGED = "merged"
MAX_MERGED_PARTS = 16


@dataclass(frozen=True)
class Part:
    """A directory with a subset of a table's rows. Its path is relative to the store unless it is external (`ADOPTED`).

    `days` lists the days it covers, if known. `lanes` is its shard count; when sharded, bit n of the `held` bitmask
    marks shard n's subdirectory as active. `change` is the sequence number of the last batch that modified its rows,
    counting only batches that modified the table.
    """

    path: str
    origin: str
    change: int = 0
    days: frozenset[date] = frozenset()
    lanes: int = 1
    held: int = 1

    def folders(self) -> list[str]:
        if self.lanes == 1:
            return [self.path]
        return [
            f"{self.path}/{SHARD_COLUMN}={shard}"
            for shard in range(self.lanes)
            if self.held >> shard & 1
        ]

    def is_day_folder(self) -> bool:
        return len(self.days) == 1 and self.path.endswith(
            f"/{DAY_COLUMN}={min(self.days)}"
        )


@dataclass(frozen=True)
class PartitionStats:
    """The partitions that a set of rows maps to: finest-grained shard ids and a row count for each day."""

    lanes: Mapping[date | None, Collection[int]]
    sizes: Counter[date | None]

    @classmethod
    def of(cls, df: DataFrame, table: Table) -> PartitionStats:
        """Compute the stats of a DataFrame. The collected result is bounded by the number of days and MAX_SHARDS."""
        day_stats = (
            df.groupBy(day_partition(table))
            .agg(collect_set(finest_shard(table)), count("*"))
            .collect()
        )
        return cls(
            {day: shards for day, shards, _ in day_stats},
            Counter({day: size for day, _, size in day_stats}),
        )

    def overlap(self, part: Part) -> Part:
        """Return a copy of the part, pruned to the shards that could contain the rows."""
        shards = {
            shard % part.lanes
            for day in part.days or self.lanes
            for shard in self.lanes.get(day, ())
        }
        return replace(part, held=part.held & sum(1 << shard for shard in shards))


@dataclass(frozen=True, eq=False)
class Snapshot(Tables):
    """A manifest of each table's parts after `version` batches, with job progress recorded in `marks`."""

    spark: SparkSession
    root: str
    version: int = 0
    listing: Mapping[str, Sequence[Part]] = field(default_factory=dict)
    marks: Mapping[str, dict] = field(default_factory=dict)

    def read(self, table: Table) -> DataFrame:
        return self.read_parts(table, self.parts(table))

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the rows for the given UTC days without listing the directories of other days."""
        return filter_by_days(
            self.read_parts(table, self.parts_on(table, days)), days, table.time
        )

    def read_under(self, table: Table, stats: PartitionStats) -> DataFrame:
        """Read a superset of the rows that share a key with those described by `stats`. Requires a time column."""
        period = (
            Period.days(min(stats.lanes), max(stats.lanes)) if stats.lanes else ALL_TIME
        )
        return filter_by_period(
            self.read_parts(table, self.parts_under(table, stats)), period, table.time
        )

    def added(self, table: Table) -> DataFrame:
        """Read the rows appended since the table was last compacted."""
        return self.read_parts(table, self.parts(table, APPENDED))

    def parts(self, table: Table, origin: str | None = None) -> list[Part]:
        """Return the table's parts, optionally filtered by origin."""
        return [
            part
            for part in self.listing.get(table.name, ())
            if origin in (None, part.origin)
        ]

    def parts_on(self, table: Table, days: Collection[date]) -> list[Part]:
        """Return the parts that may contain rows for the given days."""
        return [
            part
            for part in self.parts(table)
            if not part.days or not part.days.isdisjoint(days)
        ]

    def parts_under(self, table: Table, stats: PartitionStats) -> list[Part]:
        """Return the parts, pruned by day and shard, that may contain the keys of the rows described by `stats`."""
        return [part for part in map(stats.overlap, self.parts(table)) if part.held]

    def worth_merging(self, table: Table) -> list[Part]:
        """Return the compaction candidates.

        These are appended parts, external parts that need partitioning by day, and merged parts whose count for the
        same days, weighted by their fraction of active shards, exceeds MAX_MERGED_PARTS.
        """
        part_counts = Counter()
        for part in self.parts(table, MERGED):
            part_counts[part.days] += part.held.bit_count() / part.lanes
        fragmented_parts = [
            part
            for part in self.parts(table, MERGED)
            if part_counts[part.days] > MAX_MERGED_PARTS
        ]
        return (
            self.parts(table, APPENDED)
            + (self.parts(table, ADOPTED) if table.time else [])
            + fragmented_parts
        )

    def last_change(self, table: Table) -> int:
        """Return the number of batches that have modified the table's rows. Compaction does not count."""
        return max((part.change for part in self.parts(table)), default=0)

    def days_changed(self, table: Table, since: int) -> set[date]:
        """Return the days with rows inserted or updated after change number `since`."""
        return days_in(part for part in self.parts(table) if part.change > since)

    def read_parts(self, table: Table, parts: Iterable[Part]) -> DataFrame:
        """Read the parts with one scan per partition layout, regardless of the number of parts."""
        scans, plain_paths, paths_by_depth = [], [], defaultdict(list)
        for part in parts:
            if part.origin == ADOPTED:
                scans.append(read_table(self.spark, table, part.path))
            else:
                layout_paths = (
                    paths_by_depth[part.lanes > 1]
                    if part.is_day_folder()
                    else plain_paths
                )
                layout_paths += [f"{self.root}/{folder}" for folder in part.folders()]
        scans += [
            read_by_day(self.spark, table, f"{self.root}/{table.name}", *paths)
            for paths in paths_by_depth.values()
        ]
        if plain_paths:
            scans.append(read_plain(self.spark, table, *plain_paths))
        if any(DAY_COLUMN in scan.columns for scan in scans):
            scans = [
                (
                    scan
                    if DAY_COLUMN in scan.columns
                    else scan.select("*", utc_day(table.time))
                )
                for scan in scans
            ]
        return (
            reduce(DataFrame.unionByName, scans)
            if scans
            else empty_table(self.spark, table)
        )

    def to_json(self) -> str:
        listing = {
            name: [vars(part) for part in parts] for name, parts in self.listing.items()
        }
        manifest = {"version": self.version, "listing": listing, "marks": self.marks}
        return json.dumps(manifest, default=lambda days: sorted(map(str, days)))

    @classmethod
    def from_json(cls, spark: SparkSession, root: str, text: str) -> Snapshot:
        manifest = json.loads(text)
        listing = {
            name: [
                Part(
                    **part | {"days": frozenset(map(date.fromisoformat, part["days"]))}
                )
                for part in parts
            ]
            for name, parts in manifest["listing"].items()
        }
        return cls(spark, root, manifest["version"], listing, manifest["marks"])


def days_in(parts: Iterable[Part]) -> set[date]:
    """Return the days that the parts are known to cover."""
    return {day for part in parts for day in part.days}
