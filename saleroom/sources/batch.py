"""Staged writes to a store's tables, committed as one batch."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, collect_set, count, when

from saleroom.files import HadoopPath, ManagedDirectory
from saleroom.functions.times import DAY_COLUMN
from saleroom.schemas import Table
from saleroom.scratch import Scratch
from saleroom.sources.parquet import (
    SHARD_COLUMN,
    day_partition,
    compute_shard_counts,
    assign_shard,
)
from saleroom.sources.snapshot import APPENDED, MERGED, PartitionStats, Part, Snapshot

FOLDER_PREFIX = "batch="
# The directory where Spark writes rows with a null partition value.
_DEFAULT_PARTITION_DIR = f"{DAY_COLUMN}=__HIVE_DEFAULT_PARTITION__"


class Batch:
    """Changes to the snapshot `before`, staged in new directories and invisible until the store commits them."""

    def __init__(self, before: Snapshot, scratch: Scratch):
        self.spark = before.spark
        self.before = before
        self.scratch = scratch
        self.marks: dict[str, dict] = {}
        self.appended: Counter[Table] = Counter()
        self.written: dict[str, list[Part]] = defaultdict(list)
        self._replaced: dict[str, int] = defaultdict(int)
        self._changed: list[Table] = []
        self._folders: list[ManagedDirectory] = []

    @property
    def after(self) -> Snapshot:
        """The snapshot including all changes staged so far."""
        return self.on_top_of(self.before)

    def append(
        self, table: Table, df: DataFrame, main_days: Collection[date] | None = None
    ) -> DataFrame:
        """Append rows, add their count to `appended` and return them as written, including extra columns.

        A table with a time column is partitioned by day. If `main_days` is given, all other days share one
        partition, so that a few late-arriving rows do not create a small file for each of their days.
        """
        df = df.drop(DAY_COLUMN)
        parts, row_count = self._write(table, df, APPENDED, main_days, lanes={})
        self._changed.append(table)
        self.written[table.name] += parts
        self.appended[table] += row_count
        return self.before.read_parts(table.plus(**dict(df.dtypes)), parts).select(
            *df.columns
        )

    def rewrite(
        self,
        table: Table,
        parts: Sequence[Part],
        df: DataFrame,
        is_compaction: bool = False,
    ) -> list[Part]:
        """Replace `parts` with `df`, partitioned by day and shard. The old files are retained for existing readers."""
        new_parts, _ = self._write(
            table, df, MERGED, None, compute_shard_counts(df, table)
        )
        if is_compaction:
            last_change_by_day = {
                day: part.change
                for part in sorted(parts, key=lambda part: part.change)
                for day in _part_days(part)
            }
            new_parts = [
                replace(part, change=last_change_by_day.get(min(_part_days(part)), 0))
                for part in new_parts
            ]
        else:
            self._changed.append(table)
        self.written[table.name] += new_parts
        for part in parts:
            self._replaced[part.path] |= part.held
        return new_parts

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by primary key, rewriting only the affected days and shards."""
        df = self.scratch.keep(df)
        parts, existing_df = self._around(table, df)
        self.rewrite(
            table,
            parts,
            existing_df.join(df, list(table.unique_keys[0]), "left_anti").unionByName(
                df
            ),
        )

    def update(self, table: Table, updates_df: DataFrame, column: str) -> None:
        """Update one column by primary key, ignoring null values. Only the affected days and shards are rewritten."""
        primary_key = list(table.unique_keys[0])
        parts, existing_df = self._around(table, updates_df)
        joined_df = existing_df.join(
            updates_df.select(*primary_key, col(column).alias("_new")),
            primary_key,
            "left",
        )
        self.rewrite(
            table,
            parts,
            joined_df.withColumn(column, coalesce("_new", column)).select(
                *existing_df.columns
            ),
        )

    def on_top_of(self, base: Snapshot) -> Snapshot:
        """Return the snapshot that results from applying this batch to `base`."""
        manifest = {}
        for name in {*base.listing, *self.written}:
            parts = (*base.listing.get(name, ()), *self.written.get(name, ()))
            remaining_parts = (
                replace(part, held=part.held & ~self._replaced.get(part.path, 0))
                for part in parts
            )
            manifest[name] = [part for part in remaining_parts if part.held]
        return Snapshot(
            self.spark,
            base.root,
            base.version + 1,
            manifest,
            {**base.marks, **self.marks},
        )

    def clashes_with(self, latest: Snapshot) -> bool:
        """Return whether a concurrent commit changed the same tables or metadata entries, or rewrote the same parts."""

        def get_conflict_state(snapshot: Snapshot) -> tuple:
            shard_masks = {
                part.path: part.held
                for parts in snapshot.listing.values()
                for part in parts
            }
            return (
                [snapshot.last_change(table) for table in self._changed],
                [snapshot.marks.get(name) for name in self.marks],
                [shard_masks.get(path) for path in self._replaced],
            )

        return get_conflict_state(latest) != get_conflict_state(self.before)

    def new_folder(self, parent: str) -> ManagedDirectory:
        """Allocate a batch directory, named like a partition so that Spark can read many of them in one scan."""
        self._folders.append(
            directory := ManagedDirectory(
                self.spark, f"{self.before.root}/{parent}", f"{FOLDER_PREFIX}b"
            )
        )
        return directory

    def discard(self) -> None:
        """Delete the directories written by this batch."""
        for directory in self._folders:
            directory.remove()

    def _around(self, table: Table, keys: DataFrame) -> tuple[list[Part], DataFrame]:
        parts = self.before.parts_under(table, PartitionStats.of(keys, table))
        full_table = table.plus(**table.side_columns)
        return parts, self.before.read_parts(full_table, parts).select(
            *full_table.columns
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        origin: str,
        main_days: Collection[date] | None,
        lanes: Mapping,
    ) -> tuple[list[Part], int]:
        """Write `df` to a new batch directory and return the new parts and the row count.

        Rebalancing splits a large partition across many tasks and writes a small one as a single file.
        Rows are sorted by `cluster_by` within each file, so its statistics enable data skipping on those columns.
        """
        partition_cols, day = {}, day_partition(table)
        if table.time:
            partition_cols[DAY_COLUMN] = (
                day if main_days is None else when(day.isin(sorted(main_days)), day)
            )
        if lanes:
            partition_cols[SHARD_COLUMN] = assign_shard(table, lanes)
        if partition_cols:
            df = df.withColumns(partition_cols).hint("rebalance", *partition_cols)
        observation = Observation()
        directory = self.new_folder(table.name)
        df = df.observe(
            observation,
            count("*").alias("rows"),
            collect_set(day).cast("array<string>").alias("days"),
        )
        sorted_df = (
            df.sortWithinPartitions(*partition_cols, *table.cluster_by)
            if partition_cols
            else df
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(directory.path)
        if not observation.get["rows"]:
            directory.remove()
            return [], 0

        root_part = Part(
            directory.path.removeprefix(f"{self.before.root}/"),
            origin,
            self.before.last_change(table) + 1,
        )
        days = set(map(date.fromisoformat, observation.get["days"]))
        parts = (
            _split_part_by_day(root_part, days, main_days)
            if table.time
            else [root_part]
        )
        return [
            self._with_lanes(part, lanes) if lanes else part for part in parts
        ], observation.get["rows"]

    def _with_lanes(self, part: Part, shard_counts: Mapping) -> Part:
        shard_dirs = HadoopPath(self.spark, f"{self.before.root}/{part.path}").names(
            f"{SHARD_COLUMN}=*"
        )
        shard_mask = sum(1 << int(name.partition("=")[2]) for name in shard_dirs)
        return replace(part, lanes=shard_counts[min(_part_days(part))], held=shard_mask)


def _split_part_by_day(
    root_part: Part, days: set[date], main_days: Collection[date] | None
) -> Iterator[Part]:
    default_partition_days = (
        frozenset() if main_days is None else frozenset(days.difference(main_days))
    )
    for day in sorted(days - default_partition_days):
        yield replace(
            root_part,
            path=f"{root_part.path}/{DAY_COLUMN}={day}",
            days=frozenset([day]),
        )
    if default_partition_days:
        yield replace(
            root_part,
            path=f"{root_part.path}/{_DEFAULT_PARTITION_DIR}",
            days=default_partition_days,
        )


def _part_days(part: Part) -> Collection[date | None]:
    return part.days or [None]
