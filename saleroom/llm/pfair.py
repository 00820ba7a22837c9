"""Compute one period of a proportionate-fair schedule, running earliest deadline first on slot ranges in parallel.

Adjacent sources with equal shares have the same release times and deadlines, so they are scheduled round-robin as
one group (`team`). The scheduler state is just the number of blocks scheduled per group. Each range needs that
state at its first slot:

1. Simulate each range independently, assuming no backlog from earlier ranges.
2. Backlogged blocks can use any slot in the range, so they only displace the lowest-priority blocks from step 1.
   One pass over the ranges, without visiting individual slots, therefore gives each its actual initial state.
3. Rerun each range from its actual initial state. The result matches a sequential run over the whole period.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    call_function,
    col,
    collect_list,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from saleroom.session import get_shuffle_partitions

# Appending to an array copies it, so a range's results are accumulated in batches of this many slots.
STRIDE = 256
# At or above this period, period * block index may overflow 64 bits.
WIDE_PERIOD = 1 << 26


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, without losing precision on large values."""
    return call_function("div", dividend, lit(divisor))


class PfairScheduler:
    """Pfair scheduler for groups of `group_sizes[n]` sources with `shares[n]` each. Ties break by group, then member."""

    def __init__(self, shares: Sequence[int], group_sizes: Sequence[int]):
        self.period = sum(share * count for share, count in zip(shares, group_sizes))
        self._teams = len(shares)
        self._shares, self._members = (
            lit(list(values)).cast("array<bigint>") for values in (shares, group_sizes)
        )
        self._product_type = "bigint" if self.period < WIDE_PERIOD else "decimal(19, 0)"

    def release(self, block: Column, share: Column) -> Column:
        """Return the earliest slot in which the block can be scheduled."""
        return integer_divide(block * lit(self.period).cast(self._product_type), share)

    def deadline(self, block: Column, share: Column) -> Column:
        """Return the block's deadline slot (exclusive)."""
        return (
            integer_divide(
                (block + 1) * lit(self.period).cast(self._product_type) - 1, share
            )
            + 1
        )

    def ticket(self, team: Column, member: Column, turn: Column) -> Column:
        """Return the block's unique id within the period."""
        return (turn * get(self._members, team) + member) * self._teams + team

    def offsets(self, spark: SparkSession) -> DataFrame:
        """Return the slot `offset` within the period for each block id (`ticket`)."""
        range_size = max(math.ceil(self.period / get_shuffle_partitions(spark)), STRIDE)
        num_partitions = max(math.ceil(self.period / range_size), 1)
        start = col("start")
        stop = least(start + range_size, lit(self.period))

        released = transform(
            self._shares, lambda _, team: self._owed(team, start, rounded_up=True)
        )
        local_result = struct(
            start,
            stop.alias("stop"),
            self._run(released, start, stop)["served"].alias("alone"),
        )
        ranges = (
            spark.range(0, self.period, range_size, num_partitions)
            .toDF("start")
            .select(local_result.alias("range"))
        )

        def append_next_state(states: Column, slot_range: Column) -> Column:
            return concat(
                states,
                array(
                    self._served_after(
                        element_at(states, -1), slot_range["alone"], slot_range["stop"]
                    )
                ),
            )

        sorted_ranges = ranges.agg(sort_array(collect_list("range")).alias("ranges"))
        states = aggregate(
            "ranges",
            array(transform(self._shares, lambda share: share * 0)),
            append_next_state,
        )
        boundaries = sorted_ranges.select(posexplode(states).alias("cut", "served"))
        initial_states = boundaries.withColumn(
            "start", col("cut").cast("bigint") * range_size
        ).filter(start < self.period)
        block_ids = posexplode(self._run(col("served"), start, stop)["tickets"]).alias(
            "step", "ticket"
        )
        slots = initial_states.repartition(num_partitions).select(start, block_ids)
        return slots.select("ticket", (start + col("step")).alias("offset"))

    def _owed(
        self, team: Column, num_slots: Column, rounded_up: bool = False
    ) -> Column:
        """Count the group's blocks due within the first `num_slots` slots, or released within them if `rounded_up`."""
        numerator = self._shares[team] * num_slots.cast(self._product_type)
        return (
            integer_divide(
                numerator + (self.period - 1 if rounded_up else 0), self.period
            )
            * self._members[team]
        )

    def _urgency(self, team: Column, turn: Column) -> Column:
        """Return a priority key that orders blocks by deadline, then by group. Lower values are scheduled first."""
        return self.deadline(turn, self._shares[team]) * self._teams + team

    def _run(self, initial_counts: Column, start: Column, stop: Column) -> Column:
        """Schedule a slot range, returning final block counts per group (`served`) and block ids (`tickets`)."""
        empty_ids = array().cast("array<bigint>")

        def build_state(counts: Column, block_ids: Column) -> Column:
            return struct(counts.alias("served"), block_ids.alias("tickets"))

        def schedule_slot(state: Column, slot: Column) -> Column:
            def get_priority_if_released(count: Column, team: Column) -> Column:
                turn = integer_divide(count, self._members[team])
                return when(
                    self.release(turn, self._shares[team]) <= slot,
                    self._urgency(team, turn),
                )

            def assign_slot(selected_group: Column) -> Column:
                counts = transform(
                    state["served"],
                    lambda n, team: when(team == selected_group, n + 1).otherwise(n),
                )
                block_id = (
                    state["served"][selected_group] * self._teams + selected_group
                )
                return build_state(counts, concat(state["tickets"], array(block_id)))

            return _evaluate_once(
                (
                    array_min(transform(state["served"], get_priority_if_released))
                    % self._teams
                ).cast("int"),
                assign_slot,
            )

        def schedule_batch(state: Column, batch_start: Column) -> Column:
            return aggregate(
                sequence(batch_start, least(batch_start + STRIDE, stop) - 1),
                build_state(state["served"], empty_ids),
                schedule_slot,
                lambda batch: build_state(
                    batch["served"], concat(state["tickets"], batch["tickets"])
                ),
            )

        return aggregate(
            sequence(start, stop - 1, lit(STRIDE)),
            build_state(initial_counts, empty_ids),
            schedule_batch,
        )

    def _served_after(
        self, initial_counts: Column, local_counts: Column, stop: Column
    ) -> Column:
        """Return the block counts per group at the end of a range.

        Due blocks are always scheduled. Spare slots are allocated by priority, up to the `local_counts` from
        simulating the range independently.
        """

        def get_priority(team: Column) -> Column:
            return self._urgency(
                team, integer_divide(self._owed(team, stop), self._members[team])
            )

        def allocate_slots(acc: Column, request: Column) -> Column:
            updated = struct(
                (acc["spare"] - request["blocks"]).alias("spare"),
                request["urgency"].alias("urgency"),
            )
            return when(acc["spare"] > 0, updated).otherwise(acc)

        def build_request(count: Column, team: Column) -> Column:
            return struct(
                get_priority(team).alias("urgency"),
                (local_counts[team] - count).alias("blocks"),
            )

        def finalize_counts(cutoff: Column) -> Column:
            def get_final_count(count: Column, team: Column) -> Column:
                fully_allocated = when(
                    get_priority(team) < cutoff["urgency"], local_counts[team]
                )
                return fully_allocated.when(
                    get_priority(team) == cutoff["urgency"],
                    local_counts[team] + cutoff["spare"],
                ).otherwise(count)

            return transform(due_counts, get_final_count)

        due_counts = transform(
            initial_counts, lambda count, team: greatest(count, self._owed(team, stop))
        )
        spare_slots = aggregate(due_counts, stop, lambda acc, count: acc - count)
        initial_acc = struct(
            spare_slots.alias("spare"), lit(-1).cast("bigint").alias("urgency")
        )
        return aggregate(
            sort_array(transform(due_counts, build_request)),
            initial_acc,
            allocate_slots,
            finalize_counts,
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a lambda variable so it is evaluated once, however often `func` references it."""
    return transform(array(value), func)[0]
