"""Track CSV quote state across the lines of a file split, within the task that reads the split.

Lines arrive as Arrow batches in file order. `opens` flags a line that ends inside quotes when it starts outside
them, and `stays_open` flags one that does so when it starts inside. The module is pickled by value with each task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_KEY = ("part", "offset", "length")
SPLIT_SUMMARY_SCHEMA = (
    "part string, offset bigint, length bigint, lines bigint, last_ends array<bigint>"
)
FRAGMENT_SCHEMA = "first_line bigint, last_line bigint, is_whole boolean, text string"


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one SPLIT_SUMMARY_SCHEMA row per split.

    `last_ends` holds the last line that ends a record (or 0) for each initial state: outside quotes, then inside.
    """
    for split_key, split_batches in _group_by_split(batches, *SPLIT_KEY):
        lines_read, last_ends = 0, [0, 0]
        for lines in split_batches:
            for initial_state, last_end in enumerate(last_ends):
                if len(
                    end_lines := _record_ends(
                        lines, last_end < lines_read if lines_read else initial_state
                    )
                ):
                    last_ends[initial_state] = lines_read + int(end_lines[-1])
            lines_read += len(lines)
        yield pa.RecordBatch.from_pylist(
            [dict(zip(SPLIT_KEY, split_key), lines=lines_read, last_ends=last_ends)]
        )


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into one FRAGMENT_SCHEMA row per record for each split that the record spans.

    Each input row carries `earlier_lines`, the number of lines before its split, and `first_line`, the first line
    of the record in which the split starts.
    """
    for (lines_read, first_line), split_batches in _group_by_split(
        batches, "earlier_lines", "first_line"
    ):
        buffer, last_emitted = [], lines_read
        for lines in split_batches:
            values = lines["value"]
            if len(
                end_lines := lines_read + _record_ends(lines, first_line <= lines_read)
            ):
                yield _pieces(
                    [*buffer, values],
                    last_emitted,
                    first_line,
                    end_lines,
                    are_closed=True,
                )
                buffer = []
                values = values[end_lines[-1] - lines_read :]
                last_emitted = end_lines[-1]
                first_line = end_lines[-1] + 1
            buffer.append(values)
            lines_read += len(lines)
        if last_emitted < lines_read:
            yield _pieces(
                buffer,
                last_emitted,
                first_line,
                np.array([lines_read]),
                are_closed=False,
            )


def _group_by_split(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[list, Iterator[pa.RecordBatch]]]:
    def slice_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changed = np.any(
                [
                    np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
                    for name in keys
                ],
                axis=0,
            )
            yield from (
                batch[start:end]
                for start, end in pairwise(
                    [0, *np.flatnonzero(key_changed) + 1, len(batch)]
                )
            )

    return groupby(
        slice_by_key(), lambda lines: [lines[name][0].as_py() for name in keys]
    )


def _record_ends(lines: pa.RecordBatch, starts_in_quotes: int) -> np.ndarray:
    """Return the 1-based numbers of the lines that end outside quotes."""
    opens = np.asarray(lines["opens"])
    stays_open = np.asarray(lines["stays_open"])
    toggle_counts = np.cumsum(opens & ~stays_open)
    resets_state = opens == stays_open
    base_states = np.append(
        int(starts_in_quotes), (opens + toggle_counts)[resets_state]
    )
    return (
        np.flatnonzero((toggle_counts + base_states[np.cumsum(resets_state)]) % 2 == 0)
        + 1
    )


def _pieces(
    buffer: list[pa.Array],
    offset: int,
    first_line: int,
    end_lines: np.ndarray,
    are_closed: bool,
) -> pa.RecordBatch:
    """Concatenate the buffered lines, which start after line `offset`, into fragments ending at `end_lines`."""
    lines = pa.concat_arrays(buffer)
    start_lines = np.append(first_line, end_lines[:-1] + 1)
    by_record = pa.LargeListArray.from_arrays(np.append(0, end_lines - offset), lines)
    texts = pc.binary_join(by_record, pa.scalar("\n", lines.type))
    is_whole = (start_lines > offset) & are_closed
    return pa.record_batch(
        {
            "first_line": start_lines,
            "last_line": end_lines,
            "is_whole": is_whole,
            "text": texts,
        }
    )
