"""Helpers for code that runs in Python workers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sized
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20
_WORD_END = re.compile(rb"[!-~](?=\s)")

Built = TypeVar("Built")
Item = TypeVar("Item", bound=Sized)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def chunk_text(text: bytes) -> Iterator[bytes]:
    """Split text into chunks at word boundaries, since tokenizing it all at once takes many times its size in memory."""
    start = 0
    while boundary := _WORD_END.search(text, start + CHUNK_BYTES):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def iter_batches(
    items: Iterable[Item], max_length: int, max_items: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items, flushing once either limit is reached to bound worker memory."""
    batch, total_length = [], 0
    for item in items:
        batch.append(item)
        total_length += len(item)
        if total_length >= max_length or len(batch) >= max_items:
            yield batch
            batch, total_length = [], 0
    if batch:
        yield batch


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments: Any
) -> Callable[[], Built]:
    """Broadcast `arguments` and return a getter that computes and caches `build(*arguments)` once per worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        cache = broadcast_state.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_build
