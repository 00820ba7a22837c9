"""Finalize a rollup's buckets using a watermark, and record every sale that is dropped."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, unix_millis, when

from saleroom.functions.times import DAY, timestamp_lit, shift_timestamp, time_bucket
from saleroom.rollups.definitions import Rollup
from saleroom.schemas import SALES, Table
from saleroom.sources.batch import Batch
from saleroom.streaming.runner import StreamJob

TOO_LATE = "too late"
IN_THE_FUTURE = "in the future"
# How far a sale's event time may be ahead of processing time before it is treated as invalid.
CLOCK_TOLERANCE = timedelta(hours=1)
MILLISECOND = timedelta(milliseconds=1)


def closed_buckets_table(rollup: Rollup) -> Table:
    """Return the table definition for the finalized aggregates that `bucket_closing_job` writes."""
    return Table(f"closed_{rollup.name}", rollup.table.columns)


def dropped_sales_table(rollup: Rollup) -> Table:
    """Return the table definition for the sales that `bucket_closing_job` drops, each with its `reason`."""
    return Table(
        f"left_out_of_{rollup.name}",
        {**SALES.only("id", *rollup.sale_columns).columns, "reason": "string"},
    )


def bucket_closing_job(
    rollup: Rollup, delay: timedelta = DAY, now: datetime | None = None
) -> StreamJob:
    """Build a job that writes each bucket exactly once, after seeing a sale `delay` past the bucket's end.

    Sales should arrive roughly in event-time order. Late sales whose bucket has closed go to `dropped_sales_table`.
    So do sales more than CLOCK_TOLERANCE ahead of the current time (or `now`, for a replay), since they would advance
    the watermark and close earlier buckets prematurely.
    """
    dropped_table = dropped_sales_table(rollup)
    state_key = f"watermark of {rollup.name}"
    sale_columns = [name for name in dropped_table.columns if name != "reason"]

    def build_plan(sales_df: DataFrame) -> DataFrame:
        is_future = col("time") > shift_timestamp(
            timestamp_lit(now) if now else current_timestamp(), CLOCK_TOLERANCE
        )
        relevant_df = rollup.relevant(sales_df, "id")
        # Spark aligns windows to the Unix epoch, a Thursday; the offset makes weekly windows start on Monday.
        window = F.window(
            "time",
            _as_interval(rollup.width),
            startTime=_as_interval(4 * DAY % rollup.width),
        )
        watermarked_df = relevant_df.filter(~is_future).withWatermark(
            "time", _as_interval(delay)
        )
        closed_df = watermarked_df.groupBy(window, *rollup.keys).agg(
            *rollup.aggregates()
        )
        summary = struct(
            col("window.start").alias("bucket"), *rollup.keys, *rollup.measures
        ).alias("summary")
        # Spark does not report which late rows it drops, so pass the sales through for `process_batch` to check.
        passthrough_df = relevant_df.select(
            struct(*sale_columns).alias("sale"), is_future.alias("is_ahead")
        )
        return closed_df.select(summary).unionByName(
            passthrough_df, allowMissingColumns=True
        )

    def process_batch(batch: Batch, df: DataFrame) -> dict:
        """Append the closed buckets and dropped sales, then advance the stored watermark.

        Spark closes windows using the maximum event time of earlier micro-batches, but drops late rows using the
        watermark with which the previous micro-batch closed windows.
        """
        df = batch.scratch.keep(df)
        prev_state = batch.before.marks.get(
            state_key, {"watermark": 0, "closed_until": 0}
        )
        batch.append(
            closed_buckets_table(rollup),
            df.filter(col("summary").isNotNull()).select("summary.*"),
        )
        sales_df = df.filter(col("sale").isNotNull()).select("sale.*", "is_ahead")
        is_closed = (
            unix_millis(shift_timestamp(time_bucket(rollup.width), rollup.width))
            <= prev_state["closed_until"]
        )
        reason = (
            when(col("is_ahead"), IN_THE_FUTURE)
            .when(is_closed, TOO_LATE)
            .alias("reason")
        )
        batch.append(
            dropped_table,
            sales_df.select(*sale_columns, reason).dropna(subset=["reason"]),
        )
        (watermark,) = (
            sales_df.filter(~col("is_ahead"))
            .agg(F.max(unix_millis("time")) - delay // MILLISECOND)
            .first()
        )
        batch.marks[state_key] = {
            "watermark": max(prev_state["watermark"], watermark or 0),
            "closed_until": prev_state["watermark"],
        }
        return {"left_out": batch.appended[dropped_table]}

    return StreamJob(f"close-{rollup.name}", process_batch, build_plan, stateful=True)


def _as_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(seconds=1)} seconds"
