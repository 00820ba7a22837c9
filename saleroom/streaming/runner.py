"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from saleroom.files import HadoopPath
from saleroom.session import configure_store_session
from saleroom.sources.batch import Batch
from saleroom.sources.landing import Landing
from saleroom.sources.store import Store


@dataclass(frozen=True)
class StreamJob:
    """A streaming transformation (`plan`) and the handler (`step`) that writes each micro-batch to a store.

    Spark retries a micro-batch that failed before it was checkpointed. Commits are idempotent because
    they are keyed by the checkpoint's query id and the batch id. If the checkpoint is lost, the whole
    source must be reprocessed, which is allowed only for jobs that set `skips_known_rows`.

    A `stateful` job's state partition count is fixed permanently by `spark.sql.shuffle.partitions` on its first run.
    """

    name: str
    step: Callable[[Batch, DataFrame], dict | None]
    plan: Callable[[DataFrame], DataFrame] = lambda df: df
    output_mode: str = "append"
    stateful: bool = False
    skips_known_rows: bool = False

    def start(
        self, store: Store, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Poll every `trigger_interval` (e.g. "1 minute") if set, else stop when caught up."""
        checkpoint = HadoopPath(store.spark, f"{store.root}/streams/{self.name}")
        prefix = f"stream {self.name} "
        has_run = any(job_id.startswith(prefix) for job_id in store.snapshot().marks)
        if (
            has_run
            and not self.skips_known_rows
            and not (checkpoint / "metadata").exists()
        ):
            raise FileNotFoundError(
                f"without its checkpoint {checkpoint.path}, the job would count rows twice"
            )

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            job_id = prefix + store.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if self.stateful and store.has_done(job_id, batch_id):
                # This batch is already committed to the store, but Spark only updates its state if it is evaluated.
                batch_df.write.format("noop").mode("append").save()
            store.commit(lambda batch: self.step(batch, batch_df), job_id, batch_id)

        configure_store_session(store.spark)
        writer = (
            self.plan(source_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(commit_batch)
            .option("checkpointLocation", checkpoint.path)
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def replay(
        self, store: Store, landing: Landing, recorded_df: DataFrame, batch_col: Column
    ) -> None:
        """Write recorded rows to the landing zone in batches. After each batch the job resumes, catches up and stops."""
        for _ in landing.deliver_in_turns(recorded_df, batch_col):
            self.start(store, landing.stream()).awaitTermination()
