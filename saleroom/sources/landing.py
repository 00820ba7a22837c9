"""Landing zone for raw input that arrives in numbered deliveries."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64

from saleroom.files import HadoopPath, ManagedDirectory
from saleroom.operators.inserts import require_non_null
from saleroom.schemas import EVENT_PAGES, Table

_PREFIX = "delivery-"


class Landing:
    """A directory of deliveries, each an atomically published subdirectory with any number of files.

    Where order matters, a delivery contains only rows that come after those of earlier deliveries.
    Jobs consume whole deliveries, so they can read a delivery's files in parallel and still match
    the result of sequential processing. A landing zone supports a single producer.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = HadoopPath(spark, path).absolute()
        self._folder = HadoopPath(spark, self.path)
        self._table = table
        self._format = file_format

    @classmethod
    def of_pages(cls, spark: SparkSession, path: str) -> Landing:
        """Return a landing zone for event pages, stored as JSON Lines with `page_id` and the raw response `body`."""
        return cls(spark, path, EVENT_PAGES, "json")

    def deliveries(self) -> list[str]:
        """List the delivery names, oldest first."""
        return self._folder.names(f"{_PREFIX}*")

    @staticmethod
    def number_of(delivery: str) -> int:
        """Return a delivery's 1-based sequence number."""
        return int(delivery.removeprefix(_PREFIX))

    def read(self, *deliveries: str) -> DataFrame:
        """Read the given deliveries, or all of them if none are specified."""
        reader = (
            self.spark.read.format(self._format)
            .schema(self._table.ddl)
            .option("mode", "FAILFAST")
        )
        return reader.load(
            [f"{self.path}/{name}" for name in deliveries or self.deliveries()]
        )

    def stream(self) -> DataFrame:
        """Return a stream in which each micro-batch contains the deliveries added since the previous one."""
        self._folder.make_folder()
        reader = (
            self.spark.readStream.format(self._format)
            .schema(self._table.ddl)
            .option("mode", "FAILFAST")
        )
        return reader.load(f"{self.path}/{_PREFIX}*")

    def deliver(self, df: DataFrame, batch_index: Column | None = None) -> list[str]:
        """Write the rows as one delivery, or one per `batch_index`, and return the names. Empty input creates none."""
        return list(
            self.deliver_in_turns(df, lit(0) if batch_index is None else batch_index)
        )

    def deliver_in_turns(self, df: DataFrame, batch_index: Column) -> Iterator[str]:
        """Stage the rows in a single write, then publish one delivery per iteration by ascending integer `batch_index`.

        Rows with a null in a required column fail the write here, before they can block a stream.
        """
        staging_dir = ManagedDirectory(self.spark, self.path, "_incoming-")
        try:
            batched_df = require_non_null(df, self._table.required).select(
                *self._table.columns, batch_index.alias("turn")
            )
            batched_df.write.partitionBy("turn").format(self._format).save(
                staging_dir.path
            )
            for partition in sorted(
                staging_dir.names("turn=*"),
                key=lambda name: int(name.partition("=")[2]),
            ):
                name = self._next_name()
                if not (staging_dir / partition).rename(self._folder / name):
                    raise OSError(f"could not land {name} in {self.path}")
                yield name
        finally:
            staging_dir.remove()

    def _next_name(self) -> str:
        last_number = max(map(self.number_of, self.deliveries()), default=0)
        return f"{_PREFIX}{last_number + 1:08d}"


def assign_batches_by_range(
    df: DataFrame, order_column: str, num_batches: int
) -> Column:
    """Return a batch index that splits the rows into contiguous, similarly sized ranges of `order_column`."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(order_column, quantiles, 1000)).first()[0]
        if quantiles
        else None
    )
    return sum(
        ((col(order_column) > boundary).cast("int") for boundary in boundaries or []),
        lit(0),
    )


def assign_batches_by_hash(num_batches: int, *key_columns: str) -> Column:
    """Return a batch index from a hash of the key columns, so each batch can span the whole time range."""
    return pmod(xxhash64(*key_columns), lit(num_batches))
