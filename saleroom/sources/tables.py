"""The marketplace's tables as DataFrames."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from saleroom.functions.times import ALL_TIME, Period, filter_by_period
from saleroom.schemas import ACCOUNTS, ASSETS, COLLECTIONS, ETH, SALES, Table
from saleroom.sources.parquet import read_table


class Tables(ABC):
    """The data source for all reports, backed by a directory of Parquet tables or a store snapshot."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table, with an extra `day` column if it is partitioned by day."""

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read(ACCOUNTS)

    @cached_property
    def collections(self) -> DataFrame:
        return self.read(COLLECTIONS)

    @cached_property
    def assets(self) -> DataFrame:
        return self.read(ASSETS)

    @cached_property
    def sales(self) -> DataFrame:
        return self.read(SALES)

    def eth_sales(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the sales in the period whose payment symbol is exactly 'ETH'."""
        return filter_by_period(self.sales, period).filter(col("payment_symbol") == ETH)

    def asset_columns(self, *columns: str, **aliases: str) -> DataFrame:
        """Select asset columns with the join key `asset_id`; `nft="name"` selects `name` as `nft`."""
        return _select_dimension_columns(self.assets, "asset_id", columns, aliases)

    def collection_columns(self, *columns: str, **aliases: str) -> DataFrame:
        """Select collection columns with the join key `collection_id`."""
        return _select_dimension_columns(
            self.collections, "collection_id", columns, aliases
        )

    def account_columns(self, join_key: str, **aliases: str) -> DataFrame:
        """Select account columns with `id` aliased to `join_key`, for joining on one account role."""
        return _select_dimension_columns(self.accounts, join_key, (), aliases)

    def collection_ids(self, *slugs: str) -> DataFrame:
        """Return the ids of the collections with the given slugs."""
        return self.collections.filter(col("slug").isin(*slugs)).select("id")


class DataFolder(Tables):
    """A directory that holds each table as a Parquet file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def path_of(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, table, self.path_of(table))


def _select_dimension_columns(
    df: DataFrame, join_key: str, columns: tuple[str, ...], aliases: dict[str, str]
) -> DataFrame:
    return df.select(
        col("id").alias(join_key),
        *columns,
        *(col(old).alias(new) for new, old in aliases.items()),
    )
