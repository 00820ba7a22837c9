"""Trader analytics: account profiles and groups of accounts connected by mutual trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
)

from saleroom.functions.times import Period
from saleroom.operators.components import connected_components
from saleroom.operators.grouping import ROWS_PER_TASK, partitioned_distinct
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch
from saleroom.sources.tables import Tables

_COUNT_COLUMNS = [
    "trade_count",
    "nft_count",
    "collection_count",
    "sale_count",
    "buy_count",
]
_DISTINCT_COUNT_COLUMNS = {"nft_count": "asset_id", "collection_count": "collection_id"}


def trader_profile(tables: Tables, address: str, period: Period) -> DataFrame:
    """Return one row of ETH trading metrics for an account, even if it is unknown or has no trades."""
    account = lit(
        tables.accounts.filter(col("address") == address).agg(F.min("id")).first()[0]
    )
    trades = tables.eth_sales(period).filter(
        (col("seller_account") == account) | (col("winner_account") == account)
    )
    return trades.agg(*_profile_aggregates(account))


def all_trader_profiles(
    tables: Tables, period: Period, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ETH trading metrics for every account. A self-trade counts as one trade, one sale and one buy.

    Distinct asset and collection counts are computed separately from the totals. A single aggregation would need a
    full profile buffer for every (account, asset) and (account, collection) pair.
    """
    account = col("account_id")
    parties = array_distinct(array("seller_account", "winner_account"))
    trades = (
        tables.eth_sales(period)
        .withColumn("account_id", explode(parties))
        .filter(account.isNotNull())
    )
    totals = trades.groupBy(account).agg(
        count("*").alias("trade_count"), *_side_and_price_aggregates(account)
    )
    traded_ids = trades.select(
        account,
        posexplode(array(*_DISTINCT_COUNT_COLUMNS.values())).alias("kind", "id"),
    ).dropna()
    distinct_counts = (
        partitioned_distinct(traded_ids, rows_per_task)
        .groupBy(account)
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(_DISTINCT_COUNT_COLUMNS)
            )
        )
    )
    accounts = tables.accounts.select(col("id").alias("account_id"), "address")
    profiles = accounts.join(totals, "account_id", "left").join(
        distinct_counts, "account_id", "left"
    )
    return profiles.select(
        *dict.fromkeys([*accounts.columns, *_COUNT_COLUMNS, *totals.columns])
    ).fillna(0, _COUNT_COLUMNS)


def mutual_trade_edges(sales: DataFrame) -> DataFrame:
    """Return the distinct account pairs (low, high) that have sold the same asset to each other."""
    seller = col("seller_account")
    winner = col("winner_account")
    pairs = sales.filter(col("asset_id").isNotNull() & (seller != winner)).groupBy(
        "asset_id",
        least(seller, winner).alias("low"),
        greatest(seller, winner).alias("high"),
    )
    return (
        pairs.agg((F.min(seller) < F.max(seller)).alias("mutual"))
        .filter("mutual")
        .select("low", "high")
        .distinct()
    )


def mutual_trade_components(tables: Tables) -> DataFrame:
    """Return each account in the mutual-trade graph with its degree and its connected component's ID and size."""
    scratch = Scratch(tables.sales.sparkSession)
    edges = scratch.keep(mutual_trade_edges(tables.sales))
    nodes = connected_components(edges, scratch).withColumnRenamed("node", "account_id")
    components = nodes.groupBy("component").agg(
        F.min("account_id").alias("group_id"), count("*").alias("group_size")
    )
    endpoints = edges.select(explode(array("low", "high")).alias("account_id"))
    degrees = endpoints.groupBy("account_id").agg(count("*").alias("link_count"))
    enriched_nodes = join_dimensions(
        nodes, {"component": components}, spread_by=["account_id"]
    )
    return enriched_nodes.join(degrees, "account_id").select(
        "account_id", "group_id", "group_size", "link_count"
    )


def _profile_aggregates(account: Column) -> list[Column]:
    distinct_counts = (
        count_distinct(column).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    return [
        count("*").alias("trade_count"),
        *distinct_counts,
        *_side_and_price_aggregates(account),
    ]


def _side_and_price_aggregates(account: Column) -> list[Column]:
    return [
        count_if(col("seller_account") == account).alias("sale_count"),
        count_if(col("winner_account") == account).alias("buy_count"),
        F.sum("total_price").alias("total_volume_eth"),
        avg("total_price").alias("avg_price"),
        F.min("total_price").alias("min_price"),
        F.max("total_price").alias("max_price"),
    ]
