"""Rollup, measure and derived metric definitions.

A rollup stores mergeable measures, such as counts, sums, first and last sales, and sketches, and
computes derived metrics, such as means and medians, at read time. The same definition therefore
supports full builds, incremental refreshes, streaming, and re-aggregation to a coarser grain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union, try_divide

from saleroom.functions import aggregates as agg
from saleroom.functions.times import BUCKET_ORIGIN, DAY, QUARTER_HOUR, WEEK, time_bucket
from saleroom.schemas import ETH, SALES, Table


@dataclass(frozen=True)
class Measure:
    """A stored rollup column: its data type, input sale columns, and aggregate and merge functions."""

    kind: str
    reads: tuple[str, ...]
    of_sales: Callable[[], Column]
    merged: Callable[[str], Column]


_PRICE = ("total_price",)
_TIMED_PRICE_TYPE = "struct<time: timestamp, id: bigint, total_price: double>"
_PRICED_ASSET_TYPE = (
    "struct<total_price: double, id: bigint, time: timestamp, asset_id: bigint>"
)

MEASURES = {
    "volume": Measure("bigint", (), lambda: count("*"), F.sum),
    "priced_count": Measure("bigint", _PRICE, lambda: count("total_price"), F.sum),
    "volume_eth": Measure("double", _PRICE, lambda: F.sum("total_price"), F.sum),
    "min_price": Measure("double", _PRICE, lambda: F.min("total_price"), F.min),
    "max_price": Measure("double", _PRICE, lambda: F.max("total_price"), F.max),
    "first_sale": Measure(
        _TIMED_PRICE_TYPE, ("id", *_PRICE), lambda: agg.first_sale("total_price"), F.min
    ),
    "last_sale": Measure(
        _TIMED_PRICE_TYPE, ("id", *_PRICE), lambda: agg.last_sale("total_price"), F.max
    ),
    "dearest_sale": Measure(
        _PRICED_ASSET_TYPE,
        ("id", "asset_id", *_PRICE),
        lambda: agg.highest_priced_sale("asset_id"),
        F.max,
    ),
    "prices": Measure(
        "binary",
        _PRICE,
        lambda: agg.quantile_sketch("total_price"),
        agg.merge_quantile_sketches,
    ),
    "sellers": Measure(
        "binary",
        ("seller_account",),
        lambda: agg.distinct_sketch("seller_account"),
        agg.merge_distinct_sketches,
    ),
    "winners": Measure(
        "binary",
        ("winner_account",),
        lambda: agg.distinct_sketch("winner_account"),
        agg.merge_distinct_sketches,
    ),
}

DERIVED_METRICS: dict[str, Callable[[], Column]] = {
    "mean_price": lambda: try_divide("volume_eth", "priced_count"),
    "median_price": lambda: agg.sketch_quantile("prices", 0.5),
    "open_price": lambda: col("first_sale.total_price"),
    "high_price": lambda: col("max_price"),
    "low_price": lambda: col("min_price"),
    "close_price": lambda: col("last_sale.total_price"),
    "most_expensive_nft_id": lambda: col("dearest_sale.asset_id"),
    "seller_count": lambda: hll_sketch_estimate("sellers"),
    "winner_count": lambda: hll_sketch_estimate("winners"),
    "trader_count": lambda: hll_sketch_estimate(hll_union("sellers", "winners")),
}


def metric_columns(*names: str) -> list[Column]:
    """Resolve names to output columns, computing derived metrics and passing other columns through."""
    return [
        DERIVED_METRICS[name]().alias(name) if name in DERIVED_METRICS else col(name)
        for name in names
    ]


@dataclass(frozen=True)
class Rollup:
    """Sales measures grouped by time bucket and keys, for one currency or, if `symbol` is None, all currencies.

    If `made_from` is set, the rollup is materialised from that finer-grained rollup, never from raw sales.
    """

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    columns: tuple[str, ...]
    width: timedelta = DAY
    symbol: str | None = ETH
    min_volume: int = 1
    made_from: Rollup | None = None

    @property
    def table(self) -> Table:
        """The table definition for the stored summaries."""
        key_types = {key: SALES.columns[key] for key in self.keys}
        measure_types = {name: MEASURES[name].kind for name in self.measures}
        return Table(
            self.name,
            {"bucket": "timestamp"} | key_types | measure_types,
            time="bucket",
            cluster_by=self.keys,
        )

    @property
    def sale_columns(self) -> list[str]:
        """The sales columns that the rollup reads."""
        input_cols = {
            column for name in self.measures for column in MEASURES[name].reads
        }
        return [
            name
            for name in SALES.columns
            if name in {"time", "payment_symbol", *self.keys, *input_cols}
        ]

    @property
    def span(self) -> timedelta:
        """The duration of one storage partition: the bucket width, with a minimum of one day."""
        return max(self.width, DAY)

    def bucket_of(self, day: date) -> date:
        """Return the start date of the partition containing `day`."""
        return day - (day - BUCKET_ORIGIN.date()) % self.span

    def days_of(self, buckets: Iterable[date]) -> set[date]:
        """Return all dates covered by the partitions with the given start dates."""
        return {
            bucket + offset * DAY
            for bucket in buckets
            for offset in range(self.span.days)
        }

    def relevant(self, sales: DataFrame, *extra_cols: str) -> DataFrame:
        """Filter sales to the rollup's currency, if any, and select the required columns plus `extra_cols`."""
        filtered = (
            sales
            if self.symbol is None
            else sales.filter(col("payment_symbol") == self.symbol)
        )
        return filtered.select(*dict.fromkeys([*self.sale_columns, *extra_cols]))

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions that compute the measures from raw sales."""
        return [MEASURES[name].of_sales().alias(name) for name in self.measures]

    def summarise(self, sales: DataFrame) -> DataFrame:
        """Aggregate sales by bucket and keys. Groups below `min_volume` are kept, since more sales may arrive."""
        # Spark uses sort-based aggregation for sketches, which is fastest with the highest-cardinality key first.
        return (
            self.relevant(sales)
            .groupBy(*self.keys, time_bucket(self.width))
            .agg(*self.aggregates())
        )

    def merge(
        self,
        summaries: DataFrame,
        by: Sequence[Column | str] | None = None,
        *extra_aggs: Column,
    ) -> DataFrame:
        """Merge summaries to the rollup's own grain, or to any coarser grouping."""
        group_keys = (
            [*self.keys, time_bucket(self.width, "bucket")] if by is None else by
        )
        merge_aggs = (MEASURES[name].merged(name).alias(name) for name in self.measures)
        return summaries.groupBy(*group_keys).agg(*merge_aggs, *extra_aggs)

    def finish(self, summaries: DataFrame) -> DataFrame:
        """Drop groups below `min_volume` and compute the output columns."""
        return summaries.filter(col("volume") >= self.min_volume).select(
            *metric_columns(*self.columns)
        )


COLLECTIONS_DAILY = Rollup(
    "collections_daily",
    keys=("collection_id",),
    measures=(
        "volume",
        "priced_count",
        "volume_eth",
        "max_price",
        "dearest_sale",
        "prices",
    ),
    columns=(
        "collection_id",
        "bucket",
        "mean_price",
        "median_price",
        "volume",
        "volume_eth",
        "most_expensive_nft_id",
        "max_price",
    ),
)

COLLECTIONS_DAILY_ALL_CURRENCIES = replace(
    COLLECTIONS_DAILY, name="collections_daily_all_currencies", symbol=None
)

ASSETS_DAILY = Rollup(
    "assets_daily",
    keys=("asset_id", "collection_id"),
    measures=(
        "volume",
        "priced_count",
        "volume_eth",
        "min_price",
        "max_price",
        "first_sale",
        "last_sale",
        "prices",
    ),
    columns=(
        "bucket",
        "asset_id",
        "collection_id",
        "mean_price",
        "median_price",
        "volume",
        "volume_eth",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
    ),
    min_volume=2,
)

DASHBOARD_METRICS = (
    "volume",
    "volume_eth",
    "max_price",
    "median_price",
    "seller_count",
    "winner_count",
)

DASHBOARD_DAILY = Rollup(
    "dashboard_daily",
    keys=("collection_id",),
    measures=(
        "volume",
        "priced_count",
        "volume_eth",
        "min_price",
        "max_price",
        "prices",
        "sellers",
        "winners",
    ),
    columns=("bucket", "collection_id", *DASHBOARD_METRICS),
)

DASHBOARD_WEEKLY = replace(
    DASHBOARD_DAILY, name="dashboard_weekly", width=WEEK, made_from=DASHBOARD_DAILY
)

WEEKLY_TRADERS = Rollup(
    "weekly_traders",
    keys=("collection_id",),
    measures=("volume", "sellers", "winners"),
    columns=("bucket", "collection_id", "volume", "seller_count", "winner_count"),
    width=WEEK,
)

QUARTER_HOUR_VOLUME = Rollup(
    "quarter_hour_volume",
    keys=(),
    measures=("volume",),
    columns=("bucket", "volume"),
    width=QUARTER_HOUR,
    symbol=None,
)

ROLLUPS = {
    rollup.name: rollup
    for rollup in (
        COLLECTIONS_DAILY,
        COLLECTIONS_DAILY_ALL_CURRENCIES,
        ASSETS_DAILY,
        DASHBOARD_DAILY,
        DASHBOARD_WEEKLY,
        WEEKLY_TRADERS,
        QUARTER_HOUR_VOLUME,
    )
}
