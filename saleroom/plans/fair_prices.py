"""A hierarchical model of fair ETH prices: log price is the collection's level and trend plus the asset's premium.

Coefficients with less supporting data are shrunk more, so thinly traded and unseen assets fall back to
their collection, and collections to the market. Shrinkage strength is also estimated from the sales, by
analysis of variance. One pass over the sales computes all sufficient statistics. Coefficients are stored
in DataFrames and applied with joins, so the model can scale to the size of the catalog.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    unix_micros,
    when,
)

from saleroom.functions.times import (
    DAY,
    MICROSECOND,
    Period,
    filter_by_period,
    timestamp_lit,
)
from saleroom.operators.joins import join_dimensions
from saleroom.schemas import SALE_KEY
from saleroom.scratch import Scratch

# Daily trends are not expected to be much steeper than this. It regularizes trends fitted to short histories.
PLAUSIBLE_TREND = 0.02
# Within this range, the exponential of a log price is a finite, positive double.
LOG_PRICE_LIMIT = 700.0

_EPSILON = 1e-9
_SUM_COLUMNS = ("n", "x", "y", "xx", "xy", "yy")


@dataclass(frozen=True)
class MarketModel:
    """The market-wide level and trend, and the prior weights that shrink collections toward them."""

    level: float
    trend: float
    level_prior: float
    trend_prior: float


@dataclass(frozen=True)
class FairPriceModel:
    """A fitted model: the market baseline, and one row of coefficients per collection and per asset."""

    cutoff: datetime
    market: MarketModel
    collections: DataFrame
    assets: DataFrame

    @classmethod
    def fit(cls, priced_sales: DataFrame, cutoff: datetime) -> FairPriceModel:
        """Fit the model to sales at or before the cutoff. x is days since the cutoff and y is the log price."""
        scratch = Scratch(priced_sales.sparkSession)
        n, x, y, xx, xy, yy = map(col, _SUM_COLUMNS)
        training_df = filter_by_period(
            priced_sales, Period.through(cutoff)
        ).withColumns({"n": lit(1), "x": _days_since(cutoff), "y": log("total_price")})
        training_df = training_df.withColumns({"xx": x * x, "xy": x * y, "yy": y * y})
        pair_stats = scratch.keep(
            _sum_by_keys(training_df, "asset_id", "collection_id")
        )
        centred_sums = {
            "sxx": xx - x * x / n,
            "sxy": xy - x * y / n,
            "syy": yy - y * y / n,
        }
        collection_stats = _sum_by_keys(pair_stats, "collection_id").withColumns(
            centred_sums
        )
        market = _fit_market(collection_stats)
        collections = scratch.keep(_fit_collections(collection_stats, market))
        return cls(
            cutoff, market, collections, _fit_assets(pair_stats, collections, scratch)
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_price`. For an unseen collection, use the asset's average level and trend from training."""
        joined = join_dimensions(
            sales,
            {"collection_id": self.collections, "asset_id": self.assets},
            SALE_KEY,
        )
        log_price = (
            coalesce("level", "usual_level", lit(self.market.level))
            + coalesce("trend", "usual_trend", lit(self.market.trend))
            * _days_since(self.cutoff)
            + coalesce("premium", lit(0.0))
        )
        clipped_log_price = least(
            greatest(log_price, lit(-LOG_PRICE_LIMIT)), lit(LOG_PRICE_LIMIT)
        )
        return joined.select(
            *sales.columns, exp(clipped_log_price).alias("predicted_price")
        )


def _fit_market(collection_stats: DataFrame) -> MarketModel:
    n, y, sxx, sxy = map(col, ("n", "y", "sxx", "sxy"))
    has_trend = sxx > 1
    sums = _grand_totals(
        collection_stats,
        *("n", "x", "y", "sxx", "sxy", "syy"),
        levels=lit(1),
        trends=has_trend.cast("int"),
        by_levels=y * y / n,
        by_trends=when(has_trend, sxy * sxy / sxx),
    )
    sale_count = max(sums.n, 1)
    total_sxx = max(sums.sxx, _EPSILON)
    noise_variance = _estimate_variance(
        sums.syy - sums.by_trends, sale_count - sums.levels - sums.trends
    )
    min_trend_prior = max(noise_variance / PLAUSIBLE_TREND**2, 1.0)
    trend = sums.sxy / (total_sxx + min_trend_prior)
    estimated_trend_prior = _estimate_prior_weight(
        sums.by_trends - sums.sxy**2 / total_sxx,
        sums.trends - 1,
        total_sxx,
        noise_variance,
    )
    return MarketModel(
        level=(sums.y - trend * sums.x) / sale_count,
        trend=trend,
        level_prior=_estimate_prior_weight(
            sums.by_levels - sums.y**2 / sale_count,
            sums.levels - 1,
            sale_count,
            noise_variance,
        ),
        trend_prior=max(estimated_trend_prior, min_trend_prior),
    )


def _fit_collections(collection_stats: DataFrame, market: MarketModel) -> DataFrame:
    n, x, y, sxx, sxy = map(col, ("n", "x", "y", "sxx", "sxy"))
    trend = market.trend + (sxy - market.trend * sxx) / (sxx + market.trend_prior)
    level = market.level + (y - trend * x - market.level * n) / (n + market.level_prior)
    return collection_stats.select(
        "collection_id", level.alias("level"), trend.alias("trend")
    ).dropna()


def _fit_assets(
    pair_stats: DataFrame, collections: DataFrame, scratch: Scratch
) -> DataFrame:
    """Estimate each asset's premium over its collection's trend line. Sales missing either id are excluded."""
    n, x, y, xx, xy, yy = map(col, _SUM_COLUMNS)
    level, trend = col("level"), col("trend")
    residual_ss = (
        yy
        - 2 * (level * y + trend * xy)
        + level**2 * n
        + 2 * level * trend * x
        + trend**2 * xx
    )
    joined = join_dimensions(
        pair_stats.dropna(), {"collection_id": collections}, ["asset_id"], "inner"
    )
    asset_stats = scratch.keep(
        joined.groupBy("asset_id").agg(
            F.sum(n).alias("n"),
            F.sum(y - n * level - x * trend).alias("residual"),
            F.sum(residual_ss).alias("squares"),
            (F.sum(n * level) / F.sum(n)).alias("usual_level"),
            (F.sum(n * trend) / F.sum(n)).alias("usual_trend"),
        )
    )
    sums = _grand_totals(
        asset_stats, "n", "squares", assets=lit(1), by_assets=col("residual") ** 2 / n
    )
    noise_variance = _estimate_variance(
        sums.squares - sums.by_assets, sums.n - sums.assets
    )
    premium = col("residual") / (
        n + _estimate_prior_weight(sums.by_assets, sums.assets, sums.n, noise_variance)
    )
    return asset_stats.select(
        "asset_id", premium.alias("premium"), "usual_level", "usual_trend"
    )


def _estimate_prior_weight(
    explained_ss: float, dof: float, total_weight: float, noise_variance: float
) -> float:
    """Return the noise-to-effect variance ratio. Each degree of freedom explains one `noise_variance` by chance."""
    return noise_variance / _estimate_variance(
        explained_ss - dof * noise_variance, total_weight
    )


def _estimate_variance(sum_of_squares: float, count: float) -> float:
    """Return a strictly positive variance estimate, or 1 (typical for log prices) if there is too little data."""
    return max(sum_of_squares / count, _EPSILON) if count > 0 else 1.0


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))


def _grand_totals(df: DataFrame, *columns: str, **exprs: Column) -> Row:
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in (*columns, *exprs))
    return df.withColumns(exprs).agg(*sums).first()


def _days_since(reference_time: datetime) -> Column:
    return (unix_micros("time") - unix_micros(timestamp_lit(reference_time))) / (
        DAY // MICROSECOND
    )
