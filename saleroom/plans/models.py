"""Price trend and trader segmentation models, fitted on ETH sales with a finite, positive price."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    posexplode,
    regr_slope,
    unix_micros,
    var_pop,
    when,
)

from saleroom.functions.times import ALL_TIME, DAY, MICROSECOND, WEEK, Period
from saleroom.scratch import Scratch
from saleroom.sources.tables import Tables

# k-means can converge to a poor local optimum, e.g. around a single outlier. Retry with a new seed
# when the fraction of unexplained variance exceeds this threshold.
UNEXPLAINED_SPREAD_GOAL = 0.28
SEGMENTATION_ATTEMPTS = 5


def priced_sales(tables: Tables, period: Period = ALL_TIME) -> DataFrame:
    """Return ETH sales with a finite, positive price, which can be safely log-transformed."""
    return tables.eth_sales(period).filter(
        (col("total_price") > 0) & (col("total_price") < math.inf)
    )


def price_trends(
    tables: Tables, min_sales: int = 10, min_span: timedelta = WEEK
) -> DataFrame:
    """Fit a least-squares regression of log price on time for each collection.

    `daily_factor` is the fitted daily price multiplier, and `trend_price` is the fitted
    price at the time of the last sale.
    """
    micros = unix_micros("time")
    epoch_days = micros / (DAY // MICROSECOND)
    log_price = log("total_price")
    regressions = (
        priced_sales(tables)
        .filter(col("collection_id").isNotNull())
        .groupBy("collection_id")
        .agg(
            count("*").alias("sale_count"),
            (F.max(micros) - F.min(micros)).alias("span"),
            regr_slope(log_price, epoch_days).alias("slope"),
            avg(log_price).alias("level"),
            (F.max(epoch_days) - avg(epoch_days)).alias("days_to_last"),
        )
    )
    return regressions.filter(
        (col("sale_count") >= min_sales) & (col("span") >= min_span // MICROSECOND)
    ).select(
        "collection_id",
        "sale_count",
        exp("slope").alias("daily_factor"),
        exp(col("level") + col("slope") * col("days_to_last")).alias("trend_price"),
    )


def segment_traders(tables: Tables, num_segments: int = 5) -> DataFrame:
    """Return each account's buy and sell totals and its k-means segment, fitted on the log-scaled totals."""
    trades = priced_sales(tables).select(
        "total_price",
        posexplode(array("winner_account", "seller_account")).alias(
            "side", "account_id"
        ),
    )
    is_buy = col("side") == 0
    is_sell = col("side") == 1
    totals = (
        trades.filter(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            count_if(is_buy).alias("buy_count"),
            count_if(is_sell).alias("sale_count"),
            F.sum(when(is_buy, col("total_price")).otherwise(0.0)).alias("spent_eth"),
            F.sum(when(is_sell, col("total_price")).otherwise(0.0)).alias("earned_eth"),
        )
    )
    totals = Scratch(totals.sparkSession).keep(totals)
    features = [log1p(name) for name in totals.columns[1:]]
    sum_squares = totals.agg(count("*") * sum(map(var_pop, features))).first()[0]
    if not sum_squares:
        return totals.withColumn("segment", lit(0))
    points = totals.withColumn("point", array_to_vector(array(*features)))
    return (
        _fit_best_kmeans(points, num_segments, UNEXPLAINED_SPREAD_GOAL * sum_squares)
        .transform(points)
        .drop("point")
    )


def _fit_best_kmeans(points: DataFrame, k: int, target_cost: float) -> KMeansModel:
    models = []
    for seed in range(SEGMENTATION_ATTEMPTS):
        models.append(
            KMeans(
                k=k, seed=seed, tol=0.01, featuresCol="point", predictionCol="segment"
            ).fit(points)
        )
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
