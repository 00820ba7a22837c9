"""Audit queries for ingested data. Parquet does not enforce key constraints, so they are checked by query."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from saleroom.operators.joins import join_dimensions
from saleroom.schemas import ACCOUNTS, ASSETS, COLLECTIONS, SALES, STORED_TABLES
from saleroom.sources.snapshot import Snapshot
from saleroom.sources.tables import Tables

# Per table: the row key column, followed by any extra columns for the audit output.
_AUDIT_COLUMNS = {
    ACCOUNTS: ("address",),
    COLLECTIONS: ("slug",),
    ASSETS: ("id", "collection_id"),
    SALES: ("id", "time", "collection_id"),
}


def get_inserted_rows(snapshot: Snapshot) -> DataFrame:
    """Return one audit record per row inserted into the four tables, with its source page id.

    Only assets and sales reference a collection, so only they are checked for key skew and joined to the slugs.
    """
    accounts, collections, assets, sales = (
        snapshot.added(table.plus(page_id="bigint")).select(
            lit(table.name).alias("table_name"),
            col(key).cast("string").alias("row_key"),
            "page_id",
            *extra_cols,
        )
        for table, (key, *extra_cols) in _AUDIT_COLUMNS.items()
    )
    dimensions = {"collection_id": snapshot.collection_columns("slug")}
    enriched_df = join_dimensions(
        _union_all([assets, sales]), dimensions, spread_by=["row_key", "time"]
    )
    return _union_all([accounts, collections, enriched_df]).select(
        "table_name", "row_key", "time", "slug", "page_id"
    )


def count_key_violations(tables: Tables) -> DataFrame:
    """Count the checked rows and violations for each unique key and foreign key in use.

    Rows with a null in the key are skipped. Among rows sharing a unique key, all but one count as
    violations. All keys of the same kind share one shuffle, with values pre-aggregated into counts.
    """
    unique_key_dfs = []
    foreign_key_dfs = []
    id_dfs = []
    for table in STORED_TABLES:
        df = tables.read(table).withColumn("table_name", lit(table.name))
        id_dfs.append(
            df.select(col("table_name").alias("target"), "id", lit(True).alias("found"))
        )
        for key in table.unique_keys:
            unique_key_dfs.append(
                df.dropna(subset=list(key)).select(
                    "table_name", lit(", ".join(key)).alias("key_columns"), *key
                )
            )
        for column, target in table.foreign_keys.items():
            labels = lit(column).alias("key_columns"), lit(target.name).alias("target")
            foreign_key_dfs.append(
                df.select("table_name", *labels, col(column).alias("id")).dropna()
            )

    row_count = col("count")
    unique_checks = _count_occurrences(_union_all(unique_key_dfs)).withColumns(
        {"key_kind": lit("unique"), "broken": row_count - 1}
    )
    fk_checks = _count_occurrences(_union_all(foreign_key_dfs)).join(
        _union_all(id_dfs).distinct(), ["id", "target"], "left"
    )
    fk_checks = fk_checks.withColumns(
        {
            "key_kind": lit("foreign"),
            "broken": when(col("found"), 0).otherwise(row_count),
        }
    )
    return (
        _union_all([unique_checks, fk_checks])
        .groupBy("table_name", "key_kind", "key_columns")
        .agg(F.sum("count").alias("checked_rows"), F.sum("broken").alias("violations"))
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _count_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).count()
