"""Keep asset owners up to date. The loader stores only the first owner it sees for each asset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from saleroom.functions.aggregates import last_sale
from saleroom.schemas import ASSETS, Table
from saleroom.sources.batch import Batch
from saleroom.sources.store import Store
from saleroom.sources.tables import Tables

OWNER_CHANGES = Table(
    "owner_changes",
    {
        "asset_id": "bigint",
        "old_owner_id": "bigint",
        "new_owner_id": "bigint",
        "since": "timestamp",
    },
)


def find_outdated_owners(tables: Tables) -> DataFrame:
    """Return the assets whose stored owner differs from their latest known buyer."""
    latest_purchases = (
        tables.sales.filter(col("winner_account").isNotNull())
        .groupBy("asset_id")
        .agg(last_sale("winner_account").alias("sale"))
        .select(
            "asset_id",
            col("sale.winner_account").alias("new_owner_id"),
            col("sale.time").alias("since"),
        )
    )
    joined = latest_purchases.join(
        tables.asset_columns(old_owner_id="owner_id"), "asset_id"
    )
    return joined.filter(~col("old_owner_id").eqNullSafe(col("new_owner_id"))).select(
        *OWNER_CHANGES.columns
    )


def update_owners(store: Store) -> int:
    """Set each asset's owner to its latest buyer, log the changes, and return the number of changes.

    The first run buckets the assets by id. Later runs rewrite only the buckets containing a changed owner.
    """

    def apply_changes(batch: Batch) -> dict:
        changes = batch.append(OWNER_CHANGES, find_outdated_owners(batch.before))
        if batch.appended[OWNER_CHANGES]:
            batch.update(
                ASSETS,
                changes.select("asset_id", "new_owner_id").toDF("id", "owner_id"),
                "owner_id",
            )
        return {"changed": batch.appended[OWNER_CHANGES]}

    return store.commit(apply_changes)["changed"]
