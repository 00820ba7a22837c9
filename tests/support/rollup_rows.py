"""Expected rows for the daily rollups, computed with reference SQL."""

from saleroom.plain_sql import plain_sql

ETH_FILTER = "payment_symbol = 'ETH'"


def reference_rollup(
    dataset, rollup_name, sales_filter=ETH_FILTER, new_sales_filter="false"
):
    """Compute `collection_days` or `asset_days` from stored sales and new feed sales matching `new_sales_filter`.

    Also registers the result as a view named `rollup_name`.
    """
    dataset.view("new_sales", plain_sql("rollups", "new_feed_sales"))
    union_sql = f"SELECT * FROM nft_sales UNION ALL BY NAME SELECT * FROM new_sales WHERE {new_sales_filter}"
    dataset.view("counted_sales", f"SELECT * FROM ({union_sql}) WHERE {sales_filter}")
    dataset.view(rollup_name, plain_sql("rollups", rollup_name))
    return dataset.sql(f"SELECT * FROM {rollup_name}")
