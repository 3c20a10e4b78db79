"""The sales layers as named tables of the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiercast import catalog
from tiercast.plans import sales

# What both regional feeds deliver, in the order of the merged table.
REGIONAL_SALES = (
    "sale_id bigint, customer_id bigint, store_id bigint, date string, revenue double, "
    "channel string, promo_code string, ingested_at timestamp_ntz, load_no int"
)


def publish_sales(spark: SparkSession, source: str, schema: str, folder: str) -> DataFrame:
    """Build the layers from table ``source`` and publish them in ``schema``,
    each read by name for the next; also declare ``total_sales`` for the regional
    feeds.  Files go below ``folder``.  Returns the catalog's description."""
    src, enr, cur, total = names = [f"{schema}.{t}" for t in ("src_sales", "enr_sales", "cur_sales", "total_sales")]
    catalog.publish(sales.bronze(spark.table(source)), src, "Bronze layer sales table with aligned date format.", f"{folder}/src_sales")
    catalog.publish(sales.silver(spark.table(src)), enr, "Silver layer enriched sales table with 5% revenue markup applied.", f"{folder}/enr_sales")
    catalog.publish(sales.gold(spark.table(enr)), cur, "Gold layer daily revenue aggregation.", f"{folder}/cur_sales")
    comment = "Unified streaming table combining data from regional channels (North and South)."
    if not spark.catalog.tableExists(total):
        catalog.declare(spark, total, REGIONAL_SALES, comment, f"{folder}/total_sales")
    return catalog.describe(spark, names)
