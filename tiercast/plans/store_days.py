"""Daily store figures that can't be kept by adding and subtracting.

A correction may take away a day's largest sale or a customer's only one, so the
median, the extremes and the number of customers need the day's sales again.
Each load's changes tell which store days those are; all others stay as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.functions import parse_strict_date
from tiercast.operators.changes import CHANGE, LOAD
from tiercast.plans.change_feed import SALE, apply_loads
from tiercast.sources.tables import stream_landing
from tiercast.streaming.runner import run_batches
from tiercast.streaming.sinks import BatchLog, KeyedLog

STORE_DAY = ["store_id", "date"]
COLUMNS = ["sale_id", "store_id", "customer_id", "date", "revenue", "ingested_at", "load_no"]


def changed_days(made: DataFrame) -> DataFrame:
    """The store days in which a sale came, left, or changed its customer or
    revenue, and the last load that did so.  Days are valid date strings."""
    dated = made.where(F.col("store_id").isNotNull() & parse_strict_date("date").isNotNull())
    # An insert always changes its day; only replaced sales are compared.
    came, replaced = (dated.where(F.col(CHANGE) == "insert"), dated.where(F.col(CHANGE) != "insert"))
    image, before = F.struct("customer_id", "revenue"), F.col(CHANGE) == "update_preimage"
    sides = [F.max(F.when(before, image)).alias("old"), F.max(F.when(~before, image)).alias("new")]
    differ = replaced.groupBy(LOAD, *STORE_DAY, *SALE).agg(*sides).where(~F.col("old").eqNullSafe(F.col("new")))
    days = came.select(LOAD, *STORE_DAY).union(differ.select(LOAD, *STORE_DAY))
    return days.groupBy(*STORE_DAY).agg(F.max(LOAD).alias("changed_load"))


def day_figures(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*STORE_DAY).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.median("revenue").alias("median_revenue"),
    )


def refresh_store_days(
    spark: SparkSession, landing_dir: str, schema: StructType, target_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Apply newly landed sales loads, and return the figures of all store days
    that have a current sale.  A load that lands again changes nothing."""
    feed, current = BatchLog(f"{target_dir}/sales_changes"), KeyedLog(f"{target_dir}/current_sales", SALE)
    figures = KeyedLog(f"{target_dir}/store_days", STORE_DAY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = changed_days(apply_loads(batch, batch_id, feed, current)).persist()
        if not figures.done(batch.sparkSession, batch_id):
            members = current.matching(batch.sparkSession, batch_id + 1, days, STORE_DAY)
            figures.commit(days.join(day_figures(members), STORE_DAY, "left"), batch_id)
        days.unpersist()

    run_batches(stream_landing(spark, landing_dir, schema, files_per_trigger).select(*COLUMNS), "store_days", checkpoint_dir, apply)
    # A day that lost its last sale stays stored, without figures.
    kept = figures.current(spark).where("n_sales > 0").withColumn("date", parse_strict_date("date"))
    return kept.select(*STORE_DAY, "n_sales", "n_customers", "min_revenue", "max_revenue", "median_revenue", "changed_load")
