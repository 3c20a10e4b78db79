"""Revenue per product category, kept current from changes on both sides.

A sale counts for the category that its product has now, so sales and product
changes both move revenue between categories.  What is stored per product - its
sales, their revenue, and its newest change - is enough to take a product out of
its old category and put it into the new one without reading its sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.functions import marked_up
from tiercast.operators.changes import CHANGE, EXACT, LOAD
from tiercast.plans.change_feed import SALE, apply_loads
from tiercast.sources.tables import stream_landing
from tiercast.streaming.runner import run_batches
from tiercast.streaming.sinks import BatchLog, KeyedLog

SUMS = ["n_sales", "n_values", "total"]
SALE_COLUMNS = ["sale_id", "product_id", "revenue", "ingested_at", "load_no"]


def _newest() -> Column:
    """The greatest of these structs is the change that decides a product's category."""
    return F.struct("updated_at", "change_id", F.when(F.col("op") != "delete", F.col("category")).alias("category"))


def _sums() -> list[Column]:
    return [F.sum(c).cast(EXACT if c == "total" else "long").alias(c) for c in SUMS]


def product_steps(sales: DataFrame, changes: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Each product's sums and newest change after every load that touched it,
    and (``before``) as they were until then."""
    sign, value = F.when(F.col(CHANGE) == "update_preimage", -1).otherwise(1), F.col("revenue").try_cast(EXACT)
    none = F.lit(None).cast(changes.select(_newest()).schema[0].dataType)
    sold = sales.select("product_id", F.col(LOAD).alias("load_no"), sign.alias("n_sales"), F.when(value.isNotNull(), sign).otherwise(0).alias("n_values"), F.coalesce(value * sign, F.lit(0)).cast(EXACT).alias("total"), none.alias("newest"))
    valid = changes.where("product_id is not null and updated_at is not null")
    rows = sold.union(valid.select("product_id", "load_no", F.lit(0), F.lit(0), F.lit(0).cast(EXACT), _newest()))
    if stored is not None:
        rows = rows.union(stored.select("product_id", F.lit(None).cast("int"), *SUMS, "newest"))
    steps = rows.groupBy("product_id", "load_no").agg(*_sums(), F.max("newest").alias("newest"))
    order = Window.partitionBy("product_id").orderBy(F.col("load_no").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.select("product_id", "load_no", *[s.over(so_far).alias(c) for s, c in zip((F.sum(c) for c in SUMS), SUMS)], F.max("newest").over(so_far).alias("newest"))
    steps = steps.withColumn("total", F.col("total").cast(EXACT))
    return steps.withColumn("before", F.lag(F.struct(*SUMS, "newest")).over(order)).where("load_no is not null")


def category_steps(steps: DataFrame, stored: DataFrame | None, loads: list[int]) -> DataFrame:
    """Every category's sums after each of ``loads``."""
    category = F.col("newest.category").alias("category")
    moves = steps.select("load_no", category, *SUMS)
    moves = moves.union(steps.where("before is not null").select("load_no", F.col("before.newest.category"), *[(-F.col(f"before.{c}")).cast(EXACT if c == "total" else "long") for c in SUMS]))
    if stored is not None:
        moves = moves.union(stored.select(F.lit(None).cast("int"), "category", *SUMS))
    moves = moves.groupBy("load_no", "category").agg(*_sums())
    # A load that leaves a category alone has a row for it all the same.
    all_loads = F.explode(F.array(*[F.lit(n).cast("int") for n in loads]))
    still = moves.select("category").distinct().select(all_loads.alias("load_no"), "category", *[F.lit(0).cast(EXACT if c == "total" else "long").alias(c) for c in SUMS])
    so_far = Window.partitionBy("category").orderBy(F.col("load_no").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    both = moves.union(still).groupBy("load_no", "category").agg(*_sums())
    return both.select("load_no", "category", *[F.sum(c).over(so_far).cast(EXACT if c == "total" else "long").alias(c) for c in SUMS]).where("load_no is not null")


def refresh_category_revenue(
    spark: SparkSession, sales_landing: str, sales_schema: StructType, changes_landing: str, changes_schema: StructType, target_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Apply newly landed loads of sales and product changes, and return the
    figures as they stood after each load so far.

    Both sides of a load must have landed before the run.  Rows of a sales load
    that land again change nothing.
    """
    feed, current = BatchLog(f"{target_dir}/sales_changes"), KeyedLog(f"{target_dir}/current_sales", SALE)
    products, totals = KeyedLog(f"{target_dir}/products", ["product_id"]), KeyedLog(f"{target_dir}/category_totals", ["category"])
    figures = BatchLog(f"{target_dir}/category_revenue_by_load")

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if totals.done(s, batch_id):
            return
        loads = [r.load_no for r in batch.select("load_no").distinct().collect()]
        made = apply_loads(batch.where("sale_id is not null").select(*SALE_COLUMNS), batch_id, feed, current)
        changes = batch.where("change_id is not null")
        touched = made.select("product_id").union(changes.select("product_id")).distinct()
        steps = product_steps(made, changes, products.before(s, batch_id, touched)).persist()
        after = category_steps(steps, totals.current(s, batch_id), loads).persist()
        figures.write(after, batch_id)
        if not products.done(s, batch_id):
            newest = steps.groupBy("product_id").agg(F.max_by(F.struct(*SUMS, "newest"), "load_no").alias("row"))
            products.commit(newest.select("product_id", "row.*"), batch_id)
        totals.commit(after.where(F.col("load_no") == max(loads)).drop("load_no"), batch_id)
        for cached in (steps, after):
            cached.unpersist()

    sales = stream_landing(spark, sales_landing, sales_schema).select(*SALE_COLUMNS)
    changes = stream_landing(spark, changes_landing, changes_schema).select("change_id", "product_id", "updated_at", "op", "category", "load_no")
    run_batches(sales.unionByName(changes, allowMissingColumns=True), "category_revenue", checkpoint_dir, apply)
    total = F.when(F.col("n_values") > 0, marked_up("total"))
    return figures.read(spark).where("n_sales > 0").select("load_no", "category", "n_sales", total.alias("total_revenue"))
