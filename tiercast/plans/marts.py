"""Business tables built from several sources at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions import email_is_valid, marked_up, parse_strict_date
from tiercast.plans.products import with_product_at
from tiercast.plans.sales import current_sales
from tiercast.sources.tables import read_table


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's newest contact with a valid e-mail, and the number,
    revenue and dates of the customer's current sales.

    Customers known from only one of the two tables are listed too.
    """
    raw = read_table(spark, source_dir, "sales_raw", ["sale_id", "customer_id", "date", "revenue", "ingested_at"])
    day = parse_strict_date("date")
    bought = current_sales(raw).where("customer_id is not null").groupBy("customer_id").agg(
        F.count("*").alias("n_sales"),
        F.sum("revenue").alias("total_revenue"),
        F.min(day).alias("first_sale"),
        F.max(day).alias("last_sale"),
    )
    contacts = read_table(spark, source_dir, "contacts", ["customer_id", "contact_id", "full_name", "email", "updated_at"])
    # Contacts without a valid address have no place in the order.
    recency = F.when(email_is_valid("email"), F.struct("updated_at", "contact_id"))
    best = contacts.where("customer_id is not null").groupBy("customer_id").agg(
        F.max_by(F.struct("contact_id", "full_name", "email"), recency).alias("contact")
    )
    return best.join(bought, "customer_id", "full_outer").select(
        "customer_id",
        "contact.*",
        F.coalesce("n_sales", F.lit(0)).alias("n_sales"),
        "total_revenue",
        "first_sale",
        "last_sale",
    )


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marked-up revenue and number of current sales by month, store region
    and the category that the product had at the start of the sale day."""
    columns = ["sale_id", "store_id", "product_id", "date", "revenue", "ingested_at"]
    dated = current_sales(read_table(spark, source_dir, "sales_raw", columns)).withColumn("date", parse_strict_date("date"))
    changes = read_table(spark, source_dir, "product_changes", ["change_id", "product_id", "updated_at", "op", "category"])
    # Sales of one product, store and day are added up before the look-up.
    daily = dated.where("date is not null").groupBy("date", "store_id", "product_id").agg(
        F.sum(marked_up("revenue")).alias("revenue"), F.count("*").alias("n")
    )
    stores = read_table(spark, source_dir, "stores", ["store_id", "region"])
    placed = with_product_at(daily, changes, ["category"]).join(stores, "store_id", "left")
    month = F.trunc("date", "month").alias("month")
    return placed.groupBy(month, "region", F.col("product.category").alias("category")).agg(
        F.sum("revenue").alias("total_revenue"), F.sum("n").alias("n_sales")
    )


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """By the month of customers' first sale: how many of them, and what part,
    buy in each later month, and their marked-up revenue there.

    Current sales count that have a customer, a valid date and revenue above 0.
    """
    raw = read_table(spark, source_dir, "sales_raw", ["sale_id", "customer_id", "date", "revenue", "ingested_at"])
    dated = current_sales(raw).withColumn("month", F.trunc(parse_strict_date("date"), "month"))
    bought = dated.where("customer_id is not null and revenue > 0 and month is not null")
    # One row per customer and month, so a busy customer is no hot key below.
    active = bought.groupBy("customer_id", "month").agg(F.sum(marked_up("revenue")).alias("revenue"))
    first = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    cells = first.groupBy("cohort_month", later).agg(F.count("*").alias("n_customers"), F.sum("revenue").alias("total_revenue"))
    # Everyone buys in their first month, so month 0 has the cohort's size.
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_later", "n_customers", (F.col("n_customers") / size).alias("retention"), "total_revenue")
