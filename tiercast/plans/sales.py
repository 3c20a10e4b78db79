"""Sales layers and reports.

Bronze ``src_sales`` is the raw sales table with its month-first date
string parsed strictly into a DATE.  Silver ``enr_sales`` marks revenue up
by 5 percent, row by row.  Gold ``cur_sales`` totals the marked-up revenue
per sale day; the null date (missing or malformed strings) is a group of its
own, and null revenue is skipped by the sum.  Every delivered row counts.

All jobs are plain DataFrame plans: the date parse and the mark-up are
native expressions fused into the scan's code-generated stage, totals use
partial aggregation before the shuffle on ``date`` (a few thousand groups),
and Spark picks the strategy of dimension joins by the tables' sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast import storage
from tiercast.functions import date_problem, marked_up, parse_strict_date, strict_date_sql
from tiercast.operators.latest import latest_per_key
from tiercast.operators.quality import COUNTS_SCHEMA, Rule, keep_passing, observe_rules, observed_counts, with_rule_flags
from tiercast.plans.common import run_dir, store
from tiercast.sources.tables import read_table

# ------------------------------------------------------------------ transforms


def bronze(raw: DataFrame) -> DataFrame:
    """Raw sales with ``date`` parsed strictly (null when not MM-dd-yyyy)."""
    return raw.withColumn("date", parse_strict_date("date"))


def silver(src: DataFrame) -> DataFrame:
    """Bronze with revenue marked up by 5 percent."""
    return src.withColumn("revenue", marked_up("revenue"))


def gold(enr: DataFrame) -> DataFrame:
    """Total marked-up revenue per sale day."""
    return enr.groupBy("date").agg(F.sum("revenue").alias("total_revenue"))


def daily_report(cur: DataFrame) -> DataFrame:
    """Date and total revenue, newest date first, the null date last."""
    return cur.select("date", "total_revenue").orderBy(F.col("date").desc_nulls_last())


# Ad-hoc query on the published gold table; Spark sorts nulls last in a
# descending order, so the null date ends the report.
DAILY_REPORT_SQL = "SELECT date, total_revenue FROM {table} ORDER BY date DESC"


def query_published(spark: SparkSession, table_dir: str, view: str, sql: str) -> DataFrame:
    """Expose the newest version of a published table as a temporary view
    and run ``sql`` (with ``{table}`` standing for the view) against it."""
    storage.read_current(spark, table_dir).createOrReplaceTempView(view)
    return spark.sql(sql.format(table=view))


# ------------------------------------------------------------------------ jobs


def build_layers(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Store ``src_sales``, ``enr_sales`` and ``cur_sales`` under
    ``target_dir`` and return the stored gold table.

    Each layer is published as a new version only after its write commits,
    so a failed rebuild leaves every previous layer readable.
    """
    raw = read_table(spark, source_dir, "sales_raw")
    src = store(bronze(raw), target_dir, "src_sales")
    enr = store(silver(src), target_dir, "enr_sales")
    return store(gold(enr), target_dir, "cur_sales")


def sales_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the batch layers in a fresh folder; returns ``cur_sales``."""
    return build_layers(spark, source_dir, run_dir(spark, "sales_layers"))


def sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the layers, then query the stored gold table newest first."""
    target = run_dir(spark, "sales_report")
    build_layers(spark, source_dir, target)
    return query_published(spark, f"{target}/cur_sales", "cur_sales", DAILY_REPORT_SQL)


def latest_sale_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest delivered row of every sale by arrival time: corrections
    replace earlier deliveries and exact copies collapse."""
    raw = read_table(spark, source_dir, "sales_raw")
    return latest_per_key(raw, ["sale_id"], ["ingested_at"])


def _ws_trim(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def conform(raw: DataFrame) -> DataFrame:
    """Clean schema for raw sales.

    ``sale_date`` is the date with surrounding spaces and tabs removed, then
    parsed strictly; currency is trimmed and upper-cased; channel loses
    zero-width spaces and surrounding white space and is lower-cased; the
    free-text note and the load number are dropped; rows without a usable
    date or revenue are removed.
    """
    out = raw.select(
        "sale_id",
        "customer_id",
        "store_id",
        "product_id",
        parse_strict_date(F.trim(F.col("date"), F.lit(" \t"))).alias("sale_date"),
        "revenue",
        "quantity",
        F.upper(_ws_trim(F.col("currency"))).alias("currency"),
        F.lower(_ws_trim(F.regexp_replace(F.col("channel"), "\u200b", ""))).alias("channel"),
        "ingested_at",
    )
    return out.where(F.col("sale_date").isNotNull() & F.col("revenue").isNotNull())


def conform_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform(read_table(spark, source_dir, "sales_raw"))


def split_dates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined): good rows with ``date`` as DATE; the others
    unchanged with ``reason`` 'missing' (null or empty) or 'malformed'."""
    flagged = raw.withColumn("reason", date_problem("date"))
    good = flagged.where(F.col("reason").isNull()).drop("reason").withColumn("date", parse_strict_date("date"))
    bad = flagged.where(F.col("reason").isNotNull())
    return good, bad


def quarantine_bad_dates(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Store bad-date rows as ``sales_raw_bad_dates`` with their counts per
    reason in ``sales_raw_bad_date_counts``; return the good rows."""
    good, bad = split_dates(read_table(spark, source_dir, "sales_raw"))
    stored_bad = store(bad, target_dir, "sales_raw_bad_dates")
    store(stored_bad.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), target_dir, "sales_raw_bad_date_counts")
    return good


def sales_date_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_bad_dates(spark, source_dir, run_dir(spark, "sales_date_quarantine"))


def regional_daily_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean marked-up revenue and joined row count per store region and day."""
    sales = read_table(spark, source_dir, "sales_raw", ["store_id", "date", "revenue"])
    stores = read_table(spark, source_dir, "stores", ["store_id", "region"])
    rows = bronze(sales).where(F.col("date").isNotNull())
    joined = rows.join(stores, "store_id")
    return joined.groupBy("region", "date").agg(
        F.avg(marked_up("revenue")).alias("avg_revenue"),
        F.count(F.lit(1)).alias("n_sales"),
    )


def sales_with_store_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with its store's code, name, region and city (null when
    the store is unknown)."""
    sales = read_table(spark, source_dir, "sales_raw", ["sale_id", "store_id", "date", "revenue"])
    stores = read_table(spark, source_dir, "stores", ["store_id", "store_code", "store_name", "region", "city"])
    return sales.join(stores, "store_id", "left").select(
        "sale_id", "store_id", "date", "revenue", "store_code", "store_name", "region", "city"
    )


def daily_totals_with_counts(rows: DataFrame, count_name: str) -> DataFrame:
    """Per parsed date: total marked-up revenue and row count."""
    return (
        bronze(rows)
        .groupBy("date")
        .agg(F.sum(marked_up("revenue")).alias("total_revenue"), F.count(F.lit(1)).alias(count_name))
    )


def current_sales(raw: DataFrame) -> DataFrame:
    """The current row of every sale (greatest arrival time)."""
    return latest_per_key(raw, ["sale_id"], ["ingested_at"])


def rebuild_daily_totals(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Full refresh of daily totals over the current state of the sales.

    The result is recomputed from scratch and published as a new version of
    ``daily_totals``; readers keep the old version until the new one has
    committed.
    """
    raw = read_table(spark, source_dir, "sales_raw", ["sale_id", "date", "revenue", "ingested_at"])
    totals = daily_totals_with_counts(current_sales(raw), "n_sales")
    return store(totals, target_dir, "daily_totals")


def daily_totals_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return rebuild_daily_totals(spark, source_dir, run_dir(spark, "daily_totals_full_refresh"))


CLEAN_RULES = [
    Rule("positive_revenue", "revenue > 0", "drop"),
    Rule("valid_date", f"{strict_date_sql('date')} IS NOT NULL", "drop"),
]


def clean_totals(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Daily totals over the rows passing the positive revenue and valid date
    rules; the per-rule counts are stored in ``clean_totals_rule_counts``."""
    raw = read_table(spark, source_dir, "sales_raw", ["date", "revenue"])
    observed, obs = observe_rules(with_rule_flags(raw, CLEAN_RULES), CLEAN_RULES, "clean_totals_rules")
    totals = store(
        daily_totals_with_counts(keep_passing(observed, CLEAN_RULES), "n_sales"), target_dir, "clean_daily_totals"
    )
    counts = spark.createDataFrame(observed_counts(obs, CLEAN_RULES, "sales_raw"), COUNTS_SCHEMA)
    store(counts, target_dir, "clean_totals_rule_counts")
    return totals


def clean_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_totals(spark, source_dir, run_dir(spark, "clean_daily_totals"))


def fan_in_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily marked-up totals over the union of both regional feeds."""
    north = read_table(spark, source_dir, "sales_north", ["date", "revenue"])
    south = read_table(spark, source_dir, "sales_south", ["date", "revenue"])
    return daily_totals_with_counts(north.unionByName(south), "n_rows")
