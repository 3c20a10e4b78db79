"""Quality-rule jobs on the sales, product and contact tables.

Warn rules keep every row, drop rules remove failing rows, fail rules reject
the whole input.  Pass and fail counts per rule are always taken over all
input rows and stored next to the data.  Counting is one partial aggregate,
so it costs a scan and no shuffle of data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiercast import storage
from tiercast.functions import register_ascii_email, register_email_check, strict_date_sql
from tiercast.operators.quality import (
    COUNTS_SCHEMA,
    QualityViolation,
    Rule,
    broken_fail_rules,
    keep_passing,
    observe_rules,
    observed_counts,
    rule_counts,
    with_rule_flags,
)
from tiercast.plans.common import run_dir, store
from tiercast.sources.tables import read_table


def sales_rules(action: str) -> list[Rule]:
    """valid_id: a customer is known; positive_revenue: revenue above zero."""
    return [Rule("valid_id", "customer_id IS NOT NULL", action), Rule("positive_revenue", "revenue > 0", action)]


def apply_rules(df: DataFrame, rules: list[Rule], dataset: str, target_dir: str) -> DataFrame:
    """Publish the rows passing every drop rule as ``<dataset>`` (all rows
    when only warn rules are given) and their per-rule counts as
    ``<dataset>_rule_counts``; returns the published rows.

    The counts are observed during the write itself, ahead of the drop
    filter, so the input is read once and every row is counted.
    """
    spark = df.sparkSession
    observed, obs = observe_rules(with_rule_flags(df, rules), rules, f"{dataset}_rules")
    kept = store(keep_passing(observed, rules), target_dir, dataset)
    store(spark.createDataFrame(observed_counts(obs, rules, dataset), COUNTS_SCHEMA), target_dir, f"{dataset}_rule_counts")
    return kept


def expect_warn_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_table(spark, source_dir, "sales_raw")
    return apply_rules(raw, sales_rules("warn"), "sales_raw", run_dir(spark, "expect_warn_sales"))


def expect_drop_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_table(spark, source_dir, "sales_raw")
    return apply_rules(raw, sales_rules("drop"), "sales_raw", run_dir(spark, "expect_drop_sales"))


LOAD_RULES = [
    Rule("valid_id", "customer_id IS NOT NULL", "warn"),
    Rule("positive_revenue", "revenue > 0", "drop"),
    Rule("valid_date", f"{strict_date_sql('date')} IS NOT NULL", "drop"),
]


def sales_rule_counts_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts per load and rule over the raw sales."""
    raw = read_table(spark, source_dir, "sales_raw", ["customer_id", "revenue", "date", "load_no"])
    return rule_counts(raw, LOAD_RULES, "sales_raw", group_by=["load_no"])


PRODUCT_RULES = [
    Rule("valid_product_id", "product_id IS NOT NULL", "fail"),
    Rule("valid_timestamp", "updated_at IS NOT NULL", "fail"),
]


def product_rule_counts_by_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts per load of the product feed's key and sequence
    rules, for every load, including those a fail policy would reject."""
    raw = read_table(spark, source_dir, "product_changes", ["product_id", "updated_at", "load_no"])
    return rule_counts(raw, PRODUCT_RULES, "product_changes", group_by=["load_no"])


def checked_publish(df: DataFrame, rules: list[Rule], dataset: str, target_dir: str) -> int:
    """Publish ``df`` as ``target_dir/<dataset>`` only if no fail rule breaks.

    All rules are counted on the whole input before anything is written, and
    the counts are stored either way.  On a violation ``QualityViolation``
    names the broken rules and the target keeps its previous version.
    """
    counts = store(rule_counts(df, rules, dataset), target_dir, f"{dataset}_rule_counts").collect()
    broken, failed = broken_fail_rules(counts, rules)
    if broken:
        raise QualityViolation(dataset, broken, failed)
    return storage.publish(df, f"{target_dir}/{dataset}")


def publish_products_table(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Gate the product snapshot into ``products_table`` and return it.

    A snapshot that breaks a rule raises ``QualityViolation``, which names the
    broken rules; the table then keeps its previous version."""
    changes = read_table(spark, source_dir, "product_changes")
    checked_publish(changes, PRODUCT_RULES, "products_table", target_dir)
    return storage.read_current(spark, f"{target_dir}/products_table", changes.schema)


def products_fail_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_products_table(spark, source_dir, run_dir(spark, "products_fail_gate"))


def valid_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts whose e-mail is well formed, under the named rule
    ``valid_email`` written with the registered ``is_valid_email`` SQL
    function; counts go to ``contacts_rule_counts``."""
    fn = register_email_check(spark)
    contacts = read_table(spark, source_dir, "contacts")
    rules = [Rule("valid_email", f"{fn}(email)", "drop")]
    return apply_rules(contacts, rules, "contacts", run_dir(spark, "contacts_valid_email"))


def contacts_with_ascii_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contacts whose address is well formed once its domain is in ASCII form,
    with that form; counts over all contacts go to ``ascii_contacts_rule_counts``."""
    to_ascii, is_valid = register_ascii_email(spark), register_email_check(spark)
    contacts = read_table(spark, source_dir, "contacts", ["contact_id", "customer_id", "email"])
    rules = [Rule("valid_ascii_email", f"{is_valid}(ascii_email)", "drop")]
    converted = contacts.selectExpr("*", f"{to_ascii}(email) AS ascii_email")
    return apply_rules(converted, rules, "ascii_contacts", run_dir(spark, "contacts_ascii_email"))
