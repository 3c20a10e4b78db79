"""Batch jobs against independent DuckDB statements over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from tiercast.plans import contacts, landing, marts, products, quality, sales
from tiercast.plans.reference_sql import load

CASES = [
    (sales.sales_layers, "daily_marked_up_totals"),
    (sales.latest_sale_versions, "newest_delivery_per_sale"),
    (sales.conform_sales, "conformed_sales"),
    (sales.sales_date_quarantine, "sales_with_good_dates"),
    (sales.regional_daily_average, "regional_daily_average"),
    (sales.sales_with_store_region, "sales_with_store_region"),
    (sales.daily_totals_full_refresh, "current_sales_daily_totals"),
    (sales.clean_daily_totals, "clean_daily_totals"),
    (sales.fan_in_daily_totals, "regional_fan_in_daily_totals"),
    (quality.expect_warn_sales, "all_sales"),
    (quality.expect_drop_sales, "sales_passing_id_and_revenue"),
    (quality.sales_rule_counts_by_load, "sales_rule_counts_by_load"),
    (quality.product_rule_counts_by_load, "product_rule_counts_by_load"),
    (quality.valid_contacts, "contacts_with_valid_email"),
    (contacts.contacts_email_flags, "contact_email_flags"),
    (contacts.latest_contact_per_customer, "latest_contact_per_customer"),
    (products.product_scd1, "product_current_state"),
    (products.product_scd2, "product_history_arrival_order"),
    (products.product_scd2_spliced, "product_history_spliced"),
    (products.product_late_changes, "product_late_changes"),
    (products.price_scd1, "store_price_current"),
    (products.price_scd2, "store_price_history_arrival_order"),
    (products.sales_with_current_product, "sales_with_current_product"),
    (products.sales_with_store_price, "sales_with_store_price"),
    (products.sales_at_product_version, "sales_at_product_version"),
    (products.product_snapshot_as_of, "product_snapshot_2024"),
    (landing.malformed_lines, "landed_bad_lines"),
    (products.price_history_audit, "no_price_history_violations"),
    (products.store_prices_as_of, "store_prices_2024"),
    (products.price_late_changes, "store_price_late_changes"),
    (products.history_audit, "no_history_violations"),
    (products.twin_consistency, "no_twin_differences"),
    (marts.customer_profile, "customer_profile"),
    (marts.monthly_category_revenue, "monthly_category_revenue"),
    (marts.customer_retention, "customer_retention"),
]


def _canon(x):
    if x is None:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        return int(x) if x.is_integer() else round(x, 6)
    if hasattr(x, "asDict"):
        return tuple(sorted((k, _canon(v)) for k, v in x.asDict().items()))
    if isinstance(x, dict):
        return tuple(sorted((k, _canon(v)) for k, v in x.items()))
    if isinstance(x, (list, tuple)):
        return tuple(_canon(v) for v in x)
    if isinstance(x, dt.datetime):
        return x.date().isoformat() if x == dt.datetime.combine(x.date(), dt.time()) else x.isoformat()
    if isinstance(x, dt.date):
        return x.isoformat()
    return x


def _sorted(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return folder, con


def test_daily_report_order(spark, tables):
    folder, _ = tables
    dates = [r.date for r in sales.sales_report(spark, folder).collect()]
    known = [d for d in dates if d is not None]
    assert known == sorted(known, reverse=True)
    assert dates.count(None) <= 1 and (None not in dates or dates[-1] is None)
