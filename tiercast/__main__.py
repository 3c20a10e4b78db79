"""Command line: run one batch job over a folder of tables.

    python -m tiercast <job> <source_dir> [--out <folder>] [--show N]

The job's result is written as Parquet to ``--out`` or, by default, shown.
Stored layers go below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tiercast.plans import contacts, landing, marts, products, quality, sales, update

JOBS = {
    "sales-layers": sales.sales_layers,
    "sales-report": sales.sales_report,
    "latest-sales": sales.latest_sale_versions,
    "conform-sales": sales.conform_sales,
    "quarantine-dates": sales.sales_date_quarantine,
    "regional-average": sales.regional_daily_average,
    "sales-with-stores": sales.sales_with_store_region,
    "rebuild-daily-totals": sales.daily_totals_full_refresh,
    "clean-daily-totals": sales.clean_daily_totals,
    "regional-daily-totals": sales.fan_in_daily_totals,
    "sales-rule-counts": quality.sales_rule_counts_by_load,
    "product-rule-counts": quality.product_rule_counts_by_load,
    "gate-products": quality.products_fail_gate,
    "valid-contacts": quality.valid_contacts,
    "email-flags": contacts.contacts_email_flags,
    "latest-contacts": contacts.latest_contact_per_customer,
    "products-current": products.product_scd1,
    "products-history": products.product_scd2,
    "products-history-spliced": products.product_scd2_spliced,
    "late-product-changes": products.product_late_changes,
    "prices-current": products.price_scd1,
    "prices-history": products.price_scd2,
    "audit-history": products.history_audit,
    "twin-consistency": products.twin_consistency,
    "sales-with-products": products.sales_with_current_product,
    "sales-with-prices": products.sales_with_store_price,
    "sales-at-product-version": products.sales_at_product_version,
    "products-as-of": products.product_snapshot_as_of,
    "bad-landed-lines": landing.malformed_lines,
    "customer-profile": marts.customer_profile,
    "monthly-category-revenue": marts.monthly_category_revenue,
    "update-all": update.all_datasets_update,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tiercast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tiercast-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
