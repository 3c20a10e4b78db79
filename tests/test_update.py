"""One update of the whole set commits all datasets together."""

import os

import pytest

from tiercast.operators import cdc
from tiercast.plans import products, sales, update
from tiercast.sources.tables import read_table
from tests.helpers import rows


def test_update_commits_all_or_nothing(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    first = update.update_all(spark, source, scratch, ["east"])
    assert set(first) >= {"src_sales", "enr_sales", "cur_sales", "products_scd1", "products_scd2",
                          "products_history", "store_prices", "contacts_flagged", "total_sales", "table_east"}
    assert update.committed(spark, scratch) == first
    gold = update.read_dataset(spark, scratch, "cur_sales")
    want = sales.gold(sales.silver(sales.bronze(read_table(spark, source, "sales_raw"))))
    assert rows(gold) == rows(want)
    scd1 = update.read_dataset(spark, scratch, "products_scd1")
    assert rows(scd1) == rows(cdc.scd1(read_table(spark, source, "product_changes"), products.PRODUCTS))
    # A failing update (an unsafe fan-out suffix) publishes layers but no manifest,
    # so readers keep the previous update in full.
    with pytest.raises(ValueError):
        update.update_all(spark, source, scratch, ["bad-name"])
    assert update.committed(spark, scratch) == first
    second = update.update_all(spark, source, scratch, ["east"])
    assert second != first and update.committed(spark, scratch) == second
    summary = {r.dataset: r.n_rows for r in update.update_summary(spark, scratch).collect()}
    assert summary["table_east"] == read_table(spark, source, "sales_raw").count()
