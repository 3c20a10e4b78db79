"""The change feed of the current sales, and the totals kept from it."""

import os

import duckdb
import pytest

from tiercast.operators import changes
from tiercast.plans import change_feed, sales
from tiercast.plans.reference_sql import load
from tiercast.sources.tables import read_table
from tests.helpers import land, rows
from tests.test_reference_sql import _sorted

SCHEMA = "sale_id bigint, date string, revenue double, ingested_at int, load_no int"
# Made up: a correction that moves a sale, a redelivery, one that empties a day.
LOADS = [
    (1, "01-02-2024", 0.1, 1, 1), (1, "01-02-2024", 0.7, 2, 1), (2, "01-02-2024", 0.2, 1, 1), (3, None, None, 1, 1),
    (1, "01-03-2024", 0.7, 3, 2), (4, "01-02-2024", None, 3, 2), (3, None, None, 1, 2),
    (2, "01-03-2024", 0.2, 4, 3), (4, "01-03-2024", 5.0, 4, 3),
]


@pytest.mark.parametrize("files", [1, None])
def test_changes_and_totals(spark, scratch, files):
    df = spark.createDataFrame(LOADS, SCHEMA)
    run = [spark, f"{scratch}/landing", df.schema, f"{scratch}/t", f"{scratch}/ck", files]
    land(df.where("load_no < 3"), "load_no", f"{scratch}/landing")
    change_feed.record_sales_changes(*run)
    land(df.where("load_no = 3"), "load_no", f"{scratch}/landing")
    feed = change_feed.record_sales_changes(*run)
    seen = rows(feed, ["change_load", "change_type", "sale_id", "revenue", "load_no"])
    assert [r for r in seen if r[2] == 1] == [(1, "insert", 1, 0.7, 1), (2, "update_postimage", 1, 0.7, 2), (2, "update_preimage", 1, 0.7, 1)]
    assert len(seen) == 3 + 1 + 2 * 2 + 2 * 2
    totals = rows(change_feed.read_daily_totals(spark, f"{scratch}/t"))
    assert totals == [("2024-01-03", 6.195, 3), (None, None, 1)]
    land(df.where("load_no > 1"), "load_no", f"{scratch}/landing")  # both loads land again
    assert rows(change_feed.record_sales_changes(*run)) == rows(feed)
    assert rows(change_feed.read_daily_totals(spark, f"{scratch}/t")) == totals


def test_rows_are_shuffled_once(spark):
    df = spark.createDataFrame(LOADS, SCHEMA)
    for stored in (None, df.where("load_no = 1 and ingested_at = 1")):
        made = changes.row_changes(stored, df, ["sale_id"], "load_no", ["ingested_at"])
        assert made._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_feed_and_totals_over_the_sales_table(spark, scratch, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    raw = read_table(spark, source, "sales_raw")
    land(raw, "load_no", f"{scratch}/landing")
    feed = change_feed.record_sales_changes(spark, f"{scratch}/landing", raw.schema, f"{scratch}/t", f"{scratch}/ck", 10)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sales_raw AS SELECT * FROM '{source}/sales_raw.parquet'")
    res = con.execute(load("sales_changes_by_load"))
    assert feed.columns == [d[0] for d in res.description]
    assert _sorted(feed.collect()) == _sorted(res.fetchall())
    rebuilt = sales.daily_totals_with_counts(sales.current_sales(raw), "n_sales")
    assert rows(change_feed.read_daily_totals(spark, f"{scratch}/t")) == rows(rebuilt)
