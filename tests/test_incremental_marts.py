"""Figures kept from changes, against a rebuild from all rows."""

import datetime as dt
import random

import duckdb
import pytest

from tiercast.plans.category_revenue import refresh_category_revenue
from tiercast.plans.reference_sql import load
from tiercast.plans.store_days import refresh_store_days
from tests.helpers import land
from tests.test_reference_sql import _sorted

SALES = "sale_id bigint, store_id bigint, customer_id bigint, product_id bigint, date string, revenue double, ingested_at timestamp_ntz, load_no int"
CHANGES = "change_id bigint, product_id bigint, updated_at timestamp_ntz, op string, category string, load_no int"


def made_up(seed):
    """Made-up loads: few sales, stores and products, so that corrections often
    empty a day, take its largest sale, or meet a product that moves."""
    pick = random.Random(seed)
    at = lambda load, i: dt.datetime(2024, 1, 1) + dt.timedelta(days=28 * load, seconds=i)
    sales, changes = [], []
    for load_no in (1, 2, 3, 5, 6):
        for i in range(pick.randrange(4, 14)):
            day = pick.choice(["01-02-2024", "01-03-2024", "2024-01-02", None])
            row = (pick.randrange(12), pick.choice([1, 2, None]), pick.choice([7, 8, None]), pick.choice([1, 2, 3, None]), day, pick.choice([1.1, 2.5, 40.0, None]), at(load_no, i), load_no)
            sales += [row] * pick.choice([1, 1, 2])
        for i in range(pick.randrange(4)):
            when = at(load_no - pick.randrange(3), i) if pick.random() < 0.9 else None
            changes.append((100 * load_no + i, pick.choice([1, 2, 3, None]), when, pick.choice(["update", "update", "delete"]), pick.choice(["a", "b", None]), load_no))
    changes.append((1, 1, at(4, 0), "insert", "b", 4))  # a load without sales
    return sales, changes


def expected(spark, scratch, name, **tables):
    con = duckdb.connect()
    for table, df in tables.items():
        df.write.parquet(f"{scratch}/{table}")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{scratch}/{table}/*.parquet'")
    res = con.execute(load(name))
    return [d[0] for d in res.description], _sorted(res.fetchall())


@pytest.mark.parametrize("seed", [1, 2])
def test_store_days_equal_a_rebuild(spark, scratch, seed):
    sales = spark.createDataFrame(made_up(seed)[0], SALES)
    for loads in ("load_no = 1", "load_no in (2, 3)", "load_no in (3, 5)", "load_no = 6"):  # load 3 lands twice
        land(sales.where(loads), "load_no", f"{scratch}/landing")
        out = refresh_store_days(spark, f"{scratch}/landing", sales.schema, f"{scratch}/t", f"{scratch}/ck")
    assert (out.columns, _sorted(out.collect())) == expected(spark, scratch, "store_day_figures", sales_raw=sales)


@pytest.mark.parametrize("seed", [1, 2])
def test_category_revenue_equals_a_rebuild(spark, scratch, seed):
    sales, changes = (spark.createDataFrame(rows, schema) for rows, schema in zip(made_up(seed), (SALES, CHANGES)))
    for loads in ("load_no < 3", "load_no in (3, 4)", "load_no > 4"):
        land(sales.where(loads), "load_no", f"{scratch}/sales")
        land(changes.where(loads), "load_no", f"{scratch}/changes")
        out = refresh_category_revenue(spark, f"{scratch}/sales", sales.schema, f"{scratch}/changes", changes.schema, f"{scratch}/t", f"{scratch}/ck")
    assert (out.columns, _sorted(out.collect())) == expected(spark, scratch, "category_revenue_by_load", sales_raw=sales, product_changes=changes)
