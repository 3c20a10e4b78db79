"""Streaming jobs over the sf0.001 tables, landed load by load, against the
DuckDB statements beside them."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tiercast.plans import streams
from tiercast.plans.quality import PRODUCT_RULES
from tiercast.plans.reference_sql import load
from tiercast.sources.tables import read_table
from tiercast.streaming.runner import StreamFailed
from tiercast.streaming.sinks import BatchLog
from tests.helpers import land
from tests.test_reference_sql import _sorted

SF = "sf0.001"


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, SF)


@pytest.fixture(scope="module")
def con(source):
    c = duckdb.connect()
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            c.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{source}/{name}')")
    return c


@pytest.fixture(scope="module")
def zones(spark, source, tmp_path_factory):
    """Each source table landed once, one folder and file per load."""
    root = str(tmp_path_factory.mktemp("landing"))
    out = {}
    for table in ("sales_raw", "sales_north", "sales_south", "product_changes"):
        df = read_table(spark, source, table)
        land(df, "load_no", f"{root}/{table}")
        out[table] = (f"{root}/{table}", df.schema)
    lines = read_table(spark, source, "landed_records")
    days = F.datediff(F.to_date("landed_at"), F.lit("2023-01-01").cast("date"))
    lines = lines.withColumn("wave", (F.floor(days / 28) + 1).cast("int"))
    land(lines, "wave", f"{root}/landed_records")
    out["landed_records"] = (f"{root}/landed_records", lines.schema)
    return out


def _check(df, con, sql_name):
    res = con.execute(load(sql_name))
    assert df.columns == [d[0] for d in res.description]
    assert _sorted(df.collect()) == _sorted(res.fetchall())


def test_sales_stream_layers(spark, zones, con, scratch):
    zone, schema = zones["sales_raw"]
    out = streams.run_sales_stream(spark, zone, schema, scratch, f"{scratch}/ck", files_per_trigger=10)
    _check(out.select("date", "total_revenue"), con, "daily_marked_up_totals")


def test_store_running_totals(spark, zones, con, scratch):
    zone, schema = zones["sales_raw"]
    out = streams.store_running_totals(spark, zone, schema, f"{scratch}/t", f"{scratch}/ck", 10)
    _check(out.select("store_id", "date", "total_revenue", "n_rows"), con, "store_day_running_totals")


def test_fan_in_and_added_flow(spark, zones, con, scratch):
    (n, ns), (s, ss) = zones["sales_north"], zones["sales_south"]
    out = streams.regional_fan_in(spark, n, ns, s, ss, f"{scratch}/total", f"{scratch}/ck")
    _check(out, con, "regional_sales_union")
    raw, rs = zones["sales_raw"]
    cols = ["sale_id", "customer_id", "store_id", "product_id", "date", "revenue", "quantity", "currency",
            "channel", "note", "promo_code", "ingested_at", "load_no"]
    out = streams.add_flow(spark, raw, rs, f"{scratch}/total", f"{scratch}/ck", "raw", columns=cols)
    _check(out, con, "all_sales_feeds_union")


def test_fan_out(spark, zones, con, scratch):
    zone, schema = zones["sales_raw"]
    _check(streams.suffix_fan_out(spark, zone, schema, scratch, f"{scratch}/ck", "['east', 'west']"), con,
           "sales_copied_per_suffix")


def test_merges_per_load(spark, zones, con, scratch):
    zone, schema = zones["product_changes"]
    out = streams.microbatch_merge(spark, zone, schema, ["product_id"], ["updated_at", "change_id"],
                                   f"{scratch}/p", f"{scratch}/pck")
    _check(out, con, "product_merge_last_load")
    zone, schema = zones["sales_raw"]
    out = streams.microbatch_merge(spark, zone, schema, ["sale_id"], ["ingested_at"], f"{scratch}/s", f"{scratch}/sck")
    _check(out, con, "sale_upsert_last_load")


def test_sales_enriched_on_arrival(spark, zones, con, scratch, data_dir):
    zone, schema = zones["sales_raw"]
    changes = spark.read.parquet(f"{data_dir}/sf0.001/product_changes.parquet")
    out = streams.enrich_sales_on_arrival(spark, zone, schema, changes, scratch, f"{scratch}/ck", 10)
    _check(out, con, "sales_enriched_on_arrival")


def test_checked_loads(spark, zones, con, scratch):
    zone, schema = zones["product_changes"]
    try:
        streams.checked_loads(spark, zone, schema, PRODUCT_RULES, "products", scratch, f"{scratch}/ck")
    except StreamFailed:
        pass
    _check(BatchLog(f"{scratch}/products").read(spark, schema), con, "product_loads_before_first_violation")


def test_rules_and_refresh(spark, zones, con, scratch):
    zone, schema = zones["sales_raw"]
    _check(streams.sales_stream_with_rules(spark, zone, schema, f"{scratch}/r", f"{scratch}/rck", 10), con,
           "checked_marked_up_sales")
    _check(streams.refresh_rows(spark, zone, schema, f"{scratch}/v", f"{scratch}/vck", 10), con, "online_sales_view")
    _check(streams.refresh_aggregate(spark, zone, schema, f"{scratch}/a", f"{scratch}/ack", 10), con,
           "store_day_revenue_statistics")


def test_landed_json(spark, zones, con, scratch):
    zone, schema = zones["landed_records"]
    _check(streams.ingest_landed_json(spark, zone, schema, f"{scratch}/j", f"{scratch}/jck"), con,
           "landed_sales_declared")
    _check(streams.landing_to_gold(spark, zone, schema, f"{scratch}/g", f"{scratch}/gck", 4), con,
           "landed_daily_totals")


def test_spliced_history_stream(spark, zones, con, scratch):
    zone, schema = zones["product_changes"]
    out = streams.product_history_spliced_stream(spark, zone, schema, scratch, f"{scratch}/ck", 10)
    cols = [d for d in out.columns]
    res = con.execute(load("product_history_spliced"))
    names = [d[0] for d in res.description]
    assert sorted(cols) == sorted(names)
    assert _sorted(out.select(*names).collect()) == _sorted(res.fetchall())
