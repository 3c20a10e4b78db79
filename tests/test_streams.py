"""Streaming jobs on small landed inputs, run in several triggered runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tiercast.operators import refresh
from tiercast.operators.quality import Rule
from tiercast.plans import sales, streams
from tiercast.plans.quality import PRODUCT_RULES
from tiercast.plans.products import PRODUCTS
from tiercast.operators import cdc
from tiercast.sources.tables import stream_landing
from tiercast.streaming import flows
from tiercast.streaming.runner import StreamFailed
from tiercast.streaming.sinks import BatchLog, KeyedLog
from tests.helpers import land, rows

SALES_SCHEMA = "sale_id bigint, date string, revenue double, load_no int"
GOLDEN_SALES = [
    (1, "01-02-2024", 100.0, 1),
    (2, "02-01-2024", 40.0, 1),
    (3, None, 20.0, 1),
    (4, "01-02-2024", 200.0, 2),
    (5, "02-29-2024", None, 2),
]
GOLDEN_TOTALS = [(None, 21), ("2024-01-02", 315), ("2024-02-01", 42), ("2024-02-29", None)]


def _sales(spark, data=GOLDEN_SALES):
    return spark.createDataFrame(data, SALES_SCHEMA)


def test_sales_stream_equals_batch_across_restart(spark, scratch):
    df = _sales(spark)
    zone = f"{scratch}/landing"
    out = None
    for load in (1, 2):
        land(df.where(F.col("load_no") == load), "load_no", zone)
        out = streams.run_sales_stream(spark, zone, df.schema, f"{scratch}/t", f"{scratch}/ck", files_per_trigger=1)
    assert rows(out, ["date", "total_revenue"]) == sorted(GOLDEN_TOTALS, key=repr)
    batch = sales.gold(sales.silver(sales.bronze(df)))
    assert rows(out, ["date", "total_revenue"]) == rows(batch, ["date", "total_revenue"])
    again = streams.run_sales_stream(spark, zone, df.schema, f"{scratch}/t", f"{scratch}/ck")
    assert rows(again, ["date", "total_revenue"]) == rows(out, ["date", "total_revenue"])


def test_full_refresh_switches_generation(spark, scratch):
    df = _sales(spark)
    zone = f"{scratch}/landing"
    land(df, "load_no", zone)
    root = f"{scratch}/root"
    streams.update_sales_stream(spark, zone, df.schema, root)
    first = streams.live_generation(spark, root)
    streams.full_refresh_sales_stream(spark, zone, df.schema, root)
    assert streams.live_generation(spark, root) == first + 1
    got = rows(streams.read_live_gold(spark, root), ["date", "total_revenue"])
    assert got == sorted(GOLDEN_TOTALS, key=repr)


def test_resume_after_failure_mid_batch(spark, scratch):
    data = [(i, "01-02-2024", float(i), 1 + i % 3) for i in range(30)]
    df = spark.createDataFrame(data, SALES_SCHEMA)
    zone, target, ck = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ck"
    land(df.where("load_no = 1"), "load_no", zone)
    streams.bronze_append(spark, zone, df.schema, target, ck)
    land(df.where("load_no > 1"), "load_no", zone)
    # Made-up failure inside the batch of load 3, after other rows were written.
    failing = stream_landing(spark, zone, df.schema, 1).repartition(3).where(
        F.when((F.col("load_no") == 3) & (F.col("sale_id") == 5), F.raise_error(F.lit("injected"))).otherwise(True)
    )
    with pytest.raises(StreamFailed):
        streams._append(failing, target, ck, "failing_run")
    streams.bronze_append(spark, zone, df.schema, target, ck)
    out = streams.bronze_append(spark, zone, df.schema, target, ck)
    assert rows(out, ["sale_id"]) == [(i,) for i in sorted(range(30), key=repr)]


def test_fan_in_and_added_flow(spark, scratch):
    schema = "sale_id bigint, region string, load_no int"
    north = spark.createDataFrame([(1, "A", 1), (2, "B", 1)], schema)
    south = spark.createDataFrame([(2, "B", 1), (3, "C", 1)], schema)
    land(north, "load_no", f"{scratch}/north")
    land(south, "load_no", f"{scratch}/south")
    target = f"{scratch}/total_sales"
    for _ in range(2):
        out = streams.regional_fan_in(spark, f"{scratch}/north", north.schema, f"{scratch}/south", south.schema,
                                      target, f"{scratch}/ck")
    assert sorted(r.region for r in out.collect()) == ["A", "B", "B", "C"]
    extra = spark.createDataFrame([(4, "D", "x", 1)], "sale_id bigint, region string, note string, load_no int")
    land(extra, "load_no", f"{scratch}/extra")
    out = streams.add_flow(spark, f"{scratch}/extra", extra.schema, target, f"{scratch}/ck", "extra")
    assert sorted(r.region for r in out.collect()) == ["A", "B", "B", "C", "D"]
    assert sorted((r.region, r.note) for r in out.collect())[0] == ("A", None)


def test_fan_out(spark, scratch):
    df = spark.createDataFrame([(1, "x", 1.0, 1), (2, "y", 2.0, 1), (3, "z", 3.0, 1)], SALES_SCHEMA)
    land(df, "load_no", f"{scratch}/landing")
    out = streams.suffix_fan_out(spark, f"{scratch}/landing", df.schema, f"{scratch}/out", f"{scratch}/ck",
                                 "['east', 'west']")
    assert rows(out.groupBy("target").count()) == [("table_east", 3), ("table_west", 3)]
    out = streams.suffix_fan_out(spark, f"{scratch}/landing", df.schema, f"{scratch}/out2", f"{scratch}/ck2")
    assert rows(out.groupBy("target").count()) == [("table_default", 3)]


@pytest.mark.parametrize("setting", ['["a", "a"]', "['a-b']", "'east'"])
def test_fan_out_rejects_bad_settings(setting):
    with pytest.raises(ValueError):
        flows.parse_suffixes(setting)


def test_schema_evolution(spark, scratch):
    schema = "file_name string, line_no int, landed_at timestamp_ntz, body string, wave int"
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("a.json", 1, t, '{"id": 1}', 1), ("b.json", 1, t, '{"id": 2, "channel": "web"}', 2)], schema
    )
    land(df, "wave", f"{scratch}/landing")
    out = streams.ingest_evolving_json(spark, f"{scratch}/landing", df.schema, f"{scratch}/t", f"{scratch}/ck", 1)
    assert rows(out, ["id", "channel"]) == [(1, None), (2, "web")]


def test_incremental_average_replay_and_full_refresh(spark, scratch):
    keys = ["k"]
    state = KeyedLog(f"{scratch}/partials", keys)
    b0 = spark.createDataFrame([(1, 10.0), (1, 20.0)], "k int, v double")
    b1 = spark.createDataFrame([(1, 60.0)], "k int, v double")
    for batch_id, b in [(0, b0), (1, b1), (1, b1)]:  # the second batch is replayed
        if not state.done(spark, batch_id):
            state.commit(refresh.fold(state.before(spark, batch_id, b), refresh.partials(b, keys, F.col("v")), keys), batch_id)
    avg = refresh.finish(state.current(spark), keys).collect()[0]["average"]
    assert avg == 30.0
    rebuilt = refresh.finish(refresh.partials(b0, keys, F.col("v")), keys).collect()[0]["average"]
    assert rebuilt == 15.0


def test_checked_loads_stop_at_first_violation(spark, scratch):
    schema = "change_id bigint, product_id bigint, updated_at timestamp_ntz, load_no int"
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, 1, t, 1), (2, 2, t, 2), (3, None, t, 3), (4, 4, t, 4)], schema)
    land(df, "load_no", f"{scratch}/landing")
    for _ in range(2):  # a restart fails again on the same load
        with pytest.raises(StreamFailed):
            streams.checked_loads(spark, f"{scratch}/landing", df.schema, PRODUCT_RULES, "products", scratch,
                                  f"{scratch}/ck")
    assert rows(BatchLog(f"{scratch}/products").read(spark), ["change_id"]) == [(1,), (2,)]
    metrics = BatchLog(f"{scratch}/products_metrics").read(spark)
    assert metrics.where("failed > 0").count() == 1


def test_twin_dimensions_stream_equals_whole_feed(spark, scratch):
    from tests.test_cdc import FEED

    schema = ("batch int, change_id bigint, product_id bigint, updated_at timestamp_ntz, op string, price double, "
              "load_no int")
    base = dt.datetime(2024, 1, 1)
    data = [(b, c, p, base + dt.timedelta(hours=u), op, pr, b + 1) for b, c, p, u, op, pr in FEED]
    df = spark.createDataFrame(data, schema).drop("batch")
    zone = f"{scratch}/landing"
    for load in (1, 2, 3):
        land(df.where(F.col("load_no") == load), "load_no", zone)
        hist = streams.product_twin_dimensions(spark, zone, df.schema, f"{scratch}/t", f"{scratch}/ck")
    whole = cdc.scd2_in_arrival_order(df, PRODUCTS)
    cols = ["product_id", "price", "__start_at", "__end_at", "__is_current"]
    assert rows(hist, cols) == rows(whole, cols)
    current = streams.read_twin_current(spark, f"{scratch}/t")
    assert rows(current, ["product_id", "price"]) == [(1, 13), (2, 21)]


def test_running_totals_survive_a_crash_after_publishing(spark, scratch, monkeypatch):
    from tiercast.streaming import aggregates

    data = [(7, d, r, load) for _, d, r, load in GOLDEN_SALES]
    df = spark.createDataFrame(data, "store_id bigint, date string, revenue double, load_no int")
    zone = f"{scratch}/landing"
    land(df.where("load_no = 1"), "load_no", zone)
    streams.store_running_totals(spark, zone, df.schema, f"{scratch}/t", f"{scratch}/ck")
    land(df.where("load_no = 2"), "load_no", zone)
    real_commit = aggregates.KeyedLog.commit

    def commit_then_crash(self, frame, batch_id):
        real_commit(self, frame, batch_id)
        raise RuntimeError("made-up crash after the table was published")

    monkeypatch.setattr(aggregates.KeyedLog, "commit", commit_then_crash)
    with pytest.raises(StreamFailed):
        streams.store_running_totals(spark, zone, df.schema, f"{scratch}/t", f"{scratch}/ck")
    monkeypatch.setattr(aggregates.KeyedLog, "commit", real_commit)
    out = streams.store_running_totals(spark, zone, df.schema, f"{scratch}/t", f"{scratch}/ck")
    # The replayed batch finds its version committed and counts nothing twice.
    got = sorted(((r.date.isoformat() if r.date else None, r.n_rows) for r in out.collect()), key=repr)
    assert got == sorted([(None, 1), ("2024-01-02", 2), ("2024-02-01", 1), ("2024-02-29", 1)], key=repr)
    assert rows(out, ["total_revenue"]) == rows(
        sales.silver(sales.bronze(df)).groupBy("date").agg(F.sum("revenue").alias("total_revenue")), ["total_revenue"]
    )


def test_evolving_ingest_fails_on_changed_type(spark, scratch):
    schema = "file_name string, line_no int, landed_at timestamp_ntz, body string, wave int"
    t = dt.datetime(2024, 1, 1)
    zone = f"{scratch}/landing"
    land(spark.createDataFrame([("a.json", 1, t, '{"id": 1}', 1)], schema), "wave", zone)
    first = streams.ingest_evolving_json(spark, zone, StructTypeFor(spark, schema), f"{scratch}/t", f"{scratch}/ck", 1)
    assert rows(first, ["id"]) == [(1,)]
    land(spark.createDataFrame([("b.json", 1, t, '{"id": "x"}', 2)], schema), "wave", zone)
    with pytest.raises(StreamFailed):
        streams.ingest_evolving_json(spark, zone, StructTypeFor(spark, schema), f"{scratch}/t", f"{scratch}/ck", 1)
    from tiercast.streaming.ingest import read_evolving

    assert rows(read_evolving(spark, f"{scratch}/t"), ["id"]) == [(1,)]


@pytest.mark.parametrize("files", [1, None])
def test_only_the_load_with_a_changed_type_is_rejected(spark, scratch, files):
    from tiercast.streaming.ingest import read_evolving

    schema = "file_name string, line_no int, landed_at timestamp_ntz, body string, load_no int"
    # Made up: whole numbers may enter a column of fractions; load 4 quotes an id and brings a new field.
    bodies = [(1, '{"id": 1, "v": 0.5}'), (1, "cut {"), (2, '{"id": 2, "v": 3, "more": true}'), (3, "{}"), (4, '{"id": 4}'), (4, '{"id": "5", "late": 1}'), (5, '{"id": 6}')]
    df = spark.createDataFrame([(f"{n}.json", i, dt.datetime(2024, 1, n), body, n) for i, (n, body) in enumerate(bodies)], schema)
    land(df, "load_no", f"{scratch}/landing")
    for _ in range(2):  # a restart fails again on the same load
        with pytest.raises(StreamFailed, match="load 4 rejected: field 'id'"):
            streams.ingest_evolving_json(spark, f"{scratch}/landing", df.schema, f"{scratch}/t", f"{scratch}/ck", files, load="load_no")
        out = read_evolving(spark, f"{scratch}/t")
        assert out.columns == ["file_name", "line_no", "landed_at", "id", "v", "more"]
        assert rows(out, ["id", "v", "more"]) == sorted([(1, 0.5, None), (2, 3, True), (None, None, None)], key=repr)


def StructTypeFor(spark, ddl):
    return spark.createDataFrame([], ddl).schema


def test_type2_stream_replays_a_half_written_batch(spark, scratch, monkeypatch):
    from tests.test_cdc import FEED
    from tiercast.streaming import cdc as cdc_stream
    from tiercast.streaming import sinks
    from tiercast.streaming.runner import run_batches

    schema = "change_id bigint, product_id bigint, updated_at timestamp_ntz, op string, price double, load_no int"
    base = dt.datetime(2024, 1, 1)
    data = [(c, p, base + dt.timedelta(hours=u), op, pr, b + 1) for b, c, p, u, op, pr in FEED]
    df = spark.createDataFrame(data, schema)
    zone, target, ck = f"{scratch}/landing", f"{scratch}/t", f"{scratch}/ck"
    land(df, "load_no", zone)
    real_commit = sinks.KeyedLog.commit
    calls = {"n": 0}

    def crash_on_second_batch(self, frame, batch_id):
        if batch_id == 1 and self.changes.root.endswith("/state/changes") and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("made-up crash between two state writes")
        real_commit(self, frame, batch_id)

    monkeypatch.setattr(sinks.KeyedLog, "commit", crash_on_second_batch)
    with pytest.raises(StreamFailed):
        run_batches(stream_landing(spark, zone, df.schema, 1), "t2", ck, cdc_stream.scd2_handler(PRODUCTS, target))
    run_batches(stream_landing(spark, zone, df.schema, 1), "t2", ck, cdc_stream.scd2_handler(PRODUCTS, target))
    cols = ["product_id", "price", "__start_at", "__end_at", "__is_current"]
    assert rows(cdc_stream.read_scd2(spark, target, PRODUCTS), cols) == rows(cdc.scd2_in_arrival_order(df, PRODUCTS), cols)


def test_sales_stream_restart_inside_a_batch(spark, scratch, monkeypatch):
    df = _sales(spark)
    zone = f"{scratch}/landing"
    land(df, "load_no", zone)
    real_silver = sales.silver

    def failing_silver(src):
        # Made-up failure while the second load is being written to silver.
        out = real_silver(src)
        return out.where(F.when(F.col("load_no") == 2, F.raise_error(F.lit("made-up failure"))).otherwise(True))

    monkeypatch.setattr(streams.sales, "silver", failing_silver)
    with pytest.raises(StreamFailed):
        streams.run_sales_stream(spark, zone, df.schema, f"{scratch}/t", f"{scratch}/ck", files_per_trigger=1)
    monkeypatch.setattr(streams.sales, "silver", real_silver)
    out = streams.run_sales_stream(spark, zone, df.schema, f"{scratch}/t", f"{scratch}/ck", files_per_trigger=1)
    assert rows(out, ["date", "total_revenue"]) == sorted(GOLDEN_TOTALS, key=repr)
    assert spark.read.parquet(f"{scratch}/t/enr_sales_stream").count() == len(GOLDEN_SALES)


def _land_in_files(df, per_load, landing_dir):
    """Each load as ``per_load`` files, all in one folder."""
    for number in range(per_load):
        df.where(F.pmod(F.monotonically_increasing_id(), F.lit(per_load)) == number).coalesce(1).write.mode("append").partitionBy("load_no").parquet(landing_dir)


@pytest.mark.parametrize("per_load", [1, 4])
def test_files_of_a_load_make_no_difference(spark, scratch, per_load):
    data = [(k, load * 10 + (k * 7 + i) % 10, f"{load}-{i}", load) for load in (1, 2, 3) for i in range(12) for k in (i % 4,) if k != load]
    df = spark.createDataFrame(data, "k int, at int, v string, load_no int").coalesce(1)
    _land_in_files(df, per_load, f"{scratch}/landing")
    out = streams.microbatch_merge(spark, f"{scratch}/landing", df.schema, ["k"], ["at", "v"], f"{scratch}/t", f"{scratch}/ck")
    last = {}
    for row in sorted(data, key=lambda r: (r[3], r[1], r[2])):
        last[row[0]] = row
    assert rows(out, df.columns) == sorted(last.values(), key=repr)


def test_a_corrected_rule_lets_the_rejected_load_in(spark, scratch):
    df = spark.createDataFrame([(i, i if i != 5 else None, i // 4 + 1) for i in range(12)], "id int, v int, load_no int")
    _land_in_files(df, 2, f"{scratch}/landing")
    run = [spark, f"{scratch}/landing", df.schema]
    with pytest.raises(StreamFailed):
        streams.checked_loads(*run, [Rule("has_v", "v IS NOT NULL", "fail")], "t", scratch, f"{scratch}/ck")
    assert rows(BatchLog(f"{scratch}/t").read(spark), ["id"]) == [(0,), (1,), (2,), (3,)]
    streams.checked_loads(*run, [Rule("has_v", "v IS NOT NULL OR id = 5", "fail")], "t", scratch, f"{scratch}/ck")
    assert sorted(r.id for r in BatchLog(f"{scratch}/t").read(spark).collect()) == list(range(12))
    assert BatchLog(f"{scratch}/t_metrics").read(spark).where("failed > 0").count() == 0


def test_a_failed_refresh_leaves_nothing_behind(spark, scratch):
    schema = "date string, revenue double, load_no int"
    good = spark.createDataFrame([("01-02-2024", 10.0, 1)], schema)
    land(good, "load_no", f"{scratch}/old")
    streams.full_refresh_sales_stream(spark, f"{scratch}/old", good.schema, f"{scratch}/t")
    land(spark.createDataFrame([("01-02-2024", 100.0, 1)], schema), "load_no", f"{scratch}/bad")
    # Made-up failure: the silver layer is stored, then the marker is not written.
    streams.run_sales_stream(spark, f"{scratch}/bad", good.schema, f"{scratch}/t/gen=1", f"{scratch}/t/gen=1/_checkpoints")
    assert rows(streams.read_live_gold(spark, f"{scratch}/t"), ["total_revenue"]) == [(10.5,)]
    streams.full_refresh_sales_stream(spark, f"{scratch}/old", good.schema, f"{scratch}/t")
    assert rows(streams.read_live_gold(spark, f"{scratch}/t"), ["total_revenue"]) == [(10.5,)]
    assert streams.live_generation(spark, f"{scratch}/t") == 2


def test_a_target_reads_before_rows_arrive(spark, scratch):
    schema = spark.createDataFrame([], "sale_id long, revenue double").schema
    flows.create_target(spark, f"{scratch}/t", schema=schema)
    assert flows.read_target(spark, f"{scratch}/t").schema == schema
    assert flows.read_target(spark, f"{scratch}/t").count() == 0


def test_sales_get_the_product_state_of_their_load(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    feed = [(n, 1, t + dt.timedelta(hours=h), op, f"n{n}", "c", float(n), load) for n, h, op, load in [(1, 0, "insert", 1), (2, 9, "update", 2), (3, 5, "update", 3), (4, 20, "delete", 5)]]
    feed += [(9, None, t, "insert", "x", "c", 1.0, 1)]
    changes = spark.createDataFrame(feed, "change_id long, product_id long, updated_at timestamp_ntz, op string, product_name string, category string, price double, load_no int")
    rows_of = lambda loads: spark.createDataFrame([(10 * n + p, p or None, 1.0, t, n) for n in loads for p in (0, 1, 2)], "sale_id long, product_id long, revenue double, ingested_at timestamp_ntz, load_no int")
    zone = f"{scratch}/landing"
    # Load 1 lands once more after load 4: its sales still see the state of load 1.
    for loads in ([1], [2, 3], [4], [1, 5]):
        land(rows_of(loads), "load_no", zone)
        out = streams.enrich_sales_on_arrival(spark, zone, rows_of([1]).schema, changes, f"{scratch}/t", f"{scratch}/ck")
    names = {1: "n1", 2: "n2", 3: "n2", 4: "n2", 5: None}
    assert rows(out, ["sale_id", "product_name"]) == sorted([(10 * n + p, names[n] if p == 1 else None) for n in (1, 2, 3, 4, 1, 5) for p in (0, 1, 2)], key=repr)
