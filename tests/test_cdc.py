"""Change data capture: golden feed, batching invariance and edge cases."""

import pytest
from pyspark.sql import functions as F

from tiercast import storage
from tiercast.operators import cdc
from tiercast.streaming.cdc import read_spliced, splice_handler
from tests.helpers import rows

SPEC = cdc.ChangeSpec(
    keys=("product_id",),
    sequence=("updated_at", "change_id"),
    delete_when="op = 'delete'",
    except_columns=("updated_at",),
    arrival="batch",
    identity=("change_id",),
)
SCHEMA = "batch int, change_id bigint, product_id bigint, updated_at bigint, op string, price double"

# (batch, change_id, product_id, updated_at, op, price); updated_at is a version number here.
FEED = [
    (0, 1, 1, 30, "update", 13.0),  # out of order within its batch
    (0, 2, 1, 10, "insert", 11.0),
    (0, 3, 2, 10, "insert", 21.0),
    (0, 4, 3, 10, "insert", 31.0),
    (1, 5, 1, 20, "update", 12.0),  # late
    (1, 3, 2, 10, "insert", 21.0),  # delivered again
    (1, 6, 2, 20, "update", 21.0),  # unchanged attributes
    (1, 7, 3, 30, "delete", None),  # delete
    (2, 8, 3, 20, "update", 32.0),  # late, behind the delete
]


def feed(spark, data=FEED):
    return spark.createDataFrame(data, SCHEMA)


def versions_of(df):
    return rows(df, ["product_id", "price", "__start_at", "__end_at", "__is_current"])


def test_type1(spark):
    out = cdc.scd1(feed(spark), SPEC)
    assert rows(out, ["product_id", "price"]) == [(1, 13), (2, 21)]
    assert "updated_at" not in out.columns


DROP_EXPECTED = [
    (1, 11, 10, 30, False),
    (1, 13, 30, None, True),
    (2, 21, 10, 20, False),
    (2, 21, 20, None, True),
    (3, 31, 10, 30, False),
]

SPLICE_EXPECTED = [
    (1, 11, 10, 20, False),
    (1, 12, 20, 30, False),
    (1, 13, 30, None, True),
    (2, 21, 10, 20, False),
    (2, 21, 20, None, True),
    (3, 31, 10, 20, False),
    (3, 32, 20, 30, False),
]


def test_type2_drop_whole_feed(spark):
    assert versions_of(cdc.scd2_in_arrival_order(feed(spark), SPEC)) == DROP_EXPECTED


def test_type2_splice_whole_feed(spark):
    assert versions_of(cdc.scd2_spliced(feed(spark), SPEC)) == SPLICE_EXPECTED


def _batches(spark, data=FEED):
    df = feed(spark, data)
    return [df.where(F.col("batch") == b) for b in sorted({r[0] for r in data})]


def test_type2_drop_batch_by_batch_equals_whole_feed(spark):
    state = None
    closed = []
    for batch in _batches(spark):
        step = cdc.scd2_apply_batch(state, batch, SPEC)
        closed.append(step.closed.cache())
        state = step.state.cache()
    history = cdc.open_versions(state)
    for c in closed:
        history = history.unionByName(c)
    assert versions_of(history) == DROP_EXPECTED


def test_type2_splice_batch_by_batch(spark):
    history = logged = None
    for batch in _batches(spark):
        history, to_log = cdc.scd2_splice_batch(history, logged, batch, SPEC)
        history = history.cache()
        logged = to_log if logged is None else logged.unionByName(to_log)
        logged = logged.cache()
    assert versions_of(history) == SPLICE_EXPECTED


def test_type1_any_batching(spark):
    state = None
    for batch in reversed(_batches(spark)):
        state = cdc.merge_current_state(state, cdc.applicable_changes(batch, SPEC), SPEC).cache()
    assert rows(cdc.current_view(state, SPEC), ["product_id", "price"]) == [(1, 13), (2, 21)]


def test_unconditional_merge_lets_stale_change_win(spark):
    target = None
    data = [r for r in FEED if r[4] != "delete"]
    for batch in _batches(spark, data):
        target = cdc.upsert_latest(target, batch, ["product_id"], ["updated_at", "change_id"]).cache()
    assert rows(target, ["product_id", "price"]) == [(1, 12), (2, 21), (3, 32)]


def test_late_changes_listed_with_prior(spark):
    late = cdc.late_changes(cdc.applicable_changes(feed(spark), SPEC, per_arrival=True), SPEC)
    got = rows(late.select("change_id", "batch", F.col("__prior").getField("updated_at").alias("p")))
    assert got == [(3, 1, 10), (5, 1, 30), (8, 2, 30)]


def test_reinsert_after_delete_and_null_attribute(spark):
    data = [
        (0, 1, 7, 10, "insert", 5.0),
        (0, 2, 7, 20, "delete", None),
        (1, 3, 7, 30, "insert", None),  # a null attribute overwrites
    ]
    df = feed(spark, data)
    assert rows(cdc.scd1(df, SPEC), ["product_id", "price"]) == [(7, None)]
    assert versions_of(cdc.scd2_spliced(df, SPEC)) == [(7, 5, 10, 20, False), (7, None, 30, None, True)]


def test_composite_key(spark):
    spec = cdc.ChangeSpec(keys=("product_id", "store_id"), sequence=("version",), delete_when="kind = 'remove'",
                          except_columns=("version",))
    df = spark.createDataFrame(
        [(1, 1, 1, "set", 1.0), (1, 1, 2, "set", 2.0), (1, 2, 1, "set", 9.0), (1, 2, 2, "remove", None)],
        "product_id bigint, store_id bigint, version bigint, kind string, price double",
    )
    assert rows(cdc.scd1(df, spec), ["product_id", "store_id", "price"]) == [(1, 1, 2)]
    hist = cdc.scd2_spliced(df, spec)
    assert rows(hist, ["store_id", "price", "__start_at", "__end_at"]) == [(1, 1, 1, 2), (1, 2, 2, None), (2, 9, 1, 2)]


def test_null_key_or_sequence_set_aside(spark):
    data = [(0, 1, None, 10, "insert", 1.0), (0, 2, 5, None, "insert", 2.0), (0, 3, 5, 10, "insert", 3.0)]
    applied, rejected = cdc.split_rejected(feed(spark, data), SPEC)
    assert rows(applied, ["change_id"]) == [(3,)]
    assert rows(rejected, ["change_id"]) == [(1,), (2,)]


def test_map_attribute_and_empty_batch(spark):
    df = spark.createDataFrame(
        [(1, 1, 10, {"a": "1"}), (1, 1, 10, {"a": "1"}), (2, 1, 20, {"b": "2"})],
        "change_id bigint, product_id bigint, updated_at bigint, attrs map<string,string>",
    )
    spec = cdc.ChangeSpec(keys=("product_id",), sequence=("updated_at", "change_id"))
    hist = cdc.scd2_spliced(df, spec)
    assert hist.count() == 2
    empty = df.limit(0)
    assert cdc.scd1(empty, spec).count() == 0


def test_equal_sequences_give_zero_length_version(spark):
    data = [(0, 1, 4, 10, "insert", 1.0), (0, 2, 4, 10, "update", 2.0)]
    assert versions_of(cdc.scd2_spliced(feed(spark, data), SPEC)) == [(4, 1, 10, 10, False), (4, 2, 10, None, True)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_history_invariants_random_feed(spark, seed):
    import random

    from tiercast.operators.audit import history_violations, twin_differences

    rnd = random.Random(seed)
    data = []
    for cid in range(1, 300):
        key = rnd.choice([1, 1, 1, 2, 3, 4, 5])  # key 1 is hot
        op = rnd.choice(["insert", "update", "update", "delete"])
        data.append((rnd.randint(0, 5), cid, key, rnd.randint(0, 60), op, None if op == "delete" else float(cid)))
    df = feed(spark, data)
    for hist in (cdc.scd2_spliced(df, SPEC), cdc.scd2_in_arrival_order(df, SPEC)):
        assert history_violations(hist, ["product_id"]).count() == 0
    assert twin_differences(cdc.scd1(df, SPEC), cdc.scd2_spliced(df, SPEC), ["product_id"]).count() == 0


def test_a_late_change_rewrites_no_stored_rows(spark, scratch):
    columns = "change_id long, product_id long, at int, op string, load_no int, filler string"
    spec = cdc.ChangeSpec(("product_id",), ("at", "change_id"), "op = 'delete'", ("at",), "load_no", ("change_id",))
    first = spark.range(4000).selectExpr("id change_id", "id % 4 product_id", "int(id * 2) at", "if(id % 9 = 0, 'delete', 'update') op", "1 load_no", "uuid() filler").persist()
    late = spark.createDataFrame([(9000, 1, 11, "update", 2, "late"), (9001, 2, 5, "delete", 2, None), (2, 2, 4, "update", 2, "a copy")], columns)
    apply, sizes = splice_handler(spec, scratch), []
    for number, batch in enumerate((first, late)):
        apply(batch, number)
        apply(batch, number)
        sizes.append(storage.size_of(spark, [scratch]))
    assert sizes[1] < 1.5 * sizes[0]
    assert rows(read_spliced(spark, scratch, spec)) == rows(cdc.scd2_spliced(first.unionByName(late), spec))
