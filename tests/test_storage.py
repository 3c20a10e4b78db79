"""Versioned publishing and per-batch outputs."""

import pytest
from pyspark.sql import functions as F

from tiercast import storage
from tiercast.streaming.flows import merged_columns
from tests.helpers import rows
from tiercast.streaming.sinks import BatchLog, BatchState, KeyedLog


def test_failed_rebuild_keeps_previous_version(spark, scratch):
    table = f"{scratch}/t"
    storage.publish(spark.range(3), table)
    # Made-up failure while writing the next version.
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        storage.publish(broken, table)
    assert sorted(r.id for r in storage.read_current(spark, table).collect()) == [0, 1, 2]
    storage.publish(spark.range(4), table)
    assert storage.read_current(spark, table).count() == 4


def test_explicit_versions_are_idempotent(spark, scratch):
    table = f"{scratch}/t"
    assert storage.publish(spark.range(2), table, version=7) == 7
    storage.publish(spark.range(9), table, version=7)  # a replay writes nothing
    assert storage.read_current(spark, table).count() == 2


def test_batch_log_and_state_skip_replays(spark, scratch):
    log = BatchLog(f"{scratch}/log")
    assert log.write(spark.range(2), 0)
    assert not log.write(spark.range(5), 0)
    log.write(spark.range(3), 1)
    assert log.read(spark).count() == 5 and log.read(spark, before=1).count() == 2
    state = BatchState(f"{scratch}/state")
    state.commit(spark.range(1), 0)
    assert state.done(spark, 0) and not state.done(spark, 1)
    assert state.before(spark, 0) is None and state.before(spark, 1).count() == 1


def test_merged_columns_keeps_each_order():
    assert merged_columns([["a", "b", "d"], ["a", "c", "d"]]) == ["a", "b", "c", "d"]
    assert merged_columns([[], ["x", "y"]]) == ["x", "y"]


def test_a_keyed_log_writes_changes_only(spark, scratch):
    log = KeyedLog(f"{scratch}/t", ["k"], copy_bytes=1 << 30)
    table = spark.range(20_000).selectExpr("nullif(id, 7) k", "uuid() v")
    changes = spark.createDataFrame([(3, "new"), (None, "none"), (99_999, "added")], "k long, v string")
    log.commit(table, 0)
    assert log.before(spark, 0, table) is None
    assert log.before(spark, 1, changes).count() == 2
    log.commit(changes, 1)
    assert log.done(spark, 1) and not log.done(spark, 2)
    first, second = (storage.size_of(spark, [log.changes.path(b)]) for b in (0, 1))
    assert second * 50 < first
    assert log.current(spark).count() == 20_001
    assert rows(log.current(spark).where("length(v) < 6")) == rows(changes)


def test_a_keyed_log_does_not_copy_its_only_folder(spark, scratch):
    log = KeyedLog(f"{scratch}/t", ["k"], copy_bytes=0)
    log.commit(spark.range(100).selectExpr("id k", "1 v"), 0)
    assert storage.list_children(spark, log.full.root) == []
    assert log.current(spark).count() == 100


def test_a_keyed_log_copies_itself_when_changes_outgrow_the_last_copy(spark, scratch):
    log, newest = KeyedLog(f"{scratch}/t", ["k"], copy_bytes=0), {}
    for batch in range(8):
        size = 4000 if batch == 0 else 1000
        keys = range(batch * 500, batch * 500 + size)
        log.commit(spark.range(keys[0], keys[-1] + 1).selectExpr("id k", f"{batch} v", "uuid() filler"), batch)
        newest |= dict.fromkeys(keys, batch)
        assert {r.k: r.v for r in log.current(spark).collect()} == newest
    assert 1 < len(storage.list_children(spark, log.full.root)) < 6
    asked = spark.createDataFrame([(0,), (700,), (1200,), (3999,), (9999,)], "k long")
    assert {r.k: r.v for r in log.before(spark, 3, asked).collect()} == {0: 0, 700: 1, 1200: 2, 3999: 0}
