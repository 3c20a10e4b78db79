"""Running aggregates over an append-only stream, with no watermark.

The running values live in Spark's state store (one entry per group, kept
in the checkpoint across restarts), so every row ever seen counts, however
late.  Each micro-batch emits only the groups it changed (update mode), and only
these are written.  Grouping keys may be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tiercast.streaming.runner import finish
from tiercast.streaming.sinks import KeyedLog

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_running_aggregate(
    stream: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    target_dir: str,
    checkpoint: str,
    name: str = "running_aggregate",
    state_store: str | None = None,
) -> None:
    """Keep ``aggregates`` per group of ``keys`` in ``target_dir``, run
    until caught up with the stream.

    ``state_store="rocksdb"`` keeps the running values in RocksDB instead
    of executor memory, for key sets too large for the heap; like the number
    of state partitions (``spark.sql.shuffle.partitions``), the choice is
    fixed by the checkpoint at the first run.
    """
    if state_store == "rocksdb":
        stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    state = KeyedLog(target_dir, keys)

    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        if state.done(spark, batch_id):
            # Already published before a crash: the table is not touched,
            # but the batch is still run so the stateful operator commits
            # its (identical) state version for this batch.
            changed.write.format("noop").mode("overwrite").save()
            return
        state.commit(changed, batch_id)

    query = (
        stream.groupBy(*keys)
        .agg(*aggregates)
        .writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    finish(query)


def read_running_aggregate(spark, target_dir: str, keys: Sequence[str]):
    return KeyedLog(target_dir, keys).current(spark)


__all__ = ["run_running_aggregate", "read_running_aggregate"]
