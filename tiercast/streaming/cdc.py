"""Change feeds applied to stored dimensions, one micro-batch at a time.

Each handler reads the stored rows of the keys in the batch, applies the pure
operators of ``tiercast.operators.cdc`` and stores the rows that changed under
the batch's number, so replaying a batch is harmless.  Rows with a null key or
sequence are set aside in a ``rejected`` log instead of being applied.

Layout below a target folder:

* type 1: ``state/`` (newest change per key, tombstones included)
* type 2 (drop policy): ``closed/`` (append-only log of closed versions) and
  ``state/`` (per key: greatest sequence, deletes included, and the open
  version)
* type 2 (splice): ``changes/`` (log of applicable changes, each stored once) and
  ``ends/`` (where the version of each change ends; only touched keys are re-windowed)
* unconditional merge: ``state/`` (one row per key)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators import cdc
from tiercast.streaming.sinks import BatchLog, KeyedLog


def _set_aside(batch: DataFrame, spec: cdc.ChangeSpec, target_dir: str, batch_id: int) -> None:
    BatchLog(f"{target_dir}/rejected").write(cdc.split_rejected(batch, spec)[1], batch_id)


def scd1_handler(spec: cdc.ChangeSpec, target_dir: str, set_aside: bool = True):
    """Type 1 per batch.  ``set_aside=False`` skips the rejected log when
    another flow of the same source keeps it."""
    state = KeyedLog(f"{target_dir}/state", spec.keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.done(spark, batch_id):
            return
        if set_aside:
            _set_aside(batch, spec, target_dir, batch_id)
        merged = cdc.merge_current_state(state.before(spark, batch_id, batch), cdc.applicable_changes(batch, spec), spec)
        state.commit(merged, batch_id)

    return apply


def read_scd1(spark: SparkSession, target_dir: str, spec: cdc.ChangeSpec) -> DataFrame | None:
    stored = KeyedLog(f"{target_dir}/state", spec.keys).current(spark)
    return None if stored is None else cdc.current_view(stored, spec)


def scd2_handler(spec: cdc.ChangeSpec, target_dir: str, set_aside: bool = True):
    """Type 2 (drop policy) per batch; see ``scd1_handler`` for ``set_aside``.

    Per batch, closed versions are appended to ``closed/``, and the state of the
    batch's keys (greatest sequence and open version) to ``state/``.
    """
    closed = BatchLog(f"{target_dir}/closed")
    state = KeyedLog(f"{target_dir}/state", spec.keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.done(spark, batch_id):
            return
        if set_aside:
            _set_aside(batch, spec, target_dir, batch_id)
        # The applicable and accepted changes feed both writes; keep them
        # rather than recomputing their shuffles for each write.  A lost
        # cached block is recomputed from the batch's files and the
        # committed state it was derived from.
        valid = cdc.applicable_changes(batch, spec, per_arrival=True).persist()
        stored = state.before(spark, batch_id, valid)
        stored = None if stored is None else stored.persist()
        step = cdc.scd2_apply_changes(stored, valid, spec)
        shared = [df.persist() for df in step.shared()] + ([] if stored is None else [stored])
        try:
            closed.write(step.closed, batch_id)
            state.commit(step.state, batch_id)
        finally:
            for df in shared:
                df.unpersist()
            valid.unpersist()

    return apply


def read_scd2(spark: SparkSession, target_dir: str, spec: cdc.ChangeSpec) -> DataFrame | None:
    """Closed versions plus the open ones."""
    state = KeyedLog(f"{target_dir}/state", spec.keys).current(spark)
    if state is None:
        return None
    open_rows = cdc.open_versions(state)
    closed = BatchLog(f"{target_dir}/closed").read(spark, open_rows.schema)
    return closed.unionByName(open_rows)


def _ends(spec: cdc.ChangeSpec, target_dir: str, columns: Sequence[str]) -> KeyedLog:
    return KeyedLog(f"{target_dir}/ends", spec.identity or columns)


def splice_handler(spec: cdc.ChangeSpec, target_dir: str):
    """Type 2 (splice policy) per batch.

    A late change moves the end of the version before it.  Versions of the
    batch's keys are windowed again from what places them in time alone, so
    whole rows are written once and not shuffled with every batch.
    """
    log = BatchLog(f"{target_dir}/changes")
    placed = replace(spec, delete_when=cdc.DELETED, except_columns=())

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ends = _ends(spec, target_dir, batch.columns)
        if ends.done(spark, batch_id):
            return
        _set_aside(batch, spec, target_dir, batch_id)
        log.write(cdc.applicable_changes(batch, spec), batch_id)
        names = dict.fromkeys([*ends.keys, *spec.keys, *spec.sequence, *([spec.arrival] if spec.arrival else [])])

        def places(changes: DataFrame | None) -> DataFrame | None:
            return None if changes is None else changes.select(*names, spec.is_delete().alias(cdc.DELETED))

        logged = places(log.read(spark, batch.schema, before=batch_id)) if batch_id else None
        versions, _ = cdc.scd2_splice_batch(None, logged, places(log.read_batch(spark, batch_id)), placed)
        ends.commit(versions.select(*ends.keys, cdc.END), batch_id)

    return apply


def read_spliced(spark: SparkSession, target_dir: str, spec: cdc.ChangeSpec) -> DataFrame | None:
    """All versions: the logged changes, each with the end of its version."""
    changes = BatchLog(f"{target_dir}/changes").read(spark)
    if changes is None:
        return None
    ends = _ends(spec, target_dir, changes.columns)
    opened = cdc.collapse_copies(changes, spec).where(~spec.is_delete())
    stored = ends.current(spark).select(*[F.col(k).alias(f"__of_{k}") for k in ends.keys], cdc.END)
    found = opened.join(stored, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in ends.keys])
    kept = [c for c in changes.columns if c not in spec.except_columns]
    return found.select(*kept, F.col(spec.bound()).alias(cdc.START), cdc.END, F.col(cdc.END).isNull().alias(cdc.CURRENT))


def merge_handler(keys: Sequence[str], order_by: Sequence[str], target_dir: str, load: str, skip_null_keys: bool = True):
    """Keep each key's greatest row by ``order_by`` of its last ``load``.

    A stored row knows its load, so a load may arrive in several files or
    micro-batches and still counts as one."""
    state = KeyedLog(f"{target_dir}/state", keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if state.done(spark, batch_id):
            return
        rows = batch
        if skip_null_keys:
            for k in keys:
                rows = rows.where(F.col(k).isNotNull())
        stored = state.before(spark, batch_id, rows)
        state.commit(cdc.latest_by_arrival(rows if stored is None else stored.unionByName(rows), keys, load, order_by), batch_id)

    return apply


def read_merged(spark: SparkSession, target_dir: str, keys: Sequence[str]) -> DataFrame | None:
    return KeyedLog(f"{target_dir}/state", keys).current(spark)
