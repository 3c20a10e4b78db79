"""Change data capture into slowly changing dimensions.

A change feed carries whole row images with a key and a sequence.  The
sequence may be several columns compared in order, e.g. ``(updated_at,
change_id)``, so that conflicting changes at the same instant still have a
deterministic winner.  Every change other than a delete sets the whole row:
null attributes overwrite and nothing is filled in from older changes.

Type 1 keeps the newest state per key.  The stored state keeps deleted keys
as tombstones carrying their sequence, so an older update arriving after a
delete cannot bring the key back.

Type 2 keeps every version with ``__start_at`` / ``__end_at`` bounds (the
leading sequence column of the version's change and of the key's next
change) and ``__is_current``.  Two policies for late changes exist:

* ``accept_in_arrival_order`` (drop): a change arriving in batch ``L`` is
  applied only when its sequence exceeds every sequence of its key in
  earlier batches; late and replayed changes are discarded.  Closed
  versions never change again, so history is append-only.
* splice: every change takes its place in the history whatever its arrival,
  so the history equals a build from the whole feed at once; a late change
  re-windows the stored versions of its key only.

All functions are pure ``DataFrame -> DataFrame`` and work on a whole feed
as well as on one micro-batch plus stored state.  Ordering within a key uses
``operators.sequence`` so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiercast.operators.latest import latest_per_key
from tiercast.operators.sequence import next_in_sequence

SEQ = "__seq"
DELETED = "__deleted"
START, END, CURRENT = "__start_at", "__end_at", "__is_current"


@dataclass(frozen=True)
class ChangeSpec:
    """How to read a change feed.

    keys            key columns (composite keys allowed)
    sequence        columns ordering a key's changes, compared left to right
    delete_when     SQL predicate marking a delete (or removal) row
    except_columns  columns left out of the published tables
    arrival         column numbering arrival batches, used by the drop policy
    identity        columns identifying a change (e.g. a change id); rows
                    equal in them are copies of one change.  When unset,
                    only rows equal in every column are copies.
    """

    keys: tuple[str, ...]
    sequence: tuple[str, ...]
    delete_when: str | None = None
    except_columns: tuple[str, ...] = field(default_factory=tuple)
    arrival: str | None = None
    identity: tuple[str, ...] | None = None

    def seq(self) -> Column:
        return F.struct(*[F.col(c) for c in self.sequence])

    def is_delete(self) -> Column:
        if self.delete_when is None:
            return F.lit(False)
        return F.coalesce(F.expr(self.delete_when), F.lit(False))

    def bound(self) -> str:
        """The column whose values bound type 2 versions."""
        return self.sequence[0]


# ----------------------------------------------------------------- preparation


def split_rejected(changes: DataFrame, spec: ChangeSpec) -> tuple[DataFrame, DataFrame]:
    """(applicable, rejected): rows with a null key or sequence value are
    set aside rather than applied."""
    bad = F.lit(False)
    for c in (*spec.keys, *spec.sequence):
        bad = bad | F.col(c).isNull()
    return changes.where(~bad), changes.where(bad)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Identical rows count once.

    Arrays and structs group directly.  Map columns cannot be grouped, so
    they are compared through their entries sorted by key.
    """
    maps = [f.name for f in changes.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return changes.dropDuplicates()
    plain = [c for c in changes.columns if c not in maps]
    grouped = changes.groupBy(
        *plain, *[F.array_sort(F.map_entries(F.col(m))).alias(f"__entries_{m}") for m in maps]
    ).agg(*[F.first(m).alias(m) for m in maps])
    return grouped.select(*changes.columns)


def collapse_copies(changes: DataFrame, spec: ChangeSpec, per_arrival: bool = False) -> DataFrame:
    """One row per change.

    With ``spec.identity`` copies are rows equal in those columns; the copy
    that arrived first is kept, unless ``per_arrival``, where copies only
    collapse within one arrival batch (a redelivery in a later batch is then
    a change of its own, which the drop policy discards as replayed).
    Without an identity, rows equal in every column collapse.
    """
    if spec.identity is None:
        return distinct_changes(changes)
    group = list(spec.identity)
    if spec.arrival is not None and per_arrival:
        group.append(spec.arrival)
    if spec.arrival is None or per_arrival:
        return changes.dropDuplicates(group)
    first = F.min_by(F.struct(*[F.col(c) for c in changes.columns]), F.col(spec.arrival))
    return changes.groupBy(*group).agg(first.alias("__row")).select("__row.*")


def applicable_changes(changes: DataFrame, spec: ChangeSpec, per_arrival: bool = False) -> DataFrame:
    """Changes that can be applied: no null key or sequence, copies collapsed."""
    return collapse_copies(split_rejected(changes, spec)[0], spec, per_arrival)


# ---------------------------------------------------------------------- type 1


def current_state(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Newest change per key, deletes kept as tombstones.

    Columns: the change columns plus ``__seq`` (struct of the sequence) and
    ``__deleted``.  ``changes`` must already be applicable.
    """
    prepared = changes.withColumn(SEQ, spec.seq()).withColumn(DELETED, spec.is_delete())
    return latest_per_key(prepared, spec.keys, [SEQ])


def merge_current_state(state: DataFrame | None, changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Fold applicable ``changes`` into a stored ``current_state``.

    Whatever the batching and however often a batch is replayed, the result
    equals ``current_state`` of all changes seen.
    """
    new = current_state(changes, spec)
    if state is None:
        return new
    return latest_per_key(state.unionByName(new), spec.keys, [SEQ], columns=new.columns)


def current_view(state: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The published type 1 table: live keys only, hidden columns removed."""
    return state.where(~F.col(DELETED)).drop(SEQ, DELETED, *spec.except_columns)


def scd1(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type 1 table from a whole feed."""
    return current_view(current_state(applicable_changes(changes, spec), spec), spec)


# ---------------------------------------------------------- arrival and lateness


def with_prior_sequence(changes: DataFrame, spec: ChangeSpec, stored: DataFrame | None = None) -> DataFrame:
    """Add ``__prior``: the greatest sequence of the change's key in earlier
    arrival batches, including the stored per-key maximum ``stored`` (a
    ``current_state``) when given.

    The within-feed part is computed on one row per ``(key, batch)``, so its
    cost does not grow with the rows of a hot key.
    """
    keys = list(spec.keys)
    if spec.arrival is not None:
        # One row per (key, batch): a hot key contributes only as many rows
        # as it has batches, so a plain per-key window is cheap here.
        per_batch = changes.groupBy(*keys, spec.arrival).agg(F.max(spec.seq()).alias("__bmax"))
        earlier = Window.partitionBy(*keys).orderBy(spec.arrival).rowsBetween(Window.unboundedPreceding, -1)
        prior = per_batch.select(*keys, spec.arrival, F.max("__bmax").over(earlier).alias("__prior"))
        out = changes.join(prior, on=[*keys, spec.arrival], how="left")
    else:
        out = changes.withColumn("__prior", F.lit(None).cast(changes.select(spec.seq()).schema[0].dataType))
    if stored is not None:
        s = stored.select(*keys, F.col(SEQ).alias("__stored"))
        out = out.join(s, on=keys, how="left").withColumn(
            "__prior", F.greatest(F.col("__prior"), F.col("__stored"))
        ).drop("__stored")
    return out


def accept_in_arrival_order(changes: DataFrame, spec: ChangeSpec, stored: DataFrame | None = None) -> DataFrame:
    """Changes whose sequence exceeds every earlier-arrived sequence of
    their key (the drop policy).  ``changes`` must be applicable."""
    out = with_prior_sequence(changes, spec, stored)
    return out.where(F.col("__prior").isNull() | (spec.seq() > F.col("__prior"))).select(*changes.columns)


def late_changes(changes: DataFrame, spec: ChangeSpec, stored: DataFrame | None = None) -> DataFrame:
    """Changes the drop policy discards, with ``__prior`` (the greatest
    earlier sequence of the key) kept for reporting."""
    out = with_prior_sequence(changes, spec, stored)
    return out.where(F.col("__prior").isNotNull() & (spec.seq() <= F.col("__prior"))).select(
        *changes.columns, "__prior"
    )


# ---------------------------------------------------------------------- type 2


def versions(ordered_changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type 2 versions of applicable changes taken in sequence order.

    Every non-delete change opens a version starting at its bound column and
    ending at the bound of the key's next change of any kind; a delete opens
    nothing and only closes.  Equal bounds give zero-length versions.
    """
    bound = spec.bound()
    nxt = next_in_sequence(ordered_changes, spec.keys, spec.sequence, bound, END)
    out = (
        nxt.where(~spec.is_delete())
        .withColumn(START, F.col(bound))
        .withColumn(CURRENT, F.col(END).isNull())
    )
    cols = [c for c in ordered_changes.columns if c not in spec.except_columns]
    return out.select(*cols, START, END, CURRENT)


def scd2_in_arrival_order(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type 2 history of a whole feed under the drop policy, batches taken
    in ``spec.arrival`` order."""
    return versions(accept_in_arrival_order(applicable_changes(changes, spec, per_arrival=True), spec), spec)


def scd2_spliced(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type 2 history of a whole feed with every change spliced into place."""
    return versions(applicable_changes(changes, spec), spec)


OPEN = "__open"


@dataclass
class Scd2Step:
    """Result of applying one batch to stored type 2 state (drop policy).

    ``state`` holds one row per key ever seen: its greatest sequence
    (``__seq``, deletes included) and its open version (``__open``, a struct
    of the version's columns, null when the key has none).  Closed versions
    never change again, so they are only ever appended.
    """

    closed: DataFrame  # versions closed for good in this batch (append to history)
    state: DataFrame  # the new per-key state (replaces the old one)
    accepted: DataFrame  # the batch's accepted changes
    new_versions: DataFrame  # versions opened by the batch's accepted changes
    first: DataFrame  # per touched key, the first accepted sequence of the batch

    def shared(self) -> list[DataFrame]:
        """Intermediate results read by both outputs."""
        return [self.accepted, self.new_versions, self.first]


def open_versions(state: DataFrame) -> DataFrame:
    """The open versions held in a type 2 key state."""
    return state.where(F.col(OPEN).isNotNull()).select(f"{OPEN}.*")


def scd2_apply_batch(state: DataFrame | None, batch: DataFrame, spec: ChangeSpec) -> Scd2Step:
    """Apply one batch of raw changes under the drop policy.

    Only keys touched by accepted changes are re-examined: their open version
    is closed at the first accepted change, and the batch's own versions are
    windowed in sequence order.
    """
    valid = applicable_changes(batch, spec, per_arrival=True)
    return scd2_apply_changes(state, valid, spec)


def scd2_apply_changes(state: DataFrame | None, valid: DataFrame, spec: ChangeSpec) -> Scd2Step:
    """``scd2_apply_batch`` for a batch that is already applicable."""
    keys = list(spec.keys)
    accepted = accept_in_arrival_order(valid, spec, state)
    new_versions = versions(accepted, spec)
    first = accepted.groupBy(*keys).agg(F.min(spec.seq()).alias("__first"))
    closed = new_versions.where(~F.col(CURRENT))
    if state is not None:
        just_closed = (
            open_versions(state)
            .join(first, on=keys, how="inner")
            .withColumn(END, F.col("__first").getField(spec.bound()))
            .withColumn(CURRENT, F.lit(False))
            .select(*new_versions.columns)
        )
        closed = just_closed.unionByName(closed)
    # The batch's contribution per key, built from batch-sized frames only.
    opened = new_versions.where(F.col(CURRENT)).select(
        *keys, F.struct(*[F.col(c) for c in new_versions.columns]).alias("__new_open")
    )
    delta = (
        valid.groupBy(*keys)
        .agg(F.max(spec.seq()).alias("__bseq"))
        .join(first.select(*keys, F.lit(True).alias("__touched")), on=keys, how="left")
        .join(opened, on=keys, how="left")
    )
    if state is None:
        new_state = delta.select(*keys, F.col("__bseq").alias(SEQ), F.col("__new_open").alias(OPEN))
    else:
        merged = state.join(delta, on=keys, how="full_outer")
        new_state = merged.select(
            *keys,
            F.greatest(F.col(SEQ), F.col("__bseq")).alias(SEQ),
            F.when(F.col("__touched").isNotNull(), F.col("__new_open")).otherwise(F.col(OPEN)).alias(OPEN),
        )
    return Scd2Step(closed=closed, state=new_state, accepted=accepted, new_versions=new_versions, first=first)


def scd2_splice_batch(
    history: DataFrame | None,
    logged_changes: DataFrame | None,
    batch: DataFrame,
    spec: ChangeSpec,
) -> tuple[DataFrame, DataFrame]:
    """Splice one batch into a stored history.

    ``logged_changes`` are the applicable changes seen before.  Returns
    ``(new_history, batch_changes_to_log)``.  Keys the batch does not touch
    keep their stored versions untouched; touched keys are re-windowed from
    their full change log.
    """
    valid = applicable_changes(batch, spec)
    keys = list(spec.keys)
    touched = valid.select(*keys).distinct()
    if logged_changes is None:
        relevant = valid
    else:
        relevant = collapse_copies(
            logged_changes.join(touched, on=keys, how="left_semi").select(*valid.columns).unionByName(valid), spec
        )
    rewindowed = versions(relevant, spec)
    if history is None:
        return rewindowed, valid
    kept = history.join(touched, on=keys, how="left_anti").select(*rewindowed.columns)
    return kept.unionByName(rewindowed), valid


# --------------------------------------------------------------- plain upserts


def upsert_latest(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Unconditional keyed upsert of one batch.

    The batch is reduced to one row per key (greatest ``order_by``), which
    then replaces the stored row or is inserted.  Stored values are never
    compared, so a later batch always wins, even with an older change.
    """
    winners = latest_per_key(batch, keys, order_by)
    if target is None:
        return winners
    kept = target.join(winners.select(*keys), on=list(keys), how="left_anti")
    return kept.select(*winners.columns).unionByName(winners)


def latest_by_arrival(df: DataFrame, keys: Sequence[str], arrival: str, order_by: Sequence[str]) -> DataFrame:
    """What ``upsert_latest`` leaves after every arrival batch of ``df`` was
    applied in ``arrival`` order: per key, the greatest row of its last batch."""
    return latest_per_key(df, keys, [arrival, *order_by])


__all__ = [
    "ChangeSpec",
    "split_rejected",
    "distinct_changes",
    "applicable_changes",
    "collapse_copies",
    "current_state",
    "merge_current_state",
    "current_view",
    "scd1",
    "with_prior_sequence",
    "accept_in_arrival_order",
    "late_changes",
    "versions",
    "scd2_in_arrival_order",
    "scd2_spliced",
    "Scd2Step",
    "scd2_apply_batch",
    "scd2_apply_changes",
    "open_versions",
    "scd2_splice_batch",
    "upsert_latest",
    "latest_by_arrival",
]
