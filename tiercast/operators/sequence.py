"""Ordered look-ups within a key that stay balanced when one key is hot.

Spark evaluates a window partitioned by a key in a single task per key, so a
key holding a third of all rows would put a third of the data through one
sort.  The helpers here split every key into *spread buckets* - ranges of the
ordering column such as one hour of timestamps - and work in two levels:

1. the window runs per ``(key, bucket)``, which spreads a hot key over as many
   tasks as it has buckets;
2. a tiny per-``(key, bucket)`` summary, windowed per key, carries what a
   bucket needs from its neighbours; it is joined back on ``(key, bucket)``.

The bucket must be non-decreasing in the ordering (``date_trunc`` of the
leading timestamp, or an integer division of the leading number).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "__spread"


def default_spread(df: DataFrame, column: str) -> Column:
    """An ordering-compatible bucket for ``column``: the hour of a
    timestamp, the day of a date, or blocks of 4096 for integers."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_trunc("hour", c)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.floor(c.cast("long") / F.lit(4096))
    return F.lit(0)


def _spread(df: DataFrame, order_by: Sequence[str], spread: Column | None) -> DataFrame:
    return df.withColumn(_BUCKET, spread if spread is not None else default_spread(df, order_by[0]))


def next_in_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output: str,
    spread: Column | None = None,
) -> DataFrame:
    """Add ``output``: ``value`` of the following row of the same key in
    ``order_by`` order, null on the key's last row.  ``order_by`` must be
    non-null and should be unique within a key."""
    keys, order_by = list(keys), list(order_by)
    base = _spread(df, order_by, spread)
    order = [F.col(c) for c in order_by]
    local = base.withColumn(
        "__next_local",
        F.lead(F.struct(F.col(value).alias("v"))).over(Window.partitionBy(*keys, _BUCKET).orderBy(*order)),
    )
    # Taken from the windowed rows, which are already partitioned by
    # (key, bucket), so this summary adds no shuffle of the rows.
    firsts = local.groupBy(*keys, _BUCKET).agg(
        F.min_by(F.struct(F.col(value).alias("v")), F.struct(*order)).alias("__first")
    )
    following = firsts.select(
        *keys,
        _BUCKET,
        F.lead("__first").over(Window.partitionBy(*keys).orderBy(_BUCKET)).alias("__next_bucket"),
    )
    joined = local.join(following, on=[*keys, _BUCKET], how="left")
    return joined.withColumn(
        output, F.coalesce(F.col("__next_local"), F.col("__next_bucket")).getField("v")
    ).drop(_BUCKET, "__next_local", "__next_bucket")


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output: str,
    spread: Column | None = None,
) -> DataFrame:
    """Add ``output``: the greatest ``value`` over the rows of the same key
    that come strictly before this row in ``order_by`` order (null if none).
    ``value`` may be any orderable expression, for example a struct."""
    keys, order_by = list(keys), list(order_by)
    base = _spread(df, order_by, spread).withColumn("__val", value)
    order = [F.col(c) for c in order_by]
    w_local = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("__max_local", F.max("__val").over(w_local))
    per_bucket = local.groupBy(*keys, _BUCKET).agg(F.max("__val").alias("__bmax"))
    w_buckets = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.select(*keys, _BUCKET, F.max("__bmax").over(w_buckets).alias("__max_earlier"))
    joined = local.join(earlier, on=[*keys, _BUCKET], how="left")
    return joined.withColumn(output, F.greatest("__max_local", "__max_earlier")).drop(
        _BUCKET, "__val", "__max_local", "__max_earlier"
    )


def last_at_or_before(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    version_time: str,
    version_value: Column,
    output: str,
    version_tiebreak: Column | None = None,
    spread_unit: str = "hour",
) -> DataFrame:
    """As-of look-up: for each probe row, ``version_value`` of the latest
    version of the same key whose ``version_time`` is at or before the
    probe's ``probe_time`` (null if none).

    Probes and versions are unioned and ordered per ``(key, bucket)``;
    versions sort before probes at equal times, and ``version_tiebreak``
    orders versions that start at the same time (the greatest wins).  The
    last version of every earlier bucket comes from a small summary, so no
    pairs of probes and versions are ever formed.
    """
    keys = list(keys)
    tiebreak = version_tiebreak if version_tiebreak is not None else F.lit(0)

    def bucket(c: Column) -> Column:
        return F.date_trunc(spread_unit, c)

    v = versions.select(
        *keys,
        F.col(version_time).alias("__t"),
        F.lit(0).alias("__kind"),
        F.struct(tiebreak.alias("k")).alias("__tb"),
        version_value.alias("__val"),
    ).withColumn(_BUCKET, bucket(F.col("__t")))
    probe_cols = [c for c in probes.columns]
    val_type = v.schema["__val"].dataType
    tb_type = v.schema["__tb"].dataType
    p = probes.select(
        *keys,
        F.col(probe_time).alias("__t"),
        F.lit(1).alias("__kind"),
        F.lit(None).cast(tb_type).alias("__tb"),
        F.lit(None).cast(val_type).alias("__val"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("__probe"),
    ).withColumn(_BUCKET, bucket(F.col("__t")))
    both = v.withColumn("__probe", F.lit(None).cast(p.schema["__probe"].dataType)).unionByName(p)
    w = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy("__t", "__kind", "__tb")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local = both.withColumn("__local", F.last("__val", ignorenulls=True).over(w)).where(
        F.col("__kind") == 1
    )
    last_per_bucket = v.groupBy(*keys, _BUCKET).agg(
        F.max_by(F.struct(F.col("__val").alias("x")), F.struct("__t", "__tb")).alias("__bl")
    )
    # Buckets holding only probes need a row too, so they can pick up the
    # last version of the buckets before them.
    probe_buckets = p.select(*keys, _BUCKET).distinct().withColumn(
        "__bl", F.lit(None).cast(last_per_bucket.schema["__bl"].dataType)
    )
    summary = last_per_bucket.unionByName(probe_buckets).groupBy(*keys, _BUCKET).agg(F.max("__bl").alias("__bl"))
    w_b = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    earlier = summary.select(*keys, _BUCKET, F.last("__bl", ignorenulls=True).over(w_b).alias("__earlier"))
    return local.join(earlier, on=[*keys, _BUCKET], how="left").select(
        *[F.col("__probe").getField(c).alias(c) for c in probe_cols],
        F.when(F.col("__local").isNotNull(), F.col("__local"))
        .otherwise(F.col("__earlier").getField("x"))
        .alias(output),
    )
