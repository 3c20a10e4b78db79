"""Incremental maintenance of aggregate views.

An aggregate view over an append-only source is kept as *partials* per
group - sum, count of non-null values, minimum, maximum and row count - that
can be combined associatively.  A refresh aggregates only the new rows and
folds them into the stored partials; averages are derived at the end, so
they stay exact.  Grouping keys may be null (a null key is a group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTIALS = ("__sum", "__n", "__min", "__max", "__rows")


def partials(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Partial aggregates of ``value`` per group of ``keys``."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias("__sum"),
        F.count(value).alias("__n"),
        F.min(value).alias("__min"),
        F.max(value).alias("__max"),
        F.count(F.lit(1)).alias("__rows"),
    )


def fold(stored: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine stored partials with the partials of new rows."""
    if stored is None:
        return delta
    both = stored.select(*keys, *PARTIALS).unionByName(delta.select(*keys, *PARTIALS))
    return both.groupBy(*keys).agg(
        F.sum("__sum").alias("__sum"),
        F.sum("__n").alias("__n"),
        F.min("__min").alias("__min"),
        F.max("__max").alias("__max"),
        F.sum("__rows").alias("__rows"),
    )


def finish(p: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Public columns: total, count of values, average, minimum, maximum
    (the value columns are null for a group without values) and rows."""
    n = F.col("__n")
    return p.select(
        *keys,
        F.when(n > 0, F.col("__sum")).alias("total"),
        n.cast("bigint").alias("n_values"),
        F.when(n > 0, F.col("__sum") / n).alias("average"),
        F.when(n > 0, F.col("__min")).alias("minimum"),
        F.when(n > 0, F.col("__max")).alias("maximum"),
        F.col("__rows").cast("bigint").alias("n_rows"),
    )
