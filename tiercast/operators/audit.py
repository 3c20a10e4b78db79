"""Checks of stored dimensions.

``history_violations`` reports every key of a type 2 history that breaks an
invariant; ``twin_differences`` compares a type 1 table with the open rows of
the matching type 2 history.  Both return one row per problem, so a healthy
table gives an empty result.  Everything is an aggregate or a join on the
key, except the overlap test, which orders versions per key through the
bucketed helper so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.operators.sequence import max_before

START, END, CURRENT = "__start_at", "__end_at", "__is_current"

CHECKS = ("multiple_open", "start_after_end", "overlap", "current_flag")


def history_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One ``(key..., check)`` row per key and failed check.

    multiple_open    more than one version with a null end
    start_after_end  a version starting after it ends
    overlap          two versions of positive length whose [start, end)
                     intervals intersect (a null end is unbounded)
    current_flag     ``__is_current`` differs from ``__end_at IS NULL``
    """
    keys = list(keys)
    per_key = history.groupBy(*keys).agg(
        (F.count_if(F.col(END).isNull()) > 1).alias("multiple_open"),
        F.coalesce(F.max(F.col(START) > F.col(END)), F.lit(False)).alias("start_after_end"),
        F.max(~F.col(CURRENT).eqNullSafe(F.col(END).isNull())).alias("current_flag"),
    )
    positive = history.where(F.col(END).isNull() | (F.col(START) < F.col(END))).select(*keys, START, END)
    # Order versions by start, and by end (open last) among equal starts; a
    # version overlaps an earlier one when it starts before the greatest end
    # seen so far.
    ordered = positive.withColumn("__end_key", F.struct(F.col(END).isNull().alias("open"), F.col(END).alias("end")))
    with_prev = max_before(ordered, keys, [START, "__end_key"], F.col("__end_key"), "__prev_end")
    overlaps = (
        with_prev.where(
            F.col("__prev_end").isNotNull()
            & (F.col("__prev_end").getField("open") | (F.col(START) < F.col("__prev_end").getField("end")))
        )
        .select(*keys)
        .distinct()
        .withColumn("check", F.lit("overlap"))
    )
    flags = per_key.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.when(F.col(name), F.lit(name))
                    for name in ("multiple_open", "start_after_end", "current_flag")
                ]
            )
        ).alias("check"),
    ).where(F.col("check").isNotNull())
    return flags.unionByName(overlaps)


def twin_differences(
    current: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (START, END, CURRENT),
) -> DataFrame:
    """One ``(key..., issue)`` row per key where the type 1 table and the
    open type 2 rows disagree: 'only_current', 'only_history' or
    'values_differ'.  Columns compare null-safely, lists and structs by
    value."""
    keys = list(keys)
    open_rows = history.where(F.col(CURRENT)).drop(*ignore)
    compared = [c for c in current.columns if c not in keys and c in open_rows.columns]
    a = current.select(*keys, F.struct(*compared).alias("__a"), F.lit(True).alias("__in_a"))
    b = open_rows.select(*keys, F.struct(*compared).alias("__b"), F.lit(True).alias("__in_b"))
    joined = a.join(b, on=keys, how="full_outer")
    issue = (
        F.when(F.col("__in_b").isNull(), F.lit("only_current"))
        .when(F.col("__in_a").isNull(), F.lit("only_history"))
        .when(~F.col("__a").eqNullSafe(F.col("__b")), F.lit("values_differ"))
    )
    return joined.select(*keys, issue.alias("issue")).where(F.col("issue").isNotNull()).distinct()
