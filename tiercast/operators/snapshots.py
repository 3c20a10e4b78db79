"""Type 2 history from full snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def history_from_snapshots(snapshots: DataFrame, instants: DataFrame, keys: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Versions of each key, as far as snapshots show them.

    ``snapshots`` has one row for each key present at ``snapshot_at``;
    ``instants`` lists every ``snapshot_at``, those without any rows too.  A
    version starts where its key was not in the snapshot before, or had other
    ``attributes`` (null equals null), and ends at the next snapshot where
    that is so or the key is missing.  ``__end_at`` is null while it is open.
    """
    keys, attributes = list(keys), list(attributes)
    # One row for each snapshot ever taken, so a single ordered list is small.
    in_order = Window.orderBy("snapshot_at")
    calendar = instants.select("snapshot_at").distinct().select(
        "snapshot_at",
        F.lag("snapshot_at").over(in_order).alias("__before"),
        F.lead("snapshot_at").over(in_order).alias("__after"),
    )
    by_key = Window.partitionBy(*keys).orderBy("snapshot_at")
    state = F.struct(*attributes)
    same = F.lag("snapshot_at").over(by_key).eqNullSafe(F.col("__before")) & F.lag(state).over(by_key).eqNullSafe(state)
    starts = snapshots.join(calendar, "snapshot_at").withColumn("__starts", F.when(F.col("__before").isNotNull() & same, 0).otherwise(1))
    runs = starts.withColumn("__version", F.sum("__starts").over(by_key))
    versions = runs.groupBy(*keys, "__version").agg(
        F.min_by(state, "snapshot_at").alias("__state"),
        F.min("snapshot_at").alias("__start_at"),
        F.max_by(F.struct("__after"), "snapshot_at").getField("__after").alias("__end_at"),
    )
    return versions.select(*keys, "__state.*", "__start_at", "__end_at", F.col("__end_at").isNull().alias("__is_current"))
