"""Row-level changes of an upserted table, and totals kept from them.

Each load replaces whole rows by key.  Its changes are an ``insert`` per new
key, and an ``update_preimage`` (the row as it was) and ``update_postimage``
(the row replacing it) per known one.  Aggregates that can be subtracted follow
from these rows alone: images that come count, images that go count negatively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.operators.latest import latest_per_key

CHANGE, LOAD = "change_type", "change_load"
# Marks the images that the table holds once all changes of their batch are made.
STAYS = "__stays"
# Sums are kept as decimals, so that taking a value out leaves no rounding behind.
EXACT = "decimal(38,10)"


def row_changes(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str], load: str, order_by: Sequence[str]) -> DataFrame:
    """The changes that the loads in ``batch`` make to a table.

    ``stored`` holds the table's rows of the keys in ``batch``.  Within a load
    the greatest row by ``order_by`` counts, and loads apply in the order of the
    column ``load``.  Rows of a load that a stored row comes from, or an earlier
    one, have been applied before and change nothing.  Columns: ``change_load``,
    ``change_type``, ``__stays`` and those of ``batch``.  Rows are shuffled once, by key.
    """
    columns = batch.columns
    versions = batch.withColumn("__new", F.lit(True))
    if stored is not None:
        versions = versions.unionByName(stored.select(*columns).withColumn("__new", F.lit(False)))
    versions = latest_per_key(versions.repartition(*keys), [*keys, load, "__new"], order_by)
    by_key = Window.partitionBy(*keys)
    applied = F.max(F.when(~F.col("__new"), F.col(load))).over(by_key)
    versions = versions.withColumn("__applied", applied).where(~F.col("__new") | F.col("__applied").isNull() | (F.col(load) > F.col("__applied")))
    row = F.struct(*columns)
    versions = versions.select("__new", F.col(load).alias(LOAD), row.alias("__row"), F.lag(row).over(by_key.orderBy(load)).alias("__old"), F.lead(load).over(by_key.orderBy(load)).isNull().alias("__last"))

    def image(kind: str, column: str, stays: Column = F.col("__last")) -> Column:
        return F.struct(F.lit(kind).alias(CHANGE), stays.alias(STAYS), F.col(column).alias("image"))

    images = F.when(F.col("__old").isNull(), F.array(image("insert", "__row")))
    images = images.otherwise(F.array(image("update_preimage", "__old", F.lit(False)), image("update_postimage", "__row")))
    return versions.where("__new").select(LOAD, F.explode(images).alias("c")).select(LOAD, f"c.{CHANGE}", f"c.{STAYS}", "c.image.*")


def newest_images(changes: DataFrame) -> DataFrame:
    """The rows that the table holds, after one batch of ``changes``, for the keys in them."""
    return changes.where(STAYS).drop(CHANGE, LOAD, STAYS)


def adjusted_totals(stored: DataFrame | None, changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Row count, count of values and sum of ``value`` for the groups in
    ``changes``: the ``stored`` ones with arriving images added and leaving ones
    taken out.  A value that is no finite number counts as none."""
    sign = F.when(F.col(CHANGE) == "update_preimage", -1).otherwise(1)
    exact = F.col(value).try_cast(EXACT)
    delta = changes.select(*keys, sign.alias("n_rows"), F.when(exact.isNotNull(), sign).otherwise(0).alias("n_values"), (exact * sign).cast(EXACT).alias("total"))
    if stored is not None:
        delta = delta.unionByName(stored.select(*delta.columns))
    sums = [F.sum("n_rows").alias("n_rows"), F.sum("n_values").alias("n_values"), F.coalesce(F.sum("total"), F.lit(0)).cast(EXACT).alias("total")]
    return delta.groupBy(*keys).agg(*sums)
