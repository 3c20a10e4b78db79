"""Product and store-price dimensions from their change feeds.

Product changes are keyed by ``product_id`` and sequenced by ``(updated_at,
change_id)``; a row with ``op = 'delete'`` removes the product.  Store prices
are keyed by ``(product_id, store_id)`` and sequenced by ``(version,
change_id)``; ``change_kind = 'remove'`` withdraws the price.  The sequence
column itself (``updated_at`` / ``version``) is left out of the published
tables, and rows with a null key or sequence value are set aside in a
``*_rejected`` table instead of being applied.

The whole-feed builds here give the same tables as applying the feed load by
load (see ``tiercast.streaming.cdc``), because every operator is defined in
terms of arrival order, not of how loads were grouped into runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions import parse_strict_date
from tiercast.operators import cdc
from tiercast.operators.audit import history_violations, twin_differences
from tiercast.operators.sequence import last_at_or_before
from tiercast.plans.common import run_dir, store
from tiercast.sources.tables import read_table

PRODUCTS = cdc.ChangeSpec(
    keys=("product_id",),
    sequence=("updated_at", "change_id"),
    delete_when="op = 'delete'",
    except_columns=("updated_at",),
    arrival="load_no",
    identity=("change_id",),
)

STORE_PRICES = cdc.ChangeSpec(
    keys=("product_id", "store_id"),
    sequence=("version", "change_id"),
    delete_when="change_kind = 'remove'",
    except_columns=("version",),
    arrival="load_no",
    identity=("change_id",),
)


def _feed(spark: SparkSession, source_dir: str, name: str, spec: cdc.ChangeSpec, target_dir: str | None):
    changes = read_table(spark, source_dir, name)
    if target_dir is not None:
        store(cdc.split_rejected(changes, spec)[1], target_dir, f"{name}_rejected")
    return changes


def build_current(spark, source_dir, name, spec, target_dir) -> DataFrame:
    """Store the type 1 state (tombstones included) and return its view."""
    changes = _feed(spark, source_dir, name, spec, target_dir)
    state = cdc.current_state(cdc.applicable_changes(changes, spec), spec)
    stored = store(state, target_dir, f"{name}_current_state")
    return cdc.current_view(stored, spec)


def product_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state per product: the highest sequence wins, deleted
    products are absent."""
    return build_current(spark, source_dir, "product_changes", PRODUCTS, run_dir(spark, "product_scd1"))


def price_scd1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current shelf price per product and store."""
    return build_current(spark, source_dir, "price_changes", STORE_PRICES, run_dir(spark, "price_scd1"))


def build_history(spark, source_dir, name, spec, target_dir, splice: bool) -> DataFrame:
    changes = _feed(spark, source_dir, name, spec, target_dir)
    history = cdc.scd2_spliced(changes, spec) if splice else cdc.scd2_in_arrival_order(changes, spec)
    return store(history, target_dir, f"{name}_history")


def product_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product history, discarding changes that arrive behind their key."""
    return build_history(spark, source_dir, "product_changes", PRODUCTS, run_dir(spark, "product_scd2"), False)


def product_scd2_spliced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product history with late changes spliced into place."""
    return build_history(spark, source_dir, "product_changes", PRODUCTS, run_dir(spark, "product_scd2_splice"), True)


def price_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store price history with version-number bounds (drop policy)."""
    return build_history(spark, source_dir, "price_changes", STORE_PRICES, run_dir(spark, "price_scd2"), False)


def product_late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes the drop policy discards, with the load they arrived in and
    the ``updated_at`` of the greatest earlier sequence of their product."""
    changes = cdc.applicable_changes(read_table(spark, source_dir, "product_changes"), PRODUCTS, per_arrival=True)
    late = cdc.late_changes(changes, PRODUCTS)
    return late.select(
        "change_id",
        "load_no",
        "product_id",
        "updated_at",
        F.col("__prior").getField("updated_at").alias("max_prior_updated_at"),
    )


def price_late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store price changes the drop policy discards, with the load they
    arrived in and the version of the greatest earlier sequence of their
    (product, store) key."""
    changes = cdc.applicable_changes(read_table(spark, source_dir, "price_changes"), STORE_PRICES, per_arrival=True)
    late = cdc.late_changes(changes, STORE_PRICES)
    return late.select(
        "change_id",
        "load_no",
        "product_id",
        "store_id",
        "version",
        F.col("__prior").getField("version").alias("max_prior_version"),
    )


def history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 invariant violations of the product history (empty when the
    history is sound)."""
    history = cdc.scd2_in_arrival_order(read_table(spark, source_dir, "product_changes"), PRODUCTS)
    return history_violations(history, ["product_id"])


def twin_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys where the type 1 table and the open rows of the spliced history
    disagree (empty when both are built from the same feed)."""
    changes = read_table(spark, source_dir, "product_changes")
    return twin_differences(cdc.scd1(changes, PRODUCTS), cdc.scd2_spliced(changes, PRODUCTS), ["product_id"])


def sales_with_current_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with its product's current name, category and price."""
    # Only the columns the result needs enter the fold, so the scan is pruned.
    feed = read_table(
        spark, source_dir, "product_changes",
        ["change_id", "product_id", "updated_at", "op", "product_name", "category", "price", "load_no"],
    )
    current = cdc.scd1(feed, PRODUCTS).select(
        "product_id", "product_name", "category", F.col("price").alias("current_price")
    )
    sales = read_table(spark, source_dir, "sales_raw", ["sale_id", "product_id", "revenue"])
    return sales.join(current, on="product_id", how="left").select(
        "sale_id", "product_id", "revenue", "product_name", "category", "current_price"
    )


def sales_with_store_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with the current shelf price of its product in its store."""
    feed = read_table(
        spark, source_dir, "price_changes",
        ["change_id", "product_id", "store_id", "version", "change_kind", "price", "currency", "load_no"],
    )
    current = cdc.scd1(feed, STORE_PRICES).select(
        "product_id", "store_id", F.col("price").alias("shelf_price"), F.col("currency").alias("price_currency")
    )
    sales = read_table(spark, source_dir, "sales_raw", ["sale_id", "product_id", "store_id", "revenue"])
    return sales.join(current, on=["product_id", "store_id"], how="left").select(
        "sale_id", "product_id", "store_id", "revenue", "shelf_price", "price_currency"
    )


def with_product_at(rows: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``product``: ``updated_at`` and ``columns`` of the product's state
    at the start of the day ``date``.

    That is its newest change by then, whenever it arrived; null if there is
    none, if it is a delete, and for rows without a product or a date.  The
    look-up runs once for each product and day, not for each row.
    """
    known, _ = cdc.split_rejected(changes, PRODUCTS)
    known = known.withColumn("__gone", PRODUCTS.is_delete())
    days = rows.select("product_id", "date").dropna().distinct().withColumn("__at", F.col("date").cast("timestamp_ntz"))
    found = last_at_or_before(
        days,
        known,
        ["product_id"],
        probe_time="__at",
        version_time="updated_at",
        version_value=F.struct("__gone", F.struct("updated_at", *columns).alias("state")),
        output="__newest",
        version_tiebreak=F.col("change_id"),
        spread_unit="month",
    )
    product = F.when(~F.col("__newest.__gone"), F.col("__newest.state"))
    return rows.join(found.select("product_id", "date", product.alias("product")), ["product_id", "date"], "left")


def with_product_on_arrival(rows: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``product``: ``columns`` of the product's state as it was known when
    the row's load arrived.

    That is the change with the greatest sequence among those that came with
    this ``load_no`` or an earlier one; null if there is none, if it is a
    delete, and for rows without a product.
    """
    known, _ = cdc.split_rejected(changes, PRODUCTS)
    newest = F.struct(*PRODUCTS.sequence, PRODUCTS.is_delete().alias("gone"), F.struct(*columns).alias("state"))
    # One row at most for each product and load, so that no product's list is long.
    by_load = known.groupBy("product_id", "load_no").agg(F.max_by(newest, PRODUCTS.seq()).alias("newest"))
    asked = rows.select("product_id", "load_no").dropna().distinct().withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("product_id").orderBy("load_no")
    both = by_load.join(asked, ["product_id", "load_no"], "full_outer").withColumn("newest", F.max("newest").over(so_far))
    product = F.when(~F.col("newest.gone"), F.col("newest.state"))
    return rows.join(both.where("asked").select("product_id", "load_no", product.alias("product")), ["product_id", "load_no"], "left")


def sales_at_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dated sale with the product version valid at the start of the
    sale day."""
    changes = read_table(spark, source_dir, "product_changes", ["change_id", "product_id", "updated_at", "op", "product_name", "price"])
    sales = read_table(spark, source_dir, "sales_raw", ["sale_id", "product_id", "date"]).withColumn("date", parse_strict_date("date"))
    dated = sales.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
    return with_product_at(dated, changes, ["product_name", "price"]).select(
        "sale_id",
        "product_id",
        "date",
        F.col("product.updated_at").alias("version_start"),
        "product.product_name",
        F.col("product.price").alias("list_price"),
    )


def _instant(t: dt.datetime) -> Column:
    """``t`` as it reads, whatever the time zones of the session and machine."""
    return F.to_timestamp_ntz(F.lit(t.isoformat(sep=" ")))


SNAPSHOT_INSTANT = dt.datetime(2024, 1, 1)


def product_snapshot_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = SNAPSHOT_INSTANT) -> DataFrame:
    """Each product's version valid at ``as_of``: its newest change by then,
    unless that is a delete."""
    columns = ["change_id", "product_id", "updated_at", "op", "product_name", "category", "price", "status"]
    by_then = read_table(spark, source_dir, "product_changes", columns).where(F.col("updated_at") <= _instant(as_of))
    state = cdc.current_state(cdc.split_rejected(by_then, PRODUCTS)[0], PRODUCTS)
    return state.where(~F.col(cdc.DELETED)).select(
        "product_id", "change_id", "product_name", "category", "price", "status", F.col("updated_at").alias("__start_at")
    )


def price_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 invariant violations of the store price history (drop policy,
    version-number bounds); empty when the history is sound."""
    history = cdc.scd2_in_arrival_order(read_table(spark, source_dir, "price_changes"), STORE_PRICES)
    return history_violations(history, ["product_id", "store_id"])


PRICE_LIST_INSTANT = dt.datetime(2024, 1, 1)


def store_prices_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = PRICE_LIST_INSTANT) -> DataFrame:
    """Shelf price of every product and store as it stood at ``as_of``: the
    price changes effective by then, folded into current state.

    The instant filter is pushed into the Parquet scan, and the fold is a
    partial aggregate per key.
    """
    effective = read_table(spark, source_dir, "price_changes").where(
        F.col("effective_at") <= _instant(as_of)
    )
    return cdc.scd1(effective, STORE_PRICES).select(
        "product_id", "store_id", "change_id", "price", "currency", "effective_at"
    )
