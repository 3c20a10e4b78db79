"""One update of the whole declared set of tables.

Refreshes, in dependency order, every stored dataset of the sales domain:
the batch sales layers, the product dimensions (type 1, type 2 and the
spliced history), the store price dimension, the contact flags, the
regional fan-in and the fan-out copies.  Each dataset is published as a new
version in its own folder; the update then commits them *together* by
writing one manifest naming every dataset's version.  Readers resolve tables
through the newest manifest, so they see either the previous update or this
one in full, never a mix.  A failure part way leaves the previous manifest
in force.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast import storage
from tiercast.functions import email_is_valid
from tiercast.operators import cdc
from tiercast.plans import sales
from tiercast.plans.products import PRODUCTS, STORE_PRICES
from tiercast.sources.tables import read_table
from tiercast.streaming import flows

MANIFEST_DIR = "_manifests"


def _publish(df: DataFrame, target_dir: str, name: str, versions: dict[str, str]) -> DataFrame:
    table = f"{target_dir}/{name}"
    v = storage.publish(df, table)
    versions[name] = storage.version_path(table, v)
    return storage.read_version(df.sparkSession, table, v)


def update_all(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    fan_out_suffixes=None,
) -> dict[str, str]:
    """Refresh every dataset and commit them together; returns the manifest
    (dataset name -> folder of the committed version)."""
    suffixes = flows.parse_suffixes(fan_out_suffixes)  # rejected before anything is written
    versions: dict[str, str] = {}
    raw = read_table(spark, source_dir, "sales_raw")
    # Bronze, silver and gold sales layers.
    src = _publish(sales.bronze(raw), target_dir, "src_sales", versions)
    enr = _publish(sales.silver(src), target_dir, "enr_sales", versions)
    _publish(sales.gold(enr), target_dir, "cur_sales", versions)
    # Product dimensions from one change feed.
    changes = read_table(spark, source_dir, "product_changes")
    _publish(cdc.split_rejected(changes, PRODUCTS)[1], target_dir, "product_changes_rejected", versions)
    state = _publish(
        cdc.current_state(cdc.applicable_changes(changes, PRODUCTS), PRODUCTS), target_dir, "products_state", versions
    )
    _publish(cdc.current_view(state, PRODUCTS), target_dir, "products_scd1", versions)
    _publish(cdc.scd2_in_arrival_order(changes, PRODUCTS), target_dir, "products_scd2", versions)
    _publish(cdc.scd2_spliced(changes, PRODUCTS), target_dir, "products_history", versions)
    # Store prices.
    prices = read_table(spark, source_dir, "price_changes")
    _publish(cdc.scd1(prices, STORE_PRICES), target_dir, "store_prices", versions)
    # Contacts with their e-mail flag.
    contacts = read_table(spark, source_dir, "contacts")
    _publish(contacts.withColumn("email_valid", email_is_valid("email")), target_dir, "contacts_flagged", versions)
    # Regional fan-in: union all, columns matched by name.
    north = read_table(spark, source_dir, "sales_north")
    south = read_table(spark, source_dir, "sales_south")
    order = flows.merged_columns([north.columns, south.columns])
    total = north.unionByName(south, allowMissingColumns=True).select(*order)
    _publish(total, target_dir, "total_sales", versions)
    # Fan-out copies of the raw sales.
    for suffix in suffixes:
        _publish(raw, target_dir, f"table_{suffix}", versions)
    manifests = f"{target_dir}/{MANIFEST_DIR}"
    taken = [int(n.split("=")[1].split(".")[0]) for n in storage.list_children(spark, manifests) if n.startswith("m=")]
    n = (max(taken) + 1) if taken else 1
    storage.write_marker(spark, f"{manifests}/m={n:08d}.json", json.dumps(versions, sort_keys=True))
    return versions


def committed(spark: SparkSession, target_dir: str) -> dict[str, str]:
    """The newest committed manifest (empty before the first update)."""
    names = sorted(n for n in storage.list_children(spark, f"{target_dir}/{MANIFEST_DIR}") if n.startswith("m="))
    if not names:
        return {}
    return json.loads(storage.read_marker(spark, f"{target_dir}/{MANIFEST_DIR}/{names[-1]}"))


def read_dataset(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """A dataset as of the newest committed update."""
    return spark.read.parquet(committed(spark, target_dir)[name])


def update_summary(spark: SparkSession, target_dir: str) -> DataFrame:
    """One row per committed dataset: its name and row count."""
    frames = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
        for name, path in sorted(committed(spark, target_dir).items())
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_datasets_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run one full update in a fresh folder and summarise what it committed."""
    from tiercast.plans.common import run_dir

    target = run_dir(spark, "all_datasets_update")
    update_all(spark, source_dir, target, '["east", "west"]')
    return update_summary(spark, target)
