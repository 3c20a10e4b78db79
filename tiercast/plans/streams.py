"""Streaming jobs over landing zones.

Every job takes the landing folder of its source (see
``tiercast.sources.tables.stream_landing``), a target folder for what it
stores and a checkpoint folder, runs until it has caught up with what has
landed, and returns its stored result.  Running a job again later processes
only what landed in between; a run with nothing new writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast import storage
from tiercast.functions import marked_up, parse_strict_date, strict_date_sql
from tiercast.operators import cdc, refresh
from tiercast.operators.latest import latest_per_key
from tiercast.operators.quality import Rule
from tiercast.plans import sales
from tiercast.plans.products import PRODUCTS, with_product_on_arrival
from tiercast.sources import json_lines
from tiercast.sources.tables import stream_landing
from tiercast.streaming import aggregates, flows, ingest, quality
from tiercast.streaming import cdc as cdc_stream
from tiercast.streaming.runner import finish, run_batches
from tiercast.streaming.sinks import BatchLog, KeyedLog


def _append(stream: DataFrame, path: str, checkpoint: str, name: str) -> None:
    finish(
        stream.writeStream.format("parquet")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )


def _stream_of_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A file-sink output read as a stream (only committed batches)."""
    return spark.readStream.schema(schema).parquet(path)


# --------------------------------------------------------------- sales layers


def run_sales_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    target_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    view_name: str = "src_sales_stream",
) -> DataFrame:
    """Streaming sales layers.

    Bronze is the unstored view ``view_name`` (dates parsed); silver
    ``enr_sales_stream`` stores every row once with revenue marked up; gold
    ``cur_sales_stream`` keeps running totals per date with no watermark.
    Returns the stored gold table.
    """
    sales.bronze(stream_landing(spark, landing_dir, schema, files_per_trigger)).createOrReplaceTempView(view_name)
    enr = sales.silver(spark.readStream.table(view_name))
    enr_dir = f"{target_dir}/enr_sales_stream"
    _append(enr, enr_dir, f"{checkpoint_dir}/enr_sales_stream", f"enr_{view_name}")
    aggregates.run_running_aggregate(
        _stream_of_sink(spark, enr_dir, enr.schema),
        ["date"],
        [F.sum("revenue").alias("total_revenue")],
        f"{target_dir}/cur_sales_stream",
        f"{checkpoint_dir}/cur_sales_stream",
        name=f"cur_{view_name}",
    )
    return aggregates.read_running_aggregate(spark, f"{target_dir}/cur_sales_stream", ["date"])


_LIVE = "_LIVE_GENERATION="
_GENERATION = "gen="


def _numbers(spark: SparkSession, root: str, prefix: str) -> list[int]:
    return [int(n[len(prefix) :]) for n in storage.list_children(spark, root) if n.startswith(prefix)]


def live_generation(spark: SparkSession, root: str) -> int | None:
    """The generation that readers use: the greatest that was made live."""
    return max(_numbers(spark, root, _LIVE), default=None)


def update_sales_stream(spark, landing_dir, schema, root, files_per_trigger=None) -> DataFrame:
    """Incremental update of the live generation of the streaming layers."""
    g = live_generation(spark, root)
    if g is None:
        return full_refresh_sales_stream(spark, landing_dir, schema, root, files_per_trigger)
    gen = f"{root}/gen={g}"
    return run_sales_stream(spark, landing_dir, schema, gen, f"{gen}/_checkpoints", files_per_trigger)


def full_refresh_sales_stream(spark, landing_dir, schema, root, files_per_trigger=None) -> DataFrame:
    """Discard stream state and outputs and reprocess the whole source.

    The rebuild runs in a generation folder that no run has used before, so
    nothing that a failed refresh left behind is read.  Once it has caught up,
    creating one empty marker switches readers to it: they see the old or the
    new tables, never a mix.  Earlier generations are no longer read and can be
    removed by the warehouse's retention.
    """
    g = max(_numbers(spark, root, _GENERATION), default=-1) + 1
    gen = f"{root}/gen={g}"
    result = run_sales_stream(spark, landing_dir, schema, gen, f"{gen}/_checkpoints", files_per_trigger)
    storage.write_marker(spark, f"{root}/{_LIVE}{g}")
    return result


def read_live_gold(spark: SparkSession, root: str) -> DataFrame | None:
    g = live_generation(spark, root)
    return None if g is None else aggregates.read_running_aggregate(spark, f"{root}/gen={g}/cur_sales_stream", ["date"])


def store_running_totals(spark, landing_dir, schema, target_dir, checkpoint_dir, files_per_trigger=None) -> DataFrame:
    """Running marked-up totals and row counts per store and sale day."""
    rows = sales.bronze(stream_landing(spark, landing_dir, schema, files_per_trigger)).where(
        F.col("store_id").isNotNull()
    )
    aggregates.run_running_aggregate(
        rows,
        ["store_id", "date"],
        [F.sum(marked_up("revenue")).alias("total_revenue"), F.count(F.lit(1)).alias("n_rows")],
        target_dir,
        checkpoint_dir,
        name="store_running_totals",
    )
    return aggregates.read_running_aggregate(spark, target_dir, ["store_id", "date"])


def bronze_append(spark, landing_dir, schema, target_dir, checkpoint_dir, files_per_trigger=None) -> DataFrame:
    """Append every landed row once to a stored bronze table."""
    _append(stream_landing(spark, landing_dir, schema, files_per_trigger), target_dir, checkpoint_dir, "bronze_append")
    return spark.read.parquet(target_dir)


# -------------------------------------------------------------------- fan-in


def regional_fan_in(spark, north_landing, north_schema, south_landing, south_schema, target_dir, checkpoint_root):
    """Create ``total_sales`` and run the north and south append flows
    concurrently; returns the union of all flows."""
    if not storage.exists(spark, target_dir):
        fields = {f.name: f for f in [*south_schema.fields, *north_schema.fields]}
        order = flows.merged_columns([north_schema.names, south_schema.names])
        flows.create_target(spark, target_dir, "All regional sales", schema=StructType([fields[c] for c in order]))
    flows.run_flows(
        {
            "north": stream_landing(spark, north_landing, north_schema),
            "south": stream_landing(spark, south_landing, south_schema),
        },
        target_dir,
        checkpoint_root,
    )
    return flows.read_target(spark, target_dir)


def add_flow(spark, landing_dir, schema, target_dir, checkpoint_root, flow: str, columns: Sequence[str] | None = None):
    """Add one more append flow to an existing fan-in target, optionally
    declaring the widened target's column order."""
    if columns is not None:
        flows.create_target(spark, target_dir, columns=columns)
    flows.append_flow(stream_landing(spark, landing_dir, schema), target_dir, flow, checkpoint_root)
    return flows.read_target(spark, target_dir)


TABLES_LIST_SETTING = "tables_list"


def suffix_fan_out(spark, landing_dir, schema, root, checkpoint_root, tables_list=None) -> DataFrame:
    """One full copy of the stream per configured suffix.

    ``tables_list`` defaults to the session setting ``tables_list`` and then
    to ``['default']``; bad lists fail before anything is written."""
    if tables_list is None:
        tables_list = spark.conf.get(TABLES_LIST_SETTING, None)
    suffixes = flows.parse_suffixes(tables_list)
    tables = flows.fan_out(stream_landing(spark, landing_dir, schema), suffixes, root, checkpoint_root)
    return flows.read_fan_out(spark, tables)


# ---------------------------------------------------------------- dimensions


def product_twin_dimensions(
    spark, landing_dir, schema, target_dir, checkpoint_root, files_per_trigger=None, view_name="products_source"
):
    """One source view feeding ``products_scd1`` and ``products_scd2``,
    each through its own checkpointed flow; returns the type 2 history.
    Rows with a null key or sequence are set aside once, by the type 1 flow,
    in ``products_scd1/rejected``."""
    stream_landing(spark, landing_dir, schema, files_per_trigger).createOrReplaceTempView(view_name)
    scd1_dir, scd2_dir = f"{target_dir}/products_scd1", f"{target_dir}/products_scd2"
    # The two flows run one after the other: each is independent (own
    # checkpoint, own target), and sequential runs keep the per-batch plans
    # of one flow from competing with the other's on the same driver.
    run_batches(
        spark.readStream.table(view_name),
        f"{view_name}_scd1",
        f"{checkpoint_root}/products_scd1",
        cdc_stream.scd1_handler(PRODUCTS, scd1_dir),
    )
    run_batches(
        spark.readStream.table(view_name),
        f"{view_name}_scd2",
        f"{checkpoint_root}/products_scd2",
        cdc_stream.scd2_handler(PRODUCTS, scd2_dir, set_aside=False),
    )
    return cdc_stream.read_scd2(spark, scd2_dir, PRODUCTS)


def read_twin_current(spark, target_dir) -> DataFrame | None:
    return cdc_stream.read_scd1(spark, f"{target_dir}/products_scd1", PRODUCTS)


def product_history_spliced_stream(spark, landing_dir, schema, target_dir, checkpoint_dir, files_per_trigger=None):
    """Spliced product history maintained batch by batch."""
    run_batches(
        stream_landing(spark, landing_dir, schema, files_per_trigger),
        "product_history_spliced",
        checkpoint_dir,
        cdc_stream.splice_handler(PRODUCTS, target_dir),
    )
    return cdc_stream.read_spliced(spark, target_dir, PRODUCTS)


def microbatch_merge(
    spark, landing_dir, schema, keys, order_by, target_dir, checkpoint_dir, files_per_trigger=None, load="load_no"
):
    """Merge loads into the target in the order of the column ``load``: of each
    load a key's greatest row replaces the stored one, whatever it holds.  How
    many files a load has, and how many loads a micro-batch, makes no
    difference."""
    run_batches(
        stream_landing(spark, landing_dir, schema, files_per_trigger),
        f"merge_{'_'.join(keys)}",
        checkpoint_dir,
        cdc_stream.merge_handler(keys, order_by, target_dir, load),
    )
    return cdc_stream.read_merged(spark, target_dir, keys)


PRODUCT_STATE = ["change_id", "product_id", "updated_at", "op", "product_name", "category", "price", "load_no"]


def enrich_sales_on_arrival(spark, landing_dir, schema, changes: DataFrame, target_dir, checkpoint_dir, files_per_trigger=None):
    """Store each sale with the name, category and price that its product had
    as far as known when the sale's load arrived.

    ``changes`` is the product change feed.  Stored rows are never revised, and
    changes of later loads do not count, so it makes no difference when a load
    is processed, or how often.  Next to ``sales``, ``products`` keeps the newest
    change of each product, so a micro-batch reads only the changes that came
    since the one before.  The whole feed is read again only for sales of a load
    older than that.
    """
    log, products = BatchLog(f"{target_dir}/sales"), KeyedLog(f"{target_dir}/products", ["product_id"])
    changes = cdc.split_rejected(changes.select(*PRODUCT_STATE), PRODUCTS)[0]

    def applied(batch_id: int) -> str:
        return f"{target_dir}/_applied/batch={batch_id}"

    def enrich(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        span = batch.agg(F.min("load_no"), F.max("load_no")).first()
        if products.done(s, batch_id) or span[1] is None:
            return
        last = int(storage.read_marker(s, applied(batch_id - 1)) or 0) if batch_id else 0
        new = changes.where((F.col("load_no") > last) & (F.col("load_no") <= span[1]))
        stored = products.before(s, batch_id, batch.select("product_id").union(new.select("product_id")))
        known = new if stored is None else stored.select(*PRODUCT_STATE).unionByName(new)
        parts = [with_product_on_arrival(batch.where(F.col("load_no") >= last), known, ["product_name", "category", "price"])]
        if span[0] < last:
            parts.append(with_product_on_arrival(batch.where(F.col("load_no") < last), changes, ["product_name", "category", "price"]))
        columns = ["sale_id", "product_id", "revenue", "ingested_at", "load_no", "product.product_name", "product.category", F.col("product.price").alias("list_price")]
        log.write(reduce(DataFrame.unionByName, [part.select(*columns) for part in parts]), batch_id)
        storage.write_marker(s, applied(batch_id), str(max(last, span[1])))
        touched = known.join(new.select("product_id").distinct(), "product_id", "left_semi").select(*PRODUCT_STATE)
        products.commit(latest_per_key(touched, ["product_id"], PRODUCTS.sequence), batch_id)

    run_batches(stream_landing(spark, landing_dir, schema, files_per_trigger), "sales_enriched", checkpoint_dir, enrich)
    return log.read(spark)


# ------------------------------------------------------------------- quality


def checked_loads(spark, landing_dir, schema, rules: Sequence[Rule], dataset, target_dir, checkpoint_dir, load="load_no"):
    """Append loads whole, in the order of the column ``load``, under fail
    rules; raises ``StreamFailed`` at the first rejected load, which the next
    run checks again.  Returns nothing; read the target with
    ``BatchLog(target_dir).read``."""
    run_batches(
        stream_landing(spark, landing_dir, schema),
        f"checked_{dataset}",
        checkpoint_dir,
        quality.checked_load_handler(rules, dataset, f"{target_dir}/{dataset}", f"{target_dir}/{dataset}_metrics", load),
    )


SALES_STREAM_RULES = [
    Rule("valid_id", "customer_id IS NOT NULL", "warn"),
    Rule("positive_revenue", "revenue > 0", "drop"),
    Rule("valid_date", f"{strict_date_sql('date')} IS NOT NULL", "drop"),
]


def sales_stream_with_rules(spark, landing_dir, schema, target_dir, checkpoint_dir, files_per_trigger=None):
    """Silver sales under warn and drop rules, with per-batch rule counts."""
    run_batches(
        stream_landing(spark, landing_dir, schema, files_per_trigger),
        "sales_rules",
        checkpoint_dir,
        quality.rules_handler(
            SALES_STREAM_RULES,
            "sales_raw",
            f"{target_dir}/enr_sales_checked",
            f"{target_dir}/enr_sales_checked_metrics",
            transform=lambda df: sales.silver(sales.bronze(df)),
        ),
    )
    return BatchLog(f"{target_dir}/enr_sales_checked").read(spark)


# ------------------------------------------------------------------- refresh


def online_sales_view(rows: DataFrame) -> DataFrame:
    """Row-wise view: positive online sales, renamed."""
    return rows.where(
        (F.col("revenue") > 0) & (F.lower(F.trim(F.col("channel"), F.lit(" \t\r\n"))) == F.lit("online"))
    ).select(
        "sale_id",
        "customer_id",
        F.col("date").alias("sale_day"),
        F.col("revenue").alias("amount"),
        "ingested_at",
    )


def refresh_rows(spark, landing_dir, schema, target_dir, checkpoint_dir, files_per_trigger=None) -> DataFrame:
    """Refresh the row-wise view by transforming only newly landed rows."""
    _append(
        online_sales_view(stream_landing(spark, landing_dir, schema, files_per_trigger)),
        target_dir,
        checkpoint_dir,
        "refresh_rows",
    )
    return spark.read.parquet(target_dir)


STORE_DAY_KEYS = ["store_id", "date"]


def store_day_rows(rows: DataFrame) -> DataFrame:
    return sales.bronze(rows).where(F.col("store_id").isNotNull() & F.col("date").isNotNull())


def refresh_aggregate(spark, landing_dir, schema, target_dir, checkpoint_dir, files_per_trigger=None) -> DataFrame:
    """Per-store daily revenue statistics, folding each new load's partials
    into the stored partials; returns the finished view."""
    state = KeyedLog(f"{target_dir}/partials", STORE_DAY_KEYS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if state.done(s, batch_id):
            return
        delta = refresh.partials(store_day_rows(batch), STORE_DAY_KEYS, F.col("revenue"))
        state.commit(refresh.fold(state.before(s, batch_id, delta), delta, STORE_DAY_KEYS), batch_id)

    run_batches(stream_landing(spark, landing_dir, schema, files_per_trigger), "refresh_aggregate", checkpoint_dir, apply)
    return store_day_view(state.current(spark))


def store_day_view(p: DataFrame) -> DataFrame:
    return refresh.finish(p, STORE_DAY_KEYS).select(
        "store_id",
        "date",
        F.col("total").alias("total_revenue"),
        F.col("n_values").alias("n_sales"),
        F.col("average").alias("avg_revenue"),
        F.col("minimum").alias("min_revenue"),
        F.col("maximum").alias("max_revenue"),
    )


# ------------------------------------------------------------- JSON landing

LANDED_SALE_SCHEMA = (
    "sale_id bigint, customer_id bigint, store_id bigint, date string, revenue double, "
    "channel string, quantity int, coupon struct<code: string, pct: int>"
)


def _lines(stream: DataFrame) -> DataFrame:
    return stream.select("file_name", "line_no", "landed_at", "body")


def ingest_landed_json(spark, landing_dir, schema, target_dir, checkpoint_root, sale_schema=LANDED_SALE_SCHEMA):
    """Bronze sales parsed from landed lines under a declared schema; bad
    lines go to ``json_malformed_quarantine``.  Both are plain streaming
    projections with their own checkpoints."""
    lines = _lines(stream_landing(spark, landing_dir, schema))
    _append(json_lines.parse_lines(lines, sale_schema), f"{target_dir}/src_landed_sales", f"{checkpoint_root}/bronze", "landed_bronze")
    _append(
        json_lines.quarantine(lines),
        f"{target_dir}/json_malformed_quarantine",
        f"{checkpoint_root}/quarantine",
        "landed_quarantine",
    )
    return spark.read.parquet(f"{target_dir}/src_landed_sales")


def ingest_evolving_json(spark, landing_dir, schema, target_dir, checkpoint_dir, files_per_trigger=None, load=None):
    """Landed lines ingested with schema discovery and additive evolution.

    With ``load``, the column that numbers landings, each landing is accepted or
    rejected as a whole, however many arrive in one micro-batch."""
    lines = stream_landing(spark, landing_dir, schema, files_per_trigger)
    run_batches(
        lines.select("file_name", "line_no", "landed_at", "body", *([load] if load else [])),
        "landed_evolving",
        checkpoint_dir,
        ingest.evolving_handler(target_dir, f"{target_dir}/_quarantine", load),
    )
    return ingest.read_evolving(spark, target_dir)


def landing_to_gold(spark, landing_dir, schema, target_dir, checkpoint_root, files_per_trigger=None):
    """Landed lines to daily marked-up totals, storing ``src_landed``,
    ``enr_landed`` and ``cur_landed``."""
    lines = _lines(stream_landing(spark, landing_dir, schema, files_per_trigger))
    src = json_lines.parse_lines(lines, LANDED_SALE_SCHEMA).withColumn("date", parse_strict_date("date"))
    src_dir, enr_dir = f"{target_dir}/src_landed", f"{target_dir}/enr_landed"
    _append(src, src_dir, f"{checkpoint_root}/src_landed", "src_landed")
    enr = _stream_of_sink(spark, src_dir, src.schema).withColumn("revenue", marked_up("revenue"))
    _append(enr, enr_dir, f"{checkpoint_root}/enr_landed", "enr_landed")
    aggregates.run_running_aggregate(
        _stream_of_sink(spark, enr_dir, enr.schema),
        ["date"],
        [F.sum("revenue").alias("total_revenue"), F.count(F.lit(1)).alias("n_lines")],
        f"{target_dir}/cur_landed",
        f"{checkpoint_root}/cur_landed",
        name="cur_landed",
    )
    return aggregates.read_running_aggregate(spark, f"{target_dir}/cur_landed", ["date"])


