"""The current sales, every change that led to them, and totals that follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.functions import marked_up
from tiercast.operators import changes
from tiercast.plans import sales
from tiercast.sources.tables import stream_landing
from tiercast.streaming.runner import run_batches
from tiercast.streaming.sinks import BatchLog, KeyedLog

SALE, DAY = ["sale_id"], ["date"]


def apply_loads(batch: DataFrame, batch_id: int, feed: BatchLog, current: KeyedLog) -> DataFrame:
    """Bring the stored sales in line with the loads in ``batch``, and return the
    changes that this makes, as stored in ``feed``."""
    s = batch.sparkSession
    if not feed.is_written(s, batch_id):
        feed.write(changes.row_changes(current.before(s, batch_id, batch), batch, SALE, "load_no", ["ingested_at"]), batch_id)
    made = feed.read_batch(s, batch_id)
    if not current.done(s, batch_id):
        current.commit(changes.newest_images(made), batch_id)
    return made


def record_sales_changes(
    spark: SparkSession, landing_dir: str, schema: StructType, target_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Apply newly landed sales loads to ``current_sales`` by ``sale_id``, and
    return the changes of all loads so far.

    Below ``target_dir``: ``sales_changes``, one folder per micro-batch;
    ``current_sales``; and ``current_daily_totals``, for which a batch reads its
    own changes and the stored totals of their days, but no sales.  A load that
    lands again changes nothing.
    """
    feed, current = BatchLog(f"{target_dir}/sales_changes"), KeyedLog(f"{target_dir}/current_sales", SALE)
    totals = KeyedLog(f"{target_dir}/current_daily_totals", DAY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        made = apply_loads(batch, batch_id, feed, current)
        if not totals.done(s, batch_id):
            dated = sales.bronze(made)
            totals.commit(changes.adjusted_totals(totals.before(s, batch_id, dated), dated, DAY, "revenue"), batch_id)

    run_batches(stream_landing(spark, landing_dir, schema, files_per_trigger), "sales_changes", checkpoint_dir, apply)
    return feed.read(spark).drop(changes.STAYS)


def read_daily_totals(spark: SparkSession, target_dir: str) -> DataFrame:
    """Marked-up revenue and number of the current sales of each day."""
    kept = KeyedLog(f"{target_dir}/current_daily_totals", DAY).current(spark).where("n_rows > 0")
    total = F.when(F.col("n_values") > 0, marked_up("total"))
    return kept.select("date", total.cast("double").alias("total_revenue"), F.col("n_rows").alias("n_sales"))
