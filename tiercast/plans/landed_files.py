"""Raw JSON sale files: each content ingested once, every file accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.plans.streams import LANDED_SALE_SCHEMA
from tiercast.sources import json_files, json_lines
from tiercast.streaming.runner import run_batches
from tiercast.streaming.sinks import BatchLog

FILE = ["file_name", "landed_at"]
CONTENT = ["n_lines", "n_bytes", "digest_1", "digest_2"]
FIGURES = [*FILE, "n_lines", "n_records", "first_bad_line", "total_revenue", "ingested"]


def file_figures(lines: DataFrame) -> DataFrame:
    """One row per file of numbered ``lines``: its figures, and its content as
    size, line count and a 128-bit digest that tasks can compute in parts."""
    revenue = json_lines.number_field("revenue")
    flagged = lines.select("*", json_lines.is_json_object("body").alias("good"), revenue.alias("revenue"))
    digests = [F.bit_xor(F.xxhash64(F.lit(i), "line_no", "body")).alias(f"digest_{i}") for i in (1, 2)]
    return flagged.groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("good").alias("n_records"),
        F.min(F.when(~F.col("good"), F.col("line_no"))).alias("first_bad_line"),
        F.sum("revenue").alias("total_revenue"),
        F.max("part_size").alias("n_bytes"),
        *digests,
    )


def with_ingested(files: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``files`` with ``ingested``: no file of ``earlier``, and none of ``files``
    that landed before, has the same content."""
    first = F.row_number().over(Window.partitionBy(*CONTENT).orderBy("landed_at", "file_name")) == 1
    if earlier is None:
        return files.withColumn("ingested", first)
    known = earlier.where("ingested").select(*CONTENT, F.lit(True).alias("known"))
    return files.withColumn("first", first).join(known, CONTENT, "left").withColumn("ingested", F.col("first") & F.col("known").isNull()).drop("first", "known")


def ingest_landed_files(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Ingest newly landed raw files and return the ledger of all files so far.

    A file of any size is read by as many tasks as it has splits.  Below
    ``target_dir``: ``landed_sales``, the records of all ingested files with their
    ``file_name``, ``landed_at`` and ``line_no``; ``ledger``; and ``raw_lines``,
    the lines as read.  Files without a line are not listed.
    """
    raw, ledger, records = (BatchLog(f"{target_dir}/{name}") for name in ("raw_lines", "ledger", "landed_sales"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        raw.write(json_files.placed(batch), batch_id)
        lines = json_files.numbered(raw.read_batch(s, batch_id))
        ledger.write(with_ingested(file_figures(lines), ledger.read(s, before=batch_id)), batch_id)
        chosen = ledger.read_batch(s, batch_id).where("ingested").select(*FILE)
        records.write(json_lines.parse_lines(lines.join(chosen, FILE, "left_semi"), LANDED_SALE_SCHEMA), batch_id)

    run_batches(json_files.stream_raw_lines(spark, landing_dir, files_per_trigger), "landed_files", checkpoint_dir, apply)
    return ledger.read(spark).select(*FIGURES)
