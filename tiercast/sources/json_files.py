"""Raw JSON-lines files in a landing folder, as numbered lines.

Each landed file lies in a folder of its own that says when and under what name
it came: ``landed_at=<time>/file_name=<name>/``.  Spark splits large files over
tasks, so a task doesn't know how many lines stand before its split.  Lines are
therefore first stored with their split and their place in it; counting the lines
of each split, and adding up the counts of the splits before, gives exact numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LANDED = "value string, landed_at timestamp_ntz, file_name string"


def stream_raw_lines(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The lines of newly landed files: ``file_name``, ``landed_at``, ``body``,
    the file's size, and the split and place that ``numbered`` reads.  Only a line
    feed ends a line."""
    reader = spark.readStream.format("text").schema(LANDED).option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.load(landing_dir).select(
        "file_name", "landed_at", F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("part"), F.col("_metadata.file_size").alias("part_size"), F.col("_metadata.file_block_start").alias("split"),
    )


def placed(lines: DataFrame) -> DataFrame:
    """``lines`` with their place among all that their task reads, in file order."""
    return lines.withColumn("place", F.monotonically_increasing_id())


def numbered(lines: DataFrame) -> DataFrame:
    """Stored ``placed`` lines with ``line_no``, counted from 1 in each file."""
    file = ["file_name", "landed_at"]
    splits = lines.groupBy(*file, "part", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*file).orderBy("part", "split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    line_no = F.col("place") - F.col("first") + F.col("before") + 1
    return lines.join(splits, [*file, "part", "split"]).withColumn("line_no", line_no).drop("first", "before", "place", "split")
