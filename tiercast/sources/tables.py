"""Batch and streaming reads of Parquet tables.

A source folder holds one table per ``<name>.parquet`` entry (a file or a
folder of part files).  A *landing zone* is a folder that receives a table
in arrival order, one sub-folder per arrival; Structured Streaming's file
source picks up what is new on every trigger and records what it consumed in
the query's checkpoint, so each landed file is read exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, columns=None) -> DataFrame:
    """Snapshot of table ``name`` under ``source_dir``.

    Selecting ``columns`` here lets Catalyst prune the Parquet scan.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*columns) if columns else df


def table_schema(spark: SparkSession, source_dir: str, name: str) -> StructType:
    return spark.read.parquet(table_path(source_dir, name)).schema


def stream_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a landing zone of Parquet files with a declared schema.

    Files are taken oldest first.  ``files_per_trigger`` bounds the files per
    micro-batch (one landed file per batch with 1).  Partition folders such
    as ``load_no=3`` are discovered and typed by ``schema``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(landing_dir)
