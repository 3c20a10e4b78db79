"""Batch checks of landed JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiercast.sources import json_lines
from tiercast.sources.tables import read_table


def malformed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines that are empty or not one complete JSON object, with
    reason 'empty' or 'unparseable'."""
    lines = read_table(spark, source_dir, "landed_records", ["file_name", "line_no", "landed_at", "body"])
    return json_lines.quarantine(lines)
