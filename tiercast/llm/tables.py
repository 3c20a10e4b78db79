"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame


def stored(df: DataFrame) -> DataFrame:
    """``df`` written below the session's checkpoint folder and read again.

    Unlike after ``checkpoint()``, Spark then knows its size, and sends a small
    table to the rows that it is joined with instead of shuffling those.
    """
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
