"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiercast import storage


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` in the shared work folder."""
    return storage.new_run_dir(f"{storage.work_root(spark)}/tiercast", name)


def store(df: DataFrame, target_dir: str, name: str) -> DataFrame:
    """Publish ``df`` as a new version of table ``name`` and return the
    stored table, read back so that later layers start from storage."""
    spark = df.sparkSession
    table = f"{target_dir}/{name}"
    v = storage.publish(df, table)
    return storage.read_version(spark, table, v)
