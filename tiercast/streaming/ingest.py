"""Incremental ingestion of landed JSON lines without a declared schema.

Loads are taken in ascending order.  The types of all fields of a load are
checked before anything of it is written: new fields widen the table as nullable
columns, and a field whose type changes rejects its load and stops the stream
with ``SchemaChanged``, leaving the loads before it.  A new column shows once its
rows are stored, and is null in older rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiercast import storage
from tiercast.sources import json_lines
from tiercast.streaming.sinks import BatchLog


META = "file_name string, line_no int, landed_at timestamp_ntz"


def _schema_file(target_dir: str, number: int) -> str:
    return f"{target_dir}/_schemas/batch={number:012d}.json"


def _stored_schema(spark: SparkSession, target_dir: str, number: int | None) -> T.StructType:
    """The fields known once the loads up to ``number`` were stored."""
    if number is None:
        return T.StructType([])
    return json_lines.schema_from_json(storage.read_marker(spark, _schema_file(target_dir, number)))


def _last(spark: SparkSession, rows: BatchLog) -> int | None:
    return max(rows.batches(spark), default=None)


def evolving_handler(target_dir: str, quarantine_dir: str | None = None, load: str | None = None):
    """Store the good lines of each load, a micro-batch or a value of ``load``.

    What a micro-batch accepts is one folder, numbered by its last load; when it
    runs again, only later loads are looked at."""
    rows = BatchLog(f"{target_dir}/rows")
    bad = BatchLog(quarantine_dir) if quarantine_dir else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = _last(spark, rows)
        batch = batch.withColumn("__load", F.lit(batch_id) if load is None else F.col(load))
        if stored is not None:
            batch = batch.where(F.col("__load") > stored)
        fields, accepted, conflict = _stored_schema(spark, target_dir, stored), None, None
        for number, seen in json_lines.discover_fields(batch, "__load").items():
            try:
                if isinstance(seen, json_lines.SchemaChanged):
                    raise seen
                fields, accepted = json_lines.widen(fields, seen), number
            except json_lines.SchemaChanged as error:
                conflict = json_lines.SchemaChanged(f"load {number} rejected: {error}")
                break
        if accepted is not None:
            good = batch.where(F.col("__load") <= accepted).drop("__load")
            storage.write_marker(spark, _schema_file(target_dir, accepted), json_lines.schema_json(fields))
            if bad is not None:
                bad.write(json_lines.quarantine(good), accepted)
            rows.write(json_lines.parse_lines(good, fields), accepted)
        if conflict is not None:
            raise conflict

    return apply


def read_evolving(spark: SparkSession, target_dir: str) -> DataFrame:
    """The stored rows, with the columns known when the last of them came."""
    rows = BatchLog(f"{target_dir}/rows")
    fields = _stored_schema(spark, target_dir, _last(spark, rows))
    return rows.read(spark, T.StructType(T._parse_datatype_string(META).fields + fields.fields))
