"""Per-batch outputs that make ``foreachBatch`` writes exactly-once.

``BatchLog`` is an append-only table stored one folder per micro-batch.
``KeyedLog`` is a table with one row per key (a dimension, running totals) that
stores what each batch changed.  ``BatchState`` is a table replaced as a whole,
whose version after batch ``b`` is numbered ``b + 1``.  All skip work that
already committed, so a replayed batch writes nothing twice.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast import storage
from tiercast.operators.latest import latest_per_key

_BATCH_DIR = re.compile(r"^batch=(\d+)$")


class BatchLog:
    """Append-only table written as ``<root>/batch=<id>/``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch={int(batch_id):012d}"

    def is_written(self, spark: SparkSession, batch_id: int) -> bool:
        return storage.exists(spark, f"{self.path(batch_id)}/_SUCCESS")

    def write(self, df: DataFrame, batch_id: int, replace: bool = False) -> bool:
        """Write the rows of one batch unless that batch already committed;
        with ``replace`` write them in any case."""
        if not replace and self.is_written(df.sparkSession, batch_id):
            return False
        df.write.mode("overwrite").parquet(self.path(batch_id))
        return True

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(self.path(batch_id))

    def batches(self, spark: SparkSession, before: int | None = None) -> list[int]:
        """Numbers of the committed batches, in order.  A batch only starts when
        the one before has committed, so only the last can be incomplete."""
        found = sorted(int(m.group(1)) for m in map(_BATCH_DIR.match, storage.list_children(spark, self.root)) if m)
        if found and not self.is_written(spark, found[-1]):
            found.pop()
        return [b for b in found if before is None or b < before]

    def read(self, spark: SparkSession, schema: StructType | None = None, before: int | None = None) -> DataFrame | None:
        """All committed batches (those below ``before`` if given).

        With ``schema`` the batches are read under it, so columns that older
        batches lack come back as null; without it the batches' own schemas
        are merged.  Returns ``None`` (or an empty frame of ``schema``) when
        nothing was written.
        """
        paths = [self.path(b) for b in self.batches(spark, before)]
        if not paths:
            return None if schema is None else spark.createDataFrame([], schema)
        if schema is not None:
            return spark.read.schema(schema).parquet(*paths)
        return spark.read.option("mergeSchema", "true").parquet(*paths)


class BatchState:
    """A replaced table whose version after micro-batch ``b`` is ``b + 1``.

    The schema of the last committed version is remembered, so reading the
    state back in the next batch needs no schema inference job.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._schema: StructType | None = None

    def done(self, spark: SparkSession, batch_id: int) -> bool:
        return storage.exists(spark, f"{storage.version_path(self.root, batch_id + 1)}/_SUCCESS")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The state as it was before batch ``batch_id`` (None at the start)."""
        v = storage.latest_version_at_most(spark, self.root, batch_id)
        if v is None:
            return None
        if self._schema is not None:
            return spark.read.schema(self._schema).parquet(storage.version_path(self.root, v))
        df = storage.read_version(spark, self.root, v)
        self._schema = df.schema
        return df

    def commit(self, df: DataFrame, batch_id: int) -> None:
        storage.publish(df, self.root, version=batch_id + 1)
        self._schema = df.schema

    def current(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame | None:
        return storage.read_current(spark, self.root, schema)


BATCH = "__batch"
FOLDERS = 8


class KeyedLog:
    """A table with one row per key, stored as the rows that each batch changed.

    A batch appends its new and changed rows, and the newest row of a key
    counts, so writes follow the changes and not the table.  Once the changes
    since the last full copy outgrow that copy, and are ``FOLDERS`` batches or
    ``copy_bytes``, a new one is written: over time copies cost no more than the
    changes did, and readers meet few rows per key.  Keys may be null.
    """

    def __init__(self, root: str, keys: Sequence[str], copy_bytes: int = 64 << 20):
        self.keys, self.copy_bytes = list(keys), copy_bytes
        self.changes, self.full = BatchLog(f"{root}/changes"), BatchState(f"{root}/full")
        self._schema: StructType | None = None

    def done(self, spark: SparkSession, batch_id: int) -> bool:
        return self.changes.is_written(spark, batch_id)

    def _stored(self, spark: SparkSession, before: int | None) -> tuple[list[str], list[str]]:
        """The folder of the last full copy, if any, and those of the changes since."""
        newest = storage.newest_complete(spark, self.full.root, before)
        batches = [b for b in self.changes.batches(spark, before) if newest is None or b >= newest]
        return [storage.version_path(self.full.root, newest)] if newest is not None else [], [self.changes.path(b) for b in batches]

    def _newest(self, spark: SparkSession, before: int | None, among: DataFrame | None = None) -> DataFrame | None:
        copies, changes = self._stored(spark, before)
        if not copies and not changes:
            return None
        if self._schema is None:
            self._schema = spark.read.parquet((changes or copies)[-1]).schema
        rows = spark.read.schema(self._schema).parquet(*copies, *changes)
        if among is not None:
            wanted = among.select(*[F.col(k).alias(f"__wanted_{k}") for k in self.keys]).distinct()
            rows = rows.join(wanted, [F.col(k).eqNullSafe(F.col(f"__wanted_{k}")) for k in self.keys], "left_semi")
        # One folder alone has each key once.
        return rows if len(copies) + len(changes) == 1 else latest_per_key(rows, self.keys, [BATCH])

    def before(self, spark: SparkSession, batch_id: int, among: DataFrame) -> DataFrame | None:
        """The rows of the keys in ``among`` as they were before batch
        ``batch_id`` (None at the start).  Only these rows are shuffled."""
        rows = self._newest(spark, batch_id, among)
        return None if rows is None else rows.drop(BATCH)

    def matching(self, spark: SparkSession, before: int, among: DataFrame, columns: Sequence[str]) -> DataFrame:
        """The rows that equal one of ``among`` in ``columns``, as they were before
        batch ``before``.  Only keys that ever held such a row are shuffled."""
        copies, changes = self._stored(spark, before)
        wanted = among.select(*columns).distinct()
        ever = spark.read.schema(self._schema).parquet(*copies, *changes).join(wanted, list(columns), "left_semi")
        return self.before(spark, before, ever).join(wanted, list(columns), "left_semi")

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """All rows, as they are or as they were before batch ``before``."""
        rows = self._newest(spark, before)
        return None if rows is None else rows.drop(BATCH)

    def commit(self, changed: DataFrame, batch_id: int) -> None:
        """Store the new and changed rows of one batch, one per key."""
        spark = changed.sparkSession
        rows = changed.withColumn(BATCH, F.lit(batch_id).cast("long"))
        self._schema = rows.schema
        self.changes.write(rows, batch_id)
        copies, changes = self._stored(spark, batch_id + 1)
        if len(copies) + len(changes) == 1:
            return  # One folder alone is as good as a copy.
        size = storage.size_of(spark, changes)
        if (len(changes) >= FOLDERS or size > self.copy_bytes) and size > storage.size_of(spark, copies):
            self.full.commit(self._newest(spark, batch_id + 1), batch_id)
