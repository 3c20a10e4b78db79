"""Publishing convention for replaced tables.

Parquet has no transactions, and an overwrite that fails half way leaves the
target empty.  Replaced tables are therefore written as numbered versions::

    <table>/v=<n>/part-*.parquet
    <table>/v=<n>/_SUCCESS

A version becomes visible only once Spark's job commit has written its
``_SUCCESS`` marker, and readers always pick the highest complete version.  A
reader therefore sees the old or the new table, never a mix, and a failed
write leaves the previous version readable.  Versions may be numbered by the
caller (for example from a stream's batch id) so that replaying a write is a
no-op.  Nothing is ever deleted here; retention of old versions is left to the
operator of the warehouse.

File-system access goes through Hadoop's ``FileSystem`` API so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file in one call."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def size_of(spark: SparkSession, paths: list[str]) -> int:
    """Bytes of all files below ``paths``."""
    return sum(fs.getContentSummary(p).getLength() for fs, p in (_fs(spark, path) for path in paths))


def newest_complete(spark: SparkSession, table_dir: str, bound: int | None = None) -> int | None:
    """Highest committed version (not above ``bound``), checking markers
    from the newest down so the usual case costs one look-up."""
    found = sorted(
        (int(m.group(1)) for m in map(_VERSION_DIR.match, list_children(spark, table_dir)) if m), reverse=True
    )
    for v in found:
        if (bound is None or v <= bound) and exists(spark, f"{table_dir}/v={v}/_SUCCESS"):
            return v
    return None


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    return newest_complete(spark, table_dir)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir}/v={version}"


def publish(df: DataFrame, table_dir: str, version: int | None = None) -> int:
    """Write ``df`` as a new version of ``table_dir`` and return its number.

    With an explicit ``version`` the call is idempotent: if that version is
    already complete nothing is written, and an incomplete leftover of a
    failed attempt is overwritten.
    """
    spark = df.sparkSession
    if version is None:
        taken = [int(m.group(1)) for m in map(_VERSION_DIR.match, list_children(spark, table_dir)) if m]
        version = (max(taken) + 1) if taken else 1
    elif exists(spark, f"{version_path(table_dir, version)}/_SUCCESS"):
        return version
    df.write.mode("overwrite").parquet(version_path(table_dir, version))
    return version


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The newest complete version, or ``None`` (or an empty frame of
    ``schema``) when the table has never been published."""
    v = current_version(spark, table_dir)
    if v is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(table_dir, v))


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(table_dir, version))


def latest_version_at_most(spark: SparkSession, table_dir: str, bound: int) -> int | None:
    """Newest complete version whose number does not exceed ``bound``."""
    return newest_complete(spark, table_dir, bound)


def new_run_dir(root: str, name: str) -> str:
    """A fresh, uniquely named folder below ``root`` for one run of a job."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables,
    from the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root
