"""Stored tables under names in Spark's session catalog.

A name points to a folder.  Publishing writes a new version of the table beside
the old one and then moves the name, so whoever reads by name sees the old or the
new table.  Only names of external tables are moved; a table whose files belong
to the catalog is never replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiercast import storage


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, name: str, folder: str) -> None:
    """Make sure that schema ``name`` exists; a new one gets ``folder``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(name)} LOCATION {_text(folder)}")


def point(spark: SparkSession, name: str, path: str, comment: str, schema: T.StructType | None = None) -> DataFrame:
    """Let table ``name`` be the Parquet files in ``path``, and return it.

    ``schema`` is needed only where there are no files yet."""
    schema = schema or spark.read.parquet(path).schema
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is no external table")
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION {_text(path)}")
            spark.sql(f"COMMENT ON TABLE {_quoted(name)} IS {_text(comment)}")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        # Other columns need a new entry; the files of an external table stay.
        spark.sql(f"DROP TABLE {_quoted(name)}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema, description=comment)
    return spark.table(name)


def publish(df: DataFrame, name: str, comment: str, folder: str) -> DataFrame:
    """Store ``df`` as a new version in ``folder``, let ``name`` be that version,
    and return the table read by name."""
    version = storage.publish(df, folder)
    return point(df.sparkSession, name, storage.version_path(folder, version), comment, df.schema)


def declare(spark: SparkSession, name: str, columns: str, comment: str, folder: str) -> DataFrame:
    """A table with the given columns and no rows, for others to fill."""
    return publish(spark.createDataFrame([], columns), name, comment, folder)


def describe(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row for each column of the tables ``names``, as the catalog has them,
    with the table's comment and number of rows."""
    described = []
    for name in names:
        entry = spark.catalog.getTable(name)
        columns = F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.lit(c.dataType.lower()).alias("data_type")) for c in spark.catalog.listColumns(name)])
        rows = spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.explode(columns).alias("c"))
        described.append(rows.select(F.lit(entry.name).alias("table_name"), "c.*", F.lit(entry.description).alias("table_comment"), "n_rows"))
    out = described[0]
    for part in described[1:]:
        out = out.unionByName(part)
    return out
