"""Append flows: fan-in of several streams to one table, fan-out of one
stream to several tables.

Two streams writing one Parquet sink folder can lose rows, so a target fed by
several flows keeps one sub-folder and one checkpoint per flow
(``<target>/flow=<name>``) and is read as the union of its flows, columns
matched by name.  A new flow joins without touching the others, and a flow
that has caught up adds nothing when rerun.
"""

from __future__ import annotations

import ast
import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tiercast import storage
from tiercast.streaming.runner import finish, finish_all

_TARGET_FILE = "_target.json"
_FLOW_DIR = re.compile(r"^flow=([A-Za-z0-9_]+)$")
_SAFE = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def create_target(
    spark: SparkSession, target_dir: str, comment: str = "", columns: Sequence[str] | None = None, schema: StructType | None = None
) -> None:
    """Declare an empty target for flows to fill.

    With ``schema`` the target reads as rows of these columns from the start.
    ``columns`` optionally fixes the column order of the target; columns
    brought by flows and not declared are appended as they arrive.
    """
    existing = storage.read_marker(spark, f"{target_dir}/{_TARGET_FILE}")
    meta = json.loads(existing) if existing else {}
    meta["comment"] = comment or meta.get("comment", "")
    if columns is not None:
        meta["columns"] = list(columns)
    if schema is not None:
        meta["schema"] = schema.jsonValue()
    storage.write_marker(spark, f"{target_dir}/{_TARGET_FILE}", json.dumps(meta))


def start_append_flow(
    source: DataFrame,
    target_dir: str,
    flow: str,
    checkpoint_root: str,
) -> StreamingQuery:
    """Start appending ``source`` (a stream) into ``target_dir`` as ``flow``.

    The run is triggered: it consumes what is available and stops.
    """
    if not _SAFE.fullmatch(flow):
        raise ValueError(f"flow name {flow!r} is not identifier-safe")
    return (
        source.writeStream.format("parquet")
        .queryName(f"{flow}_{abs(hash(target_dir)) % 10**8}")
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{flow}")
        .trigger(availableNow=True)
        .start(f"{target_dir}/flow={flow}")
    )


def append_flow(source: DataFrame, target_dir: str, flow: str, checkpoint_root: str) -> None:
    """Append a stream to a flow of the target and wait until caught up."""
    finish(start_append_flow(source, target_dir, flow, checkpoint_root))


def run_flows(flows: dict[str, DataFrame], target_dir: str, checkpoint_root: str) -> None:
    """Run several append flows into one target at the same time."""
    finish_all([start_append_flow(df, target_dir, name, checkpoint_root) for name, df in flows.items()])


def flows_of(spark: SparkSession, target_dir: str) -> list[str]:
    return sorted(m.group(1) for m in map(_FLOW_DIR.match, storage.list_children(spark, target_dir)) if m)


def merged_columns(orders: Iterable[Sequence[str]]) -> list[str]:
    """Union of column lists keeping each list's order: a column new to the
    result is placed before the next column of its own list that the result
    already has (at the end if there is none)."""
    out: list[str] = []
    for cols in orders:
        cols = list(cols)
        for i, c in enumerate(cols):
            if c in out:
                continue
            nxt = next((d for d in cols[i + 1 :] if d in out), None)
            out.insert(out.index(nxt) if nxt is not None else len(out), c)
    return out


def read_target(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """Union of all flows of the target, columns aligned by name; a column a
    flow lacks is null for its rows."""
    meta_text = storage.read_marker(spark, f"{target_dir}/{_TARGET_FILE}")
    meta = json.loads(meta_text) if meta_text else {}
    frames = [spark.createDataFrame([], StructType.fromJson(meta["schema"]))] if "schema" in meta else []
    # A flow's folder without a commit has no arrivals yet, and no columns.
    frames += [
        spark.read.parquet(f"{target_dir}/flow={f}")
        for f in flows_of(spark, target_dir)
        if storage.list_children(spark, f"{target_dir}/flow={f}/_spark_metadata")
    ]
    if not frames:
        return None
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    order = merged_columns([meta.get("columns", []), *[f.columns for f in frames]])
    return union.select(*order)


# ------------------------------------------------------------------- fan-out

DEFAULT_SUFFIXES = ("default",)


def parse_suffixes(setting: str | Sequence[str] | None) -> list[str]:
    """The suffix list of a fan-out: a list, or its Python list literal in
    either quote style; ``['default']`` when absent.  Duplicates and names
    that are not identifier-safe are rejected before anything is written."""
    if setting is None or (isinstance(setting, str) and not setting.strip()):
        suffixes = list(DEFAULT_SUFFIXES)
    elif isinstance(setting, str):
        value = ast.literal_eval(setting.strip())
        if not isinstance(value, (list, tuple)):
            raise ValueError(f"tables_list must be a list, got {setting!r}")
        suffixes = list(value)
    else:
        suffixes = list(setting)
    for s in suffixes:
        if not isinstance(s, str) or not re.fullmatch(r"[A-Za-z0-9_]+", s):
            raise ValueError(f"suffix {s!r} is not identifier-safe")
    if len(set(suffixes)) != len(suffixes):
        raise ValueError(f"duplicate suffixes in {suffixes!r}")
    return suffixes


def fan_out(source: DataFrame, suffixes: Sequence[str], root: str, checkpoint_root: str) -> dict[str, str]:
    """One streaming table ``table_<suffix>`` per suffix, each a full copy of
    ``source`` with its own checkpoint.  Returns table name -> folder."""
    tables = {f"table_{s}": f"{root.rstrip('/')}/table_{s}" for s in suffixes}
    queries = [
        source.writeStream.format("parquet")
        .queryName(f"{name}_{abs(hash(root)) % 10**8}")
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
        .trigger(availableNow=True)
        .start(path)
        for name, path in tables.items()
    ]
    finish_all(queries)
    return tables


def read_fan_out(spark: SparkSession, tables: dict[str, str], schema: StructType | None = None) -> DataFrame:
    """All fan-out tables in one frame with a leading ``target`` column."""
    frames = [spark.read.parquet(path).select(F.lit(name).alias("target"), "*") for name, path in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
