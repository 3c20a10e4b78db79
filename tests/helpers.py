"""Small helpers shared by the tests."""

import datetime as dt
import math

from pyspark.sql import DataFrame


def canon(x):
    if x is None:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        return int(x) if x.is_integer() else round(x, 6)
    if hasattr(x, "asDict"):
        return tuple(sorted((k, canon(v)) for k, v in x.asDict().items()))
    if isinstance(x, dict):
        return tuple(sorted((k, canon(v)) for k, v in x.items()))
    if isinstance(x, (list, tuple)):
        return tuple(canon(v) for v in x)
    if isinstance(x, dt.datetime):
        return x.isoformat()
    if isinstance(x, dt.date):
        return x.isoformat()
    return x


def rows(df: DataFrame, columns=None) -> list[tuple]:
    """Rows of ``df`` as sorted, canonical tuples."""
    cols = columns or df.columns
    return sorted((tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def land(df: DataFrame, column: str, landing_dir: str) -> None:
    """Append ``df`` to a landing folder, one file per value of ``column``,
    stamped so that lower values count as older arrivals."""
    import glob
    import os
    import re

    df.repartition(column).write.mode("append").partitionBy(column).parquet(landing_dir)
    for path in glob.glob(f"{landing_dir}/{column}=*/*.parquet"):
        wave = int(re.search(rf"{column}=(-?\d+)", path).group(1))
        os.utime(path, (1_600_000_000 + wave, 1_600_000_000 + wave))
