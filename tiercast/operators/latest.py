"""Latest row per key.

Implemented as a ``max_by`` aggregate rather than a ranking window: the
aggregate is computed partially on every map task before the shuffle, so a
hot key that holds a large share of the rows arrives at its reducer as one
partial row per map task instead of as one huge sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(xs) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the row whose ``order_by`` tuple is greatest.

    ``order_by`` is compared lexicographically (as a struct); nulls sort
    lowest.  Rows tied on the whole tuple must be identical or the pick among
    them is arbitrary.  ``columns`` selects and orders the output (all
    columns by default).
    """
    columns = list(columns or df.columns)
    order = F.struct(*_cols(order_by))
    # Keys come from the grouping, so the result is known to be partitioned by them.
    rest = [c for c in columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct().select(*columns)
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), order)
    newest = df.groupBy(*keys).agg(winner.alias("__row"))
    return newest.select(*[k for k in keys if k in columns], "__row.*").select(*columns)
