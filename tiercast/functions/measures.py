"""Revenue measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mark-up applied to every sale before totals are taken: 5 percent.
MARKUP_RATE = 1.05


def marked_up(c="revenue", rate: float = MARKUP_RATE) -> Column:
    """``c`` times ``rate`` as a double, row by row and unrounded.

    The literal is a Python float, so integer and decimal inputs also come
    out as doubles; null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double") * F.lit(float(rate))
