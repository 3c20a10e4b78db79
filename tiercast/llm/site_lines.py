"""Remove the lines that a site repeats on many of its pages.

A line is boilerplate where it stands on more than a given part of its site's
pages.  Everything here is DataFrame expressions; lines are counted by a
64-bit hash, and only the few that are boilerplate go back to the pages.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.llm.tables import stored


# How sure the pages must make it that a line's part of them exceeds the ratio.
CONFIDENCE = 0.995


def fewest_pages(ratio: float) -> int:
    """The fewest pages that can show that a line is boilerplate: all of so many
    pages have a line that stands on the part ``ratio`` of pages only with a
    probability of less than 1 - ``CONFIDENCE``."""
    return max(2, ceil(log(1 - CONFIDENCE) / log(ratio))) if 0 < ratio < 1 else 2


def _line_key(line: Column) -> Column:
    """Equal for lines that differ in white space at their ends only; null
    for a blank line."""
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(trimmed != "", F.xxhash64(trimmed))


def site_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.08, min_pages: int | None = None) -> DataFrame:
    """The boilerplate of each site: ``site`` and ``lines``, their hashes.

    Pages of one site with equal texts count as one page, so that copies of a
    page do not make its lines boilerplate.  A line must stand on at least
    ``min_pages`` pages, by default ``fewest_pages(ratio)``, which is 3 for the
    default ratio; on larger sites the ratio alone decides.  The list of a site is bounded: it has at most the
    lines of an average page, divided by ``ratio``.
    """
    min_pages = fewest_pages(ratio) if min_pages is None else min_pages
    pages = docs.select(docs[site].alias("site"), F.xxhash64(docs[text]).alias("page"), docs[text].alias("text")).where(F.col("text").isNotNull())
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    lines = pages.select("site", "page", F.explode(F.transform(F.split("text", "\n"), _line_key)).alias("line")).where(F.col("line").isNotNull())
    found = lines.distinct().groupBy("site", "line").agg(F.count("*").alias("on_pages")).where(F.col("on_pages") >= min_pages)
    totals = totals.withColumnRenamed("site", "total_site")
    often = found.join(totals, F.col("site").eqNullSafe(F.col("total_site"))).where(F.col("on_pages") > ratio * F.col("pages"))
    return often.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_site_lines(docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.08, min_pages: int | None = None, keep_bare_pages: bool = False) -> DataFrame:
    """``docs`` with its sites' boilerplate lines taken out of ``text``.

    All rows and columns stay, with ``n_lines_dropped`` added (replacing a
    column of that name).  A null site is a site like any other; a null text
    stays null with no line dropped, and blank lines are never dropped.  With
    ``keep_bare_pages`` a text of nothing but boilerplate stays whole, for a
    document-level filter to judge.
    """
    listed = stored(site_boilerplate(docs, site, text, ratio, min_pages).toDF("__site", "__listed"))
    lines = F.split(docs[text], "\n")
    joined = docs.withColumn("__lines", lines).join(listed, docs[site].eqNullSafe(listed["__site"]), "left")
    stay = F.when(F.col("__listed").isNull(), F.col("__lines")).otherwise(
        F.filter("__lines", lambda line: ~F.coalesce(F.array_contains("__listed", _line_key(line)), F.lit(False)))
    )
    joined = joined.withColumn("__stay", stay)
    if keep_bare_pages:
        bare = ~F.exists("__stay", lambda line: _line_key(line).isNotNull())
        joined = joined.withColumn("__stay", F.when(bare, F.col("__lines")).otherwise(F.col("__stay")))
    dropped = F.coalesce(F.size("__lines") - F.size("__stay"), F.lit(0))
    columns = [F.array_join("__stay", "\n").alias(c) if c == text else F.col(c) for c in docs.columns if c.lower() != "n_lines_dropped"]
    return joined.select(*columns, F.when(F.col(text).isNull(), 0).otherwise(dropped).cast("long").alias("n_lines_dropped"))
