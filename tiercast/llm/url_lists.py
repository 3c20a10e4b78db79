"""Judge page captures by the URL list entries in force when they were fetched.

A list changes: entries are added, taken off and added again.  Each entry
names a host, which covers its subdomains, or a host and a path, which covers
what lies below it on that host alone.  Its dated changes become intervals in
which it is in force, and a capture is matched to intervals by the hosts and
paths that cover its URL and by the time of its fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.operators.sequence import next_in_sequence


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``changes`` (``entry``, ``changed_at``, ``listed``) as intervals
    (``entry``, ``since``, ``until``) in which the entry is listed.

    ``until`` is not included, and null while the entry is in force.  Of
    changes at one time, a listing wins.  Changes without an entry, a time or
    a state are left out; hosts count without regard to case.
    """
    known = changes.select(_entry_key(F.col("entry")).alias("entry"), "changed_at", "listed").dropna()
    states = known.groupBy("entry", "changed_at").agg(F.max("listed").alias("listed"))
    bounded = next_in_sequence(states, ["entry"], ["changed_at"], "changed_at", "until")
    return bounded.where("listed").select("entry", F.col("changed_at").alias("since"), "until")


def _entry_key(entry: Column) -> Column:
    """Host in lower case, path as it is, no slash at the end."""
    entry = F.regexp_replace(F.trim(entry), "/+$", "")
    host = F.lower(F.substring_index(entry, "/", 1))
    key = F.concat(host, F.substring(entry, F.length(host) + 1, F.length(entry)))
    return F.when(key != "", key)


def covering_entries(url: Column) -> Column:
    """All entries that would cover ``url``: its host, the domains above it,
    and the host with each beginning of the path."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"\.+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    steps = F.filter(F.split(F.try_parse_url(url, F.lit("PATH")), "/"), lambda step: step != "")
    paths = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``blocked`` and ``n_entries``, the number of entries in force that
    cover the URL, to every row of ``captures``.

    Captures of one URL at one time are judged once.  A capture without a URL,
    a host or a fetch time is covered by none.  Columns of these two names are
    replaced; an empty list blocks nothing.
    """
    kept = captures.drop("blocked", "n_entries")
    seen = kept.select(F.col(url).alias("__url"), F.col(fetched_at).alias("__at")).dropna().distinct()
    asked = seen.withColumn("entry", F.explode(covering_entries(F.col("__url"))))
    active = (F.col("since") <= F.col("__at")) & (F.col("until").isNull() | (F.col("__at") < F.col("until")))
    hits = asked.join(validity_intervals(changes), "entry").where(active).groupBy("__url", "__at").agg(F.count("*").alias("n_entries"))
    judged = kept.join(hits, (kept[url] == hits["__url"]) & (kept[fetched_at] == hits["__at"]), "left").drop("__url", "__at")
    return judged.withColumn("n_entries", F.coalesce("n_entries", F.lit(0))).withColumn("blocked", F.col("n_entries") > 0)
