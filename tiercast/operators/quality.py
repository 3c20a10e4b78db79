"""Row-level data-quality rules with warn, drop and fail policies.

A rule is a name, a SQL boolean expression (or Column) and an action.  A rule
holds for a row only where the expression is *true*: null is a violation, so
every rule is evaluated as ``coalesce(expr, false)``.

Counts are always taken over all input rows and per rule, independently: a
row breaking two rules counts under both, and a dropped row is dropped once.
Counting is one aggregate of ``count_if`` per rule, computed partially on
every map task; the result is one small row per rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIONS = ("warn", "drop", "fail")


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str | Column
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}; expected one of {ACTIONS}")

    def holds(self) -> Column:
        c = F.expr(self.condition) if isinstance(self.condition, str) else self.condition
        return F.coalesce(c, F.lit(False))


class QualityViolation(Exception):
    """Raised when a rule with the 'fail' action is broken."""

    def __init__(self, dataset: str, broken: Sequence[str], counts: dict[str, int] | None = None):
        self.dataset = dataset
        self.broken = list(broken)
        self.counts = counts or {}
        detail = ", ".join(f"{r} ({self.counts.get(r, '?')} rows)" for r in self.broken)
        super().__init__(f"{dataset}: quality rules broken: {detail}")


def flag_column(rule: Rule) -> str:
    return f"__ok_{rule.name}"


def with_rule_flags(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add one boolean ``__ok_<rule>`` column per rule."""
    return df.withColumns({flag_column(r): r.holds() for r in rules})


def keep_passing(flagged: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Rows passing every 'drop' rule, without the flag columns."""
    rules = list(rules)
    cond = F.lit(True)
    for r in rules:
        if r.action == "drop":
            cond = cond & F.col(flag_column(r))
    out = flagged.where(cond)
    return out.drop(*[flag_column(r) for r in rules])


def rule_counts(
    df: DataFrame,
    rules: Sequence[Rule],
    dataset: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Pass and fail counts per rule (and per ``group_by`` group).

    Output columns: ``dataset``, the group columns, ``rule``, ``action``,
    ``passed`` and ``failed`` (bigint).  With no grouping an empty input
    still yields one row per rule with zero counts.
    """
    rules = list(rules)
    aggs = []
    for i, r in enumerate(rules):
        ok = r.holds()
        aggs.append(F.count_if(ok).alias(f"p{i}"))
        aggs.append(F.count_if(~ok).alias(f"f{i}"))
    wide = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("bigint").alias("passed"),
                    F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias("failed"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return wide.select(
        F.lit(dataset).alias("dataset"), *[F.col(g) for g in group_by], per_rule.alias("m")
    ).select("dataset", *group_by, "m.rule", "m.action", "m.passed", "m.failed")


def broken_fail_rules(counts_rows, rules: Sequence[Rule]) -> tuple[list[str], dict[str, int]]:
    """From collected ``rule_counts`` rows (one per rule), the fail rules that broke."""
    fail_names = {r.name for r in rules if r.action == "fail"}
    failed = {row["rule"]: int(row["failed"]) for row in counts_rows}
    broken = [r.name for r in rules if r.name in fail_names and failed.get(r.name, 0) > 0]
    return broken, failed


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("rule", T.StringType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("passed", T.LongType(), False),
        T.StructField("failed", T.LongType(), False),
    ]
)


def observe_rules(flagged: DataFrame, rules: Sequence[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule pass and fail counters to a frame from
    ``with_rule_flags``.

    The counters are filled by whatever action later runs over the returned
    frame (typically the write of the kept rows), so data and counts come
    from one pass over the input.  Filters placed after this frame do not
    change the counts.  The counters read the flag columns, so each rule is
    evaluated once per row.
    """
    rules = list(rules)
    obs = Observation(name)
    aggs = []
    for i, r in enumerate(rules):
        ok = F.col(flag_column(r))
        aggs.append(F.count_if(ok).alias(f"p{i}"))
        aggs.append(F.count_if(~ok).alias(f"f{i}"))
    return flagged.observe(obs, *aggs), obs


def observed_counts(obs: Observation, rules: Sequence[Rule], dataset: str) -> list[tuple]:
    """Rows of ``COUNTS_SCHEMA`` from a completed observation."""
    got = obs.get
    return [
        (dataset, r.name, r.action, int(got.get(f"p{i}") or 0), int(got.get(f"f{i}") or 0))
        for i, r in enumerate(rules)
    ]
