"""Quality rules on streams.

``rules_handler`` appends the rows passing every drop rule to a silver log
and the batch's per-rule counts to a metrics log, both keyed on the batch
id so a replayed batch writes nothing twice.

``checked_load_handler`` enforces fail rules per load: the counts are
recorded first (also for a rejected load), then the load is either appended
whole or rejected with ``QualityViolation``, which stops the stream before
the batch commits; a restart counts the rejected load again and fails again
until its input or the rules are corrected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.operators.quality import (
    QualityViolation,
    Rule,
    broken_fail_rules,
    keep_passing,
    rule_counts,
    with_rule_flags,
)
from tiercast.streaming.sinks import BatchLog


# Loads have numbers below this, so that a micro-batch and a load make one number.
LOADS = 1_000_000
_METRICS = "dataset string, batch_id long, rule string, action string, passed long, failed long"


def _metrics(batch: DataFrame, rules: Sequence[Rule], dataset: str, batch_id: int) -> DataFrame:
    counts = rule_counts(batch, rules, dataset)
    return counts.select(
        "dataset", F.lit(batch_id).cast("bigint").alias("batch_id"), "rule", "action", "passed", "failed"
    )


def rules_handler(
    rules: Sequence[Rule],
    dataset: str,
    silver_dir: str,
    metrics_dir: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
):
    silver, metrics = BatchLog(silver_dir), BatchLog(metrics_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        metrics.write(_metrics(batch, rules, dataset, batch_id), batch_id)
        kept = keep_passing(with_rule_flags(batch, rules), rules)
        silver.write(transform(kept) if transform else kept, batch_id)

    return apply


def checked_load_handler(rules: Sequence[Rule], dataset: str, target_dir: str, metrics_dir: str, load: str):
    """Append the loads of each micro-batch whole, in the order of ``load``,
    up to the first that breaks a fail rule.

    Accepted loads are stored each for itself, so when the micro-batch runs
    again after a rejection, only the rejected load and those after it are
    counted and written.
    """
    target, metrics = BatchLog(target_dir), BatchLog(metrics_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = rule_counts(batch, rules, dataset, group_by=[load]).orderBy(load).collect()
        for number in dict.fromkeys(row[load] for row in counts):
            entry = batch_id * LOADS + number
            if target.is_written(spark, entry):
                continue
            own = [row for row in counts if row[load] == number]
            found = [(dataset, batch_id, row["rule"], row["action"], row["passed"], row["failed"]) for row in own]
            metrics.write(spark.createDataFrame(found, _METRICS), entry, replace=True)
            broken, failed = broken_fail_rules(own, rules)
            if broken:
                raise QualityViolation(dataset, broken, failed)
            target.write(batch.where(F.col(load) == number), entry)

    return apply
