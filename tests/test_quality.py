import pytest

from tiercast import storage
from tiercast.operators.quality import QualityViolation, Rule, keep_passing, rule_counts, with_rule_flags
from tiercast.plans.quality import checked_publish

ROWS = [(1, 5.0), (None, 5.0), (3, None), (None, 0.0)]
SCHEMA = "product_id bigint, price double"


def rules(action):
    return [Rule("has_id", "product_id IS NOT NULL", action), Rule("positive", "price > 0", action)]


def counts(df, rs):
    return {r["rule"]: (r["passed"], r["failed"]) for r in rule_counts(df, rs, "t").collect()}


def test_warn_keeps_all_and_counts_nulls_as_failures(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rs = rules("warn")
    assert keep_passing(with_rule_flags(df, rs), rs).count() == 4
    assert counts(df, rs) == {"has_id": (2, 2), "positive": (2, 2)}


def test_drop_keeps_only_passing_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rs = rules("drop")
    kept = keep_passing(with_rule_flags(df, rs), rs).collect()
    assert [(r.product_id, r.price) for r in kept] == [(1, 5.0)]
    assert counts(df, rs) == {"has_id": (2, 2), "positive": (2, 2)}


def test_empty_input_counts_zero(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert counts(df, rules("warn")) == {"has_id": (0, 0), "positive": (0, 0)}


def test_fail_raises_and_keeps_target(spark, scratch):
    good = spark.createDataFrame([(1, 5.0)], SCHEMA)
    checked_publish(good, rules("fail"), "products_table", scratch)
    bad = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(QualityViolation) as err:
        checked_publish(bad, rules("fail"), "products_table", scratch)
    assert set(err.value.broken) == {"has_id", "positive"}
    table = storage.read_current(spark, f"{scratch}/products_table")
    assert [(r.product_id, r.price) for r in table.collect()] == [(1, 5.0)]
    stored = storage.read_current(spark, f"{scratch}/products_table_rule_counts")
    assert {r["rule"]: r["failed"] for r in stored.collect()} == {"has_id": 2, "positive": 2}


def test_fail_on_first_run_leaves_no_table(spark, scratch):
    bad = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(QualityViolation):
        checked_publish(bad, rules("fail"), "products_table", scratch)
    assert storage.read_current(spark, f"{scratch}/products_table") is None


def test_mixed_policies(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rs = [Rule("has_id", "product_id IS NOT NULL", "warn"), Rule("positive", "price > 0", "drop")]
    kept = keep_passing(with_rule_flags(df, rs), rs)
    assert sorted(r.product_id or 0 for r in kept.collect()) == [0, 1]


def test_rule_may_call_a_registered_python_function(spark):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("boolean")
    def is_even(v: pd.Series) -> pd.Series:
        return v % 2 == 0

    spark.udf.register("is_even_id", is_even)
    df = spark.createDataFrame([(1, 1.0), (2, 1.0), (None, 1.0)], SCHEMA)
    rs = [Rule("even_id", "is_even_id(product_id)", "drop")]
    assert counts(df, rs) == {"even_id": (1, 2)}
    assert [r.product_id for r in keep_passing(with_rule_flags(df, rs), rs).collect()] == [2]


def test_published_rows_and_observed_counts(spark, scratch):
    from tiercast.plans.quality import apply_rules

    df = spark.createDataFrame(ROWS, SCHEMA)
    kept = apply_rules(df, rules("drop"), "t", scratch)
    assert [(r.product_id, r.price) for r in kept.collect()] == [(1, 5.0)]
    stored = storage.read_current(spark, f"{scratch}/t_rule_counts")
    assert {r["rule"]: (r["passed"], r["failed"]) for r in stored.collect()} == {"has_id": (2, 2), "positive": (2, 2)}
