"""The history audit finds every seeded violation in a damaged copy."""

import datetime as dt

from tiercast.operators.audit import history_violations, twin_differences
from tests.helpers import rows

SCHEMA = "product_id bigint, price double, __start_at timestamp_ntz, __end_at timestamp_ntz, __is_current boolean"


def t(h):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)


def test_sound_history_is_clean(spark):
    df = spark.createDataFrame([(1, 1.0, t(0), t(5), False), (1, 2.0, t(5), None, True), (2, 3.0, t(1), t(1), False)], SCHEMA)
    assert history_violations(df, ["product_id"]).count() == 0


def test_seeded_violations_are_found(spark):
    damaged = [
        (1, 1.0, t(0), None, True),  # two open versions
        (1, 2.0, t(3), None, True),
        (2, 1.0, t(5), t(2), False),  # starts after it ends
        (3, 1.0, t(0), t(10), False),  # overlaps the next
        (3, 2.0, t(4), t(12), False),
        (4, 1.0, t(0), t(1), True),  # flag disagrees with the end
        (5, 1.0, t(0), t(2), False),  # zero-length versions never overlap
        (5, 1.0, t(2), t(2), False),
        (5, 1.0, t(2), None, True),
    ]
    df = spark.createDataFrame(damaged, SCHEMA)
    got = rows(history_violations(df, ["product_id"]))
    assert got == [(1, "multiple_open"), (1, "overlap"), (2, "start_after_end"), (3, "overlap"), (4, "current_flag")]


def test_twin_differences(spark):
    cur = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "product_id bigint, price double")
    hist = spark.createDataFrame(
        [(1, 1.0, t(0), None, True), (2, 9.0, t(0), None, True), (4, 4.0, t(0), None, True), (3, 3.0, t(0), t(1), False)],
        SCHEMA,
    )
    got = rows(twin_differences(cur, hist, ["product_id"]))
    assert got == [(2, "values_differ"), (3, "only_current"), (4, "only_history")]
