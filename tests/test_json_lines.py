"""Landed JSON lines: classification, parsing and schema discovery."""

import pytest
from pyspark.sql import types as T

from tiercast.sources import json_lines
from tests.helpers import rows

LINES = [
    ("f", 1, '{"sale_id": 1, "revenue": 2.5, "date": "01-02-2024"}', None),
    ("f", 2, "", "empty"),
    ("f", 3, "   ", "empty"),
    ("f", 4, "<<truncated>>", "unparseable"),
    ("f", 5, "[1, 2", "unparseable"),
    ("f", 6, "{}}", "unparseable"),
    ("f", 7, "null", "unparseable"),
    ("f", 8, '{"sale_id": 80000001548, "customer_id": 1', "unparseable"),
    ("f", 9, '[{"sale_id": 1}]', "unparseable"),
    ("f", 10, '{"sale_id": 1} {"sale_id": 2}', "unparseable"),
    ("f", 11, '{"revenue": 3, "sale_id": "12", "extra": true}', None),
    ("f", 12, '  {"coupon": {"code": "A", "pct": 5}}\n', None),
    ("f", 13, "{}", None),
]



def discovered(lines):
    """The fields of ``lines`` taken as one load."""
    found = json_lines.discover_fields(lines.selectExpr("1 AS load", "body"), "load")[1]
    if isinstance(found, Exception):
        raise found
    return found


def lines(spark):
    return spark.createDataFrame([(f, n, b) for f, n, b, _ in LINES], "file_name string, line_no int, body string")


def test_bad_lines_and_reasons(spark):
    got = rows(json_lines.quarantine(lines(spark)), ["line_no", "reason"])
    assert got == sorted([(n, r) for _, n, _, r in LINES if r], key=repr)


def test_parse_declared_schema(spark):
    schema = "sale_id bigint, revenue double, date string, coupon struct<code: string, pct: int>"
    out = json_lines.parse_lines(lines(spark), schema)
    got = {r.line_no: r for r in out.collect()}
    assert set(got) == {1, 11, 12, 13}
    assert got[1].sale_id == 1 and got[1].revenue == 2.5 and got[1].date == "01-02-2024"
    assert got[11].sale_id is None and got[11].revenue == 3.0  # a string is the wrong type
    assert got[12].coupon.code == "A" and got[12].coupon.pct == 5


def test_discover_and_widen(spark):
    first = spark.createDataFrame([('{"sale_id": 1, "revenue": 2.5}',)], "body string")
    later = spark.createDataFrame([('{"sale_id": 2, "revenue": 3, "channel": "web", "coupon": {"code": "X", "pct": 1}}',)], "body string")
    s1 = discovered(first)
    assert [(f.name, f.dataType.simpleString()) for f in s1.fields] == [("sale_id", "bigint"), ("revenue", "double")]
    s2 = json_lines.widen(s1, discovered(later))
    assert [f.name for f in s2.fields] == ["sale_id", "revenue", "channel", "coupon"]
    assert s2["coupon"].dataType.simpleString() == "struct<code:string,pct:bigint>"


def test_changed_type_fails(spark):
    known = T.StructType([T.StructField("sale_id", T.LongType())])
    seen = discovered(spark.createDataFrame([('{"sale_id": "x"}',)], "body string"))
    with pytest.raises(json_lines.SchemaChanged):
        json_lines.widen(known, seen)


def test_fields_of_the_wrong_type_are_null(spark):
    bodies = [
        '{"date": 5, "channel": {"a": 1}, "revenue": "NaN", "quantity": 2.5, "coupon": {"code": 7, "pct": 3}}',
        '{"date": "01-02-2024", "channel": "web", "revenue": 3, "quantity": 2, "coupon": {"code": "x", "pct": 3}}',
        '{"date": "a", "date": "b", "revenue": 1.5}',
    ]
    lines = spark.createDataFrame([(b,) for b in bodies], "body string")
    out = json_lines.parse_lines(lines, "date string, channel string, revenue double, quantity int, coupon struct<code: string, pct: int>").collect()
    assert [tuple(r)[:4] for r in out] == [(None, None, None, None), ("01-02-2024", "web", 3.0, 2), ("b", None, 1.5, None)]
    assert [r.coupon and tuple(r.coupon) for r in out] == [(None, 3), ("x", 3), None]
    assert json_lines.quarantine(lines).count() == 0


def test_types_wait_for_a_value_and_never_mix(spark):
    lines = spark.createDataFrame([('{"a": null, "b": 1}',), ('{"a": null, "b": 2}',)], "body string")
    assert discovered(lines).simpleString() == "struct<b:bigint>"
    mixed = spark.createDataFrame([('{"b": "1"}',), ('{"b": 2}',)], "body string")
    with pytest.raises(json_lines.SchemaChanged, match="'b'"):
        discovered(mixed)
