import datetime as dt

from pyspark.sql import functions as F

from tiercast.functions import date_problem, email_is_valid, marked_up, parse_strict_date, register_email_check


def test_strict_dates(spark):
    cases = {
        "01-02-2024": dt.date(2024, 1, 2),
        "02-29-2024": dt.date(2024, 2, 29),
        "02-30-2024": None,
        "1-5-2024": None,
        "2024-01-05": None,
        "": None,
        " 01-02-2024": None,
        "01-02-2024 ": None,
        "13-01-2024": None,
        "01/02/2024": None,
        "01-02-2024 10:00": None,
        "N/A": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["p"] for r in df.select("d", parse_strict_date("d").alias("p")).collect()}
    assert got == cases


def test_date_problem_reasons(spark):
    df = spark.createDataFrame([(None,), ("",), ("02-30-2024",), ("01-02-2024",)], "d string")
    got = {r["d"]: r["r"] for r in df.select("d", date_problem("d").alias("r")).collect()}
    assert got == {None: "missing", "": "missing", "02-30-2024": "malformed", "01-02-2024": None}


def test_markup_is_double_and_unrounded(spark):
    df = spark.createDataFrame([(100,), (None,)], "r int").select(marked_up("r").alias("m"))
    assert df.schema["m"].dataType.simpleString() == "double"
    assert [r["m"] for r in df.collect()] == [105.0, None]


EMAILS_VALID = ["a.b+c@example.com", "A_1%@x-y.ORG", "a..b@x..com", "a@b.co\n"]
EMAILS_INVALID = [None, "", "a@b", "a@b.c", "a@b.c0", "a b@x.com", "a@@x.com", "é@x.com", "a@b.co ", "a@b.co\r",
                  "a@b.co\n\n", "a@b.co\u200b", " a@b.co"]


def test_email_rule(spark):
    df = spark.createDataFrame([(e,) for e in EMAILS_VALID + EMAILS_INVALID], "email string")
    got = {r["email"]: r["ok"] for r in df.select("email", email_is_valid("email").alias("ok")).collect()}
    assert all(got[e] for e in EMAILS_VALID)
    assert not any(got[e] for e in EMAILS_INVALID)


def test_email_check_usable_in_sql(spark):
    name = register_email_check(spark)
    df = spark.createDataFrame([(e,) for e in EMAILS_VALID + EMAILS_INVALID], "email string")
    native = df.select(email_is_valid("email").alias("a"), F.expr(f"{name}(email)").alias("b"))
    assert all(r["a"] == r["b"] for r in native.collect())


def test_email_check_stays_in_jvm(spark):
    df = spark.createDataFrame([("a@b.co",)], "email string").select(email_is_valid("email"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_the_year_0000_is_no_date(spark):
    df = spark.createDataFrame([("01-02-0000",), ("01-02-0001",)], "d string")
    assert [r[0] is None for r in df.select(parse_strict_date("d")).collect()] == [True, False]


def test_ascii_emails_in_a_named_rule(spark):
    from tiercast.functions import register_ascii_email, register_email_check

    # Made-up addresses.
    cases = [
        ("a@M\u00dcnchen.example", "a@xn--mnchen-3ya.example", True), ("a@M\u00fcnchen.EXAMPLE", "a@xn--mnchen-3ya.example", True), ("A@b@C\u200b.org", "A@b@c.org", False),
        ("a@c\u200b.org", "a@c.org", True), ("\u00e9@c.org", "\u00e9@c.org", False), ("a@b..org", None, False), ("a@" + "x" * 64 + ".org", None, False),
        ("a@b.\u0440\u0444", "a@b.xn--p1ai", False), ("none", None, False), (None, None, False), ("", None, False),
    ]
    to_ascii, valid = register_ascii_email(spark), register_email_check(spark)
    df = spark.createDataFrame([c[:1] for c in cases], "email string")
    found = df.selectExpr("email", f"{to_ascii}(email) AS a", f"{valid}({to_ascii}(email)) AS ok").collect()
    assert [tuple(r) for r in found] == cases
