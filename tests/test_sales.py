"""Sales layers on small made-up rows, including odd dates."""

import os

import pytest
from pyspark.sql import functions as F

from tiercast import storage
from tiercast.plans import sales
from tests.helpers import rows

RAW = [
    (1, "01-02-2024", 100.0),
    (2, None, 5.0),
    (3, "", 6.0),
    (4, "02-30-2024", 7.0),
    (5, " 01-02-2024", 8.0),
    (6, "01-02-2024", None),
]


def test_quarantine_counts_and_split(spark, scratch):
    os.makedirs(f"{scratch}/src", exist_ok=True)
    spark.createDataFrame(RAW, "sale_id bigint, date string, revenue double").write.parquet(
        f"{scratch}/src/sales_raw.parquet"
    )
    good = sales.quarantine_bad_dates(spark, f"{scratch}/src", f"{scratch}/out")
    assert rows(good, ["sale_id"]) == [(1,), (6,)]
    bad = storage.read_current(spark, f"{scratch}/out/sales_raw_bad_dates")
    assert rows(bad, ["sale_id", "reason"]) == [(2, "missing"), (3, "missing"), (4, "malformed"), (5, "malformed")]
    counts = storage.read_current(spark, f"{scratch}/out/sales_raw_bad_date_counts")
    assert rows(counts) == [("malformed", 2), ("missing", 2)]


def test_layers_keep_every_row(spark, scratch):
    os.makedirs(f"{scratch}/src", exist_ok=True)
    spark.createDataFrame(RAW + RAW, "sale_id bigint, date string, revenue double").write.parquet(
        f"{scratch}/src/sales_raw.parquet"
    )
    gold = sales.build_layers(spark, f"{scratch}/src", f"{scratch}/out")
    got = {r.date.isoformat() if r.date else None: r.total_revenue for r in gold.collect()}
    assert got == {"2024-01-02": pytest.approx(210.0), None: pytest.approx(2 * (5 + 6 + 7 + 8) * 1.05)}
    assert storage.read_current(spark, f"{scratch}/out/enr_sales").count() == 12
    assert storage.read_current(spark, f"{scratch}/out/src_sales").where(F.col("date").isNull()).count() == 8
