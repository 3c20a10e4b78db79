"""Raw JSON-lines files: line numbers over splits, and the ledger of files."""

import os

import pytest

from tiercast.plans.landed_files import ingest_landed_files
from tests.helpers import rows


def drop_file(landing, at, name, text):
    folder = f"{landing}/landed_at={at.replace(':', '%3A')}/file_name={name.replace('/', '%2F')}"
    os.makedirs(folder)
    with open(f"{folder}/part-0.txt", "w", newline="") as f:
        f.write(text)


# Made-up landing files: a good one, one with an empty line, a carriage return
# inside a line and a cut-off object, and the first one again under another name.
GOOD = '{"sale_id": 1, "revenue": 2.5}\n {"sale_id": 2, "revenue": "7"} \n'
BAD = '{"sale_id": 3, "revenue": 4}\n\n{"sale_id": 4,\r"revenue": 1}\n{"sale_id": 5, "rev\n'


@pytest.mark.parametrize("files", [1, None])
def test_every_file_is_listed_and_each_content_ingested_once(spark, scratch, files):
    run = [spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/ck", files]
    drop_file(f"{scratch}/landing", "2024-01-02 03:04:05", "a/b.json", GOOD)
    drop_file(f"{scratch}/landing", "2024-01-03 00:00:00", "c.json", BAD)
    ingest_landed_files(*run)
    drop_file(f"{scratch}/landing", "2024-01-04 00:00:00", "again.json", GOOD)
    drop_file(f"{scratch}/landing", "2024-01-05 00:00:00", "a/b.json", GOOD[:-1])
    for _ in range(2):  # the second run finds nothing new
        ledger = ingest_landed_files(*run)
        assert rows(ledger, ["file_name", "n_lines", "n_records", "first_bad_line", "total_revenue", "ingested"]) == [
            ("a/b.json", 2, 2, None, 2.5, True), ("a/b.json", 2, 2, None, 2.5, True), ("again.json", 2, 2, None, 2.5, False), ("c.json", 4, 2, 2, 5, True),
        ]
        stored = spark.read.parquet(f"{scratch}/t/landed_sales/*")
        assert rows(stored, ["file_name", "line_no", "sale_id"]) == [
            ("a/b.json", 1, 1), ("a/b.json", 1, 1), ("a/b.json", 2, 2), ("a/b.json", 2, 2), ("c.json", 1, 3), ("c.json", 3, 4),
        ]
    assert str(ledger.orderBy("landed_at").first().landed_at) == "2024-01-02 03:04:05"


def test_a_large_file_is_read_by_several_tasks(spark, scratch):
    lines = "".join(f'{{"sale_id": {i}, "revenue": 1}}\n' if i % 1000 else "\n" * (i % 7 + 1) for i in range(1, 20_001))
    drop_file(f"{scratch}/landing", "2024-01-02 00:00:00", "large.json", lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        ledger = ingest_landed_files(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/ck").first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = lines.split("\n")[:-1]
    assert (ledger.n_lines, ledger.first_bad_line) == (len(whole), 1000)
    assert spark.read.parquet(f"{scratch}/t/raw_lines/*").select("split").distinct().count() > 5
    stored = spark.read.parquet(f"{scratch}/t/landed_sales/*").select("line_no", "sale_id").collect()
    assert len(stored) == 19_980 and all(whole[r.line_no - 1].startswith(f'{{"sale_id": {r.sale_id},') for r in stored)
