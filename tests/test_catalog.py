"""Tables published under catalog names."""

import datetime as dt

import pytest

from tiercast import catalog
from tiercast.plans.published_sales import publish_sales
from tests.helpers import rows


def test_layers_are_published_by_name(spark, scratch):
    day, at = "01-02-2024", dt.datetime(2024, 1, 2)
    schema = "sale_id bigint, date string, revenue double, ingested_at timestamp_ntz"
    spark.createDataFrame([(1, day, 100.0, at), (2, day, 20.0, at), (3, "bad", 1.0, at)], schema).write.parquet(f"{scratch}/one")
    spark.createDataFrame([(1, day, 100.0, at)], schema).write.parquet(f"{scratch}/two")
    catalog.create_schema(spark, "published_test", f"{scratch}/schema")
    for path, total in (("one", [("2024-01-02", 126), (None, 1.05)]), ("two", [("2024-01-02", 105)]), ("one", [("2024-01-02", 126), (None, 1.05)])):
        catalog.point(spark, "published_test.sales", f"{scratch}/{path}", "What was delivered, 100% of it: the shop's own.")
        described = publish_sales(spark, "published_test.sales", "published_test", f"{scratch}/layers")
        assert rows(spark.table("published_test.cur_sales")) == total
    found = {(r.table_name, r.column_name): r for r in described.collect()}
    assert len(found) == 4 + 4 + 2 + 9
    assert (found["src_sales", "date"].data_type, found["src_sales", "ingested_at"].data_type) == ("date", "timestamp_ntz")
    assert found["cur_sales", "date"].table_comment == "Gold layer daily revenue aggregation."
    assert {r.n_rows for (table, _), r in found.items() if table == "total_sales"} == {0}
    assert spark.readStream.table("published_test.enr_sales").isStreaming
    assert spark.catalog.getTable("published_test.sales").description.endswith("the shop's own.")


def test_a_table_moves_to_files_with_other_columns(spark, scratch):
    catalog.create_schema(spark, "published_test", f"{scratch}/schema")
    catalog.publish(spark.range(3), "published_test.changing", "first", f"{scratch}/t")
    catalog.publish(spark.range(2).selectExpr("id", "'x' AS more"), "published_test.changing", "second", f"{scratch}/t")
    assert rows(spark.table("published_test.changing")) == [(0, "x"), (1, "x")]
    assert spark.read.parquet(f"{scratch}/t/v=1").count() == 3


def test_a_table_of_the_catalog_itself_is_kept(spark, scratch):
    catalog.create_schema(spark, "published_test", f"{scratch}/schema")
    spark.range(3).write.mode("overwrite").saveAsTable("published_test.managed")
    with pytest.raises(ValueError, match="no external table"):
        catalog.publish(spark.range(1), "published_test.managed", "", f"{scratch}/t")
    assert spark.table("published_test.managed").count() == 3
