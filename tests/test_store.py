"""Versioned table replacement: whole old or whole new table, never partial."""

import pytest
from pyspark.sql import functions as F

from lakemart.sources.store import TableStore


def test_replace_changes_schema_and_leaves_no_stale_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_layers()
    store.replace("dw_silver", "t", spark.createDataFrame([(1, "a")], "x int, y string"))
    out = store.replace("dw_silver", "t", spark.createDataFrame([("p", 2.5, None)], "a string, b double, c string"))
    assert out.columns == ["a", "b", "c"]
    assert [tuple(r) for r in store.read("dw_silver", "t").collect()] == [("p", 2.5, None)]
    assert len(store.versions("dw_silver", "t")) == 1


def test_failed_write_keeps_previous_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("dw_gold", "t", spark.createDataFrame([(1,), (2,)], "x int"))
    broken = spark.range(100).repartition(4).withColumn(
        "boom", F.when(F.spark_partition_id() == 2, F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        store.replace("dw_gold", "t", broken)
    assert sorted(r.x for r in store.read("dw_gold", "t").collect()) == [1, 2]
    # A new store on the same root (a restarted job) still sees the old version.
    assert TableStore(spark, scratch).read("dw_gold", "t").count() == 2


def test_missing_table_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, scratch).read("dw_bronze", "nothing")

def test_stored_rows_are_packed_with_zstd(spark, scratch):
    store = TableStore(spark, scratch)
    whole = store.replace("dw_silver", "t", spark.range(5))
    more = store.append("dw_silver", "t", spark.range(5, 9))
    assert all(name.endswith(".zstd.parquet") for name in [*whole.inputFiles(), *more.inputFiles()])
