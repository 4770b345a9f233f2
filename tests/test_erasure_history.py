"""People erased from all layers, and the history of the customer table. All people here are made up."""

import pytest

from lakemart.plans import erasure, history, mart, refresh
from lakemart.sources.buckets import merge_by_key
from lakemart.sources.store import TableStore
from tests import golden
from tests.test_batches import RAW_NAMES, rows

AS_OF = "2018-04-01"


def warehouse(spark, root):
    store = TableStore(spark, root)
    for name, frame in golden.frames(spark).items():
        store.replace("dw_bronze", RAW_NAMES[name], frame)
    refresh.silver_layer_refresh(store, store.layer_source("dw_bronze"), refresh.MART_SOURCE_TABLES)
    refresh.gold_refresh(store, AS_OF)
    return store


def people(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_unique_id string")


def check_erased(spark, store, ids):
    """The warehouse equals one that never held the people."""
    raw = golden.frames(spark)
    accounts = {r.customer_id for r in raw["customers"].collect() if r.customer_unique_id in ids}
    orders = {r.order_id for r in raw["orders"].collect() if r.customer_id in accounts}
    for name, frame in raw.items():
        doomed = {"customers": ("customer_id", accounts), "products": ("product_id", ())}.get(name, ("order_id", orders))
        left = frame.where(~frame[doomed[0]].isin(*doomed[1]) | frame[doomed[0]].isNull()) if doomed[1] else frame
        assert rows(store.read("dw_bronze", RAW_NAMES[name])) == rows(left)
        assert rows(store.read("dw_silver", RAW_NAMES[name])) == rows(refresh.recipe_for(RAW_NAMES[name])(left))
    silver = [store.read("dw_silver", name) for name in
              ("shoppers", "shop_orders", "order_lines", "catalog_products", "order_payments")]
    assert rows(store.read("dw_gold", refresh.MART_TABLE)) == rows(mart.customer_sales_mart(*silver, AS_OF))


def test_erased_people_are_gone_from_every_layer(spark, scratch):
    store = warehouse(spark, scratch)
    merge_by_key(store, "dw_silver", "shop_orders", store.read("dw_silver", "shop_orders").limit(1), ["order_id"])
    report = erasure.erase_persons(store, people(spark, "u1", "nobody", None), AS_OF).collect()
    assert len(report) == 11 and sum(r.removed_rows for r in report if r.layer == "bronze") > 3
    check_erased(spark, store, {"u1"})
    assert erasure.leftover_versions(store) == []
    again = erasure.erase_persons(store, people(spark, "u1"), AS_OF).collect()
    assert [r.removed_rows for r in again] == [0] * 11


@pytest.mark.parametrize("writes", [1, 4, 7])
def test_an_erasure_stopped_midway_is_completed_by_the_next(spark, scratch, monkeypatch, writes):
    warehouse(spark, scratch)
    store, done = TableStore(spark, scratch), []
    change = store.change_parts

    def stop(*args):
        if len(done) == writes:
            raise KeyboardInterrupt
        done.append(args[:2])
        return change(*args)

    monkeypatch.setattr(store, "change_parts", stop)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_persons(store, people(spark, "u1", "u4"), AS_OF)
    store = TableStore(spark, scratch)
    erasure.erase_persons(store, people(spark, "u1", "u4"), AS_OF)
    check_erased(spark, store, {"u1", "u4"})
    assert erasure.leftover_versions(store)  # what the stopped runs wrote is listed for the user


LOADS = {"2024-01-01": [("c1", "campinas"), ("c2", None), ("c3", "santos"), ("c3", "santos")],
         "2024-02-01": [("c1", "jundiai"), ("c2", None)],
         "2024-03-01": [("c1", "campinas"), ("c2", None), ("c4", "santos")]}


def test_customer_history_holds_every_load(spark, scratch):
    for date, load in LOADS.items():
        store = TableStore(spark, scratch)  # each load runs in a job of its own
        out = history.take_load(store, spark.createDataFrame(load, "customer_id string, customer_city string"), date)
    assert [(*r[:2], *map(str, r[2:])) for r in sorted(out.collect(), key=lambda r: (r[0], r[2]))] == [
        ("c1", "campinas", "2024-01-01", "2024-02-01"), ("c1", "jundiai", "2024-02-01", "2024-03-01"),
        ("c1", "campinas", "2024-03-01", "None"), ("c2", None, "2024-01-01", "None"),
        ("c3", "santos", "2024-01-01", "2024-02-01"), ("c4", "santos", "2024-03-01", "None")]
    for date, load in LOADS.items():
        assert rows(history.customers_at(out, date)) == sorted(set(load), key=lambda r: tuple((v is None, str(v)) for v in r))
    version = store.version_of("dw_silver", history.HISTORY_TABLE)
    newest = spark.createDataFrame(LOADS["2024-03-01"], "customer_id string, customer_city string")
    assert rows(history.take_load(store, newest, "2024-03-01")) == rows(out)
    assert store.version_of("dw_silver", history.HISTORY_TABLE) == version
    with pytest.raises(ValueError):
        history.take_load(store, newest, "2024-02-15")


def test_people_leave_the_history_too(spark, scratch):
    store = warehouse(spark, scratch)
    history.take_load(store, store.read("dw_silver", "shoppers"), "2024-01-01")
    erasure.erase_persons(store, people(spark, "u1"), AS_OF)
    out = history.take_load(store, store.read("dw_silver", "shoppers"), "2024-02-01")
    assert out.where("customer_unique_id = 'u1' or valid_to is not null").count() == 0
    assert out.count() == store.read("dw_silver", "shoppers").count()
