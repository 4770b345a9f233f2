"""Appends, upserts and incremental refreshes agree with a rebuild from all rows."""

import pytest
from pyspark.sql import functions as F

from lakemart.operators import selecting
from lakemart.plans import incremental, mart, refresh, silver, upsert
from lakemart.sources import buckets
from lakemart.sources.store import TableChanged, TableStore
from tests import golden

RAW_NAMES = {"customers": "shoppers", "orders": "shop_orders", "items": "order_lines",
             "payments": "order_payments", "products": "catalog_products"}
LATER_ORDERS = ["o2", "o6", "o9"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


class Source:
    def __init__(self, tables):
        self.tables = tables

    def table(self, name):
        return self.tables[name]


def test_append_adds_rows_without_rewriting(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("dw_silver", "t", spark.createDataFrame([(1, "a")], "x int, y string"))
    first = store.current_parts("dw_silver", "t")
    out = store.append("dw_silver", "t", spark.createDataFrame([(2, None)], "x int, y string"))
    assert rows(out) == [(1, "a"), (2, None)]
    parts = store.current_parts("dw_silver", "t")
    assert parts[:1] == first and len(parts) == 2
    # A restarted job reads the same table.
    assert rows(TableStore(spark, scratch).read("dw_silver", "t")) == [(1, "a"), (2, None)]
    with pytest.raises(ValueError):
        store.append("dw_silver", "t", spark.createDataFrame([("z",)], "x string"))


def test_failed_append_keeps_previous_rows(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("dw_silver", "t", spark.createDataFrame([(1,), (2,)], "x long"))
    broken = spark.range(100).withColumnRenamed("id", "x").repartition(4).where(
        F.when(F.spark_partition_id() == 2, F.raise_error(F.lit("stop"))).isNull())
    with pytest.raises(Exception):
        store.append("dw_silver", "t", broken)
    assert rows(store.read("dw_silver", "t")) == [(1,), (2,)]


def test_merge_by_key_matches_brute_force(spark, scratch):
    stored = [("a", "shipped", 1), ("a", "delivered", 2), ("b", "created", 3), (None, "x", 4), ("d", None, 5)]
    batch = [("a", "delivered", 9), ("c", "created", 5), ("c", "approved", 6), (None, "y", 7)]
    schema = "order_id string, order_status string, v int"
    store = TableStore(spark, scratch)
    store.replace("dw_silver", "t", spark.createDataFrame(stored, schema))
    expected = [r for r in stored if r[0] not in {r[0] for r in batch}] + batch
    for _ in range(2):  # a repeated merge changes nothing
        got = buckets.merge_by_key(store, "dw_silver", "t", spark.createDataFrame(batch, schema), ["order_id"])
        assert rows(got) == sorted(expected, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_a_merge_leaves_the_files_of_other_buckets_alone(spark, scratch):
    store = TableStore(spark, scratch)
    many = spark.range(2_000).selectExpr("cast(id as string) as k", "id as v")
    store.replace("dw_silver", "t", many)
    buckets.merge_by_key(store, "dw_silver", "t", many.limit(1), ["k"])
    before = set(store.part_names("dw_silver", "t"))
    one = spark.createDataFrame([("7", -1)], "k string, v long")
    out = buckets.merge_by_key(store, "dw_silver", "t", one, ["k"])
    kept = before & set(store.part_names("dw_silver", "t"))
    assert len(kept) == buckets.MIN_BUCKETS - 1 and all("_part=k." in part for part in kept)
    assert out.count() == 2_000 and [r.v for r in out.where("k = '7'").collect()] == [-1]
    # New rows join their bucket without rewriting it, and known rows add nothing.
    before = set(store.part_names("dw_silver", "t"))
    out = buckets.add_new_rows(store, "dw_silver", "t", one.unionByName(one.selectExpr("'new' as k", "v")), ["k"])
    assert {p for p in before if "_part" in p} < set(store.part_names("dw_silver", "t"))
    assert out.count() == 2_001 and sorted(out.columns) == ["k", "v"]


def test_small_additions_are_gathered_up(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    monkeypatch.setattr(buckets, "FILES_PER_BUCKET", 3)
    for i in range(7):
        out = buckets.add_new_rows(store, "dw_silver", "t", spark.createDataFrame([("a", i)], "k string, v int"), ["k"])
    assert sorted(r.v for r in out.collect()) == list(range(7))
    assert len(store.part_names("dw_silver", "t")) < 5


def test_buckets_become_more_as_the_table_grows(spark, scratch, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10)
    store, counts = TableStore(spark, scratch), []
    for start in range(0, 400, 100):
        batch = spark.range(start, start + 100).selectExpr("cast(id as string) as k")
        assert buckets.add_new_rows(store, "dw_silver", "t", batch, ["k"]).count() == start + 100
        counts.append(buckets.Buckets(store, "dw_silver", "t", ["k"]).count)
    assert counts[0] == 4 and counts[-1] > 4
    assert {part.rsplit("of", 1)[1] for part in store.part_names("dw_silver", "t") if "_part" in part} == {str(counts[-1])}


def test_writers_that_overlap_fail_instead_of_losing_rows(spark, scratch):
    one = spark.createDataFrame([(1,)], "x int")
    TableStore(spark, scratch).replace("dw_silver", "t", one)
    store, other = TableStore(spark, scratch), TableStore(spark, scratch)
    listed = store._listed

    def late(layer, name, version):  # the other writer appends between this one's read and its commit
        store._listed = listed
        other.append("dw_silver", "t", spark.createDataFrame([(2,)], "x int"))
        return listed(layer, name, version)

    store._listed = late
    with pytest.raises(TableChanged):
        store.append("dw_silver", "t", spark.createDataFrame([(3,)], "x int"))
    assert rows(store.read("dw_silver", "t")) == [(1,), (2,)]
    assert rows(store.append("dw_silver", "t", spark.createDataFrame([(3,)], "x int"))) == [(1,), (2,), (3,)]


def test_upsert_orders_replaces_older_versions(spark, scratch):
    store = TableStore(spark, scratch)
    raw = golden.frames(spark)["orders"]
    snapshot = spark.createDataFrame(
        [("o6", "c4", "shipped", "2018-03-20 12:00:00", None, None, None, "2018-04-10 00:00:00")],
        golden.ORDERS_SCHEMA)
    refresh.silver_table_refresh(store, Source({"shop_orders": raw.where("order_id != 'o6'").unionByName(snapshot)}),
                                 "shop_orders")
    out = upsert.upsert_orders(store, raw.where("order_id = 'o6'"))
    expected = silver.silver_orders(raw)
    assert rows(out) == rows(expected)


@pytest.fixture
def split_batches(spark):
    frames = golden.frames(spark)
    later = F.col("order_id").isin(LATER_ORDERS)
    first, second = {}, {}
    for key, name in RAW_NAMES.items():
        df = frames[key]
        if "order_id" in df.columns:
            first[name], second[name] = df.where(~later), df.where(later)
        elif key == "customers":
            first[name], second[name] = df.where("customer_id != 'c7'"), df.where("customer_id = 'c7'")
        else:
            first[name], second[name] = df.where("product_id != 'p2'"), df.where("product_id = 'p2'")
    return first, second


def test_incremental_refresh_equals_full_rebuild(spark, scratch, split_batches):
    first, second = split_batches
    store = TableStore(spark, scratch)
    store.create_layers()
    refresh.silver_layer_refresh(store, Source(first), incremental.MART_SOURCES)
    refresh.gold_refresh(store, golden.AS_OF)
    out = incremental.apply_batch(store, second, golden.AS_OF)
    assert list(out.columns) == list(mart.MART_COLUMNS)
    mart_rows = rows(out)
    assert mart_rows == sorted(golden.EXPECTED_MART, key=lambda r: tuple((v is None, str(v)) for v in r))
    silver_orders = rows(store.read("dw_silver", "shop_orders"))
    versions = {(layer, name): store.versions(layer, name) for layer, name in
                [("dw_gold", "dm_vendas_clientes")] + [("dw_silver", n) for n in incremental.MART_SOURCES]}
    # The same batch again changes nothing: no new version of any table.
    again = incremental.apply_batch(store, second, golden.AS_OF)
    assert rows(again) == mart_rows
    assert rows(store.read("dw_silver", "shop_orders")) == silver_orders
    assert {key: store.versions(*key) for key in versions} == versions


def test_rerun_after_a_stop_between_silver_and_mart_finishes_the_mart(spark, scratch, split_batches):
    first, second = split_batches
    store = TableStore(spark, scratch)
    store.create_layers()
    refresh.silver_layer_refresh(store, Source(first), incremental.MART_SOURCES)
    refresh.gold_refresh(store, golden.AS_OF)
    # A first run stored the batch's silver rows and stopped before the mart.
    for name, raw in second.items():
        store.append("dw_silver", name, incremental.new_silver_rows(store.read("dw_silver", name), raw, name))
    out = incremental.apply_batch(store, second, golden.AS_OF)
    assert rows(out) == sorted(golden.EXPECTED_MART, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_next_batch_catches_up_on_one_that_stopped_before_the_mart(spark, scratch, split_batches):
    first, second = split_batches
    store = TableStore(spark, scratch)
    store.create_layers()
    refresh.silver_layer_refresh(store, Source(first), incremental.MART_SOURCES)
    refresh.gold_refresh(store, golden.AS_OF)
    for name, raw in second.items():
        store.append("dw_silver", name, incremental.new_silver_rows(store.read("dw_silver", name), raw, name))
    out = incremental.apply_batch(store, {"shop_orders": first["shop_orders"].limit(1)}, golden.AS_OF)
    assert rows(out) == sorted(golden.EXPECTED_MART, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_later_reference_date_moves_every_account(spark, scratch, split_batches):
    first, second = split_batches
    store = TableStore(spark, scratch)
    store.create_layers()
    refresh.silver_layer_refresh(store, Source(first), incremental.MART_SOURCES)
    refresh.gold_refresh(store, golden.AS_OF)
    out = rows(incremental.apply_batch(store, second, "2030-01-01").select(*mart.MART_COLUMNS))
    assert out == rows(refresh.gold_refresh(store, "2030-01-01").select(*mart.MART_COLUMNS))
    same_rows = rows(incremental.apply_batch(store, {}, "2030-01-02"))
    assert same_rows == rows(refresh.gold_refresh(store, "2030-01-02"))


def shuffled_rows(df):
    """Rows that the plan of ``df`` has sent through shuffles."""
    df.collect()
    nodes, total = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_a_small_batch_shuffles_few_stored_rows(spark, scratch):
    # Made-up payments; the batch holds ten stored rows and ten new ones.
    payments = spark.range(20_010).selectExpr("md5(cast(id as string)) as order_id", "1L as payment_sequential",
                                              "'boleto' as payment_type", "1L as payment_installments",
                                              "cast(id as double) as payment_value")
    store = TableStore(spark, scratch)
    stored = store.replace("dw_silver", "order_payments", payments.where("payment_value < 20000"))
    batch = payments.where("payment_value >= 19990")
    orders = payments.selectExpr("order_id", "order_id as customer_id")
    accounts = batch.selectExpr("order_id as customer_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the batch were too large to be broadcast
    try:
        new = incremental.new_silver_rows(stored, batch, "order_payments")
        assert shuffled_rows(new) < 1_000
        assert sorted(r.payment_value for r in new.collect()) == list(range(20_000, 20_010))
        touched = incremental.affected_accounts({"shop_orders": orders}, {"order_payments": batch})
        assert shuffled_rows(touched) < 1_000
        assert rows(touched) == rows(accounts)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_no_row_with_one_of_the_keys_is_missed(spark, monkeypatch):
    monkeypatch.setattr(selecting, "SLOTS", 128)  # so few that many keys share one
    table = spark.range(1_000).selectExpr("nullif(cast(id % 500 as string), '7') as k", "id")
    keys = spark.createDataFrame([("3",), ("3",), (None,), ("absent",)], "k string")
    perhaps, never = (part.collect() for part in selecting.split_by_keys(table, keys, "k"))
    assert sorted(r.id for r in perhaps + never) == list(range(1_000))
    assert {3, 503, 7, 507} < {r.id for r in perhaps} and len(perhaps) < 100


def test_batch_of_unknown_table_is_rejected(spark, scratch, split_batches):
    first, _ = split_batches
    with pytest.raises(ValueError):
        incremental.apply_batch(TableStore(spark, scratch), {"merchants": first["shoppers"]})


def test_parallel_silver_refresh_reports_the_failed_table(spark, scratch):
    frames = golden.frames(spark)
    broken = frames["payments"].withColumn("payment_value", F.raise_error(F.lit("bad export")).cast("double"))
    source = Source({"shoppers": frames["customers"], "shop_orders": frames["orders"],
                     "order_payments": broken})
    store = TableStore(spark, scratch)
    store.create_layers()
    with pytest.raises(refresh.RefreshError, match="order_payments"):
        refresh.silver_layer_refresh(store, source, ["shoppers", "order_payments", "shop_orders"],
                                     parallel_tables=3)
    assert store.exists("dw_silver", "shoppers") and store.exists("dw_silver", "shop_orders")
    assert not store.exists("dw_silver", "order_payments")
