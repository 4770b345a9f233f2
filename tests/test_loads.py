"""Loads that are refused whole, and tables that arrive as several files."""

import pytest

from lakemart import cli
from lakemart.plans import guard, refresh
from lakemart.sources.raw import RawTables
from lakemart.sources.store import TableStore
from tests.conftest import data_dir


def write(folder, files):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_text(text)
    return str(folder)


def test_a_load_is_published_whole_or_not_at_all(spark, scratch):
    store, rows = TableStore(spark, scratch), lambda n: spark.range(n)
    first = guard.publish_load(store, {"a": rows(10), "b": rows(20)})
    assert first == [("a", 0, 10, True, 10), ("b", 0, 20, True, 20)]
    refused = guard.publish_load(store, {"a": rows(50), "b": rows(17)})
    assert refused == [("a", 10, 50, False, 10), ("b", 20, 17, False, 20)]
    assert guard.too_small(refused) == ["b"]
    assert guard.too_small(guard.publish_load(store, {"a": rows(10)})) == ["b"]  # a missing export
    assert [store.read("dw_bronze", name).count() for name in "ab"] == [10, 20]
    assert all(table.published for table in guard.publish_load(store, {"a": rows(9), "b": rows(18)}))
    assert [store.read("dw_bronze", name).count() for name in "ab"] == [9, 18]
    assert all(len(store._list_dirs(store.table_dir("dw_bronze", name))) == 1 for name in "ab")
    with pytest.raises(Exception):
        guard.publish_load(store, {"a": rows(99), "b": rows(99).selectExpr("raise_error('cut off') AS id")})
    assert [store.read("dw_bronze", name).count() for name in "ab"] == [9, 18]


def test_a_refused_refresh_ends_with_an_error_and_leaves_the_mart(spark, scratch, tmp_path, capsys):
    store, raw = TableStore(spark, scratch), RawTables(spark, data_dir("sf0.001"))
    tables = {name: raw.table(name) for name in refresh.RECIPES}
    assert guard.guarded_refresh(store, tables, as_of="2024-04-01")[0].published
    mart = store.version_of("dw_gold", refresh.MART_TABLE)
    folder = write(tmp_path / "landing", {"shop_orders.csv": "order_id\n1\n"})
    assert cli.main(["refresh", "--landing", folder, "--warehouse", scratch, "--max-loss", "0.1"], spark) == 1
    assert "shop_orders" in capsys.readouterr().err
    assert store.version_of("dw_gold", refresh.MART_TABLE) == mart
