"""Erase chosen people from every stored table, as a privacy request demands.

A person's accounts are the customer ids of all their customer rows, and their
orders those placed by these accounts. Every bronze, silver and gold table that
names persons, accounts or orders loses the rows that belong to them, and the mart
is rebuilt from what is left. Orders and customers go last, as all else is found
through them: a run that was stopped midway is completed by running it again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.plans.refresh import MART_TABLE, gold_refresh, mart_sources
from lakemart.sources.store import LAYERS, PART, TableStore

log = logging.getLogger(__name__)

PEOPLE_TABLE, ORDERS_TABLE = "shoppers", "shop_orders"
PERSON, ACCOUNT, ORDER = "customer_unique_id", "customer_id", "order_id"


def _everywhere(store: TableStore, name: str, *columns: str) -> DataFrame:
    """The rows of a table in bronze and silver."""
    tables = [store.read(layer, name).select(*columns) for layer in ("dw_bronze", "dw_silver") if store.exists(layer, name)]
    if not tables:
        raise FileNotFoundError(f"no table {name} under {store.root}, which people are found by")
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])


def _doomed(store: TableStore, persons: DataFrame) -> dict[str, DataFrame]:
    """The keys to erase by column: orders, accounts and persons.

    They are held by the executors for the whole run and never written out, as they are personal themselves.
    """
    people = persons.select(PERSON).distinct().persist()
    accounts = (_everywhere(store, PEOPLE_TABLE, PERSON, ACCOUNT).join(people, PERSON, "left_semi")
                .select(ACCOUNT).distinct().persist())
    orders = (_everywhere(store, ORDERS_TABLE, ACCOUNT, ORDER).join(accounts, ACCOUNT, "left_semi")
              .select(ORDER).distinct().persist())
    orders.count()  # fills all three before any table changes
    return {ORDER: orders, ACCOUNT: accounts, PERSON: people}


def _erase_rows(store: TableStore, doomed: dict[str, DataFrame], layer: str, name: str) -> None:
    before, parts, table = store.version_of(layer, name), store.part_names(layer, name), store.read(layer, name)
    by = next((column for column in doomed if column in table.columns), None)
    if by and not doomed[by].isEmpty() and (by != PERSON or not table.join(doomed[by], by, "left_semi").isEmpty()):
        left = table.join(doomed[by], by, "left_anti").select(*table.columns, F.lit("all").alias(PART))
        store.change_parts(layer, name, left, set(parts), before)


def erase_persons(store: TableStore, persons: DataFrame, as_of=None) -> DataFrame:
    """Erase the people whose ``customer_unique_id`` is in ``persons``; it must not be read from the store itself.

    Returns ``layer``, ``table_name``, ``row_count`` (rows left) and ``removed_rows``
    for every stored table. Versions that hold erased rows are removed if this
    store object wrote them; ``leftover_versions`` lists those of earlier runs.
    """
    tables = [(layer, name) for layer in LAYERS for name in store.tables(layer)]
    count = lambda: {table: store.read(*table).count() for table in tables}
    rows = count()
    doomed = _doomed(store, persons)
    try:
        turn = lambda table: {ORDERS_TABLE: 1, PEOPLE_TABLE: 2}.get(table[1], 0)
        for layer, name in sorted(tables, key=turn):
            if name != MART_TABLE:
                _erase_rows(store, doomed, layer, name)
    finally:
        for keys in doomed.values():
            keys.unpersist()
    if store.exists("dw_gold", MART_TABLE) and store.built_from("dw_gold", MART_TABLE) != mart_sources(store, as_of):
        gold_refresh(store, as_of)
    for folder in leftover_versions(store):
        log.warning("an earlier run left %s, which may hold erased rows; remove it to complete the erasure", folder)
    left = count()
    return store.spark.createDataFrame(
        [(layer.removeprefix("dw_"), name, left[layer, name], rows[layer, name] - left[layer, name])
         for layer, name in tables], "layer string, table_name string, row_count long, removed_rows long")


def leftover_versions(store: TableStore) -> list[str]:
    """Folders of superseded table versions that earlier runs have left in the warehouse."""
    return [folder for layer in LAYERS for name in store.tables(layer) for folder in store.older_versions(layer, name)]
