"""Loads that replace the stored tables whole, or not at all.

An export that was cut off looks like any other. Every table of a load is
therefore written aside first and compared with the table stored now. Only if
none has lost too many rows do all of them become the stored tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakemart.plans.refresh import MART_SOURCE_TABLES, RECIPES, RefreshError, gold_refresh, silver_layer_refresh
from lakemart.sources.store import TableChanged, TableStore

MAX_LOSS = 0.1


class TableLoad(NamedTuple):
    """What became of one table of a load."""

    table_name: str
    stored_rows: int
    new_rows: int
    published: bool
    rows_after: int


def publish_load(store: TableStore, tables: Mapping[str, DataFrame], max_loss: float = MAX_LOSS) -> list[TableLoad]:
    """Replace the bronze tables by ``tables`` if each brings at least ``1 - max_loss`` times its stored rows.

    A stored table that the load lacks counts as bringing no rows. Rows are
    counted as written, repeats included. If a table cannot be read or written, or
    another writer changes one meanwhile, nothing is replaced either.
    """
    layer, keep = "dw_bronze", 1 - Decimal(str(max_loss))
    names = sorted({*tables, *store.tables(layer)})
    before = {name: store.version_of(layer, name) for name in names}
    stored = {name: store.read(layer, name).count() if before[name] else 0 for name in names}
    staged: dict[str, str] = {}
    published = False
    try:
        for name, rows in tables.items():
            staged[name] = store.stage(layer, name, rows)
        new = {name: store.spark.read.parquet(staged[name]).count() if name in staged else 0 for name in names}
        if all(new[name] >= keep * stored[name] for name in names):
            changed = [name for name in names if store.version_of(layer, name) != before[name]]
            if changed:
                raise TableChanged(f"{', '.join(changed)} changed while the load was written; run it again")
            published = True
            for name, path in staged.items():
                store.publish(layer, name, path)
    finally:
        if not published:
            for path in staged.values():
                store.discard(path)
    return [TableLoad(name, stored[name], new[name], published,
                      new[name] if published and name in staged else stored[name]) for name in names]


def too_small(load: list[TableLoad], max_loss: float = MAX_LOSS) -> list[str]:
    """The tables that caused a load to be refused."""
    keep = 1 - Decimal(str(max_loss))
    return [table.table_name for table in load if table.new_rows < keep * table.stored_rows]


def guarded_refresh(store: TableStore, tables: Mapping[str, DataFrame], max_loss: float = MAX_LOSS,
                    as_of=None) -> list[TableLoad]:
    """Publish a load if it is sound, and only then rebuild silver and gold from it."""
    missing = sorted(set(MART_SOURCE_TABLES) - set(tables) - set(store.tables("dw_bronze")))
    if missing:
        raise RefreshError(f"the load lacks {', '.join(missing)}, which the mart is built from")
    load = publish_load(store, tables, max_loss)
    if load and load[0].published:
        silver_layer_refresh(store, store.layer_source("dw_bronze"), [name for name in RECIPES if name in tables])
        gold_refresh(store, as_of)
    return load
