"""The refresh pipeline: bronze to silver to gold, each table replaced whole.

``silver_table_refresh`` rebuilds one silver table, ``silver_layer_refresh``
all nine, ``gold_refresh`` the customer sales mart, and
``warehouse_refresh`` runs landing files to bronze, silver and gold in that
order, stopping at the first failed layer. Independent tables within a layer
are rebuilt as concurrent Spark jobs. Every write goes through the
versioned ``TableStore``, so an interrupted or failed run leaves each table
at its previous version and a rerun needs no clean-up.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.plans.mart import as_of_column, customer_sales_mart
from lakemart.plans.silver import RECIPES, SilverTables, recipe_for, silver_orders
from lakemart.sources.store import LAYERS, TableStore

log = logging.getLogger(__name__)

MART_TABLE = "dm_vendas_clientes"
# Silver tables the mart is computed from.
MART_SOURCE_TABLES = ("shoppers", "shop_orders", "order_lines", "order_payments", "catalog_products")


class RefreshError(RuntimeError):
    """A refresh step failed; the message names the step."""


def stored_row_counts(store: TableStore, tables: Iterable[tuple[str, str]]) -> DataFrame:
    """``(layer, table_name, row_count)`` for stored tables, one small aggregate each."""
    parts = [
        store.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, name in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def silver_table_refresh(store: TableStore, bronze, table_name: str) -> DataFrame:
    """Rebuild one silver table from its bronze table; unknown names raise.

    ``bronze`` is anything with ``table(name)`` (raw exports or a store layer).
    Only the chosen silver table is replaced. Returns the stored rows.
    """
    recipe = recipe_for(table_name)
    return store.replace("dw_silver", table_name, recipe(bronze.table(table_name)))


def silver_orders_refresh(store: TableStore, raw_orders: DataFrame, date_layout: str | None = None) -> DataFrame:
    """Replace the silver orders by an export whose dates may be written in another layout than ISO."""
    return store.replace("dw_silver", "shop_orders", silver_orders(raw_orders, date_layout))


def silver_layer_refresh(store: TableStore, bronze, tables: Iterable[str] = RECIPES,
                         parallel_tables: int = 4) -> list[str]:
    """Rebuild every silver table; a failing recipe fails the run.

    The tables are independent, so with ``parallel_tables > 1`` that many
    are rebuilt at once as concurrent Spark jobs of this application (useful
    when tables are small next to the cluster). Each table is still replaced
    whole; after a failure the tables that were replaced stay replaced, the
    others keep their previous version, and the error names the first failed
    table in the given order.
    """
    names = list(tables)
    if parallel_tables <= 1:
        for name in names:
            try:
                silver_table_refresh(store, bronze, name)
            except Exception as exc:
                raise RefreshError(f"silver recipe for {name!r} failed: {exc}") from exc
        return names
    from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait

    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        futures = {name: pool.submit(silver_table_refresh, store, bronze, name) for name in names}
        wait(futures.values(), return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)  # after a failure, tables not begun yet are left alone
    for name in names:
        exc = None if futures[name].cancelled() else futures[name].exception()
        if exc is not None:
            raise RefreshError(f"silver recipe for {name!r} failed: {exc}") from exc
    return names


def gold_refresh(store: TableStore, as_of=None) -> DataFrame:
    """Rebuild the customer sales mart from the stored silver layer."""
    silver = store.layer_source("dw_silver")
    mart = customer_sales_mart(silver.table("shoppers"), silver.table("shop_orders"),
                               silver.table("order_lines"), silver.table("catalog_products"),
                               silver.table("order_payments"), as_of)
    return store.replace("dw_gold", MART_TABLE, mart, built_from=mart_sources(store, as_of))


def mart_sources(store: TableStore, as_of=None) -> list[str]:
    """What a mart built now is computed from: ``table=version`` of the silver tables, and the reference date."""
    versions = [f"{name}={store.version_of('dw_silver', name)}" for name in MART_SOURCE_TABLES]
    return [*versions, f"as_of={store.spark.range(1).select(as_of_column(as_of)).head()[0]}"]


def stage_refresh(store: TableStore, stage: str, landing_dir: str | None = None, as_of=None) -> None:
    """Run one stage, ``bronze``, ``silver`` or ``gold``, from what the stage before it has stored.

    A table that the stage needs and does not find raises before anything is written.
    """
    needs = {"bronze": (None, ()), "silver": ("dw_bronze", RECIPES), "gold": ("dw_silver", MART_SOURCE_TABLES)}
    if stage not in needs:
        raise ValueError(f"unknown stage {stage!r}; expected one of {', '.join(needs)}")
    layer, tables = needs[stage]
    missing = [name for name in tables if not store.exists(layer, name)]
    if missing:
        raise RefreshError(f"the {stage} stage needs tables that {layer} does not hold: {', '.join(missing)}")
    store.create_layers()
    if stage == "bronze":
        from lakemart.sources.landing import bronze_ingest

        bronze_ingest(store, landing_dir)
    elif stage == "silver":
        silver_layer_refresh(store, store.layer_source("dw_bronze"))
    else:
        gold_refresh(store, as_of)


def stored_tables(store: TableStore) -> DataFrame:
    """``(layer, table_name, row_count)`` of every table of the store."""
    counts = stored_row_counts(store, [(layer, name) for layer in LAYERS for name in store.tables(layer)])
    return counts.withColumn("layer", F.regexp_replace("layer", "^dw_", ""))


def materialize_query(store: TableStore, query: DataFrame, name: str) -> DataFrame:
    """Store the result of a query over silver tables as a gold table."""
    return store.replace("dw_gold", name, query)


def warehouse_refresh(store: TableStore, landing_dir: str, as_of=None, parallel_tables: int = 4) -> DataFrame:
    """Landing files to bronze, nine silver tables, then the gold mart.

    Returns ``(layer, table_name, row_count)`` of every stored table.
    ``parallel_tables`` silver tables are rebuilt at once (see
    ``silver_layer_refresh``).
    Raises ``RefreshError`` at the first failing step, after which every
    table is still readable at its previous version.
    """
    from lakemart.sources.landing import bronze_ingest

    store.create_layers()
    try:
        bronze_names = bronze_ingest(store, landing_dir)
    except Exception as exc:
        raise RefreshError(f"bronze ingest failed: {exc}") from exc
    missing = sorted(set(MART_SOURCE_TABLES) - set(bronze_names))
    if missing:
        raise RefreshError(f"the landing folder has no export for {missing}, which the mart is built from")
    bronze = store.layer_source("dw_bronze")
    silver_names = silver_layer_refresh(store, bronze, [n for n in RECIPES if n in bronze_names],
                                        parallel_tables=parallel_tables)
    try:
        gold_refresh(store, as_of)
    except Exception as exc:
        raise RefreshError(f"gold mart failed: {exc}") from exc
    tables = ([("dw_bronze", n) for n in bronze_names] + [("dw_silver", n) for n in silver_names]
              + [("dw_gold", MART_TABLE)])
    counts = stored_row_counts(store, tables)
    layer_names = F.regexp_replace("layer", "^dw_", "")
    return counts.select(layer_names.alias("layer"), "table_name", "row_count")


def silver_from(store: TableStore) -> SilverTables:
    """Silver tables computed from a store's bronze layer (not stored)."""
    return SilverTables(store.layer_source("dw_bronze"))
