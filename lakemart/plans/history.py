"""The history of the customer table over successive full loads.

A refresh replaces the customer table. Here every distinct customer row keeps the
periods in which loads held it, so addresses that changed and customers that
vanished can still be looked up for any date. A load rewrites only the open
periods; closed ones stay in the files they were written to.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.sources.store import PART, TableStore

HISTORY_TABLE = "customer_history"
LAST_LOAD = "last load"


def take_load(store: TableStore, customers: DataFrame, load_date: datetime.date | str) -> DataFrame:
    """Extend the stored history by a full load of the customer table and return it.

    A period starts (``valid_from``) at the first load that holds a row and ends
    (``valid_to``) at the next one that does not; it is null while the row is
    there. Rows are compared as a whole, nulls being equal. Taking the newest load
    again changes nothing; an older one is an error.
    """
    load_date = datetime.date.fromisoformat(str(load_date))
    before = store.version_of("dw_silver", HISTORY_TABLE)
    taken = store.notes("dw_silver", HISTORY_TABLE).get(LAST_LOAD)
    if taken and load_date <= datetime.date.fromisoformat(taken):
        if load_date.isoformat() == taken:
            return store.read("dw_silver", HISTORY_TABLE)
        raise ValueError(f"the load of {load_date} comes after that of {taken}, which the history already holds")

    date, never = F.lit(load_date), F.lit(None).cast("date")
    loaded = customers.withColumns({"valid_from": never, "valid_to": never, "_loaded": F.lit(True)})
    parts = [part for part in store.part_names("dw_silver", HISTORY_TABLE)
             if not part.endswith((f"{PART}=closed", "/columns"))]
    closed = None
    if parts:
        base = store.table_dir("dw_silver", HISTORY_TABLE)
        stored = store.spark.read.parquet(*(f"{base}/{part}" for part in parts))
        closed = stored.where("valid_to is not null")
        loaded = loaded.unionByName(stored.where("valid_to is null").withColumn("_loaded", F.lit(False)))
    periods = loaded.groupBy(*customers.columns).agg(F.max("valid_from").alias("valid_from"), F.max("_loaded").alias("_loaded"))
    rows = periods.select(*customers.columns, F.coalesce("valid_from", date).alias("valid_from"),
                          F.when(~F.col("_loaded"), date).alias("valid_to"))
    if closed is not None:
        rows = rows.unionByName(closed)
    rows = rows.withColumn(PART, F.when(F.col("valid_to").isNull(), "open").otherwise("closed"))
    return store.change_parts("dw_silver", HISTORY_TABLE, rows, set(parts), before, {LAST_LOAD: load_date.isoformat()})


def customers_at(history: DataFrame, date: datetime.date | str) -> DataFrame:
    """The customer table as the newest load on or before ``date`` held it."""
    date = F.lit(str(date)).cast("date")
    held = (F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date))
    return history.where(held).drop("valid_from", "valid_to")
