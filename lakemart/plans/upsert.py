"""Upserts: merge a batch of new and changed rows into a stored table by key.

Every key present in the batch is taken over by the batch: the stored rows
with that key are dropped and the batch's rows for it are kept, so older
versions of a changed order disappear and new orders are added. Keys absent
from the batch keep their stored rows untouched.

Only the buckets of the table that the batch's keys fall into are read and
written. The result is a new version, so readers see the table before or after
the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakemart.plans.silver import silver_orders
from lakemart.session import stored_copy
from lakemart.sources.buckets import merge_by_key
from lakemart.sources.store import TableStore

ORDERS_TABLE = "shop_orders"


def upsert_orders(store: TableStore, raw_batch: DataFrame) -> DataFrame:
    """Clean a batch of raw order rows and merge it into silver orders by ``order_id``.

    The batch is cleaned by the silver order recipe (so its repeated rows
    collapse) before the merge. Returns the stored table read back.
    """
    batch = stored_copy(silver_orders(raw_batch), "order-batch")
    return merge_by_key(store, "dw_silver", ORDERS_TABLE, batch, ["order_id"])
