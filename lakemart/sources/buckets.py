"""Changes to stored tables that touch only some of their rows.

A table is laid out in buckets by a hash of its key. A batch then reads and
rewrites, or adds to, only the buckets that its keys fall into; the files of all
other buckets stay as they are and are listed again by the new version. Tables
need no preparation: rows that are not in buckets yet are put there by the first
change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.sources.store import PART, TableStore

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 4
FILES_PER_BUCKET = 16  # added by batches before the bucket is written anew


class Buckets:
    """The buckets of one stored table, which must exist."""

    def __init__(self, store: TableStore, layer: str, name: str, keys: Sequence[str]):
        self.store, self.layer, self.name, self.keys = store, layer, name, list(keys)
        self.version = store.version_of(layer, name)
        self.label = "-".join(self.keys)
        self.parts = [part for part in store.part_names(layer, name) if not part.endswith("/columns")]
        own = [part for part in self.parts if f"/{PART}={self.label}." in part]
        self.loose = [part for part in self.parts if part not in own]
        self.count = int(own[0].rsplit("of", 1)[1]) if own else self._enough()

    def _enough(self) -> int:
        return max(MIN_BUCKETS, -(-self.store.read(self.layer, self.name).count() // ROWS_PER_BUCKET))

    def label_of(self) -> Column:
        """The name of a row's bucket, such as ``order_id.7of64``."""
        number = F.pmod(F.xxhash64(*self.keys), F.lit(self.count))
        return F.concat(F.lit(f"{self.label}."), number.cast("string"), F.lit(f"of{self.count}"))

    def _read(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.store.read(self.layer, self.name).limit(0)
        base = self.store.table_dir(self.layer, self.name)
        return self.store.spark.read.parquet(*(f"{base}/{part}" for part in parts))

    def touched(self, batch: DataFrame) -> tuple[DataFrame, set[str]]:
        """Stored rows of the buckets that the batch falls into, and the folders that hold them.

        Rows in no bucket yet come along, with all buckets that they belong to. At
        most one name per bucket reaches the driver.
        """
        rows = batch.select(*self.keys)
        if self.loose:
            rows = rows.unionByName(self._read(self.loose).select(*self.keys))
        names = {row[0] for row in rows.select(self.label_of()).distinct().collect()}
        parts = [part for part in self.parts if part in self.loose or part.rsplit(f"{PART}=", 1)[1] in names]
        stored = self._read(parts)
        if not self.loose and stored.count() > 2 * ROWS_PER_BUCKET * len(names):  # the table has outgrown its layout
            self.count, self.loose = 4 * self.count, self.parts
            return self.touched(batch)
        return stored, set(parts)

    def store_rows(self, rows: DataFrame, drop: set[str], notes: dict[str, str] | None = None) -> DataFrame:
        """Write rows to their buckets, in place of the dropped folders."""
        rows = rows.withColumn(PART, self.label_of()).repartition(PART)
        return self.store.change_parts(self.layer, self.name, rows, drop, self.version, notes)


def merge_by_key(store: TableStore, layer: str, name: str, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Let the rows of ``updates`` take the place of all stored rows with their keys; returns the table.

    Null keys are equal to each other. ``updates`` is read twice.
    """
    buckets = Buckets(store, layer, name, keys)
    stored, parts = buckets.touched(updates)
    taken = updates.select(*(F.col(key).alias(f"_new_{key}") for key in keys)).distinct()
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_new_{key}"))
    kept = stored.join(taken, same, "left_anti")
    return buckets.store_rows(kept.unionByName(updates.select(*stored.columns)), parts)


def add_new_rows(store: TableStore, layer: str, name: str, batch: DataFrame, keys: Sequence[str],
                 notes: dict[str, str] | None = None) -> DataFrame:
    """Add the distinct rows of ``batch`` that the table does not hold yet; returns the table.

    Only buckets with keys of the batch are read. Their files are kept, and small
    ones join them, until a bucket has gathered many; it is then written anew.
    ``notes`` are stored with the new version. ``batch`` is read twice.
    """
    if not store.exists(layer, name):
        store.replace(layer, name, batch.limit(0))
    buckets = Buckets(store, layer, name, keys)
    stored, parts = buckets.touched(batch)
    new = batch.select(*stored.columns).subtract(stored)
    if buckets.loose:
        return buckets.store_rows(stored.unionByName(new), parts, notes)
    folders = {part: part.rsplit("/", 1)[1] for part in parts}
    held = list(folders.values())
    full = {part for part, bucket in folders.items() if held.count(bucket) >= FILES_PER_BUCKET}
    return buckets.store_rows(buckets._read(sorted(full)).unionByName(new) if full else new, full, notes)
