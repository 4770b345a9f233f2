"""Spark session settings and shared-storage locations.

Every job runs on an ordinary ``SparkSession``. ``build_session`` gives the
settings the warehouse is tuned for; jobs never require them, they only read
the settings they need (``spark.checkpoint.dir`` for scratch tables).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the warehouse relies on for efficient plans at any scale:
# adaptive execution re-plans joins from measured shuffle sizes (so a small
# side is broadcast only once its real size is known), splits skewed join
# partitions and coalesces small ones; UTC keeps wall-clock arithmetic stable.
# Streaming deduplication state lives in RocksDB on local disk (and in the
# query's checkpoint folder), so it can grow past executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

SMALL_ROW_GROUP = 8 << 20  # bytes before compression; lets many tasks share a table that few have written


def build_session(master: str | None = None, app_name: str = "lakemart",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the warehouse's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that store intermediate or published tables without an explicit
    location put them below this folder, so that every executor and a
    restarted driver see the same files. Falls back to the SQL warehouse
    directory, the other location a cluster configures for shared tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared scratch root."""
    return f"{shared_scratch_root(spark)}/lakemart/{purpose}-{uuid.uuid4().hex[:12]}"


def stored_copy(df, purpose: str, row_group: int | None = None):
    """Write ``df`` once as Parquet to a fresh folder below the shared scratch root and read it back.

    Used where a plan is read several times (a model is fitted on a feature
    table and then applies to it): the copy cuts the lineage, so the inputs
    are not recomputed and a lost executor costs only its tasks, and unlike
    a cache it holds no executor memory after the job. Tasks share a file by its
    row groups, so rows that one task writes for many to read need small ones:
    ``row_group`` is their size in bytes.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    options = {"parquet.block.size": row_group} if row_group else {}
    df.write.options(**options).parquet(path, compression="zstd")
    return spark.read.parquet(path)
