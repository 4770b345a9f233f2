"""Versioned table store: replace a table so readers see the old or the new rows whole.

A table is a folder ``<root>/<layer>/<name>/`` holding immutable versions
``v-<time>-<id>/`` written with Spark's Parquet writer. A version counts only
once a commit marker is written after Spark's job commit succeeded; readers
always open the newest committed version. So:

* a failed or killed write leaves at most an uncommitted folder, which every
  reader ignores - the previous table stays readable and a rerun needs no
  clean-up;
* a replace may change the schema;
* after a successful replace, the versions this store wrote earlier in the
  same run are removed, so no stale copies pile up within a run;
* an append writes only the new rows, as a version whose commit marker lists
  the earlier folders it builds on, so adding a small batch to a large
  table never rewrites the table;
* a change of some parts (see ``sources.buckets``) writes only those and lists
  the untouched ones;
* both fail, rather than lose rows, if another writer has changed the table
  since they read it.

Folders are reached through Hadoop's ``FileSystem`` API, so the root can be
any shared file system a cluster mounts (HDFS, object stores, NFS).
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakemart.session import SMALL_ROW_GROUP

log = logging.getLogger(__name__)

LAYERS = ("dw_bronze", "dw_silver", "dw_gold")
COMMIT_MARKER = "_COMMITTED"
SOURCES_FILE = "_BUILT_FROM"
# With zstd, ids in hexadecimal take about half the space that they take with snappy.
FORMAT = {"compression": "zstd", "parquet.block.size": SMALL_ROW_GROUP}
PART = "_part"  # column that splits a version into parts; not stored in the rows


class TableChanged(RuntimeError):
    """Another writer has committed a version of the table since it was read."""


class TableStore:
    """Bronze, silver and gold layers below one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[tuple[str, str], list[str]] = {}
        self._staged: set[str] = set()

    # -- file system helpers -------------------------------------------------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, jpath

    def _exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def _list_dirs(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _delete(self, path: str) -> None:
        fs, p = self._path(path)
        fs.delete(p, True)

    # -- layers and tables ---------------------------------------------------
    def create_layers(self) -> None:
        """Create the three layer folders if absent (idempotent)."""
        for layer in LAYERS:
            fs, p = self._path(f"{self.root}/{layer}")
            fs.mkdirs(p)

    def table_dir(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def versions(self, layer: str, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        base = self.table_dir(layer, name)
        return [v for v in self._list_dirs(base)
                if v.startswith("v-") and self._exists(f"{base}/{v}/{COMMIT_MARKER}")]

    def tables(self, layer: str) -> list[str]:
        """Names of the tables with a committed version in a layer."""
        return [n for n in self._list_dirs(f"{self.root}/{layer}") if self.versions(layer, n)]

    def current_path(self, layer: str, name: str) -> str | None:
        versions = self.versions(layer, name)
        return f"{self.table_dir(layer, name)}/{versions[-1]}" if versions else None

    def _listed(self, layer: str, name: str, version: str) -> tuple[list[str], dict[str, str]]:
        """Folders (below the table's) holding the rows of a version, and its notes."""
        text = self._read_text(f"{self.table_dir(layer, name)}/{version}/{COMMIT_MARKER}")
        lines = [line for line in text.splitlines() if line]
        notes = dict(line[1:].split("=", 1) for line in lines if line.startswith("#"))
        return [line for line in lines if not line.startswith("#")] or [version], notes

    def part_names(self, layer: str, name: str) -> list[str]:
        """Folders of the newest version, relative to the table's folder."""
        version = self.version_of(layer, name)
        return self._listed(layer, name, version)[0] if version else []

    def notes(self, layer: str, name: str) -> dict[str, str]:
        """What writers have noted with the table, such as the last batch of a stream."""
        version = self.version_of(layer, name)
        return self._listed(layer, name, version)[1] if version else {}

    def current_parts(self, layer: str, name: str) -> list[str]:
        """Folders holding the rows of the newest committed version.

        A replaced version is one folder; other versions list, in their commit
        marker, the folders that they took over from the version before.
        """
        return [f"{self.table_dir(layer, name)}/{part}" for part in self.part_names(layer, name)]

    def _read_text(self, path: str) -> str:
        fs, p = self._path(path)
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._path(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text, "utf-8"))
        finally:
            out.close()

    def version_of(self, layer: str, name: str) -> str | None:
        """Name of the newest committed version of a table, or None."""
        path = self.current_path(layer, name)
        return path.rsplit("/", 1)[-1] if path else None

    def built_from(self, layer: str, name: str) -> list[str] | None:
        """What the newest version of a table was recorded as built from, if anything."""
        path = self.current_path(layer, name)
        if path is None or not self._exists(f"{path}/{SOURCES_FILE}"):
            return None
        return [line for line in self._read_text(f"{path}/{SOURCES_FILE}").splitlines() if line]

    def _commit(self, path: str, parts: list[str] | None = None, notes: dict[str, str] | None = None) -> None:
        lines = [*(parts or []), *(f"#{key}={value}" for key, value in (notes or {}).items())]
        fs, marker = self._path(f"{path}/{COMMIT_MARKER}")
        out = fs.create(marker, False)
        try:
            if lines:
                out.write(bytearray("\n".join(lines) + "\n", "utf-8"))
        finally:
            out.close()

    def _commit_after(self, layer: str, name: str, before: str | None, version: str, parts: list[str],
                      notes: dict[str, str]) -> None:
        """Commit a version built on ``before``, or remove it again if another one has come between.

        Two writers that commit at the same moment may both fail; neither loses rows.
        """
        path = f"{self.table_dir(layer, name)}/{version}"
        if self.version_of(layer, name) == before:
            self._commit(path, parts, notes)
            since = self.versions(layer, name)
            if since[since.index(before) + 1 if before in since else 0:] == [version]:
                return
        self._delete(path)
        raise TableChanged(f"{layer}.{name} was changed by another writer; run the step again")

    def _new_version(self) -> str:
        return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        parts = self.current_parts(layer, name)
        if not parts:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version under {self.root}")
        return self.spark.read.parquet(*parts)

    def replace(self, layer: str, name: str, df: DataFrame, built_from: list[str] | None = None) -> DataFrame:
        """Store ``df`` as the new version of ``layer.name`` and return it read back.

        If the write raises, nothing is committed and the exception propagates.
        ``built_from`` optionally records what the version was computed from
        (read back with ``built_from``), written before the commit marker.
        """
        path = self.stage(layer, name, df)
        if built_from is not None:
            self._write_text(f"{path}/{SOURCES_FILE}", "\n".join(built_from) + "\n")
        return self.publish(layer, name, path)

    def stage(self, layer: str, name: str, df: DataFrame) -> str:
        """Write ``df`` as a version that readers do not see until it is published; returns its folder."""
        path = f"{self.table_dir(layer, name)}/{self._new_version()}"
        self._staged.add(path)
        df.write.mode("errorifexists").options(**FORMAT).parquet(path)
        return path

    def publish(self, layer: str, name: str, path: str) -> DataFrame:
        """Make a staged version the table, and return it read back."""
        self._commit(path)
        self._staged.discard(path)
        for old in self._written.get((layer, name), []):
            self._delete(old)
        self._written[(layer, name)] = [path]
        log.info("stored %s.%s as %s", layer, name, path.rsplit("/", 1)[-1])
        return self.spark.read.parquet(path)

    def discard(self, path: str) -> None:
        """Remove a version that this store has staged and not published."""
        if path in self._staged:
            self._staged.discard(path)
            self._delete(path)

    def append(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Add the rows of ``df`` to ``layer.name`` without rewriting its stored rows.

        The new rows are written as their own version; its commit marker lists
        every folder of the previous version plus itself, so readers switch
        from the old rows to old plus new rows at once. Appending to a table
        without a version stores ``df`` as its first version. The columns
        must match the stored table's. Returns the whole table read back.
        """
        return self.append_rows(layer, name, df)[0]

    def append_rows(self, layer: str, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """``append``, also returning how many rows were added.

        When ``df`` holds no rows, no version is committed (the folder written
        for it in this call is removed), so the table is left exactly as it was.
        """
        before = self.version_of(layer, name)
        if before is None:
            out = self.replace(layer, name, df)
            return out, out.count()
        parts, notes = self._listed(layer, name, before)
        stored = self.read(layer, name).schema
        if [(f.name, f.dataType) for f in stored.fields] != [(f.name, f.dataType) for f in df.schema.fields]:
            raise ValueError(f"cannot append to {layer}.{name}: columns {df.schema.simpleString()} "
                             f"differ from the stored {stored.simpleString()}")
        base = self.table_dir(layer, name)
        version = self._new_version()
        path = f"{base}/{version}"
        df.write.mode("errorifexists").options(**FORMAT).parquet(path)
        # Parquet footers hold the row counts, so this reads no data pages.
        added = self.spark.read.parquet(path).count()
        if added == 0:
            self._delete(path)
            return self.read(layer, name), 0
        self._commit_after(layer, name, before, version, [*parts, version], notes)
        self._written.setdefault((layer, name), []).append(path)
        log.info("appended %d rows to %s.%s as %s", added, layer, name, version)
        return self.read(layer, name), added

    def change_parts(self, layer: str, name: str, rows: DataFrame, drop: set[str], before: str | None,
                     notes: dict[str, str] | None = None) -> DataFrame:
        """Store ``rows`` in place of the folders named in ``drop``; all others are kept as they are.

        ``rows`` are split by their text column ``_part``, which names the new
        folders and is not stored. ``before`` is the version that ``rows`` and
        ``drop`` were derived from. Folders dropped here that this store wrote
        earlier in the same run are removed, with the versions that need them.
        """
        base, version = self.table_dir(layer, name), self._new_version()
        parts, old_notes = self._listed(layer, name, before) if before else ([], {})
        path = f"{base}/{version}"
        rows.write.partitionBy(PART).options(**FORMAT).parquet(path)
        rows.drop(PART).limit(0).write.parquet(f"{path}/columns")  # keeps the columns, should no row be left
        new = [f"{version}/{part}" for part in self._list_dirs(path)]
        kept = [part for part in parts if part not in drop and not part.endswith("/columns")]
        self._commit_after(layer, name, before, version, [*kept, *new], {**old_notes, **(notes or {})})
        written = self._written.setdefault((layer, name), [])
        if drop:
            for old in written:
                used = [part for part in kept if f"{base}/{part}/".startswith(f"{old}/")]
                self._delete(old if not used else f"{old}/{COMMIT_MARKER}")
                for part in drop if used else ():
                    if f"{base}/{part}".startswith(f"{old}/"):
                        self._delete(f"{base}/{part}")
            written[:] = [old for old in written if self._exists(old)]
        written.append(path)
        return self.read(layer, name)

    def older_versions(self, layer: str, name: str) -> list[str]:
        """Folders of earlier versions that the newest one does not use; earlier runs may have left them."""
        base, used = self.table_dir(layer, name), {part.split("/")[0] for part in self.part_names(layer, name)}
        current = self.version_of(layer, name)
        return [f"{base}/{v}" for v in self._list_dirs(base) if v.startswith("v-") and v != current and v not in used]

    def read_since(self, layer: str, name: str, version: str | None) -> DataFrame:
        """The rows added after ``version``; the whole table if rows of that version have been changed since."""
        parts = self.part_names(layer, name)
        if version in self.versions(layer, name):
            earlier = [part for part in self._listed(layer, name, version)[0] if not part.endswith("/columns")]
            if set(earlier) <= set(parts):
                parts = [part for part in parts if part not in earlier]
        base = self.table_dir(layer, name)
        return self.spark.read.parquet(*(f"{base}/{part}" for part in parts)) if parts else self.read(layer, name).limit(0)

    def register_views(self, prefix: str = "") -> None:
        """Make the newest version of every stored table known to SQL as ``layer.name``.

        The layers become databases of the session's catalog and the tables
        views in them, so any SQL statement can name them. Call it again after
        tables were replaced. Where several warehouses share a catalog, give each
        a ``prefix``, which the names of its databases then start with.
        """
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{layer}`")
            for name in self.tables(layer):
                parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{part}`" for part in self.current_parts(layer, name))
                self.spark.sql(f"CREATE OR REPLACE VIEW `{prefix}{layer}`.`{name}` AS {parts}")

    def layer_source(self, layer: str) -> "LayerSource":
        return LayerSource(self, layer)


class LayerSource:
    """Adapter giving ``table(name)`` access to one layer of a store."""

    def __init__(self, store: TableStore, layer: str):
        self.store = store
        self.layer = layer

    def table(self, name: str) -> DataFrame:
        return self.store.read(self.layer, name)
