"""Removal of lines that many documents share.

Each distinct line is a 128-bit hash. The lines found in enough documents go
into a sharded minimal perfect hash, which gives every one of them a slot of
its own in compact arrays: a fingerprint, the number of documents, and the
largest document id. Documents send the hashes of their lines to the shards
and probe the arrays, so no line text is ever shuffled or joined.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.words import mix
from lakemart.session import stored_copy

MIN_CHARS = 20
MIN_DOCUMENTS = 3
LINES_PER_SHARD = 500_000
PROBES_PER_TASK = 1_000_000
_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """Per line of the text its 16-byte key, or None for lines too short to be judged."""
    keys = []
    for line in (text or "").encode().split(b"\n"):
        line = line.strip(_SPACE).lower()
        long_enough = len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long_enough else None)
    return keys


class PerfectHash:
    """Minimal perfect hash over distinct 64-bit keys: one bit map per level.

    A key takes the first level where no other key falls on its bit; its slot is
    the number of set bits before that one. Built and probed with whole arrays.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.ranks: list[np.ndarray] = []
        placed = 0
        while len(keys):
            spots = self._spots(keys, len(self.levels), 2 * len(keys) + 1)
            alone = np.bincount(spots, minlength=2 * len(keys) + 1) == 1
            self.levels.append(alone)
            self.ranks.append(placed + np.cumsum(alone) - alone)
            placed += int(alone.sum())
            keys = keys[~alone[spots]]

    @staticmethod
    def _spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for a key that was not built in."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            spots = self._spots(keys[left], level, len(bits))
            hit = bits[spots]
            found[left[hit]] = ranks[spots[hit]]
            left = left[~hit]
        return found


def _lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Per document and distinct long line: its hash halves and the document's id."""
    for batch in batches:
        keys, owners = [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = {key for key in line_keys(text.as_py(), min_chars) if key}
            keys.extend(own)
            owners.extend([doc] * len(own))
        halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(owners, pa.int64())],
                              ["line", "fingerprint", "doc"])


def _build(key: tuple, lines: pa.Table) -> pa.Table:
    """One shard of the index: the perfect hash and its arrays, as bytes."""
    keys, first = np.unique(lines.column("line").to_numpy().view(np.uint64), return_index=True)
    index = PerfectHash(keys)
    order = first[np.argsort(index.slots(keys))]
    arrays = {name: lines.column(name).to_numpy()[order] for name in ("fingerprint", "newest", "documents")}
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()),
                     "index": pa.array([pickle.dumps((index, arrays))], pa.binary())})


def _probe(shards: pa.Table, probes: pa.Table) -> pa.Table:
    """The (document, line) pairs to drop: lines found in the index, outside their newest document."""
    docs, lines, marks = (probes.column(name).to_numpy() for name in ("doc", "line", "fingerprint"))
    drop = np.zeros(len(docs), bool)
    if len(docs) and len(shards):
        index, arrays = pickle.loads(shards.column("index")[0].as_py())
        slots = index.slots(lines.view(np.uint64))
        drop = ((slots >= 0) & (arrays["fingerprint"][slots] == marks) & (arrays["newest"][slots] != docs))
    return pa.table({"doc": pa.array(docs[drop], pa.int64()), "line": pa.array(lines[drop], pa.int64())})


def _without(min_chars: int) -> Callable[..., Column]:
    """A function of texts and the lines to drop from them: the text left, lines before, lines dropped."""
    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts.to_pylist(), dropped.to_pylist()):
            lines = left = (text or "").split("\n")
            if drop:
                drop = {line.to_bytes(8, "little", signed=True) for line in drop}
                left = [line for line, key in zip(lines, line_keys(text, min_chars))
                        if key is None or key[:8] not in drop]
                text = "\n".join(left)
            rows.append((text, len(lines), len(lines) - len(left)))
        texts, before, gone = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
            ["text", "n_lines", "n_dropped"])
    return without


def _lines_to_drop(documents: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Per document ``doc``, the hashes of its lines that go."""
    lines = stored_copy(documents.select("doc", "text").where("doc is not null").mapInArrow(
        lambda batches: _lines(batches, min_chars), "line long, fingerprint long, doc long"), "lines")
    shared = stored_copy(lines.groupBy("line", "fingerprint")
                         .agg(F.count("*").alias("documents"), F.max("doc").alias("newest"))
                         .where(F.col("documents") >= min_documents), "shared-lines")
    shards = max(1, -(-shared.count() // LINES_PER_SHARD))
    shard = F.pmod(F.xxhash64("line"), F.lit(shards)).alias("shard")
    index = shared.select("*", shard).groupBy("shard").applyInArrow(_build, "shard long, index binary")
    # A very common line makes its own shard's probes many, so each shard is split by its own count.
    parts = lines.groupBy(shard).agg(F.ceil(F.count("*") / PROBES_PER_TASK).cast("int").alias("parts"))
    parts = F.broadcast(stored_copy(parts, "line-shards"))  # a row per shard, each of up to 500,000 lines
    index = index.join(parts, "shard").select("shard", "index", F.explode(
        F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    lines = lines.select("*", shard).join(parts, "shard").withColumn(
        "part", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int"))
    found = (index.groupBy("shard", "part").cogroup(lines.groupBy("shard", "part"))
             .applyInArrow(_probe, "doc long, line long"))
    return found.groupBy("doc").agg(F.collect_set("line").alias("lines"))


def _deduplicated(documents: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Each row packed as ``row``, with ``left``: its text without the dropped lines, and the counts."""
    packed = documents.select(F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("row"))
    drops = _lines_to_drop(packed.select(F.col("row.doc_id").alias("doc"), F.col("row.text").alias("text")),
                           min_chars, min_documents)
    return (packed.join(drops, F.col("row.doc_id") == F.col("doc"), "left")
            .select("row", _without(min_chars)(F.col("row.text"), F.col("lines")).alias("left")))


def drop_shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without lines that ``min_documents`` or more of them hold.

    Lines are compared without surrounding white space and with A-Z lower-cased;
    lines of fewer than ``min_chars`` code points always stay. The document with
    the largest ``doc_id`` keeps the line. Every row counts as a document of its
    own, so rows with equal ids count twice and are treated alike; rows without
    an id or a text stay as they are.
    """
    rows = _deduplicated(documents, min_chars, min_documents)
    return rows.select(F.col("row").withField("text", F.col("left.text")).alias("row")).select("row.*")


def line_report(documents: DataFrame, min_chars: int = MIN_CHARS,
                min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document ``doc_id``, the ``text`` left, ``n_lines`` before and ``n_dropped``."""
    return _deduplicated(documents, min_chars, min_documents).select("row.doc_id", "left.*")
