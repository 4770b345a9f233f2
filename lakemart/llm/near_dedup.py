"""Near-duplicate groups from bottom-k sketches of one hash function.

A document is the set of its five-word shingles; its sketch is the set's
``SKETCH`` smallest hashes. Inverted lists of retained values bring together
documents that may be similar. Within a list's neighbourhood the union of two
sketches estimates their similarity; documents with a promising partner are
then compared exactly, on their full sets.

Three steps keep the work in proportion to the corpus. Equal sets are one
class from the start. Each document enters the inverted lists of its rarest
retained values only, as many as a pair above the threshold cannot all differ
in; passages that many documents share therefore bring no pairs. A crowded
neighbourhood is compared in blocks spread over tasks, and reports a spanning
forest of its links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.components import connected_components
from lakemart.llm.words import distinct, ngram_hashes, word_hashes
from lakemart.session import stored_copy

WORDS = 5
THRESHOLD = 80  # per cent
SKETCH = 48
SPREAD = 5  # standard deviations allowed between a sketch's overlap and its expectation
BLOCK = 500
SLOTS = 1 << 17  # of the table that keeps most texts out of the exact comparison's shuffle
_CELLS = 4_000_000  # of one slice of the table of documents and shingles


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; a text of fewer words is one shingle."""
    words = word_hashes((text or "").encode())
    return distinct(ngram_hashes(words, min(WORDS, len(words)))) if len(words) else words


def least_overlap(size: int, threshold: float) -> int:
    """Values that the sketches of two documents at the threshold share, of ``size`` retained ones."""
    share = threshold / 100
    return max(1, math.floor(size * share - SPREAD * math.sqrt(size * share * (1 - share))))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, marks, sketches = [], [], []
        for text in batch.column(1):
            values = shingles(text.as_py())
            sizes.append(len(values))
            both = (values.sum(), np.bitwise_xor.reduce(values * (values | np.uint64(1))))
            marks.append(b"".join(int(x).to_bytes(8, "little") for x in both))
            sketches.append(values[:SKETCH].view(np.int64))
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                               pa.array(sketches, pa.list_(pa.int64()))], ["doc", "size", "mark", "sketch"])


def _shingle_sets(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64()))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of the given sets."""
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    number = np.cumsum(np.append(False, values[1:] != values[:-1]))
    shared = np.bincount(number)[number] > 1
    owners = owners[shared]
    number = np.cumsum(np.append(False, np.diff(number[shared]) > 0)) if len(owners) else owners
    counts = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, _CELLS // len(sets))
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        at, upto = np.searchsorted(number, (first, first + width))
        table = np.zeros((len(sets), width), np.float32)
        table[owners[at:upto], number[at:upto] - first] = 1
        counts += table @ table.T
    return counts.astype(np.int64)


def _estimated(sketches: list[np.ndarray], threshold: float) -> np.ndarray:
    """Pairs that may reach the threshold: shared values among the smallest of both sketches' union.

    A value shared by two full sketches is among the union's smallest up to the
    smaller of the two largest values, so the shared count itself decides.
    """
    sizes = np.array([len(x) for x in sketches])
    least = np.array([least_overlap(n, threshold) for n in range(SKETCH + 1)])
    return overlaps(sketches) >= least[np.minimum(sizes[:, None], sizes[None, :])]


def _promising(threshold: float):
    def of_group(key: tuple, rows: pa.Table) -> pa.Table:
        sketches = [np.array(x, np.int64) for x in rows.column("sketch").to_pylist()]
        near = _estimated(sketches, threshold)
        np.fill_diagonal(near, False)
        return rows.select(["pivot", "low", "high", "doc"]).filter(pa.array(near.any(axis=1)))
    return of_group


def _links(threshold: float):
    def of_group(key: tuple, rows: pa.Table) -> pa.Table:
        docs = rows.column("doc").to_numpy()
        sets = rows.column("shingles").combine_chunks()
        values, offsets = sets.values.to_numpy(), sets.offsets.to_numpy()
        sizes = np.diff(offsets)
        common = overlaps([values[a:b] for a, b in zip(offsets, offsets[1:])])
        linked = 100 * common >= threshold * (sizes[:, None] + sizes[None, :] - common)
        ends, left = [], np.ones(len(docs), bool)
        while left.any():  # breadth-first over each component: its forest links everything it reaches
            front = [int(np.argmax(left))]
            left[front[0]] = False
            while front:
                node = front.pop()
                found = np.flatnonzero(linked[node] & left)
                left[found] = False
                front.extend(found.tolist())
                ends.extend((docs[node], docs[other]) for other in found)
        a, b = zip(*ends) if ends else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return of_group


def _neighbourhoods(classes: DataFrame, threshold: float) -> DataFrame:
    """(pivot, doc): documents that share one of their rarest retained values with the pivot."""
    values = classes.select("doc", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    common = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    ranked = (values.join(common, "value").groupBy("doc", "kept")
              .agg(F.sort_array(F.collect_list(F.struct("docs", "value"))).alias("shared")))
    # Retained values that two similar documents may differ in, plus one; unshared values come first.
    reach = F.element_at(F.array(*(F.lit(n - least_overlap(n, threshold) + 1) for n in range(1, SKETCH + 1))),
                         F.col("kept"))
    take = F.greatest(F.lit(0), reach - (F.col("kept") - F.size("shared")))
    lists = ranked.select("doc", F.explode(F.slice("shared", F.lit(1), take)["value"]).alias("value"))
    lists = stored_copy(lists, "near-dedup-lists")
    pivots = lists.groupBy("value").agg(F.min("doc").alias("pivot"), F.count("*").alias("docs")).where("docs > 1")
    return lists.join(pivots, "value").select("pivot", "doc").distinct()


def _in_blocks(near: DataFrame) -> DataFrame:
    """Deal each neighbourhood into pairs of blocks (low, high), so that any two members meet once or more."""
    sizes = near.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), "blocks")
    return (near.join(sizes, "pivot").select("pivot", "doc", own.alias("own"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"), "blocks")
        .where("own != other or blocks = 1")
        .select("pivot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc"))


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD,
                    doc_id: Column | str = "doc_id", text: Column | str = "text") -> DataFrame:
    """Per document ``doc``, ``size`` (distinct shingles), ``component`` and ``kept``.

    Documents are linked when their sets' similarity reaches ``threshold`` per
    cent; ``component`` is the smallest id reachable over links, and ``kept``
    marks the document that bears it. Texts without words are linked with
    nothing. Repeated ids form one document per row with the same component;
    a null id never takes part and stays kept.
    """
    doc_id, text = (F.col(c) if isinstance(c, str) else c for c in (doc_id, text))
    documents = documents.select(doc_id.cast("long").alias("doc"), text.alias("text"))
    signed = stored_copy(documents.mapInArrow(_sign, "doc long, size long, mark binary, sketch array<long>"),
                         "near-dedup")
    alike = signed.where("size > 0 and doc is not null").groupBy("size", "mark")
    classes = stored_copy(alike.agg(F.min("doc").alias("doc"), F.any_value("sketch").alias("sketch")),
                          "near-dedup-classes")
    blocks = _in_blocks(_neighbourhoods(classes, threshold))
    keys = ["pivot", "low", "high"]
    promising = stored_copy(
        blocks.join(classes.select("doc", "sketch"), "doc").groupBy(*keys)
        .applyInArrow(_promising(threshold), "pivot long, low long, high long, doc long"), "near-dedup-pairs")
    # Few documents are compared exactly. The slots their ids fall into make a table of bounded size,
    # which drops most other texts where they are read; the join on the ids themselves then decides.
    slot = F.pmod(F.xxhash64("doc"), F.lit(SLOTS))
    wanted = promising.select("doc").distinct()
    near = documents.withColumn("slot", slot).join(F.broadcast(wanted.select(slot.alias("slot")).distinct()), "slot",
                                                   "left_semi")
    sets = (near.join(wanted, "doc", "left_semi").dropDuplicates(["doc"])
            .select("doc", F.arrow_udf(_shingle_sets, "array<long>")("text").alias("shingles")))
    links = (promising.join(sets, "doc").groupBy(*keys)
             .applyInArrow(_links(threshold), "a long, b long"))
    roots = connected_components(links)
    of_class = (classes.join(roots, classes["doc"] == roots["node"], "left")
                .select("size", "mark", F.coalesce("root", "doc").alias("component")))
    return (signed.select("doc", "size", "mark").join(of_class, ["size", "mark"], "left")
            .select("doc", "size", F.coalesce("component", "doc").alias("component"))
            .withColumn("kept", F.coalesce(F.col("doc") == F.col("component"), F.lit(True))))


def _with_keys(documents: DataFrame) -> DataFrame:
    """Each row packed as ``row``, with a ``key`` that tells different texts apart: its id, where that is enough.

    Rows of an id that stands for several texts get keys of their own, far below all usual ids.
    """
    text = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    packed = documents.select(F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("row"),
                              documents["doc_id"].cast("long").alias("key"), text.alias("hash"))
    several = stored_copy(packed.groupBy("key").agg(F.min("hash").alias("least"), F.max("hash").alias("most"))
                          .where("least != most and key is not null").select(F.col("key").alias("shared")), "shared-ids")
    if several.isEmpty():
        return packed.drop("hash")
    own = F.shiftrightunsigned(F.xxhash64("key", "hash"), 2) - F.lit(2**63 - 1)
    return packed.join(several, F.col("key") == F.col("shared"), "left").select(
        "row", F.when(F.col("shared").isNull(), F.col("key")).otherwise(own).alias("key"))


def drop_near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents without all but one of each near-duplicate group; rows stay unchanged.

    Rows that share a ``doc_id`` but not a text are documents of their own; of rows
    that share both, one is kept. Rows without an id always stay.
    """
    rows = _with_keys(documents)
    dropped = near_duplicates(rows, threshold, "key", F.col("row.text")).where("not kept").select("doc").distinct()
    kept = rows.join(dropped, F.col("key") == F.col("doc"), "left_anti")
    known = kept.where("key is not null").dropDuplicates(["key"])
    return known.unionByName(kept.where("key is null")).select("row.*")
