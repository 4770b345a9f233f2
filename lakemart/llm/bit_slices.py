"""Exact top-k inner products over a bit-sliced index.

Vectors are quantised to integers and stored by block as bit maps: one per
dimension and binary digit, a bit for each vector. A query's scores are added
up for a whole block with bitmap arithmetic, which leaves them bit-sliced too.
The best rows are then found from the most significant slice downward, and
rows that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.session import stored_copy

SCALE = 64
TOP = 20
BLOCK = 65_536  # vectors in an index block
BUNDLES = 64  # of queries; each is sent to every block, and each block to every bundle
FEWEST_QUERIES, MOST_QUERIES = 128, 65_536  # in a bundle


def quantise(vectors: list[list[float]]) -> np.ndarray:
    """floor(64 * x) of every component; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return np.floor(SCALE * out).astype(np.int64)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Bit maps, 64 rows to a word, of flags with one column per row."""
    spare = -flags.shape[-1] % 64
    return np.packbits(np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, spare)]), axis=-1,
                       bitorder="little").view("<u8")


class SlicedBlock:
    """The index of one block: ids in ascending order and the slices of their quantised components."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order].T
        self.low = values.min(axis=1)
        raised = values - self.low[:, None]
        self.digits = np.array([int(high).bit_length() for high in raised.max(axis=1)], np.int64)
        self.slices = [_bits((row >> np.arange(n)[:, None]) & 1 == 1) for row, n in zip(raised, self.digits)]
        self.everything = _bits(np.ones((1, len(ids)), bool))[0]

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of every row's score above a common base, lowest digit first, and the base."""
        columns: dict[int, list[np.ndarray]] = {}
        query = np.pad(query, (0, max(0, len(self.low) - len(query))))[:len(self.low)]
        base = int(query @ self.low)
        for weight, slices, digits in zip(query.tolist(), self.slices, self.digits.tolist()):
            if weight < 0:  # subtracting a number is adding its complement, less a constant
                slices = ~slices
                base += weight * ((1 << digits) - 1)
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    for digit in range(digits):
                        columns.setdefault(shift + digit, []).append(slices[digit])
        total, place = [], 0
        while columns:
            stack = np.array(columns.pop(place, [np.zeros_like(self.everything)]))
            while len(stack) > 1:  # full adders over thirds of the stack; carries go to the next digit
                third = -(-len(stack) // 3)
                a, b, c = stack[:third], stack[third:2 * third], stack[2 * third:]
                mixed = a.copy()
                mixed[:len(b)] ^= b
                carry = a[:len(b)] & b
                carry[:len(c)] |= mixed[:len(c)] & c
                mixed[:len(c)] ^= c
                columns.setdefault(place + 1, []).extend(carry)
                stack = mixed
            total.append(stack[0])
            place += 1
        return total, base

    def best(self, query_id: int, query: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the block's ``top`` rows for a query, without the query's own id."""
        total, base = self.scores(query)
        chosen, tied = np.zeros_like(self.everything), self.everything.copy()
        own = np.arange(*np.searchsorted(self.ids, (query_id, query_id + 1)))
        np.bitwise_and.at(tied, own // 64, ~(np.uint64(1) << (own % 64).astype(np.uint64)))
        for digit in reversed(total):
            ahead = chosen | (tied & digit)
            if np.bitwise_count(ahead).sum() > top:
                tied &= digit
            else:
                chosen, tied = ahead, tied & ~digit
        rows = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
        chosen = rows(chosen)
        found = np.concatenate((chosen, rows(tied)[:top - len(chosen)]))  # rows are in the order of their ids
        score = np.full(len(found), base, np.int64)
        for place, digit in enumerate(total):
            bit = digit[found // 64] >> (found % 64).astype(np.uint64) & np.uint64(1)
            score += bit.astype(np.int64) << place
        return self.ids[found], score


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the block of one partition."""
    ids, vectors = [], []
    for batch in batches:
        ids.append(batch.column(0).to_numpy())
        vectors.append(quantise(batch.column(1).to_pylist()))
    if sum(map(len, ids)):
        width = max(x.shape[1] for x in vectors)
        values = np.concatenate([np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in vectors])
        block = pickle.dumps(SlicedBlock(np.concatenate(ids), values))
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([block])],
                              ["number", "block"])


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The queries of one partition as a single value."""
    ids, vectors = [], []
    for batch in batches:
        ids += batch.column(0).to_pylist()
        vectors += list(quantise(batch.column(1).to_pylist()))
    if ids:
        yield pa.record_batch([pa.array([pickle.dumps((ids, vectors))])], ["queries"])


def _search(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, queries in zip(batch.column(0), batch.column(1)):
            block = pickle.loads(block.as_py())
            for query_id, query in zip(*pickle.loads(queries.as_py())):
                ids, scores = block.best(query_id, query, top)
                yield pa.record_batch([pa.array(np.full(len(ids), query_id, np.int64)), pa.array(ids),
                                       pa.array(scores)], ["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """For each vector where ``is_query`` holds, the ``top`` others by inner product of quantised vectors.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id. Vectors that are null, or hold a null, infinite or undefined
    component, take no part, nor do rows without an id. Ids must be unique among
    the queries, and scores must fit a long.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.where("vec_id is not null and embedding is not null").where(~F.exists("embedding", bad))
    rows = usable.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    parts = max(1, -(-rows.count() // BLOCK))
    index = stored_copy(rows.repartition(parts, "vec_id").mapInArrow(_index, "number int, block binary"), "bit-slices")
    queries = usable.where(is_query).select("vec_id", F.col("embedding").cast("array<double>"))
    queries = stored_copy(queries.dropDuplicates(["vec_id"]), "queries")
    size = min(MOST_QUERIES, max(FEWEST_QUERIES, -(-queries.count() // BUNDLES)))
    bundles = max(1, -(-queries.count() // size))
    queries = stored_copy(queries.repartition(bundles, "vec_id").mapInArrow(_bundle, "queries binary"), "query-bundles")
    last = index.agg(F.max("number")).head()[0] or 0
    # Every bundle of queries meets every block; the units of work are dealt out evenly.
    units = queries.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(index, "number")
    found = (units.select("block", "queries").repartition(max(1, min(100_000, bundles * (last + 1))))
             .mapInArrow(lambda batches: _search(batches, top), "query_id long, vec_id long, score long"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
