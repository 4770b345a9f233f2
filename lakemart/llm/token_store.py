"""Token files in an asymmetric numeral system, decodable in parallel.

Documents are tokenised in the order of their ids and written as segments. A
segment's blocks share one static frequency table; each block interleaves many
independent coder lanes, so a step codes one token in every lane with whole
arrays. Checkpoints hold the lanes' states along the way, and a reader can
start at any of them; a checksum guards every block.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.llm.tokens import Encoder, tokenizer_definition

TOKENIZER = "byte_bpe_50k.json"
END = 2
SEGMENT = 4_000_000  # tokens after which a segment ends with its document
BLOCK = 1_000_000
LANES = 2048
CHECKPOINT = 128  # steps
BYTES_PER_PARTITION = 32_000_000
_BITS = 20
_LEAST = np.uint64(1 << 31)
_SLOT = np.uint64((1 << _BITS) - 1)
_SHIFT, _WORD = np.uint64(_BITS), np.uint64(32)


class FrequencyTable:
    """Frequencies of token ids scaled to ``2**20`` slots; every id that occurs has one slot or more."""

    def __init__(self, counts: np.ndarray):
        self.ids = np.flatnonzero(counts)
        exact = counts[self.ids] / counts.sum() * ((1 << _BITS) - len(self.ids))
        slots = 1 + np.floor(exact).astype(np.int64)
        slots[np.argmax(slots)] += (1 << _BITS) - slots.sum()
        self.slots = slots.astype(np.uint32)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By position among ``ids``: slots and slots before; by slot: the position."""
        upto = np.cumsum(self.slots, dtype=np.uint64)
        return (self.slots.astype(np.uint64), upto - self.slots,
                np.repeat(np.arange(len(self.slots), dtype=np.uint32), self.slots))


@dataclass
class Block:
    """Coded tokens: the 32-bit words, and per checkpoint the lanes' states and the words before it."""

    size: int
    words: np.ndarray
    states: list[np.ndarray]
    starts: list[int]
    checksum: int


def encode_block(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Code the ids from the last step to the first, as a reader takes them in the other direction."""
    slots, before, _ = table.arrays()
    place_of = np.zeros(int(table.ids[-1]) + 1, np.uint32)
    place_of[table.ids] = np.arange(len(table.ids))
    places = place_of[ids]
    state = np.full(min(LANES, len(ids)), _LEAST, np.uint64)
    words, states = [], []
    for step in range((len(ids) - 1) // LANES, -1, -1):
        own = places[step * LANES:(step + 1) * LANES]
        now, share = state[:len(own)], slots[own]
        full = now >= share << np.uint64(63 - _BITS)
        words.append(now[full].astype("<u4"))
        now = np.where(full, now >> _WORD, now)
        whole = now // share
        state[:len(own)] = (whole << _SHIFT) + (now - whole * share) + before[own]
        if step % CHECKPOINT == 0:
            states.append(state.copy())
    starts = np.concatenate(([0], np.cumsum([len(x) for x in reversed(words)])))[:-1:CHECKPOINT]
    coded = np.concatenate(words[::-1])
    return Block(len(ids), coded, states[::-1], starts.tolist(), zlib.crc32(coded.tobytes()))


def decode_block(block: Block, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from checkpoint ``first`` to before ``last``, of a block that matches its checksum."""
    if zlib.crc32(block.words.tobytes()) != block.checksum:
        raise ValueError("a block's words do not match its checksum")
    slots, before, of_slot = table.arrays()
    steps = range(first * CHECKPOINT, min(-(-block.size // LANES), (last or len(block.states)) * CHECKPOINT))
    state, at, found = block.states[first].copy(), block.starts[first], []
    for step in steps:
        now = state[:min(LANES, block.size - step * LANES)]
        slot = now & _SLOT
        own = of_slot[slot]
        found.append(own)
        now = slots[own] * (now >> _SHIFT) + slot - before[own]
        low = np.flatnonzero(now < _LEAST)
        now[low] = (now[low] << _WORD) | block.words[at:at + len(low)]
        at += len(low)
        state[:len(now)] = now
    return table.ids[np.concatenate(found)].astype("<u4")


def _segment(number: int, docs: list, texts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(texts)
    table = FrequencyTable(np.bincount(ids))
    blocks = [encode_block(ids[start:start + BLOCK], table) for start in range(0, len(ids), BLOCK)]
    lengths = [len(x) for x in texts]
    return pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()),
                            pa.array([len(ids)], pa.int64()), pa.array([docs], pa.list_(pa.int64())),
                            pa.array([lengths], pa.list_(pa.int64())),
                            pa.array([pickle.dumps((table, blocks))], pa.binary())],
                           ["part", "segment", "tokens", "docs", "lengths", "content"])


def write_tokens(documents: DataFrame, path: str, end: int = END, tokenizer: str = TOKENIZER,
                 folder: str | None = None) -> None:
    """Write all documents' ids, each closed by id ``end``, in ascending order of ``doc_id``.

    A null text has only the end id; null ids come first; repeated rows are written each.
    """
    definition = tokenizer_definition(tokenizer, folder)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, size, docs, texts = Encoder.shared(definition), 0, 0, [], []
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                docs.append(doc)
                texts.append(np.append(ids, np.array([end], "<u4")))
                size += len(texts[-1])
                if size >= SEGMENT:
                    yield _segment(number, docs, texts)
                    number, size, docs, texts = number + 1, 0, [], []
        if docs:
            yield _segment(number, docs, texts)

    size = documents.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    (documents.select("doc_id", "text").repartitionByRange(max(1, size // BYTES_PER_PARTITION), "doc_id")
     .sortWithinPartitions("doc_id")
     .mapInArrow(segments, "part int, segment int, tokens long, docs array<long>, lengths array<long>, content binary")
     .write.parquet(path))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            table, blocks = pickle.loads(row["content"])
            ids = np.concatenate([decode_block(block, table) for block in blocks])
            upto = np.cumsum(row["lengths"])
            starts = upto - row["lengths"]
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, upto)]
            yield pa.record_batch([pa.array(row["docs"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                                   pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                                  ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: per document its ``start`` among all ids, ``n_tokens`` and ``ids_crc32``."""
    segments = spark.read.parquet(path)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column, window: F.coalesce(F.sum(column).over(before(window)), F.lit(0))
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("of_part"))  # one row per written partition
    parts = parts.select("part", so_far("of_part", Window.orderBy("part")).alias("part_start"))
    starts = (segments.select("part", "segment", "tokens").join(parts, "part")
              .select("part", "segment", (F.col("part_start") + so_far(
                  "tokens", Window.partitionBy("part").orderBy("segment"))).alias("start")))
    return (segments.join(starts, ["part", "segment"]).select("start", "docs", "lengths", "content")
            .mapInArrow(_decoded, "doc_id long, start long, n_tokens long, ids_crc32 long"))
