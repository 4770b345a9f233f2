"""Packing of token sequences by fitted length patterns.

Texts become token ids, and only those longer than a sequence are cut. What
matters for packing is how many pieces there are of each length, a table no
longer than a sequence however large the corpus. Patterns of a few lengths that
fill a sequence are enumerated, non-negative least squares says how often to
repeat each, and the residue is packed by best fit. Pieces then take the places
of their length in the order of a gapless number, without meeting in one task.
Documents with a training order keep it: pieces take their places in that order,
and sequences are numbered by where their pieces stand in it on average.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.numbering import bucket_count, running_sum
from lakemart.llm.tokens import Encoder, tokenizer_definition
from lakemart.session import stored_copy

TOKENS = 4096
END = 1
TOKENIZER = "word_bpe_49k.json"
_CLASSES = 128
_PARTS = 3
_STRETCHES = 16  # of training, each with its share of every kind of sequence


def fit_repeats(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative repeats x that bring patterns @ x closest to ``wanted`` (active-set least squares)."""
    repeats = np.zeros(patterns.shape[1])
    active = np.zeros(patterns.shape[1], bool)
    tolerance = 1e-6 * max(1.0, float(wanted.max(initial=0)))
    for _ in range(3 * len(wanted)):
        gain = patterns.T @ (wanted - patterns @ repeats)
        gain[active] = -np.inf
        if gain.max() <= tolerance:
            break
        active[np.argmax(gain)] = True
        while True:
            trial = np.zeros_like(repeats)
            trial[active] = np.linalg.lstsq(patterns[:, active], wanted, rcond=None)[0]
            bad = active & (trial <= 0)
            if not bad.any():
                break
            step = np.min(repeats[bad] / (repeats[bad] - trial[bad] + 1e-300))
            repeats += step * (trial - repeats)
            active &= repeats > tolerance * 1e-3
            repeats[~active] = 0
        repeats = trial
    return repeats


def length_patterns(classes: int = _CLASSES, parts: int = _PARTS) -> list[tuple[int, ...]]:
    """All ways to fill a sequence with up to ``parts`` length classes, 1 to ``classes``, largest first."""
    found = []
    for n in range(1, parts + 1):
        for rest in combinations_with_replacement(range(1, classes + 1), n - 1):
            last = classes - sum(rest)
            if last >= (rest[-1] if rest else 1):
                found.append((last, *reversed(rest)))
    return found


def plan(histogram: dict[int, int], tokens: int = TOKENS) -> list[tuple[list[int], int]]:
    """Sequences for so many pieces of each length: (lengths in one sequence, number of such sequences)."""
    counts = np.zeros(tokens + 1, np.int64)
    for length, number in histogram.items():
        counts[length] = number
    planned = []

    def pack(lengths: list[int], most: int) -> int:
        """Fill up a sequence that begins with ``lengths`` and repeat it while pieces of each length last."""
        space = tokens - sum(lengths)
        counts_left = counts.copy()
        np.subtract.at(counts_left, lengths, 1)
        while space > 0 and len(fits := np.flatnonzero(counts_left[:space + 1] > 0)):
            length = int(fits[-1])
            number = min(space // length, int(counts_left[length]))
            lengths = lengths + [length] * number
            counts_left[length] -= number
            space -= number * length
        used, each = np.unique(lengths, return_counts=True)
        repeats = min(most, int((counts[used] // each).min()))
        counts[used] -= repeats * each
        planned.append((lengths, repeats))
        return repeats

    width = -(-tokens // _CLASSES)
    of_class = lambda values: np.add.reduceat(np.append(values[1:], np.zeros(_CLASSES * width - tokens)),
                                              np.arange(0, _CLASSES * width, width))
    patterns = length_patterns()
    table = np.zeros((_CLASSES, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(table[:, column], np.array(pattern) - 1, 1)
    for column, repeats in enumerate(np.round(fit_repeats(table, of_class(counts))).astype(int).tolist()):
        while repeats > 0:
            lengths, taken = [], counts.copy()
            for part in patterns[column]:  # the longest pieces left of each class
                own = np.flatnonzero(taken[(part - 1) * width + 1:part * width + 1] > 0)
                if len(own):
                    lengths.append((part - 1) * width + 1 + int(own[-1]))
                    taken[lengths[-1]] -= 1
            if len(lengths) < len(patterns[column]):
                break
            repeats -= pack(lengths, repeats)
    while len(left := np.flatnonzero(counts)):
        pack([int(left[-1])], int(counts.sum()))
    return planned


def over_training(planned: list[tuple[list[int], int]]) -> list[tuple[list[int], int]]:
    """The same sequences, with the repeats of each kind spread evenly over training.

    Pieces of all lengths are then used up at the same pace, so those that share
    a sequence come from about the same time.
    """
    spread = []
    for stretch in range(_STRETCHES):
        for kind, (lengths, repeats) in enumerate(planned):
            shift = kind * 0.618 % 1  # rare kinds begin at different times
            upto, before = (int(repeats * x / _STRETCHES + shift) for x in (stretch + 1, stretch))
            if upto > before:
                spread.append((lengths, upto - before))
    return spread


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, end: int, tokens: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder.shared(definition)
    for batch in batches:
        rows = []
        for doc, ids, at in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()),
                                batch.column(2).to_pylist()):
            ids = np.append(ids, np.array([end], "<u4"))
            for piece, start in enumerate(range(0, len(ids), tokens)):
                own = ids[start:start + tokens]
                rows.append((doc, piece, start, len(own), zlib.crc32(own.tobytes()), at))
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
            zip(*rows) if rows else [()] * 6, (pa.int64(), pa.int32(), *[pa.int64()] * 4))],
            ["doc_id", "piece", "start", "length", "ids_crc32", "position"])


def stored_order(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of documents just read from Parquet files, and their place in the files' order."""
    # Names of one write are equally long until the part number outgrows its digits.
    name = F.col("_metadata.file_name")
    rows = documents.select("doc_id", "text", name.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    starts, total = [], 0
    for file, count in sorted(map(tuple, rows.groupBy("_file").count().collect()), key=lambda x: (len(x[0]), x[0])):
        starts.append((file, total))
        total += count
    starts = documents.sparkSession.createDataFrame(starts, "_file string, _start long")
    return rows.join(F.broadcast(starts), "_file").select(
        "doc_id", "text", (F.col("_start") + F.col("_row")).alias("position"))


def pack_documents(documents: DataFrame, tokens: int = TOKENS, end: int = END,
                   tokenizer: str = TOKENIZER, folder: str | None = None,
                   position: str | None = None) -> DataFrame:
    """Place every document's tokens, closed by id ``end``, into sequences of at most ``tokens``.

    One row per piece: ``doc_id``, ``piece``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` of its ids, ``sequence_id`` and its
    ``offset`` there, gapless from 0. A null text is empty and holds the end id
    alone; repeated rows are packed each. ``position`` names a column that numbers
    the documents in training order, from 0; sequences then follow that order.
    """
    definition = tokenizer_definition(tokenizer, folder)
    pieces = stored_copy(documents.select(
        "doc_id", "text", (F.col(position) if position else F.lit(None)).cast("long").alias("position")).mapInArrow(
        lambda batches: _pieces(batches, definition, end, tokens),
        "doc_id long, piece int, start long, length long, ids_crc32 long, position long"), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places, sequences, used = [], 0, {}
    planned = plan(histogram, tokens)
    for lengths, repeats in over_training(planned) if position else planned:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            used[length] = first + repeats
            places.append((length, first, first + repeats, sequences - first, offset))
            offset += length
        sequences += repeats
    # The table of places depends on the sequence length, not on the corpus, so it is broadcast.
    places = documents.sparkSession.createDataFrame(
        places, "at_length long, first long, upto long, shift long, offset long")
    buckets = bucket_count(max(histogram.values(), default=0))
    ranked = running_sum(pieces, ["length"], F.struct("doc_id", "piece", "ids_crc32"), F.lit(1), buckets, "rank",
                         F.col("position") if position else None)
    fits = (F.col("length") == F.col("at_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("upto"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    packed = ranked.join(F.broadcast(places), fits).withColumn("sequence_id", F.col("rank") + F.col("shift"))
    if position is None:
        return packed.select(*columns)
    packed = stored_copy(packed.select(*columns, "position"), "packed")
    means = packed.groupBy(F.col("sequence_id").alias("planned")).agg(F.avg("position").alias("mean"))
    numbers = running_sum(means, [], F.col("planned"), F.lit(1), buckets, "number", F.col("mean"))
    return packed.join(numbers, F.col("sequence_id") == F.col("planned")).withColumn(
        "sequence_id", F.col("number").cast("long")).select(*columns)
