"""Removal of passages that occur earlier in the corpus, to the byte.

Suffixes are sorted with a difference cover: the ranks of a sample of suffixes
are computed first, then one bucket of suffixes is sorted at a time by its
leading bytes, and suffixes that still tie are told apart by the ranks of the
sampled suffixes a few bytes on. Memory is that of the sample and one bucket.

Suffixes are dealt over tasks by content. The smallest hash of the grams inside
a window of text decides where the window goes, so equal windows meet, and
neighbouring windows mostly travel together as one piece of text. Windows whose
smallest gram occurs once in the corpus are not sent at all. Documents are
grouped into blocks; a block sends each different piece once, however many of
its documents hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.tables import as_table

LENGTH = 100  # bytes
BLOCK_BYTES = 8 << 20  # of documents in a block, and of text whose repeated parts meet in one task
CROWD = 50_000  # occurrences of a gram beyond which its windows are dealt out one by one
SUFFIXES = 1 << 18  # sorted at a time, about
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo the period is one between two of these
_CHUNK = 1 << 17
_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_FACTORS = np.random.default_rng(31).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)


def _shifts() -> np.ndarray:
    """For two residues, how far on both positions fall on the cover."""
    table = np.zeros((PERIOD, PERIOD), np.int64)
    for shift in range(PERIOD):
        on = np.isin((np.arange(PERIOD) + shift) % PERIOD, COVER)
        table[np.ix_(on, on)] = shift
    return table


_SHIFT = _shifts()
_PLACE = np.searchsorted(COVER, np.arange(PERIOD))


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any key; true for the first."""
    out = np.ones(len(keys[0]), bool)
    out[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return out


class SuffixText:
    """A text whose suffixes can be put into order, to a depth of at least ``length`` bytes."""

    def __init__(self, text: bytes, length: int):
        self.length = length
        padded = np.frombuffer(text + bytes(length + 2 * PERIOD), np.uint8)
        self._words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        periods = len(text) // PERIOD + 1
        at = (np.arange(periods)[:, None] * PERIOD + np.array(COVER)).ravel()
        self.ranks = self._ranks(*(self.word(at + k) for k in (0, 8, 16, PERIOD - 8)))
        depth = PERIOD
        while depth < length:
            on = depth // PERIOD * len(COVER)
            after = np.zeros(len(at), np.int64)  # text ends before any other byte
            after[:-on] = self.ranks[on:]
            self.ranks = self._ranks(self.ranks << 32 | after)
            depth *= 2

    @staticmethod
    def _ranks(*keys: np.ndarray) -> np.ndarray:
        order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(_changes(*(key[order] for key in keys)))
        return ranks

    def word(self, at: np.ndarray) -> np.ndarray:
        """The eight bytes at each position, as numbers in the order of the bytes."""
        return self._words[at].byteswap()

    def _cover_rank(self, at: np.ndarray) -> np.ndarray:
        rank = at // PERIOD * len(COVER) + _PLACE[at % PERIOD]
        return np.where(rank < len(self.ranks), self.ranks[np.minimum(rank, len(self.ranks) - 1)], 0)

    def sort(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes at the given positions in order, and whether each starts with the same window as the last one."""
        first = self.word(at)
        order = np.argsort(first)
        at, same = at[order], ~_changes(first[order])
        for k in (8, 16, PERIOD - 8):  # leading bytes, among those that are equal so far
            slots, group = self._tied(same)
            word = self.word(at[slots] + k)
            order = np.lexsort((word, group))
            at[slots] = at[slots][order]
            same[slots] = ~_changes(group, word[order])
        slots, group = self._tied(same)
        tied, known = slots, np.zeros(len(at), bool)
        while len(slots):  # split every group around one of its suffixes, by the ranks of the cover
            own = at[slots]
            starts = np.flatnonzero(_changes(group))
            sizes = np.diff(np.append(starts, len(own)))
            pivot = np.repeat(own[starts + sizes // 2], sizes)
            shift = _SHIFT[own % PERIOD, pivot % PERIOD]
            side = np.sign(self._cover_rank(own + shift) - self._cover_rank(pivot + shift))
            key = group * 3 + side + 1
            order = np.argsort(key, kind="stable")
            at[slots], key = own[order], key[order]
            new, middle = _changes(key), key % 3 == 1
            known[slots[middle & ~new]] = True
            more = ~middle & ~(new & np.append(new[1:], True))
            slots, group = slots[more], key[more]
            group = np.cumsum(_changes(group)) if len(group) else group
        # Neighbours that the cover tells apart may still share the whole window.
        check = tied[same[tied] & ~known[tied]]
        for k in (*range(PERIOD - 7, self.length - 8, 8), self.length - 8):
            equal = self._words[at[check] + k] == self._words[at[check - 1] + k]
            same[check[~equal]] = False
            check = check[equal]
        return at, same

    @staticmethod
    def _tied(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that equal a neighbour, and the number of each one's group."""
        slots = np.flatnonzero(same | np.append(same[1:], False))
        return slots, np.cumsum(~same[slots])

    def first_windows(self, starts: np.ndarray) -> np.ndarray:
        """For windows at ascending positions: whether none before has the same bytes."""
        lead = (self._words[starts].astype(np.uint16)).byteswap()  # the first two bytes
        sizes = np.bincount(lead, minlength=1 << 16)
        bucket = (np.cumsum(sizes) - sizes) // SUFFIXES
        first = np.zeros(len(starts), bool)
        for lower in np.flatnonzero(_changes(bucket)):
            upper = np.searchsorted(bucket, bucket[lower], "right") - 1
            at = starts[(lead >= lower) & (lead <= upper)]
            if len(at):
                at, same = self.sort(at)
                first[np.searchsorted(starts, np.minimum.reduceat(at, np.flatnonzero(~same)))] = True
        return first


def gram_size(length: int) -> int:
    return min(32, length // 2)


def window_runs(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one smallest gram.

    Returns each run's position, number of windows, hash of the gram, and how often
    the run holds the gram: once, or twice for more, as in text that repeats itself.

    ``ends`` are the ascending positions where documents end; no window crosses one.
    """
    gram = gram_size(length)
    width, total = length - gram + 1, len(text) - length + 1
    cuts, keys, again, last = [], [], [], None
    for low in range(0, max(0, total), _CHUNK):
        piece = np.array(text[low:low + _CHUNK + length - 1])
        hashes = np.array(np.ndarray(len(piece) - 7, "<u8", piece, strides=(1,)))
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIXER
        grams = len(piece) - gram + 1
        mixed = sum(hashes[k:k + grams] * factor for k, factor in zip((*range(0, gram - 8, 8), gram - 8), _FACTORS))
        mixed ^= mixed >> np.uint64(29)
        mixed *= _MIXER
        mixed ^= mixed >> np.uint64(32)
        span, single = 1, mixed
        while 2 * span <= width:
            mixed = np.minimum(mixed[:-span], mixed[span:])
            span *= 2
        if span < width:
            mixed = np.minimum(mixed[:span - width], mixed[width - span:])
        # A smallest gram leaves with the window's start, yet the next window has the same smallest one.
        again.append(low + np.flatnonzero((single[:len(mixed)] == mixed) & ~np.append(_changes(mixed)[1:], False)))
        new = _changes(mixed)
        new[0] = mixed[0] != last
        last = mixed[-1]
        own = np.union1d(np.flatnonzero(new), ends[np.searchsorted(ends, low):np.searchsorted(ends, low + len(mixed))]
                         - low)
        cuts.append(own + low)
        keys.append(mixed[own])
    if not cuts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts, keys, times = np.concatenate(cuts), np.concatenate(keys), np.ones(sum(map(len, cuts)), np.int64)
    times[np.searchsorted(starts, np.concatenate(again), "right") - 1] = 2
    stops = np.minimum(np.append(starts[1:], total), ends[np.searchsorted(ends, starts, "right")] - length + 1)
    some = stops > starts
    return starts[some], (stops - starts)[some], keys[some], times[some]


def _in_order(documents: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Documents by id and text, their bytes as one array, and where each one ends."""
    documents = documents.sort_by([("doc", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = documents.column("text").cast(pa.large_binary()).combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    text = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return documents, text, offsets[1:] - offsets[0]


def _dealt(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that holds keys, with the places of its keys."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(own):
            yield int(part[own[0]]), own


def _grams(parts: int, length: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Every block's smallest grams and how often each occurs, packed by part."""
    def of_block(key: tuple, documents: pa.Table) -> pa.Table:
        _, text, ends = _in_order(documents)
        _, _, grams, times = window_runs(text, ends, length)
        order = np.argsort(grams)
        starts = np.flatnonzero(_changes(grams[order]))
        grams, counts = grams[order][starts], np.add.reduceat(times[order], starts) if len(starts) else times
        rows = [(part, key[0].as_py(), grams[own].tobytes(), counts[own].astype("<u4").tobytes())
                for part, own in _dealt(grams, parts)]
        return as_table(rows, "part int, block int, grams binary, counts binary")
    return of_block


def _repeated(crowd: int) -> Callable[[pa.Table], pa.Table]:
    """Of one part's grams, those that occur twice or more, told to the blocks that hold them."""
    def of_part(grams: pa.Table) -> pa.Table:
        values = [np.frombuffer(x, "<u8") for x in grams.column("grams").to_pylist()]
        counts = np.frombuffer(b"".join(grams.column("counts").to_pylist()), "<u4").astype(np.int64)
        joined = np.concatenate(values)
        order = np.argsort(joined)
        starts = np.flatnonzero(_changes(joined[order]))
        total = np.empty(len(joined), np.int64)
        total[order] = np.repeat(np.add.reduceat(counts[order], starts), np.diff(np.append(starts, len(joined))))
        rows, upto = [], np.cumsum([len(x) for x in values])
        for block, own, count in zip(grams.column("block").to_pylist(), values, np.split(total, upto)):
            if (count > 1).any():
                rows.append((block, own[count > 1].tobytes(), own[count > crowd].tobytes()))
        return as_table(rows, "block int, grams binary, crowded binary")
    return of_part


def _pieces(parts: int, length: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """The different pieces of text with a repeated gram, packed by part, and where a block holds any."""
    def of_block(key: tuple, documents: pa.Table, repeated: pa.Table) -> pa.Table:
        block, seen, pieces = key[0].as_py(), set(), []
        documents, text, ends = _in_order(documents)
        wanted, crowded = (np.sort(np.frombuffer(b"".join(repeated.column(name).to_pylist()), "<u8"))
                           for name in ("grams", "crowded"))
        starts, counts, grams, _ = window_runs(text, ends, length) if len(wanted) else (np.zeros(0, np.int64),) * 4
        known = np.isin(grams, wanted)
        starts, counts, grams = starts[known], counts[known], grams[known]
        everything = text.tobytes()
        for start, count, gram, alone in zip(starts.tolist(), counts.tolist(), grams.tolist(),
                                             np.isin(grams, crowded).tolist()):
            for at in range(start, start + count) if alone else (start,):
                piece = everything[at:at + length - 1 + (1 if alone else count)]
                if piece not in seen:
                    seen.add(piece)
                    pieces.append((xxhash.xxh3_64_intdigest(piece) if alone else gram, at, piece))
        rows = [(-1 - block, block, b"", starts.astype("<i8").tobytes(), counts.astype("<i8").tobytes(), b"")]
        ids = documents.column("doc").to_numpy()
        for part, own in _dealt(np.array([gram for gram, _, _ in pieces], np.uint64), parts):
            at = np.array([pieces[i][1] for i in own])
            rows.append((part, block, ids[np.searchsorted(ends, at, "right")].astype("<i8").tobytes(), at.tobytes(),
                         np.array([len(pieces[i][2]) for i in own]).tobytes(), b"".join(pieces[i][2] for i in own)))
        return as_table(rows if len(starts) else [],
                      "part int, block int, docs binary, starts binary, sizes binary, text binary")
    return of_block


def _first_ones(length: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Of the windows met in one part, runs of those that are the first of their kind."""
    def of_part(key: tuple, pieces: pa.Table) -> pa.Table:
        schema = "block int, starts binary, counts binary, first int"
        if key[0].as_py() < 0:  # a block's own list passes through
            return as_table([(*row, 0) for row in zip(*(pieces.column(c).to_pylist() for c in ("block", "starts", "sizes")))],
                          schema)
        docs, starts, sizes = (np.frombuffer(b"".join(pieces.column(c).to_pylist()), "<i8")
                               for c in ("docs", "starts", "sizes"))
        blocks = np.repeat(pieces.column("block").to_numpy(), [len(x) // 8 for x in pieces.column("docs").to_pylist()])
        text, upto, seen, used = b"".join(pieces.column("text").to_pylist()), np.cumsum(sizes), {}, []
        for i in np.lexsort((starts, blocks, docs)).tolist():  # earlier places first, so equal pieces can go at once
            piece = text[upto[i] - sizes[i]:upto[i]]
            if piece not in seen:
                seen[piece] = None
                used.append(i)
        used = np.array(used)
        blocks, starts, counts = blocks[used], starts[used], sizes[used] - length + 1
        begins = np.cumsum(sizes[used]) - sizes[used]
        owner = np.repeat(np.arange(len(used)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = SuffixText(b"".join(seen), length).first_windows(begins[owner] + within)
        owner, within = owner[first], within[first]
        new = np.flatnonzero(_changes(owner, within - np.arange(len(within))))
        run = np.diff(np.append(new, len(within)))
        blocks, at = blocks[owner[new]], starts[owner[new]] + within[new]
        return as_table([(int(blocks[own[0]]), at[own].astype("<i8").tobytes(), run[own].astype("<i8").tobytes(), 1)
                       for _, own in _dealt(blocks.astype(np.uint64), int(blocks.max()) + 1)], schema)
    return of_part


def _cut(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each document of a block without the bytes under windows that are not the first of their kind."""
    def of_block(documents: pa.Table, runs: pa.Table) -> pa.Table:
        documents, text, ends = _in_order(documents)
        begins = np.append(0, ends[:-1])[:len(ends)]
        change = np.zeros(len(text) + 1, np.int32)
        for starts, counts, first in zip(*(runs.column(c).to_pylist() for c in ("starts", "counts", "first"))):
            starts, counts = np.frombuffer(starts, "<i8"), np.frombuffer(counts, "<i8")
            np.add.at(change, starts, -1 if first else 1)
            np.add.at(change, starts + counts, 1 if first else -1)
        repeat = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
        change[:] = 0
        change[np.flatnonzero(repeat == 1)] += 1
        np.add.at(change, np.flatnonzero(repeat == -1) + length - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        opens = gone & np.append(True, ~gone[:-1])[:len(gone)]
        opens[begins[begins < len(text)]] = gone[begins[begins < len(text)]]
        until = lambda flags: np.append(0, np.cumsum(flags))
        removed, spans = until(gone), until(opens)
        left, kept = ends - removed[ends], text[~gone].tobytes()
        return pa.table({"doc_id": documents.column("doc"), "n_bytes": pa.array(ends - begins, pa.int64()),
                         "n_removed": pa.array(removed[ends] - removed[begins], pa.int64()),
                         "n_spans": pa.array(spans[ends] - spans[begins], pa.int64()),
                         "kept": pa.array([kept[a:b] for a, b in zip(np.append(0, left[:-1]), left)], pa.binary())})
    return of_block


def without_repeats(documents: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES,
                    crowd: int = CROWD) -> DataFrame:
    """Every document without the bytes of passages found earlier in the corpus.

    A byte goes if it lies in a string of ``length`` bytes (32 at least) that also
    starts earlier: in a document with a smaller ``doc_id``, or before it in the
    same one. Matches never cross documents and are judged on the texts as given.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs of
    removed bytes) and ``kept``, the bytes left; these may end inside a character.

    A null text is empty. Rows without an id come before all others. Rows that
    share an id are documents of their own, in an order that depends on their
    texts only, so of repeated rows one stays whole.
    """
    if length < 32:
        raise ValueError("repeats shorter than 32 bytes are not supported")
    text = F.coalesce("text", F.lit(""))
    size = documents.select(F.sum(F.octet_length(text))).head()[0] or 0
    parts = int(size // block_bytes + 1)
    rows = documents.select(F.pmod(F.xxhash64("doc_id", text), F.lit(parts)).cast("int").alias("block"),
                            F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"), text.alias("text"))
    blocks = rows.groupBy("block")
    repeated = (blocks.applyInArrow(_grams(-(-parts // 8), length), "part int, block int, grams binary, counts binary")
                .groupBy("part").applyInArrow(_repeated(crowd), "block int, grams binary, crowded binary"))
    pieces = blocks.cogroup(repeated.groupBy("block")).applyInArrow(
        _pieces(parts, length), "part int, block int, docs binary, starts binary, sizes binary, text binary")
    firsts = pieces.groupBy("part").applyInArrow(_first_ones(length), "block int, starts binary, counts binary, first int")
    cut = blocks.cogroup(firsts.groupBy("block")).applyInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != -2**63, F.col("doc_id")))
