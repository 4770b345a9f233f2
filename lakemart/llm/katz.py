"""Katz backoff language model over corpora of any size.

A word's probability after two others is its Good-Turing discounted count;
words never seen there share the mass this frees, in proportion to their
probability after the nearer word alone, and so on down to single words, with
backoff weights that make the probabilities add up to one exactly. Words outside
the training texts form one class of unknown words. Contexts end with the text:
its first word follows the end mark alone.

Texts are kept as blocks of a few million tokens. Every block asks for the
counts of its different words, then of its word pairs, then of its triples.
Requests travel as compressed arrays to the partition that holds the n-grams'
table, are counted and answered there, and the answers return to the block. An
n-gram costs one entry per block, however common it is, and the n-grams after a
very common context are spread over several partitions. Triples that begin with
a pair no other block has are counted in their block.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.words import distinct, mix, word_hashes
from lakemart.session import stored_copy

BLOCK = 2_000_000  # tokens after which a block ends with its text
ENTRIES_PER_TABLE = 2_000_000
DISCOUNTED = 5  # counts up to this one are discounted
END = np.uint64(1)  # closes every text; as a context, it opens the next
_REQUESTS = "table long, block long, content binary"
_ANSWERS = "block long, level int, table long, content binary, stats array<long>"


def _pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays; integers take their narrowest type, and their bytes lie plane by plane."""
    planes = []
    for array in arrays:
        if array.dtype.kind in "iu" and array.dtype != np.uint64:
            array = array.astype(np.min_scalar_type(int(array.max(initial=0))))
        planes.append((array.dtype.str, array.view(np.uint8).reshape(-1, array.dtype.itemsize).T.tobytes()))
    raw = pickle.dumps(planes)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpack(content: bytes) -> list[np.ndarray]:
    raw = pa.decompress(content[8:], int.from_bytes(content[:8], "little"), "zstd", asbytes=True)
    out = []
    for kind, planes in pickle.loads(raw):
        array = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
        out.append(array.astype(np.int64) if array.dtype.kind in "iu" and array.dtype != np.uint64 else array)
    return out


def _order(keys: np.ndarray) -> np.ndarray:
    """The places of the keys in ascending order; equal keys stay as they come."""
    bits = len(keys).bit_length()
    if keys.dtype == np.uint64 or int(keys.max(initial=0)) >> (63 - bits):
        return np.argsort(keys, kind="stable")
    # Numbers that hold key and place sort several times as fast as places do.
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and each key's place among them."""
    if keys.dtype == np.uint64:  # hashes, most of which occur often
        coded = pa.array(keys).dictionary_encode()
        known, places = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(known)
        ranks = np.empty(len(known), np.int64)
        ranks[order] = np.arange(len(known))
        return known[order], ranks[places]
    order = _order(keys)
    ordered = keys[order]
    first = np.append(True, ordered[1:] != ordered[:-1])[:len(keys)]
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(first) - 1
    return ordered[first], places


@dataclass
class Discounts:
    """Good-Turing discounts for one n-gram length, from how many n-grams occur once, twice and so on."""

    factors: np.ndarray  # by count, 0 to DISCOUNTED + 1; the last holds for all higher counts

    @classmethod
    def of(cls, counts_of_counts: list[int]) -> Discounts:
        seen = np.array([0, *counts_of_counts], float)
        r = np.arange(1, DISCOUNTED + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            beyond = (DISCOUNTED + 1) * seen[DISCOUNTED + 1] / seen[1]
            factors = ((r + 1) * seen[r + 1] / (r * seen[r]) - beyond) / (1 - beyond)
        # Small or odd corpora can give no valid discount; half an occurrence is taken off instead.
        factors = np.where((factors > 0) & (factors < 1), factors, (r - 0.5) / r)
        return cls(np.concatenate(([0.0], factors, [1.0])))

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.minimum(counts, DISCOUNTED + 1)]

    def freed(self, singles: np.ndarray) -> np.ndarray:
        """Occurrences taken off, given how many n-grams of a context occur 1 to DISCOUNTED times."""
        return singles @ (np.arange(1, DISCOUNTED + 1) * (1 - self.factors[1:-1]))


@dataclass
class Words:
    """The model of single words."""

    tokens: int
    distinct: int
    discounts: Discounts
    freed: float

    @property
    def whole(self) -> int:
        """Occurrences that the probabilities are shares of."""
        return self.tokens + (not self.freed)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with the given counts; 0 stands for the class of unknown words."""
        return np.where(counts > 0, self.discounts(counts), self.freed or 1.0) / self.whole


def _summary(contexts: np.ndarray, counts: np.ndarray, shorter: np.ndarray, size: int) -> np.ndarray:
    """What backoff needs to know of each context's n-grams, in whole numbers.

    How many occur 1 to DISCOUNTED times, how many do so without their first
    word (``shorter``), and the sum of the higher ones of these shorter counts.
    """
    seen = counts > 0
    contexts, counts, shorter = contexts[seen], counts[seen], shorter[seen]
    columns = []
    for values in (counts, shorter):
        low = values <= DISCOUNTED
        columns.append(np.bincount(contexts[low] * DISCOUNTED + values[low] - 1, minlength=size * DISCOUNTED)
                       .reshape(size, DISCOUNTED))
    high = np.bincount(contexts[~low], shorter[~low], minlength=size).astype(np.int64)
    return np.column_stack((*columns, high))


def _backoff(counts: np.ndarray, freed: np.ndarray, covered: np.ndarray,
             shorter_whole: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """For each context, the occurrences its probabilities are shares of, and its backoff weight."""
    bump = (freed == 0) & (counts > 0)  # nothing was discounted: one more occurrence is set aside
    whole = counts + bump
    with np.errstate(divide="ignore", invalid="ignore"):
        return whole, np.where(counts > 0, (freed + bump) / whole / (1 - covered / shorter_whole), 1.0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: ids, distinct word hashes, training flags, text lengths and the words' places there."""
    number, docs, training, texts, size = TaskContext.get().partitionId() << 32, [], [], [], 0

    def block() -> pa.RecordBatch:
        words, tokens = _numbered(np.concatenate(texts))
        lengths = np.array([len(text) for text in texts])
        content = _pack(np.array(training, np.int64), lengths, np.searchsorted(words, [END]), tokens)
        return pa.record_batch([pa.array([number], pa.int64()), pa.array([size], pa.int64()),
                                pa.array([docs], pa.list_(pa.int64())), pa.array([content], pa.binary()),
                                pa.array([_pack(words)], pa.binary())],
                               ["block", "tokens", "docs", "content", "words"])

    for batch in batches:
        for doc, text, learn in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            docs.append(doc)
            training.append(learn)
            texts.append(np.append(word_hashes((text.as_py() or "").encode()), END))
            size += len(texts[-1])
            if size >= BLOCK:
                yield block()
                number, docs, training, texts, size = number + 1, [], [], [], 0
    if docs:
        yield block()


def _requests(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * 3
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
                    ["table", "block", "content"])


def _slices(tables: np.ndarray, count: int) -> Iterator[tuple[int, slice]]:
    """For ascending table numbers, each table's part."""
    cuts = np.searchsorted(tables, np.arange(count + 1))
    return ((table, slice(a, b)) for table, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a)


def _ask_words(batches: Iterator[pa.RecordBatch], tables: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            training, lengths, _, tokens = _unpack(row["content"])
            words, = _unpack(row["words"])
            counts = np.bincount(tokens[np.repeat(training, lengths) == 1], minlength=len(words))
            yield from _requests([(table, row["block"], _pack(words[part], counts[part])) for table, part
                                  in _slices(_word_table(words, tables), tables)]).to_batches()


def _word_table(words: np.ndarray, tables: int) -> np.ndarray:
    """The table of each word hash, ascending with the hash."""
    return ((words >> np.uint64(32)) * np.uint64(tables) >> np.uint64(32)).astype(np.int64)


def _answers(level: int, table: int, blocks: list[int], contents: list[bytes], stats: list[int]) -> pa.Table:
    """Answers to blocks; the statistics of the table go with the first."""
    size = len(blocks)
    return pa.table([pa.array(blocks, pa.int64()), pa.array([level] * size, pa.int32()),
                     pa.array([table] * size, pa.int64()), pa.array(contents, pa.binary()),
                     pa.array([stats] + [None] * (size - 1), pa.list_(pa.int64()))],
                    ["block", "level", "table", "content", "stats"])


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2].tolist()


def _count_words(tables: int):
    def count(key: tuple, requests: pa.Table) -> pa.Table:
        asked = [_unpack(content) for content in requests.column("content").to_pylist()]
        _, places = _numbered(np.concatenate([words for words, _ in asked]))
        totals = np.bincount(places, np.concatenate([counts for _, counts in asked])).astype(np.int64)
        # Numbers follow the frequency, so that common words have small ones and requests compress well.
        ranks = np.empty(len(totals), np.int64)
        ranks[np.argsort(-totals, kind="stable")] = np.arange(len(totals))
        table, cuts = key[0].as_py(), np.cumsum([len(words) for words, _ in asked])[:-1]
        contents = [_pack(totals[own], ranks[own] * tables + table) for own in np.split(places, cuts)]
        stats = [int(totals.sum()), int((totals > 0).sum()), *_counts_of_counts(totals)]
        return _answers(1, table, requests.column("block").to_pylist(), contents, stats)
    return count


class _Grams:
    """The n-grams that a block asks for, in the order in which tables hold them.

    ``contexts`` and ``followers`` are the n-grams' parts as places in the arrays
    of ``numbers`` and ``follower_numbers``. ``wanted`` marks the contexts to hear of.
    """

    def __init__(self, contexts: np.ndarray, followers: np.ndarray, shorter: np.ndarray, seen: np.ndarray,
                 wanted: np.ndarray, numbers: np.ndarray, spots: np.ndarray, counts: np.ndarray,
                 follower_numbers: np.ndarray, tokens: int, tables: int):
        # A common context is spread over tables by its followers; each of them hears of the context.
        # So does the table of a context that has no n-gram to ask for.
        spread = np.minimum(tables, 1 + counts * 4 * tables // max(1, tokens))
        alone = np.flatnonzero(wanted & ((spread > 1) | (np.bincount(contexts, minlength=len(counts)) == 0)))
        extra = np.repeat(alone, spread[alone])
        part = np.arange(len(extra)) - np.repeat(np.cumsum(spread[alone]) - spread[alone], spread[alone])
        part = np.concatenate((_spots(follower_numbers[followers]) % spread[contexts], part))
        none = np.zeros(len(extra), np.int64)
        self.size, self.context_count, self.table_count = len(contexts), len(counts), tables
        self.contexts = np.concatenate((contexts, extra))
        table, number = (spots[self.contexts] + part) % tables, numbers[self.contexts]
        follower = np.concatenate((follower_numbers[followers] + 1, none))
        self.order = _order(follower)
        for key in (number, table):
            self.order = self.order[_order(key[self.order])]
        self.tables = table[self.order]
        # Sorted only when they are sent, to save memory where answers are read.
        self.columns = lambda: [column[self.order] for column in (
            number, follower, np.concatenate((shorter, none)), np.concatenate((seen, none)))]

    def requests(self, block: int, counted: list[int]) -> list[tuple[int, int, bytes]]:
        """One request for each table; the first brings the statistics of n-grams ``counted`` in the block."""
        rows, columns = [], self.columns()
        for table, part in list(_slices(self.tables, self.table_count)) or [(0, slice(0, 0))]:
            number, *others = (column[part] for column in columns)
            rows.append((table, block, _pack(np.diff(number, prepend=0), *others, np.array(counted, np.int64))))
            counted = []
        return rows

    def read(self, answers: list[bytes], discounts: Discounts, shorter: Discounts) -> tuple[np.ndarray, ...]:
        """The n-grams' counts and numbers (-1: no other block has it), and what discounts free and cover by context."""
        del self.columns
        totals, numbers = np.zeros(len(self.order), np.int64), np.full(len(self.order), -1)
        freed, covered = np.zeros(self.context_count), np.zeros(self.context_count)
        low = shorter(np.arange(1, DISCOUNTED + 1))
        for (table, part), answer in zip(_slices(self.tables, self.table_count), answers):
            found, shared, steps, *columns = _unpack(answer)
            at = self.order[part]
            totals[at] = found
            numbers[at[shared == 1]] = (table << 32) + np.cumsum(steps)
            own = self.contexts[at]  # in the order of the contexts' numbers
            own = own[np.append(True, own[1:] != own[:-1])]
            freed[own] += discounts.freed(np.column_stack(columns[:DISCOUNTED]))
            covered[own] += np.column_stack(columns[DISCOUNTED:-1]) @ low + columns[-1]
        return totals[:self.size], numbers[:self.size], freed, covered


def _spots(numbers: np.ndarray) -> np.ndarray:
    return (mix(numbers.astype(np.uint64)) >> np.uint64(8)).astype(np.int64)


class _Block:
    """A block of texts and what it has heard of its n-grams so far."""

    def __init__(self, content: bytes, answers: pa.Table, words: Words, tables: int):
        self.words, self.table_count = words, tables
        self.training, self.lengths, end, self.tokens = _unpack(content)
        self.learnt = np.repeat(self.training, self.lengths) == 1
        self.counts, self.numbers = (np.concatenate(column) for column
                                     in zip(*map(_unpack, _in_order(answers, 1))))
        self.tokens = self.tokens.astype(np.int32)  # as all arrays with a value for each token, to save memory
        self.before = np.concatenate((end, self.tokens[:-1])).astype(np.int32)
        size = len(self.counts)
        known = (self.counts[self.before] > 0) & (self.counts[self.tokens] > 0)
        keys, places = _numbered(self.before[known].astype(np.int64) * size + self.tokens[known])
        self.pair = np.full(len(self.tokens), -1, np.int32)
        self.pair[known] = places
        contexts, self.followers = np.divmod(keys, size)
        wanted = np.zeros(size, bool)
        wanted[self.before] = True
        self.pairs = _Grams(contexts, self.followers, self.counts[self.followers],
                            np.bincount(places[self.learnt[known]], minlength=len(keys)), wanted & (self.counts > 0),
                            self.numbers, _spots(self.numbers), self.counts, self.numbers, words.tokens, tables)

    def hear_pairs(self, answers: pa.Table, discounts: Discounts) -> None:
        """Take in the pairs' counts and find the triples of seen pairs."""
        self.pair_counts, numbers, freed, covered = self.pairs.read(
            _in_order(answers, 2), discounts, self.words.discounts)
        del self.pairs
        self.whole, self.backoff = _backoff(self.counts, freed, covered, self.words.whole)
        size = len(self.pair_counts)
        self.pair = np.where((self.pair >= 0) & (np.append(self.pair_counts, 0)[self.pair] > 0), self.pair, -1).astype(np.int32)
        self.context = np.append(np.int32(-1), self.pair[:-1])  # the pair before each token
        self.context[np.cumsum(self.lengths) - self.lengths] = -1
        self.full = np.flatnonzero((self.context >= 0) & (self.pair >= 0))
        keys, places = _numbered(self.context[self.full].astype(np.int64) * size + self.pair[self.full])
        self.places = places.astype(np.int32)
        self.triple_contexts, ends = np.divmod(keys, max(1, size))
        self.triple_counts = np.bincount(self.places[self.learnt[self.full]], minlength=len(keys))
        self.shorter = self.pair_counts[ends]
        self.shared = asked = numbers[self.triple_contexts] >= 0
        wanted = np.zeros(size, bool)
        wanted[self.context[self.context >= 0]] = True
        self.triples = _Grams(self.triple_contexts[asked], self.followers[ends[asked]], self.shorter[asked],
                              self.triple_counts[asked], wanted & (numbers >= 0), numbers, numbers >> 32,
                              self.pair_counts, self.numbers, self.words.tokens, self.table_count)

    def probabilities(self, answers: pa.Table, pairs: Discounts, triples: Discounts) -> np.ndarray:
        """Every token's probability in its place."""
        self.triple_counts[self.shared], _, freed, covered = self.triples.read(_in_order(answers, 3), triples, pairs)
        del self.triples
        own = ~self.shared & (self.triple_counts > 0)
        contexts, counts = self.triple_contexts[own], self.triple_counts[own]
        freed += np.bincount(contexts, counts - triples(counts), len(freed))
        covered += np.bincount(contexts, pairs(self.shorter[own]), len(freed))
        found = self.backoff[self.before] * self.words.probability(self.counts)[self.tokens]
        hit = self.pair >= 0
        found[hit] = pairs(self.pair_counts[self.pair[hit]]) / self.whole[self.before[hit]]
        whole, backoff = _backoff(self.pair_counts, freed, covered, self.whole[self.followers])
        longer = self.context >= 0
        found[longer] *= backoff[self.context[longer]]
        counts = self.triple_counts[self.places]
        hit = self.full[counts > 0]
        found[hit] = triples(counts[counts > 0]) / whole[self.context[hit]]
        return found


def _in_order(answers: pa.Table, level: int) -> list[bytes]:
    """The answers of one level by table."""
    rows = answers.select(["level", "table", "content"]).to_pylist()
    return [row["content"] for row in sorted(rows, key=lambda row: row["table"]) if row["level"] == level]


def _ask_grams(level: int, words: Words, pairs: Discounts | None, tables: int):
    """Ask for the pairs (level 2) or triples (level 3) of each block."""
    def ask(key: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
        requests = []
        for number, content in zip(blocks.column("block").to_pylist(), blocks.column("content").to_pylist()):
            block = _Block(content, answers, words, tables)
            if level == 2:
                requests += block.pairs.requests(number, [])
            else:
                block.hear_pairs(answers, pairs)
                requests += block.triples.requests(number, _counts_of_counts(block.triple_counts[~block.shared]))
        return _requests(requests)
    return ask


def _count_grams(level: int):
    def count(key: tuple, requests: pa.Table) -> pa.Table:
        asked = [_unpack(content) for content in requests.column("content").to_pylist()]
        contexts, followers, shorter, counts = (np.concatenate(column) for column in zip(
            *((np.cumsum(steps), *others) for steps, *others, _ in asked)))
        known_contexts, context = _numbered(contexts)
        known_followers, follower = _numbered(followers)
        grams, places = _numbered(context * len(known_followers) + follower)
        totals = np.bincount(places, counts, len(grams)).astype(np.int64)
        first = np.empty(len(grams), np.int64)
        first[places] = np.arange(len(places))
        summary = _summary(context[first], totals, shorter[first], len(known_contexts))
        # Longer n-grams are asked for by the numbers of pairs that several blocks have.
        shared = (np.bincount(places, minlength=len(grams)) > 1) & (totals > 0) & (level == 2)
        numbers = np.cumsum(shared)
        contents = []
        for own, its in zip(*(np.split(x, np.cumsum([len(a[0]) for a in asked])[:-1]) for x in (places, context))):
            steps = np.diff(numbers[own[shared[own]]], prepend=0)
            contents.append(_pack(totals[own], shared[own].astype(np.int64), steps, *summary[distinct(its)].T.copy()))
        stats = np.sum([_counts_of_counts(totals), *(counted for *_, counted in asked if len(counted))], axis=0)
        return _answers(level, key[0].as_py(), requests.column("block").to_pylist(), contents, stats.tolist())
    return count


def _score(words: Words, pairs: Discounts, triples: Discounts, tables: int):
    def score(key: tuple, blocks: pa.Table, answers: pa.Table) -> pa.Table:
        results = []
        for docs, content in zip(blocks.column("docs").to_pylist(), blocks.column("content").to_pylist()):
            block = _Block(content, answers, words, tables)
            block.hear_pairs(answers, pairs)
            probability = block.probabilities(answers, pairs, triples)
            counts = block.counts[block.tokens]
            base = np.log10((counts + 0.5) / (words.tokens + 0.5 * (words.distinct + 1)))
            starts = np.cumsum(block.lengths) - block.lengths
            of_text = lambda values: np.add.reduceat(values, starts)
            results.append(pa.table([
                pa.array(docs, pa.int64()), pa.array(block.training == 0), pa.array(block.lengths),
                pa.array(of_text((counts > 0).astype(np.int64))), pa.array(of_text(base)),
                pa.array(of_text(np.log10(probability)))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]))
        return pa.concat_tables(results)
    return score


def _statistics(answers: DataFrame) -> list[int]:
    """The sums of all tables' statistics."""
    places = F.posexplode("stats").alias("place", "value")
    rows = answers.where("stats is not null").select(places).groupBy("place").agg(F.sum("value")).collect()
    return [value for _, value in sorted(map(tuple, rows))]


def katz_scores(documents: DataFrame, training: Column) -> DataFrame:
    """Learn from the texts where ``training`` holds and score every text.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end of the
    text), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under half-count smoothed word
    frequencies) and ``score`` (log10 probability under the model). A null text
    is empty; repeated rows count each. Training needs one text or more,
    otherwise every token is unknown.
    """
    texts = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).cast("int").alias("training"))
    blocks = stored_copy(texts.mapInArrow(_blocks, "block long, tokens long, docs array<long>, content binary, "
                                          "words binary"), "text-blocks")
    tables = max(1, -(-(blocks.agg(F.sum("tokens")).head()[0] or 0) // ENTRIES_PER_TABLE))
    counted = stored_copy(blocks.select("block", "content", "words")
                          .mapInArrow(lambda batches: _ask_words(batches, tables), _REQUESTS)
                          .groupBy("table").applyInArrow(_count_words(tables), _ANSWERS), "word-counts")
    tokens, known, *seen = _statistics(counted) or [0] * (DISCOUNTED + 3)
    discounts = Discounts.of(seen)
    words = Words(tokens, known, discounts, float(discounts.freed(np.array(seen[:DISCOUNTED]))))
    answers, longer = counted, []
    for level, name in ((2, "pair-counts"), (3, "triple-counts")):
        grams = stored_copy(blocks.select("block", "content").groupBy("block").cogroup(answers.groupBy("block"))
                            .applyInArrow(_ask_grams(level, words, *(longer or [None]), tables), _REQUESTS)
                            .groupBy("table").applyInArrow(_count_grams(level), _ANSWERS), name)
        longer.append(Discounts.of(_statistics(grams) or [0] * (DISCOUNTED + 1)))
        answers = answers.unionByName(grams)
    scored = (blocks.select("block", "docs", "content").groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(_score(words, *longer, tables), "doc_id long, held_out boolean, n_tokens long, "
                            "n_known long, base_score double, score double"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
