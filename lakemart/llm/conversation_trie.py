"""The trie of conversations' prefixes, with what sharing each prefix would save.

Conversations are rebuilt before they are compared: each takes its first turns
from the opening of its group's first conversation and keeps its own later
ones. Rebuilt texts are never written out. A run of turns has a fingerprint, and
the fingerprint of two runs joined follows from theirs, so a borrowed head and an
own tail combine by arithmetic alone. The same law lets a long conversation lie
in several partitions: each continues from the fingerprint of those before it.

Conversations with equal fingerprints at a depth form a node. Every member refers
to its last turn by a digest of role and text, and to the parent node; a node
whose members disagree about either stops the job.
"""

from __future__ import annotations

import hashlib
import pickle
import random
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.tables import as_table
from lakemart.operators.frequent import join_spread
from lakemart.session import stored_copy

GROUP = 100  # conversations that borrow from the same one
HEADS = 6  # borrowed turns are fewer than this
_PRIME = 2**127 - 1
_BASE = random.Random(127).randrange(2**126, _PRIME)
_TURN = "part int, at long, conv long, digest binary, chars long, summary binary"
_MEMBER = "conv long, depth long, node binary, parent binary, turn binary, chars long, before long"
_END = "depth long, node binary, ends_sha256 string"


@dataclass(frozen=True)
class Chain:
    """A run of turns: how many, their fingerprint and characters, and the first few as (digest, characters)."""

    turns: int = 0
    mark: int = 0
    chars: int = 0
    opening: tuple[tuple[int, int], ...] = ()

    @classmethod
    def of(cls, turns: list[tuple[int, int]]) -> Chain:
        mark = 0
        for digest, _ in turns:
            mark = (mark * _BASE + digest) % _PRIME
        return cls(len(turns), mark, sum(chars for _, chars in turns), tuple(turns[:HEADS - 1]))

    def then(self, other: Chain) -> Chain:
        """This run followed by another."""
        return Chain(self.turns + other.turns, (self.mark * pow(_BASE, other.turns, _PRIME) + other.mark) % _PRIME,
                     self.chars + other.chars, (self.opening + other.opening)[:HEADS - 1])

    def first(self, turns: int) -> Chain:
        """The first few turns, or all if fewer."""
        return Chain.of(list(self.opening[:turns]))

    def after(self, turns: int) -> Chain:
        """What follows the first few turns; good for joining it to another run's end."""
        head = self.first(turns)
        left = self.turns - head.turns
        return Chain(left, (self.mark - head.mark * pow(_BASE, left, _PRIME)) % _PRIME, self.chars - head.chars)


def borrowed(conv: int) -> int:
    """How many turns a conversation takes from its group's first one."""
    return 0 if conv % GROUP == 0 else zlib.crc32(str(conv).encode()) % HEADS


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns without their texts, then one row that sums up the partition's outer conversations."""
    part, at, chains, last = TaskContext.get().partitionId(), 0, {}, None
    for batch in batches:
        rows = []
        for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            role = role.encode()
            digest = hashlib.blake2b(len(role).to_bytes(8, "big") + role + text.encode(), digest_size=15).digest()
            rows.append((part, at, conv, digest, len(text), None))
            at += 1
        for conv, own in groupby(rows, key=lambda row: row[2]):
            chain = Chain.of([(int.from_bytes(row[3], "big") + 1, row[4]) for row in own])
            if conv != last:  # keep the first conversation, the last one, and the one that it borrows from
                chains = {c: x for c, x in chains.items() if c in (next(iter(chains)), conv - conv % GROUP)}
            chains[conv], last = chains.get(conv, Chain()).then(chain), conv
        yield from as_table(rows, _TURN).to_batches()
    if chains:
        yield from as_table([(part, at, None, None, None, pickle.dumps((last, chains)))], _TURN).to_batches()


def _before(summaries: list[tuple[int, bytes]]) -> dict[int, tuple[int | None, dict[int, Chain]]]:
    """For each partition, the last conversation before it and the chains that may matter in it."""
    states, last, known = {}, None, {}
    for part, summary in sorted(summaries):
        states[part] = last, known
        new_last, chains = pickle.loads(summary)
        joined = known | {conv: (known[conv].then(chain) if conv == last else chain) for conv, chain in chains.items()}
        last = new_last
        known = {conv: joined[conv] for conv in (last, last - last % GROUP) if conv in joined}
    return states


def _members(states: dict[int, tuple[int | None, dict[int, Chain]]]) -> Callable[[tuple, pa.Table], pa.Table]:
    """Every prefix of every rebuilt conversation of one partition; the root's members are at depth 0."""
    def of_part(key: tuple, turns: pa.Table) -> pa.Table:
        turns = turns.sort_by("at")
        last, known = states[key[0].as_py()]
        rows, base = [], Chain()
        rebuilt = zip(*(turns[name].to_pylist() for name in ("conv", "digest", "chars")))
        for conv, own in groupby(rebuilt, key=lambda row: row[0]):
            own = [(int.from_bytes(digest, "big") + 1, chars) for _, digest, chars in own]
            earlier = known.get(conv, Chain()) if conv == last else Chain()
            if conv % GROUP == 0:
                known = {conv: earlier.then(Chain.of(own))}
            heads = borrowed(conv)
            head = known.get(conv - conv % GROUP, Chain()).first(heads) if heads else Chain()
            if earlier.turns:
                at = head.then(earlier.after(heads))
                new = own[max(0, heads - earlier.turns):]
            else:
                rows.append((conv, 0, b"", None, b"", 0, 0))
                at, new = Chain(), [*head.opening, *own[heads:]]
            for digest, chars in new:
                mark = (at.mark * _BASE + digest) % _PRIME
                rows.append((conv, at.turns + 1, mark.to_bytes(16, "big"), at.mark.to_bytes(16, "big") if at.turns else b"",
                             digest.to_bytes(16, "big"), chars, at.chars))
                at = Chain(at.turns + 1, mark, at.chars + chars)
        return as_table(rows, _MEMBER)
    return of_part


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, which come sorted; ids are read as a stream, however many there are."""
    node, state = None, None
    for batch in batches:
        rows = []
        for depth, mark, conv in zip(*(column.to_pylist() for column in batch.columns)):
            if (depth, mark) != node:
                if state:
                    rows.append((*node, state.hexdigest()))
                node, state = (depth, mark), hashlib.sha256(str(conv).encode())
            else:
                state.update(b",%d" % conv)
        yield from as_table(rows, _END).to_batches()
    if state:
        yield from as_table([(*node, state.hexdigest())], _END).to_batches()


def prefix_members(conversations: DataFrame) -> DataFrame:
    """One row per rebuilt conversation ``conv`` and ``depth`` from 0: its ``node`` there, and characters ``before``."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), text("role"), text("text"), "turn")
    order = ["conv", F.asc_nulls_first("turn"), "role", "text"]
    turns = stored_copy(turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_digests, _TURN), "turns")
    states = _before([tuple(row) for row in turns.where("summary is not null").select("part", "summary").collect()])
    return stored_copy(turns.where("summary is null").groupBy("part").applyInArrow(_members(states), _MEMBER), "prefixes")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie over all rebuilt conversations.

    Conversation c takes the first h turns of conversation c - c % 100 (all it has
    if fewer, none if it is absent), then its own turns after its first h, where h
    is the crc32 of its decimal id modulo 6. Turns go by ``turn``, nulls first; ties
    by role, then text. A null role or text is empty; rows without an id are left out.

    A node is a different sequence of first turns. Per node: ``conv_id``, its
    smallest member; ``depth``; ``parent_conv_id``, the parent's smallest member;
    ``n_convs``; ``n_children``; ``n_leaves`` and ``saved_tokens`` of its subtree,
    the latter being the characters of last turns that all members but one
    repeat; ``ends_sha256`` of the ids that end there. No conversation, no node.
    """
    members = prefix_members(conversations)
    agree = F.expr("min(turn) = max(turn) and min(parent) <=> max(parent)")
    nodes = stored_copy(members.groupBy("depth", "node").agg(
        F.min(F.struct("conv", "before")).alias("first"), F.max("parent").alias("parent"), agree.alias("agree")), "nodes")
    # A conversation is the smallest member of its nodes from some depth down to its end. All that a subtree
    # adds up follows from where that is, so nothing has to climb the trie.
    owned = nodes.groupBy(F.col("first.conv").alias("conv")).agg(
        F.min(F.struct("depth", F.col("first.before").alias("before"), "parent")).alias("top"))
    parents = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).distinct()
    leaves = nodes.join(parents, ["depth", "node"], "left_anti").select(F.col("first.conv").alias("conv"),
                                                                       F.lit(1).alias("leaf"))
    tops = stored_copy(owned.select("conv", F.col("top.depth").alias("top"), F.col("top.before").alias("top_before"),
                                    (F.col("top.depth") - 1).alias("depth"), F.col("top.parent").alias("node")), "tops")
    tops = join_spread(tops, nodes.select("depth", "node", F.col("first.conv").alias("parent_conv")),
                       ["depth", "node"]).drop("depth", "node")
    convs = members.groupBy("conv").agg(F.max(F.struct("depth", "node")).alias("end"), F.sum("chars").alias("all_chars"))
    convs = stored_copy(convs.join(tops, "conv", "left").join(leaves, "conv", "left"), "conversation-ends")

    rows = join_spread(members.select("conv", "depth", "node", "before"), convs, ["conv"])
    is_child = (F.col("top") <= F.col("depth") + 1) & (F.col("depth") < F.col("end.depth"))
    shared = F.greatest(F.coalesce("top_before", "all_chars") - F.col("before"), F.lit(0))
    trie = rows.groupBy("depth", "node").agg(
        F.min(F.struct("conv", "top", "parent_conv")).alias("first"), F.count("*").alias("n_convs"),
        F.count_if(is_child).alias("n_children"), F.count("leaf").alias("n_leaves"), F.sum(shared).alias("saved_tokens"))
    ends = (convs.select("end.depth", "end.node", "conv").repartition("depth", "node")
            .sortWithinPartitions("depth", "node", "conv")
            .mapInArrow(_joined_ids, _END))
    checked = nodes.select("depth", "node", F.when(F.col("agree"), F.col("depth")).otherwise(
        F.raise_error(F.lit("two different prefixes share a fingerprint"))).alias("checked"))
    parent = F.when(F.col("first.top") < F.col("depth"), F.col("first.conv")).otherwise(F.col("first.parent_conv"))
    return (trie.join(checked, ["depth", "node"]).join(ends, ["depth", "node"], "left")
            .select(F.col("first.conv").alias("conv_id"), F.col("checked").alias("depth"), parent.alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
