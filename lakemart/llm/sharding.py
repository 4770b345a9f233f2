"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree splits the documents again and again where their bytes divide in the
right proportion, along whichever metadata dimension is widest, until one shard
is left in every leaf. A last step evens the leaves out: large texts are dealt
one by one, and small ones move from full shards to emptier ones. Equal texts are
one point of the tree and share a shard, unless they do not fit into one. Only
histograms and tables whose size depends on the number of shards reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.numbering import bucket_count, running_sum
from lakemart.operators.frequent import join_spread
from lakemart.session import stored_copy

SHARDS = 40
ROW_BYTES = 16
LARGE = 0.01  # of a shard; points above it are dealt one by one, at most 100 for every shard
_BINS = 2048
_ROUNDS = 3
_AXES = ("by_source", "by_lang", "by_size")


@dataclass
class _Node:
    """A part of the space that is to hold shards ``first`` to ``first + shards - 1``."""

    first: int
    shards: int
    axis: str = ""
    low: float = 0.0
    high: float = 0.0
    before: float = 0.0
    wanted: float = 0.0
    cut: float = 0.0


def _narrow(points: DataFrame, nodes: list[_Node]) -> None:
    """Shrink each node's interval to the histogram bin where the wanted bytes are reached."""
    table = points.sparkSession.createDataFrame(
        [(n.first, _AXES.index(n.axis) + 1, n.low, n.high) for n in nodes],
        "leaf int, axis int, low double, high double")
    place = F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * _BINS)
    bins = (points.join(F.broadcast(table), "leaf")  # a row for each node at most
            .withColumn("value", F.element_at(F.array(*_AXES), F.col("axis")))
            .where("value >= low and value < high")
            .groupBy("leaf", F.least(F.lit(_BINS - 1), place).alias("bin"))
            .agg(F.sum("weight").alias("weight")).collect())
    for node in nodes:
        width = (node.high - node.low) / _BINS
        for number, weight in sorted((row["bin"], row["weight"]) for row in bins if row["leaf"] == node.first):
            if node.before + weight >= node.wanted:
                node.low, node.high = node.low + number * width, node.low + (number + 1) * width
                # What lies on the border goes to the side where it misses the proportion less.
                node.cut = node.high if node.wanted - node.before > weight / 2 else node.low
                break
            node.before += weight


def _split(points: DataFrame, shards: int) -> DataFrame:
    """The points with ``leaf``, the shard each falls into."""
    points, nodes = points.withColumn("leaf", F.lit(0)), [_Node(0, shards)]
    while nodes := [node for node in nodes if node.shards > 1]:
        spans = {row["leaf"]: row for row in points.groupBy("leaf").agg(
            F.sum("weight").alias("weight"), *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES)).collect()}
        nodes = [node for node in nodes if node.first in spans]
        for node in nodes:
            span = spans[node.first]
            node.axis = max(_AXES, key=lambda axis: span[f"max_{axis}"] - span[f"min_{axis}"])
            node.low, node.high = span[f"min_{node.axis}"], span[f"max_{node.axis}"] + 1e-9
            node.before, node.wanted = 0, span["weight"] * (node.shards // 2) / node.shards
        for _ in range(_ROUNDS):
            _narrow(points, nodes)
        leaf, halves = F.col("leaf"), []
        for node in nodes:
            left = node.shards // 2
            right_side = (F.col("leaf") == node.first) & (F.col(node.axis) >= node.cut)
            leaf = F.when(right_side, node.first + left).otherwise(leaf)
            halves += [_Node(node.first, left), _Node(node.first + left, node.shards - left)]
        points, nodes = stored_copy(points.withColumn("leaf", leaf), "shard-points"), halves
    return points


def _moves(large: list[tuple[float, int]], small: dict[int, float], shards: int,
           ) -> tuple[list[int], list[tuple[int, float, float, int]]]:
    """A shard for each large point (weight, leaf), and which stretch of each leaf's small points goes where."""
    fair = (sum(weight for weight, _ in large) + sum(small.values())) / shards
    loads, chosen = [0.0] * shards, [0] * len(large)
    for weight, leaf, i in sorted(((*point, i) for i, point in enumerate(large)), reverse=True):
        chosen[i] = leaf if loads[leaf] + weight <= fair else loads.index(min(loads))
        loads[chosen[i]] += weight
    room = [max(0.0, fair - load) for load in loads]
    share = sum(small.values()) / (sum(room) or 1)
    room = [share * space for space in room]
    stretches, at = [], dict.fromkeys(small, 0.0)
    for own in (True, False):  # what fits stays in its leaf, the rest fills the gaps
        for leaf, weight in sorted(small.items()):
            for shard in [leaf] if own else range(shards):
                taken = min(weight - at[leaf], room[shard])
                if taken > 0:
                    stretches.append((leaf, at[leaf], at[leaf] + taken, shard))
                    at[leaf] += taken
                    room[shard] -= taken
    last = {leaf: i for i, (leaf, *_) in enumerate(stretches)}
    return chosen, [(leaf, low, float("inf") if last[leaf] == i else high, shard)
                    for i, (leaf, low, high, shard) in enumerate(stretches)]


def _level(points: DataFrame, key: list[str], shards: int) -> DataFrame:
    """The shard of every point, so that all shards weigh about the same."""
    spark, weights = points.sparkSession, points.agg(F.sum("weight"), F.count("*")).head()
    is_large = F.col("weight") > LARGE * (weights[0] or 0) / shards
    large = points.where(is_large).select(*key, "weight", "leaf").orderBy(*key).collect()
    small = points.where(~is_large)
    chosen, stretches = _moves([(row["weight"], row["leaf"]) for row in large],
                               {row[0]: row[1] for row in small.groupBy("leaf").agg(F.sum("weight")).collect()}, shards)
    schema = points.select(*key).schema.add("shard", "integer")
    placed = spark.createDataFrame([(*row[:len(key)], shard) for row, shard in zip(large, chosen)], schema)
    stretches = spark.createDataFrame(stretches, "at_leaf int, low double, high double, shard int")
    small = running_sum(small, ["leaf"], F.struct(*key), F.col("weight"), bucket_count(-(-weights[1] // shards)), "before")
    inside = (F.col("leaf") == F.col("at_leaf")) & (F.col("before") >= F.col("low")) & (F.col("before") < F.col("high"))
    return small.join(F.broadcast(stretches), inside).select(*key, "shard").unionByName(placed)


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: ``size`` in bytes with its row's overhead, ``text_crc32``, ``shard`` and ``slot``.

    ``slot`` counts the documents of a shard from 0 without gaps. The metadata
    dimensions are source, language and size. A null text has no bytes.
    """
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    key = ["copy", "size", "text_crc32"]
    rows = stored_copy(documents.select(
        "doc_id", "source", "lang", (F.length(data) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), F.xxhash64("text").alias("copy")), "shard-rows")
    groups = rows.groupBy(*key).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"),
                                    F.min("source").alias("source"), F.min("lang").alias("lang"))
    fair = max(1.0, (rows.agg(F.sum("size")).head()[0] or 0) / shards)
    parts = F.least(F.ceil(F.col("bytes") / (LARGE * fair)), "rows")
    groups = stored_copy(groups.withColumn("parts", F.when(F.col("bytes") > fair, parts).otherwise(1).cast("int")),
                         "shard-groups")
    points = groups.select(*key, "source", "lang", (F.col("bytes") / F.col("parts")).alias("weight"),
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    # A place between 0 and 1 on every axis; the fraction tells apart points with equal metadata.
    fraction = lambda seed: F.pmod(F.xxhash64(F.lit(seed), *key, "part"), F.lit(1 << 30)) / float(1 << 30)
    named = lambda column: (F.pmod(F.xxhash64(column), F.lit(1000)) + fraction(column)) / 1000
    points = _split(stored_copy(points.select(
        *key, "part", "weight", named("source").alias("by_source"), named("lang").alias("by_lang"),
        ((F.log2("size") + fraction("size") / 100) / 40).alias("by_size")), "shard-points"), shards)
    ends = stored_copy(_level(points, [*key, "part"], shards), "shard-ends")
    spread = F.broadcast(groups.where("parts > 1").select(*key, "parts"))  # fewer than there are shards
    rows = rows.join(spread, key, "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0)).cast("int"))
    placed = join_spread(rows, ends, [*key, "part"], "inner")
    buckets = bucket_count(-(-rows.count() // shards))
    return running_sum(placed, ["shard"], F.struct("doc_id", "copy"), F.lit(1), buckets, "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
