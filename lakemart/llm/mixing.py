"""Mixing sources to target weights along a time-varying curriculum.

Each source has a share of all training words, no more than a few passes over
it, and a schedule: its weight changes linearly from the start of training to
the end. The integral of the schedule is the source's cumulative demand;
inverted, it turns a document's place within its source into a position in
training. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.numbering import bucket_count, running_sum
from lakemart.session import stored_copy

WEIGHTS = (5.0, 2.0, 1.0)
SCHEDULES = ((1.0, 1.0), (1.5, 0.5), (0.5, 1.5))  # weight at the start and end of training, of its mean
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"


def _repeated(values: Sequence[float], place: Column) -> Column:
    """The value for each place when ``values`` repeat for ever."""
    return F.element_at(F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Per ``source``: ``source_size``, ``target`` in words, and the ``place`` in code-point order, null last.

    Targets share out all words by weight. A source that would need more than
    ``max_passes`` stops there and the others take over its excess. The table
    has one row per source, so its windows are small.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fullness = Window.orderBy("full_at", "place")
    earlier = fullness.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0.0))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(by_name) - 1)
               .withColumn("weight", _repeated(weights, F.col("place")))
               .withColumn("most", F.col("source_size") * float(max_passes))
               .withColumn("full_at", F.col("most") / F.col("weight")))
    # Words per unit of weight, if exactly the sources that fill up earlier are full.
    level = ((F.sum("source_size").over(everything) - before("most"))
             / (F.sum("weight").over(everything) - before("weight")))
    sources = sources.withColumn("level", level).withColumn("fits", F.col("level") <= F.col("full_at"))
    level = F.min(F.when(F.col("fits"), F.struct("full_at", "place", "level"))).over(everything)["level"]
    return sources.select("source", "source_size", "place",
                          F.least("most", F.col("weight") * level).alias("target"))


def position(share: Column, start: Column, end: Column) -> Column:
    """When in training, from 0 to 1, a source with a linear weight has given ``share`` of its words."""
    slope = end - start
    root = F.sqrt(start * start + slope * (start + end) * share)
    return F.when(slope == 0, share).otherwise((root - start) / slope)


def mix_plan(documents: DataFrame, weights: Sequence[float] = WEIGHTS,
             schedules: Sequence[tuple[float, float]] = SCHEDULES, max_passes: int = MAX_PASSES) -> DataFrame:
    """Per document: ``size`` in words, its source's ``source_size`` and ``target``, and its ``positions``.

    ``positions`` holds one training position for every time the document is
    taken, whole; it is empty for documents left out. The last document of a
    source is taken if more than half of it is due, so a source misses its target
    by half a document at most. A null text has no words; repeated rows count each.
    """
    sizes = stored_copy(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes")
    targets = source_targets(sizes, weights, max_passes).select(F.col("source").alias("of"), "source_size",
                                                                "target", "place")
    placed = running_sum(sizes, ["source"], F.struct("doc_id", "size"), F.col("size"),
                         bucket_count(sizes.count()), "before")
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
    middles = F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)),
                          lambda turn: turn * F.col("source_size") + F.col("before") + F.col("size") / 2)
    starts, ends = zip(*schedules)
    positions = F.transform(F.filter(middles, lambda middle: middle < F.col("target")), lambda middle: position(
        middle / F.col("target"), _repeated(starts, F.col("place")), _repeated(ends, F.col("place"))))
    return placed.select("doc_id", "source", "size", "source_size", "target", positions.alias("positions"))


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with their own columns.

    Takes the options of ``mix_plan``. Rows with an equal ``doc_id`` share the plan of one of them.
    """
    plan = (mix_plan(documents, **options).where(F.size("positions") > 0)
            .groupBy(F.col("doc_id").alias("doc")).agg(F.min("positions").alias("positions")))
    row = F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("row")
    return (documents.select(row).join(plan, F.col("row.doc_id").eqNullSafe(F.col("doc")))
            .select("row", F.explode("positions").alias("position"))
            .repartitionByRange("position").sortWithinPartitions("position").select("row.*"))
