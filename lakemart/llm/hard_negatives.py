"""Hard negatives for training embeddings: close rows of another label than the anchor's.

Anchors are arranged in spanning trees of short edges. A row's score at an
anchor can differ from its score at the parent anchor by no more than the
distance between the two anchors times the row's norm. Those bounds show which
rows can fall into the window an anchor looks for, and only these are scored.

Every group of anchors meets every block of rows in one task. Both are large, so
the rows are copied once for every group of anchors, not for every few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.session import stored_copy

SCALE = 256
POSITIVES, NEGATIVES = 5, 5
LEAST_SHARE = 80  # per cent of the positive's score that a negative must reach
ANCHORS, ROWS = 16_384, 16_384  # that meet in one task
TREE = 1_024  # anchors in a tree
_SLICE = 4_096  # rows whose bounds are held at a time, for one tree


def _matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that visits parents first, each point's parent (-1 for the root), and its distance."""
    order, parents, edges = np.zeros(len(points), np.int64), np.full(len(points), -1), np.zeros(len(points))
    nearest = np.full(len(points), np.inf)
    left = np.ones(len(points), bool)
    for step in range(len(points)):
        new = order[step] = np.argmin(np.where(left, nearest, np.inf)) if step else 0
        left[new] = False
        distance = np.sqrt(((points - points[new]) ** 2).sum(axis=1))
        closer = left & (distance < nearest)
        nearest[closer], parents[closer] = distance[closer], new
        edges[new] = nearest[new] if step else 0
    return order, parents, edges


def _trees(anchors: pa.Table) -> pa.Table:
    """The anchors of one group with their place in a tree, in an order that puts parents first."""
    anchors = anchors.sort_by([("label", "ascending"), ("anchor", "ascending")])  # a label's vectors tend to be close
    points, columns = _matrix(anchors["point"]), []
    for start in range(0, len(points), TREE):
        order, parents, edges = spanning_tree(points[start:start + TREE])
        place = np.argsort(order)
        parents = np.where(parents < 0, -1, start + place[parents])[order]
        columns.append((start + order, parents, edges[order]))
    order, parents, edges = map(np.concatenate, zip(*columns))
    anchors = anchors.take(order)
    return (anchors.append_column("place", pa.array(np.arange(len(order)))).append_column("parent", pa.array(parents))
            .append_column("edge", pa.array(edges)))


def _windows(anchors: pa.Table, rows: pa.Table, wanted: Callable[..., np.ndarray],
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per anchor and slice of rows: the rows that may lie in the anchor's window, with their exact scores.

    ``wanted(anchor, slice, low, high)`` picks rows by the bounds of their scores.
    """
    width = max((int(x["point"].combine_chunks().value_lengths().to_numpy().max(initial=0)) for x in (anchors, rows)))
    points, vectors = _matrix(anchors["point"], width), _matrix(rows["point"], width)
    norms = np.sqrt((vectors ** 2).sum(axis=1))
    parents, edges = anchors["parent"].to_numpy(), anchors["edge"].to_numpy()
    for start in range(0, len(vectors), _SLICE):
        some = slice(start, start + _SLICE)
        own, reach = vectors[some], norms[some] * (1 + 1e-9) + 1e-6
        low, high = np.empty((2, TREE, len(own)))
        for anchor, (parent, edge) in enumerate(zip(parents, edges)):
            least, most = low[anchor % TREE], high[anchor % TREE]
            if parent < 0:
                least[:] = most[:] = own @ points[anchor]
            else:
                np.subtract(low[parent % TREE], edge * reach, out=least)
                np.add(high[parent % TREE], edge * reach, out=most)
            near = wanted(anchor, some, least, most)
            if parent >= 0:
                least[near] = most[near] = own[near] @ points[anchor]
            yield anchor, start + near, least[near].astype(np.int64)


def _positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def of_unit(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, rows = anchors.sort_by("place"), rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own_ids, own_labels = anchors["anchor"].to_numpy(), anchors["label"].to_numpy()

        def wanted(anchor: int, some: slice, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = np.flatnonzero((labels[some] == own_labels[anchor]) & (ids[some] != own_ids[anchor]))
            if len(same) <= count:
                return same
            return same[high[same] >= np.partition(low[same], -count)[-count]]

        found = []
        for anchor, near, scores in _windows(anchors, rows, wanted):
            best = np.argsort(-scores, kind="stable")[:count]
            found.append((np.full(len(best), own_ids[anchor]), ids[near[best]], scores[best]))
        return _columns(found, ("anchor", "vec_id", "score"))
    return of_unit


def _negatives(count: int, least_share: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def of_unit(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, rows = anchors.sort_by("place"), rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own_ids, own_labels = anchors["anchor"].to_numpy(), anchors["label"].to_numpy()
        positives = [[(p["vec_id"], p["score"]) for p in own or () if p["score"] >= 0]  # below 0 the window is empty
                     for own in anchors["positives"].to_pylist()]

        def wanted(anchor: int, some: slice, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            if not positives[anchor]:
                return np.zeros(0, np.int64)
            scores = [score for _, score in positives[anchor]]
            return np.flatnonzero((100 * high >= least_share * min(scores)) & (low <= max(scores))
                                  & (labels[some] != own_labels[anchor]))

        found = []
        for anchor, near, scores in _windows(anchors, rows, wanted):
            order = np.argsort(-scores, kind="stable")
            scores, near = scores[order], near[order]
            for positive, score in positives[anchor]:
                first = np.searchsorted(-scores, -score)
                best = slice(first, first + int((100 * scores[first:first + count] >= least_share * score).sum()))
                size = best.stop - best.start
                found.append((np.full(size, own_ids[anchor]), np.full(size, positive), ids[near[best]],
                              np.full(size, score), scores[best]))
        return _columns(found, ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))
    return of_unit


def _columns(found: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = map(np.concatenate, zip(*found)) if found else [np.zeros(0)] * len(names)
    return pa.table({name: pa.array(column.astype(np.int64)) for name, column in zip(names, columns)})


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_share: int = LEAST_SHARE) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels below it.

    Closeness is the inner product of the vectors after each component x becomes
    floor(``scale`` * x); ties go to the smaller ``vec_id``. A negative must reach
    ``least_share`` per cent of the positive's score and must not exceed it.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or a label take no part, nor do vectors that are null or
    hold a null, infinite or undefined component. Shorter vectors count as filled
    up with zeros. Of anchors with one id, the one with the smallest label and
    vector is taken; rows that share an anchor's id are never its positives.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null")
    usable = usable.where(~F.exists("embedding", bad))
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), point.alias("point")]
    rows = stored_copy(usable.select(*columns), "vectors")
    anchors = usable.where(is_anchor).select(*columns).groupBy(F.col("vec_id").alias("anchor")).agg(
        F.min(F.struct("label", "point")).alias("row")).select("anchor", "row.*")
    blocks = rows.count() // ROWS + 1
    groups = anchors.count() // ANCHORS + 1
    group = F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group")
    trees = stored_copy(anchors.select(group, "*").groupBy("group").applyInArrow(
        _trees, "group long, anchor long, label long, point array<double>, place long, parent long, edge double"),
        "anchor-trees")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    unit = ["group", "block"]
    dealt = rows.select(every(groups).alias("group"), block, "*").groupBy(*unit)

    near = trees.select("*", every(blocks).alias("block")).groupBy(*unit).cogroup(dealt).applyInArrow(
        _positives(positives), "anchor long, vec_id long, score long")
    by_score = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives)
    near = near.groupBy("anchor").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    known = stored_copy(trees.join(near, "anchor", "left"), "anchor-positives")

    far = known.select("*", every(blocks).alias("block")).groupBy(*unit).cogroup(dealt).applyInArrow(
        _negatives(negatives, least_share),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (far.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
