"""Hard negatives: for an anchor and each of its nearest positives, the closest rows of other labels within a score window.

Scores are inner products.  Candidates get one more component that brings all of them
to the same norm, which turns the largest inner product into the nearest neighbour, and
a cover tree is built over them: each level's centres lie further apart than the next
one's and cover all rows below them.  The covering radius of a node bounds the scores
inside it.  A search goes to the most promising node first, skips those outside every
window, and scores the rows of the leaves it reaches exactly.

Rows are dealt to shards of bounded size.  A task builds its shard's tree and then reads
the anchors one batch after another, so neither side is ever held whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.tables import written

# Components are rounded down to multiples of 1 / SCALE, so scores are whole numbers and ties are exact.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative scores between these shares of its positive's score, in percent.
LEAST, MOST = 30, 90
# Rows of a shard: enough for some hundred shards, within what a task holds with ease.
SHARDS, SHARD_ROWS = 200, (4096, 131072)
# Radii shrink by this factor from level to level, until leaves would hold fewer rows than LEAF on average.
STEP, LEAF = 1.25, 256


def net(points: np.ndarray, centres: list[int], radius: float, most: int) -> list[int] | None:
    """Add centres until all points lie within ``radius`` of one; none if that takes more than ``most``."""
    centres = list(centres)
    for first in range(0, len(points), 2048):
        part = points[first:first + 2048]
        open_ = np.flatnonzero(distances(part, points[centres]).min(axis=1) > radius)
        while len(open_):
            centres.append(first + int(open_[0]))
            if len(centres) > most:
                return None
            open_ = open_[1:][distances(part[open_[1:]], points[centres[-1:]])[:, 0] > radius]
    return centres


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    parts = [distances(points[i:i + 2048], centres).argmin(axis=1) for i in range(0, len(points), 2048)]
    return np.concatenate(parts)


class CoverTree:
    """Rows with whole-number vectors, kept so that every node covers neighbouring rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = (vectors * vectors).sum(axis=1)
        self.norm = float(np.sqrt(squares.max()))
        points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        levels = [[0]]
        radius = float(distances(points, points[:1]).max()) / STEP
        while radius > 0.5:
            finer = net(points, levels[-1], radius, len(points) // LEAF)
            if finer is None:
                break
            if len(finer) > len(levels[-1]):
                levels.append(finer)
            radius /= STEP
        # nodes of a level follow the order of the nodes above them, and rows that of their leaves
        self.levels = []
        above = None
        for centres in levels:
            centres = np.array(centres)
            if above is not None:
                parent = nearest(points[centres], points[above])
                order = np.argsort(parent, kind="stable")
                centres, parent = centres[order], parent[order]
                self.levels[-1]["below"] = np.searchsorted(parent, np.arange(len(above) + 1))
            self.levels.append({"centres": vectors[centres], "at": centres})
            above = centres
        leaf = nearest(points, points[above])
        order = np.argsort(leaf, kind="stable")
        self.ids, self.labels, self.vectors, points_in_order = ids[order], labels[order], vectors[order], points[order]
        bounds = np.searchsorted(leaf[order], np.arange(len(above) + 1))
        self.levels[-1]["below"] = bounds
        for level in reversed(self.levels):
            if level is not self.levels[-1]:
                bounds = bounds[level["below"]]
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            away = np.sqrt(((points_in_order - points[level["at"]][owner]) ** 2).sum(axis=1))
            radii = np.zeros(len(bounds) - 1)
            np.maximum.at(radii, owner, away)
            # all points lie on one sphere, where a distance is an angle
            level["angles"] = 2 * np.arcsin(np.minimum(radii / max(2 * self.norm, 1e-300), 1.0))

    def score_bounds(self, query: np.ndarray, length: float, level: int, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that rows of the nodes may have, half a point wider than computed."""
        reach = length * self.norm
        at = self.levels[level]
        angle = np.arccos(np.clip(at["centres"][nodes] @ query / max(reach, 1e-300), -1, 1))
        spread = at["angles"][nodes]
        return reach * np.cos(np.minimum(angle + spread, np.pi)) - 0.5, reach * np.cos(np.maximum(angle - spread, 0)) + 0.5

    def search(self, query: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the first ``most`` wanted rows in it: scores and ids, best first, ties by id."""
        found = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in low]
        needed = np.array(low, dtype=np.float64)
        length, last, ticket = float(np.sqrt(query @ query)), len(self.levels) - 1, count()
        queue = [(-np.inf, next(ticket), 0, 0)]
        while queue:
            highest, _, level, node = heapq.heappop(queue)
            if not len(needed) or -highest < needed.min():
                break
            nodes = slice(*self.levels[level]["below"][node:node + 2])
            if level < last:
                lowest, highest = self.score_bounds(query, length, level + 1, nodes)
                inside = ((highest[:, None] >= needed) & (lowest[:, None] <= high)).any(axis=1)
                for i in np.flatnonzero(inside):
                    heapq.heappush(queue, (-highest[i], next(ticket), level + 1, nodes.start + int(i)))
                continue
            scores = self.vectors[nodes] @ query
            for window, (best, ids) in enumerate(found):
                rows = np.flatnonzero(wanted[nodes] & (scores >= needed[window]) & (scores <= high[window]))
                if len(rows):
                    best, ids = np.concatenate([best, scores[rows]]), np.concatenate([ids, self.ids[nodes][rows]])
                    order = np.lexsort((ids, -best))[:most]
                    found[window] = best[order], ids[order]
                    if len(order) == most:
                        needed[window] = best[order[-1]]
        return found


def whole_vectors(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros, and components beyond ``width`` are left out."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out = np.zeros((len(column), max(int(sizes.max(initial=0)), width or 0)))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out if width is None else out[:, :width]


FOUND = "anchor long, positive int, id long, score long"


def nearest_positives(tree: CoverTree, id_: int, label: int, query: np.ndarray, _: list[int]) -> Iterator[tuple]:
    wanted = (tree.labels == label) & (tree.ids != id_)
    (scores, ids), = tree.search(query, wanted, np.array([-np.inf]), np.array([np.inf]), POSITIVES)
    yield 0, ids, scores


def windowed_negatives(tree: CoverTree, id_: int, label: int, query: np.ndarray, positives: list[int]) -> Iterator[tuple]:
    low = np.array([-(-LEAST * score // 100) for score in positives], dtype=np.float64)
    high = np.array([MOST * score // 100 for score in positives], dtype=np.float64)
    for i, (scores, ids) in enumerate(tree.search(query, tree.labels != label, low, high, NEGATIVES)):
        yield i, ids, scores


def searched(find):
    """Search a shard's rows for each anchor that follows them in the partition."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("shard").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]]).tolist()
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if keys[a] // 2 != shard:
                    shard, held, tree = keys[a] // 2, [], None
                if keys[a] % 2 == 0:
                    held.append(part)
                elif held or tree is not None:
                    if tree is None:
                        rows = pa.Table.from_batches(held).combine_chunks()
                        tree = CoverTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), whole_vectors(rows["vector"].combine_chunks()))
                        held = []
                    yield answers(tree, part, find)
    return task


def answers(tree: CoverTree, anchors: pa.RecordBatch, find) -> pa.RecordBatch:
    queries = whole_vectors(anchors.column("vector"), tree.vectors.shape[1])
    out = [[np.zeros(0, dtype=np.int64)] for _ in range(4)]
    for id_, label, query, positives in zip(
            anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), queries, anchors.column("positives").to_pylist()):
        for i, ids, scores in find(tree, id_, label, query, positives):
            for column, values in zip(out, (np.full(len(ids), id_), np.full(len(ids), i), ids, scores.astype(np.int64))):
                column.append(values)
    columns = [np.concatenate(c) for c in out]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                      names=["anchor", "positive", "id", "score"])


def over_shards(rows: DataFrame, anchors: DataFrame, shards: int, find, most: int) -> DataFrame:
    """Search every shard for every anchor; the best ``most`` of all shards' answers, with their ``rank`` from 1."""
    none = F.array().cast("array<bigint>")
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_anchor"),
                        "vec_id", "label", "vector", none.alias("positives"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_anchor"),
                           "vec_id", "label", "vector", "positives")
    placed = dealt.union(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "is_anchor")
    found = placed.mapInArrow(searched(find), FOUND)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(rows: DataFrame, is_anchor) -> DataFrame:
    """Mine hard negatives for the rows for which the condition ``is_anchor`` holds.

    ``rows`` has ``vec_id, embedding, label``.  An anchor's positives are the
    ``POSITIVES`` best-scoring other rows of its label.  For each of them the
    ``NEGATIVES`` best rows of other labels are returned whose score lies between
    ``LEAST`` and ``MOST`` percent of the positive's: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.  Ties go to the smaller vec_id.

    Rows without an id, a label or a vector, or with a null or non-finite component,
    take no part.  Shorter vectors count as ending in zeros.  Of rows that repeat an
    anchor's id one is the anchor, and none is its positive; other rows that repeat an id
    are candidates each.  Fewer positives or negatives than asked for are all returned.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    usable = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("embedding").alias("vector"), is_anchor.alias("is_anchor"))
    total = usable.count()
    shards = max(1, -(-total // min(max(total // SHARDS, SHARD_ROWS[0]), SHARD_ROWS[1])))
    anchors = usable.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    unasked = anchors.withColumn("positives", F.array().cast("array<bigint>"))
    positives = over_shards(usable, unasked, shards, nearest_positives, POSITIVES)
    positives = written(positives.select("anchor", (F.col("rank") - 1).alias("positive"), F.col("id").alias("positive_id"),
                                         F.col("score").alias("positive_score")), "positives")
    scores = positives.groupBy(F.col("anchor").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("positive", "positive_score"))), lambda p: p.positive_score).alias("positives"))
    negatives = over_shards(usable, anchors.join(scores, "vec_id"), shards, windowed_negatives, NEGATIVES)
    return negatives.join(positives, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
