"""Hard negatives: rows of another label that score just below an anchor's positives.

Anchors are joined into spanning trees of short edges.  The score of a row with
an anchor differs from its score with the parent anchor by at most the edge's
length times the row's norm, so most rows are ruled out without being scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.operators.ordering import top_k
from wordbond.session import WorkFolder

# Anchors of one tree, anchors that one task takes, and rows that it scores them with.
TREE = 500
ANCHORS = 10_000
BLOCK = 10_000
# Anchors around which trees are gathered, at most; they only decide how short the edges are.
PIVOTS = 1_000
# Doubles hold every integer below this exactly.
EXACT = 2.0 ** 53

VECTOR = "vec_id long, label long, v array<long>"


def matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    width = max([width, 1, *map(len, vectors)])
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def lengths(rows: np.ndarray) -> np.ndarray:
    return np.linalg.norm(rows.astype(float), axis=-1)


def spanning_tree(anchors: pd.DataFrame) -> pd.DataFrame:
    """The anchors in an order in which parents come first, with ``node``, ``parent`` (-1 for the first) and ``edge``."""
    points = matrix(anchors["v"])
    edge, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    open_, order, turn = np.ones(len(points), dtype=bool), [], np.zeros(len(points), dtype=np.int64)
    nearest = int(np.argmin(anchors["vec_id"]))
    for node in range(len(points)):
        turn[nearest], open_[nearest] = node, False
        order.append(nearest)
        away = lengths(points - points[nearest])
        closer = open_ & (away < edge)
        edge[closer], parent[closer] = away[closer], nearest
        nearest = int(np.argmin(np.where(open_, edge, np.inf)))
    up = np.where(parent >= 0, turn[parent], -1)
    return anchors.assign(node=turn, parent=up, edge=np.where(parent >= 0, edge, 0.0)).iloc[order]


def bounded_scores(tree: pd.DataFrame, rows: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor of a tree: its place, the rows that may be wanted, and their exact scores.

    ``wanted(place, low, high)`` marks rows by the bounds of their scores.  The
    first anchor is scored with every row.
    """
    points = matrix(tree["v"], rows.shape[1])
    norms = lengths(rows)
    if lengths(points).max(initial=0) * norms.max(initial=0) < EXACT:
        points, rows = points.astype(float), rows.astype(float)  # the same integers, multiplied faster
    children = np.bincount(tree["parent"].to_numpy() + 1, minlength=len(tree) + 1)[1:]
    bounds = {}
    for place, (parent, edge) in enumerate(zip(tree["parent"], tree["edge"])):
        if parent < 0:
            low, high, chosen = np.zeros(len(rows)), np.zeros(len(rows)), np.arange(len(rows))
        else:
            reach = edge * norms * (1 + 1e-9) + 1e-6  # a margin for rounding
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            chosen = np.flatnonzero(wanted(place, low, high))
            children[parent] -= 1
            if not children[parent]:
                del bounds[parent]
        scores = (rows[chosen] @ points[place]).astype(np.int64)
        low[chosen] = high[chosen] = scores
        if children[place]:
            bounds[place] = low, high
        yield place, chosen, scores


def at_least(low: np.ndarray, k: int) -> float:
    """A score that ``k`` of these rows reach for sure."""
    return np.partition(low, len(low) - k)[len(low) - k] if len(low) >= k else -np.inf


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def grown(anchors: DataFrame, work: WorkFolder) -> DataFrame:
    """Anchors with their trees.  Each goes to its nearest pivot; crowded pivots get several trees."""
    spark, count = anchors.sparkSession, anchors.count()
    pivots = matrix(anchors.orderBy(F.xxhash64("vec_id")).limit(min(PIVOTS, count // TREE + 1)).toPandas()["v"])
    shared = spark.sparkContext.broadcast(pivots)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = matrix(batch["v"], shared.value.shape[1]).astype(float)
            centres = np.pad(shared.value, ((0, 0), (0, points.shape[1] - shared.value.shape[1]))).astype(float)
            away = (centres ** 2).sum(axis=1) - 2 * points @ centres.T if len(centres) else np.zeros((len(points), 1))
            yield batch.assign(pivot=np.argmin(away, axis=1))

    placed = work.write(anchors.select("vec_id", "label", "v").mapInPandas(place, f"{VECTOR}, pivot long"), "placed")
    parts = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / TREE).alias("parts"))
    dealt = placed.join(F.broadcast(parts), "pivot").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    trees = dealt.groupBy("pivot", "part").applyInPandas(
        lambda group: spanning_tree(group[["pivot", "part", "vec_id", "label", "v"]]),
        f"pivot long, part long, {VECTOR}, node long, parent long, edge double")
    return trees.withColumn("team", F.pmod(F.xxhash64("pivot", "part"), F.lit(count // ANCHORS + 1)))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of another label within a window below the positive.

    ``vectors`` has vec_id, label and embedding; ``anchors`` selects rows of it.
    Components are scaled and cut to integers, so that scores (inner products)
    are exact; they must fit in a long.  An anchor's positives are the
    ``positives`` other rows of its label that score highest.  A negative scores
    from ``low`` to ``high`` percent of the positive's score, and the
    ``negatives`` highest are returned.  Ties go to smaller ids.

    Rows without an id, a label or a complete, finite vector take no part.  Of
    rows that repeat an id, the one with the smallest label and vector counts.
    Shorter vectors are taken to end in zeros.

    All anchors meet all rows, in blocks of bounded size that share nothing, so
    neither a common label nor copies of one vector crowd a task.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.
    """
    work = WorkFolder(vectors.sparkSession, "negatives")
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), "anchor", F.struct(
            F.col("label").cast("long").alias("label"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")).alias("row"))
    rows = work.write(rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
                      .select("vec_id", "row.*", "anchor"), "rows")
    trees = work.write(grown(rows.where("anchor"), work), "trees")
    blocks, teams = rows.count() // BLOCK + 1, rows.where("anchor").count() // ANCHORS + 1

    def meet(asking: DataFrame, search: Callable, schema: str) -> DataFrame:
        """``search`` every tree's anchors against every block of rows."""
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        left = rows.drop("anchor").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("team", every(teams))
        right = asking.withColumn("block", every(blocks))

        def run(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(found):
                ids, labels, points = found["vec_id"].to_numpy(), found["label"].to_numpy(), matrix(found["v"])
                for _, tree in asked.groupby(["pivot", "part"]):
                    out += search(tree.sort_values("node"), ids, labels, points)
            return pd.DataFrame(out, columns=[field.split()[0] for field in schema.split(", ")])

        keys = [F.col("block").cast("long"), F.col("team").cast("long")]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(run, schema)

    def nearest_alike(tree: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> list[tuple]:
        own, kind, out = tree["vec_id"].to_numpy(), tree["label"].to_numpy(), []

        def wanted(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            alike = (labels == kind[place]) & (ids != own[place])
            return alike & (high >= at_least(low[alike], positives))

        for place, chosen, scores in bounded_scores(tree, points, wanted):
            alike = (labels[chosen] == kind[place]) & (ids[chosen] != own[place])
            chosen, scores = chosen[alike], scores[alike]
            out += [(own[place], ids[chosen[i]], scores[i]) for i in best(scores, ids[chosen], positives)]
        return out

    alike = meet(trees, nearest_alike, "anchor_id long, positive_id long, positive_score long")
    alike = top_k(alike, positives, ["anchor_id"], [F.desc("positive_score"), "positive_id"]).groupBy(
        F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = work.write(trees.join(alike, "vec_id", "left"), "positives")

    def below_positives(tree: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> list[tuple]:
        own, kind, out = tree["vec_id"].to_numpy(), tree["label"].to_numpy(), []
        # Percent of a score, rounded inwards.
        windows = [[(p["positive_id"], p["positive_score"], -(-low * p["positive_score"] // 100),
                     high * p["positive_score"] // 100) for p in (found if found is not None else [])]
                   for found in tree["positives"]]

        def wanted(place: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
            other, out = labels != kind[place], np.zeros(len(ids), dtype=bool)
            for _, _, floor, top in windows[place]:
                sure = other & (least >= floor) & (most <= top)
                out |= other & (most >= max(floor, at_least(least[sure], negatives))) & (least <= top)
            return out

        for place, chosen, scores in bounded_scores(tree, points, wanted):
            other = labels[chosen] != kind[place]
            chosen, scores = chosen[other], scores[other]
            for positive, score, floor, top in windows[place]:
                inside = np.flatnonzero((scores >= floor) & (scores <= top))
                inside = inside[best(scores[inside], ids[chosen[inside]], negatives)]
                out += [(own[place], positive, ids[chosen[i]], score, scores[i]) for i in inside]
        return out

    found = meet(asking, below_positives,
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return top_k(found, negatives, ["anchor_id", "positive_id"], [F.desc("negative_score"), "negative_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
