"""Approximate nearest neighbours with a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators.joins import lookup_join
from wordbond.operators.ordering import top_k
from wordbond.session import WorkFolder
from wordbond.sources.tables import table_path

# The tree is fitted on at most so many vectors; every vector is indexed.
SAMPLE = 20_000
BRANCHES = 8
LEAF_SAMPLE = 64
# Queries whose exact neighbours set how many leaves a search visits, and the recall those must reach.
PROBES = 200
RECALL = 0.97
# Vectors and queries of one leaf that one task compares.
BLOCK = 20_000
# Fast products of unit vectors are this exact at least; what they leave open is decided by exact scores.
SLACK = 1e-12
# Queries that are compared with a block at once, and pairs whose exact scores are computed at once.
QUERIES, PAIRS = 250, 20_000


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Tree:
    """Nested clusters of directions.  Leaves are numbered from 0."""

    def __init__(self, vectors: np.ndarray, seed: int = 1):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # of each inner node: inner nodes as n, leaves as -1 - leaf
        self.leaves = 0
        self.root = self._grow(unit(vectors), np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, rng: np.random.Generator) -> int:
        if len(points) > LEAF_SAMPLE:
            centres = points[rng.choice(len(points), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = np.argmax(points @ centres.T, axis=1)
                sums = np.stack([points[nearest == k].sum(axis=0) for k in range(BRANCHES)])
                size = np.linalg.norm(sums, axis=1, keepdims=True)
                centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
            nearest = np.argmax(points @ centres.T, axis=1)
            if len(np.unique(nearest)) > 1:
                node = len(self.centres)
                self.centres.append(centres)
                self.children.append([])
                self.children[node] = [self._grow(points[nearest == k], rng) for k in range(BRANCHES)]
                return node
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: the nearest centre at every level."""
        out = np.zeros(len(points), dtype=np.int64)
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                nearest = np.argmax(points[rows] @ self.centres[node].T, axis=1)
                todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return out

    def nearest_leaves(self, point: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first: a priority queue always opens the branch nearest to the point."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
            else:
                for away, child in zip(-(self.centres[node] @ point), self.children[node]):
                    heapq.heappush(queue, (float(away), child))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite, complete and not zero."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)


def exact_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosine of each query with the row beside it.

    Sums are kept in extended precision where the processor has it, so vectors
    of one direction tie whatever their lengths.
    """
    x, y = queries.astype(np.longdouble), rows.astype(np.longdouble)
    return ((x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))).astype(float)


def best_pairs(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, cosine) of the ``k`` nearest rows of each query; of equally near ones, the first."""
    if not len(queries) or not len(rows):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    k, directions, found = min(k, len(rows)), unit(rows), []
    for first in range(0, len(queries), QUERIES):
        part = queries[first:first + QUERIES]
        near = unit(part) @ directions.T
        least = np.partition(near, len(rows) - k, axis=1)[:, len(rows) - k, None]
        query, row = np.nonzero(near >= least - SLACK)
        score = np.concatenate([exact_scores(part[query[i:i + PAIRS]], rows[row[i:i + PAIRS]])
                                for i in range(0, len(query), PAIRS)])
        order = np.lexsort((row, -score, query))
        order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
        found.append((first + query[order], row[order], score[order]))
    return tuple(np.concatenate(column) for column in zip(*found))


def neighbours(vectors: DataFrame, queries: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows, by cosine, of every row that ``queries`` selects.

    ``vectors`` has vec_id and embedding.  A k-means tree is fitted on a bounded
    sample and every distinct vector is assigned to a leaf.  A query visits
    leaves best bin first; how many is set by ``PROBES`` vectors compared with
    all rows, so that the share ``recall`` of their true neighbours is found.

    Equal vectors are compared once and listed by their ``k + 1`` smallest ids,
    which is all that any query can return of them.  Leaves are compared in
    blocks, so a crowded leaf is shared among tasks.  Null, zero and incomplete
    vectors, null ids and vectors of another length than most take no part.

    Returns query_id, rank (from 1), vec_id and score; ties go to smaller ids.
    """
    spark, work = vectors.sparkSession, WorkFolder(vectors.sparkSession, "neighbours")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), queries.alias("asked"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("v")))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("v") == (length["n"] if length else 0)).dropDuplicates(["vec_id", "v"])
    rows = work.write(rows, "rows")
    firsts = top_k(rows, k + 1, ["v"], ["vec_id"]).groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = work.write(firsts.withColumn("mixed", F.xxhash64("v")), "distinct")
    asked = rows.where("asked").select("vec_id", "v")

    sample = distinct.orderBy("mixed").limit(SAMPLE).select("v").toPandas()["v"]
    points = np.array(sample.tolist(), dtype=float).reshape(len(sample), length["n"] if length else 1)
    shared = spark.sparkContext.broadcast(Tree(points).__dict__ if len(points) else None)

    def tree() -> Tree:
        out = Tree.__new__(Tree)
        out.__dict__.update(shared.value)
        return out

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree().leaf_of(unit(np.stack(batch["v"]))))

    indexed = work.write(distinct.select("v", "ids").mapInPandas(assign, "v array<double>, ids array<long>, leaf long"),
                         "indexed")

    # Exact neighbours of the probes: a bounded query set against all rows.
    probes = points[:PROBES]
    probing = spark.sparkContext.broadcast(probes)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                q, r, score = best_pairs(probing.value, np.stack(batch["v"]), k + 1)
                yield pd.DataFrame({"probe": q, "leaf": batch["leaf"].to_numpy()[r], "score": score})

    truth = top_k(indexed.select("v", "leaf").mapInPandas(compare, "probe long, leaf long, score double"), k + 1,
                  ["probe"], [F.desc("score"), "leaf"]).toPandas()
    orders = {p: {leaf: i for i, leaf in enumerate(tree().nearest_leaves(unit(probes[p:p + 1])[0]))}
              for p in truth["probe"].unique()}
    # The nearest is the probe itself.
    visits = sorted(orders[p][leaf] + 1 for p, leaf, turn in zip(truth["probe"], truth["leaf"], truth["rank"]) if turn > 1)
    enough = visits[min(len(visits) - 1, int(np.ceil(recall * len(visits))))] if visits else 1
    counts = indexed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("ids")).alias("ids"))
    held = spark.sparkContext.broadcast({r["leaf"]: r["ids"] for r in counts.collect()})  # one number per leaf

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for v in batch["v"]:
                seen = 0
                for turn, leaf in enumerate(tree().nearest_leaves(unit(np.asarray(v)[None])[0])):
                    if turn >= enough and seen > k:
                        break
                    seen += held.value.get(leaf, 0)
                    out.append((v, leaf))
            yield pd.DataFrame(out, columns=["v", "leaf"])

    searches = work.write(asked.select("v").distinct().mapInPandas(visit, "v array<double>, leaf long"), "searches")
    asks = searches.groupBy("leaf").agg(F.count(F.lit(1)).alias("asks"))
    parts = counts.join(asks, "leaf").select(
        "leaf", F.ceil(F.col("n") / BLOCK).alias("row_parts"), F.ceil(F.col("asks") / BLOCK).alias("ask_parts"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        return (lookup_join(df, parts, ["leaf"])
                .withColumn(own, F.pmod(F.xxhash64("v"), F.col(f"{own}_parts")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)))
                .drop("row_parts", "ask_parts"))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(wanted):
            return pd.DataFrame({"v": [], "ids": [], "score": []})
        found = found.iloc[np.argsort([ids[0] for ids in found["ids"]])]
        q, r, score = best_pairs(np.stack(wanted["v"]), np.stack(found["v"]), k + 1)
        return pd.DataFrame({"v": wanted["v"].to_numpy()[q], "ids": found["ids"].to_numpy()[r], "score": score})

    key = ["leaf", "row", "ask"]
    near = dealt(indexed, "row", "ask").groupBy(*key).cogroup(dealt(searches, "ask", "row").groupBy(*key)).applyInPandas(
        search, "v array<double>, ids array<long>, score double")
    near = near.select(F.xxhash64("v").alias("mixed"), "v", F.explode("ids").alias("vec_id"), "score")
    best = work.write(top_k(near, k + 1, ["mixed", "v"], [F.desc("score"), "vec_id"], "turn"), "best")
    answers = asked.withColumnRenamed("vec_id", "query_id").join(best, "v").where("query_id != vec_id")
    return top_k(answers.select("query_id", "vec_id", "score"), k, ["query_id"], [F.desc("score"), "vec_id"]).select(
        F.col("query_id").cast("long").alias("query_id"), "rank", F.col("vec_id").cast("long").alias("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other embeddings of every 50th one."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    return neighbours(vectors, F.col("vec_id") % 50 == 0)
