"""Near-duplicate documents: an LSH forest proposes pairs, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wordbond.llm.components import connected
from wordbond.llm.crowds import crowd_links
from wordbond.llm.hashes import mixed, run_hashes, word_hashes
from wordbond.session import WorkFolder
from wordbond.sources.tables import documents

SHINGLE = 5
# Percentage of two documents' shingles that linked documents share.
SIMILARITY = 75
# Sorted orders, the values each order sorts by, and those that neighbours must share.  Two documents at the
# threshold share three values in one of 20 orders with probability 0.99998.
ORDERS, DEPTH, SHARED = 20, 8, 3
VALUES = ORDERS * SHARED
# Rows after a document in an order that become its first candidates; larger regions are compared whole afterwards.
REACH = 3
SEEDS = mixed(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of five words; a shorter text is one run."""
    words, _ = word_hashes([text.encode().lower()])
    return np.unique(run_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def signature(items: np.ndarray) -> np.ndarray:
    """The smallest value of the items under each hash function."""
    least = np.full(VALUES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for first in range(0, len(items), 50_000):
        values = (items[first:first + 50_000, None] * SEEDS) >> np.uint64(32)
        least = np.minimum(least, values.min(axis=0).astype(np.uint32))
    return least


def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch.pop("text"):
            items = shingles(text or "")
            rows.append((len(items), xxh3_128_digest(items.tobytes()), signature(items).tobytes()) if len(items)
                        else (0, None, None))
        yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=["n_shingles", "content", "signature"])], axis=1)


def order_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document once per order, with the values it is sorted by as big-endian bytes."""
    picks = [(np.arange(DEPTH) + SHARED * i) % VALUES for i in range(ORDERS)]
    for batch in batches:
        if len(batch):
            values = np.stack([np.frombuffer(s, dtype=np.uint32) for s in batch["signature"]]).astype(">u4")
            for number, pick in enumerate(picks):
                yield pd.DataFrame({"turn": number, "key": [row.tobytes() for row in values[:, pick]],
                                    "doc_id": batch["doc_id"].to_numpy()})


def sorted_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of nearby rows that share a prefix, and the rows at the partition's edges.

    An edge row has no ``b``: its neighbours may lie in the next partition.
    """
    carried, started = None, False
    for batch in batches:
        if not len(batch):
            continue
        edges = [] if started else [batch.head(REACH)]
        rows = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
        yield from neighbour_pairs(rows, 0 if carried is None else len(carried))
        carried, started = rows.tail(REACH), True
        for edge in edges:
            yield edge.rename(columns={"doc_id": "a"}).assign(b=None)[["turn", "key", "a", "b"]]
    if carried is not None:
        yield carried.rename(columns={"doc_id": "a"}).assign(b=None)[["turn", "key", "a", "b"]]


def neighbour_pairs(rows: pd.DataFrame, new: int) -> Iterator[pd.DataFrame]:
    """Pairs at most ``REACH`` rows apart whose later row is at ``new`` or after."""
    region = pd.factorize(pd.Series([(t, k[:4 * SHARED]) for t, k in zip(rows["turn"], rows["key"])]))[0]
    ids = rows["doc_id"].to_numpy()
    for apart in range(1, REACH + 1):
        same = np.flatnonzero(region[apart:] == region[:-apart])
        same = same[same + apart >= new]
        yield pd.DataFrame({"turn": -1, "key": None, "a": ids[same], "b": ids[same + apart]})


def candidates(signatures: DataFrame, work: WorkFolder) -> DataFrame:
    """(a, b, votes): pairs of documents that are neighbours in some order, and in how many.

    Every order sorts all documents by its own choice of signature values.
    Documents that share the longest prefix lie side by side, so a crowded region
    is compared at the depth where its documents differ.  Sorted ranges split
    a region among tasks; the rows at their edges are compared afterwards.
    """
    keys = signatures.select("doc_id", "signature").mapInPandas(order_keys, "turn int, key binary, doc_id long")
    parts = int(work.spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartitionByRange(parts, "turn", "key", "doc_id").sortWithinPartitions("turn", "key", "doc_id")
    found = work.write(ordered.mapInPandas(sorted_neighbours, "turn int, key binary, a long, b long"), "neighbours")
    # A few rows per sorted range.
    edges = found.where("b is null").select("turn", "key", F.col("a").alias("doc_id")).distinct()
    edges = edges.coalesce(1).sortWithinPartitions("turn", "key", "doc_id").mapInPandas(
        sorted_neighbours, "turn int, key binary, a long, b long")
    pairs = found.union(edges).where("b is not null")
    return work.write(pairs.where("a != b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .agg(F.count(F.lit(1)).alias("votes")), "candidates")


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            last, known, keep = None, None, []
            for a, b in zip(batch["text_a"], batch["text_b"]):
                if a != last:
                    last, known = a, shingles(a)
                other = shingles(b)
                both = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * both >= SIMILARITY * (len(known) + len(other) - both))
            yield batch.loc[keep, ["a", "b"]]

    return (pairs.select("a", "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInPandas(check, "a long, b long"))


def crowded(signatures: DataFrame) -> DataFrame:
    """(region, id, size) of the documents in regions that hold more than a document and its ``REACH`` neighbours.

    A region is an order and the values that its documents share there.
    """
    turns = F.sequence(F.lit(0), F.lit(ORDERS - 1))
    shared = F.transform(turns, lambda i: F.xxhash64(i, F.substring("signature", i * (4 * SHARED) + 1, F.lit(4 * SHARED))))
    members = signatures.select(F.explode(shared).alias("region"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
    large = members.groupBy("region").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > REACH + 1)
    return members.join(large.select("region"), "region")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) that share at least 75% of their five-word shingles.

    Equal shingle sets are one case, represented by its smallest doc_id; the
    forest proposes pairs of representatives.  First each one is compared with
    the smaller id it meets in most orders; then only the pairs that still
    lead from one group to another.  Last, regions with more documents than
    neighbours reach compare all pairs that are not yet in one group.

    Returns doc_id, text_hash, n_shingles, component_id (the smallest doc_id that
    links lead to) and kept (whether it is this document).  Null and blank texts
    have no shingles, link with nothing and are kept, and so are rows without a
    doc_id.  Rows that repeat an id are grouped by their own text.
    """
    work = WorkFolder(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    sets = work.write(rows.mapInPandas(
        signed, "doc_id long, text_hash long, n_shingles long, content binary, signature binary"), "sets")
    named = sets.where("content is not null and doc_id is not null")
    first = work.write(named.groupBy("content").agg(
        F.min_by(F.struct("doc_id", "text_hash", "n_shingles", "signature"), "doc_id").alias("r")), "first")
    pairs = candidates(first.select("r.*"), work)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(
        first.select("r.doc_id", "r.text_hash"), "doc_id")
    texts = work.write(rows.join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
                       .select("doc_id", "text"), "texts")
    closest = pairs.groupBy("b").agg(F.max_by("a", F.struct("votes", -F.col("a"))).alias("a"))
    links = work.write(confirmed(closest, texts), "links")
    groups = connected(links, work, "groups")

    def group(column: str) -> DataFrame:
        return groups.select(F.col("id").alias(column), F.col("component").alias(f"group_{column}"))

    apart = (pairs.join(closest, ["a", "b"], "left_anti").join(group("a"), "a", "left").join(group("b"), "b", "left")
             .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")))
    more = work.write(confirmed(apart, texts), "more_links")
    # Whole groups are linked from here on, each under its smallest id.
    between = more.join(group("a"), "a", "left").join(group("b"), "b", "left").select(
        F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))
    joined = connected(between, work, "joined").select(F.col("id").alias("group"), F.col("component").alias("joined"))
    found = first.select("content", F.col("r.doc_id").alias("id")).join(groups, "id", "left").select(
        "content", "id", F.coalesce("component", "id").alias("group")).join(joined, "group", "left").select(
        "content", "id", F.coalesce("joined", "group").alias("group"))
    found = work.write(found, "grouped")
    members = work.write(crowded(first.select("r.*")).join(found.select("id", "group"), "id"), "members")
    links = crowd_links(members, texts.withColumnRenamed("doc_id", "id"), shingles, SIMILARITY, work)
    whole = connected(links, work, "whole").select(F.col("id").alias("group"), "component")
    found = found.join(whole, "group", "left").select("content", F.coalesce("component", "group").alias("component_id"))
    # A crowded content is split by the join's skew handling once it is a written table.
    found = work.write(found, "found")
    out = sets.drop("signature").join(found, "content", "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return out.select("doc_id", "text_hash", "n_shingles", "component_id",
                      F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates(documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id", "kept")
