"""Find the similar sets in crowded regions by comparing all their members."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.session import WorkFolder

# Items per block of a region; a member counts as LEAST at least, so a block has some 2,000 members at most.
BLOCK, LEAST = 1_000_000, 500
# Regions up to this size are one block.
SMALL = 50_000
# Shared items that are counted at once.
WIDTH = 4096


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many items each set of ``a`` shares with each set of ``b``."""
    both = np.intersect1d(np.concatenate(a), np.concatenate(b))
    total, sides = np.zeros((len(a), len(b)), dtype=np.int64), []
    for sets in (a, b):
        items, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        known = np.isin(items, both)
        at, row = np.searchsorted(both, items[known]), row[known]
        order = np.argsort(at)
        sides.append((at[order], row[order]))
    for start in range(0, len(both), WIDTH):
        marks = []
        for (at, row), n in zip(sides, total.shape):
            low, high = np.searchsorted(at, [start, start + WIDTH])
            marks.append(np.zeros((n, min(WIDTH, len(both) - start)), dtype=np.float32))
            marks[-1][row[low:high], at[low:high] - start] = 1
        total += (marks[0] @ marks[1].T).astype(np.int64)
    return total


def own_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many items the sets of a small block share with each other."""
    items, at = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros((len(sets), len(items)), dtype=np.float32)
    marks[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), at] = 1
    return (marks @ marks.T).astype(np.int64)


def forest(pairs: np.ndarray) -> list[tuple[int, int]]:
    """As few of the pairs as connect the same ids."""
    above, out = {}, []
    for pair in pairs.tolist():
        tops = []
        for x in pair:
            while (up := above.get(x, x)) != x:
                above[x] = above.get(up, up)
                x = up
            tops.append(x)
        if tops[0] != tops[1]:
            above[max(tops)] = min(tops)
            out.append(tuple(pair))
    return out


def blocks(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key; they come sorted by it, but a batch may end within one."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and (held[-1][key].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = []
        for start, end in zip([0, *starts], [*starts, len(batch)]):
            held.append(batch.iloc[start:end])
            if end < len(batch):
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def crowd_links(members: DataFrame, texts: DataFrame, items: Callable[[str], np.ndarray], percent: int,
                work: WorkFolder) -> DataFrame:
    """Links (a, b) between groups that have similar members in one region.

    ``members`` has region, id, size and group (what earlier links connect);
    ``texts`` has id and text, from which ``items`` makes a sorted set.  Two sets
    are similar if they share ``percent`` of their items.

    Pairs of one group need no comparison, so each region compares the members
    outside its largest group with each other and with that group.  Both are
    dealt to blocks, and every pair of blocks is a piece of work of its own.
    A small region is one block.
    """
    sums = members.groupBy("region", "group").agg(F.sum(F.greatest("size", F.lit(LEAST))).alias("size"))
    regions = sums.groupBy("region").agg(F.max_by("group", F.struct("size", "group")).alias("main"),
                                         F.max("size").alias("most"), F.sum("size").alias("size")).where("size > most")
    regions = work.write(regions.select(
        "region", "main", F.ceil((F.col("size") - F.col("most")) / BLOCK).alias("others"),
        F.when(F.col("size") <= SMALL, 0).otherwise(F.ceil(F.col("most") / BLOCK)).alias("mains")), "regions")
    mixed, inside = F.xxhash64("id", "region"), F.col("group") == F.col("main")
    dealt = members.join(regions, "region").withColumn("part", F.when(
        inside & (F.col("mains") > 0), F.col("others") + F.pmod(mixed, F.greatest("mains", F.lit(1)))).otherwise(
        F.pmod(mixed, "others")))
    last = F.col("others") - 1 + F.when(inside, 0).otherwise(F.col("mains"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        "region", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "id", "group")
    key = ["region", "first", "second"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(batches, key):
            sets = [items(text) for text in block["text"]]
            sizes, group, part = np.array([len(s) for s in sets]), block["group"].to_numpy(), block["part"].to_numpy()
            a, b = (np.flatnonzero(part == block[side].to_numpy()) for side in ("first", "second"))
            if not len(a) or not len(b):
                continue
            if len(a) == len(b) == len(sets) and np.maximum(sizes, LEAST).sum() <= SMALL:
                both = own_overlaps(sets)
            else:
                both = overlaps([sets[i] for i in a], [sets[i] for i in b])
            alike = 100 * both >= percent * (sizes[a][:, None] + sizes[b] - both)
            x, y = np.nonzero(alike & (group[a][:, None] != group[b]))
            if len(x):
                pairs = np.unique(np.sort(np.stack([group[a[x]], group[b[y]]], axis=1), axis=1), axis=0)
                yield pd.DataFrame(forest(pairs), columns=["a", "b"])

    return work.write(dealt.join(texts, "id").repartition(*key).sortWithinPartitions(*key)
                      .mapInPandas(compare, "a long, b long"), "crowd_links")
