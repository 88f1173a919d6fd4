"""Passages that already occur in an earlier document: seed on winnowed anchors, then extend.

A *passage* is a run of ``length`` items (words or bytes).  Its anchor is the
k-gram with the least hash in it, so equal passages have equal anchors at equal
offsets.  Neighbouring passages mostly share an anchor; together they are a
*stretch*.  Only stretches on anchors that several documents share are looked
at; equal stretches are settled at once, and only where an anchor has different
surroundings are the matches extended passage by passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.llm.hashes import STEP, mixed, run_hashes, running_least
from wordbond.session import WorkFolder

PLACE_BITS = 28
# Bytes of text that are looked at together.
CHUNK = 3_000_000
# From texts to all their items in order, and the number of items in each.
Items = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


@dataclass
class Stretches:
    """Runs of passages that share an anchor, in order, for several texts."""

    passages: np.ndarray  # hash of every passage
    text: np.ndarray  # of each stretch
    starts: np.ndarray  # first item in the text
    counts: np.ndarray  # passages in the stretch
    anchors: np.ndarray
    contents: np.ndarray  # hash of all passages of the stretch


def stretches(items: np.ndarray, sizes: np.ndarray, length: int, gram: int) -> Stretches:
    ends = np.cumsum(sizes)
    # A passage lies within one text.
    inside = np.repeat(ends, sizes)[:max(0, len(items) - length + 1)] - np.arange(max(0, len(items) - length + 1)) >= length
    if not inside.any():
        none, place = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        return Stretches(none, place, place, place, none, none)
    grams = run_hashes(items, gram)
    low = np.uint64((1 << PLACE_BITS) - 1)
    # The hash with the place in its low bits: the least one names the anchor, the leftmost of equals.
    marked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    at = (running_least(marked, length - gram + 1)[inside] & low).astype(np.int64)
    passages, place = run_hashes(items, length)[inside], np.flatnonzero(inside)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    counts = np.diff(first, append=len(at))
    turn = (np.arange(len(at)) - np.repeat(first, counts)).astype(np.uint64)
    contents = np.add.reduceat(passages * mixed(turn + STEP), first)
    text = np.searchsorted(ends, place[first], side="right")
    return Stretches(passages, text, place[first] - (ends - sizes)[text], counts, grams[at[first]],
                     mixed(contents + counts.astype(np.uint64)))


def signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Batches cut into pieces of bounded text, with the texts as bytes; a longer text is a piece of its own."""
    for batch in batches:
        texts = [t.encode() for t in batch["text"]]
        piece = np.cumsum([len(t) for t in texts]) // CHUNK if texts else np.zeros(0)
        for _, rows in pd.Series(np.arange(len(texts))).groupby(piece):
            yield batch.iloc[rows], texts[rows.iloc[0]:rows.iloc[-1] + 1]


def among(text: np.ndarray, values: np.ndarray, wanted: pd.Series) -> np.ndarray:
    """Whether each value is on the list of its own text."""
    own = np.repeat(np.arange(len(wanted)), [len(w) for w in wanted])
    listed = np.concatenate(list(wanted)).astype(np.int64).view(np.uint64)
    return np.isin(values ^ mixed(text.astype(np.uint64) + STEP), listed ^ mixed(own.astype(np.uint64) + STEP))


def repeated_starts(docs: DataFrame, items: Items, length: int, gram: int,
                    work: WorkFolder) -> DataFrame:
    """(doc_id, runs): where passages start that also start in a document with a smaller id.

    ``docs`` has doc_id (long, not null) and text.  ``runs`` is a ``run_list``;
    documents without any are left out.
    """
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, texts in chunks(batches):
            s = stretches(*items(texts), length, gram)
            yield pd.DataFrame({"anchor": signed(s.anchors), "doc_id": batch["doc_id"].to_numpy()[s.text]}).drop_duplicates()

    seeds = work.write(docs.mapInPandas(anchors, "anchor long, doc_id long"), "anchors")
    shared = work.write(seeds.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                        .where("low < high").select("anchor"), "shared")
    hits = work.write(seeds.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("wanted")), "hits")
    work.drop("anchors", "shared")

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, texts in chunks(batches):
            s = stretches(*items(texts), length, gram)
            on = among(s.text, s.anchors, batch["wanted"])
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[s.text[on]], "anchor": signed(s.anchors[on]),
                                "content": signed(s.contents[on]), "start": s.starts[on], "n": s.counts[on]})

    found = work.write(docs.join(hits, "doc_id").mapInPandas(
        matched, "doc_id long, anchor long, content long, start int, n int"), "stretches")
    work.drop("hits")
    owners = work.write(found.groupBy("anchor", "content").agg(F.min("doc_id").alias("owner")), "owners")
    equal = work.write(found.join(owners, ["anchor", "content"]).where("owner < doc_id").select("doc_id", "start", "n"),
                       "equal")
    work.drop("stretches")
    # Only the first document of each kind of stretch can still hold passages that another kind shows earlier.
    varied = work.write(owners.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
                        .select("anchor"), "varied")
    open_ = work.write(owners.join(varied, "anchor").groupBy(F.col("owner").alias("doc_id"))
                       .agg(F.collect_set("content").alias("wanted")), "open")
    work.drop("owners", "varied")

    def extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, texts in chunks(batches):
            s = stretches(*items(texts), length, gram)
            on = among(s.text, s.contents, batch["wanted"])
            counts, start = s.counts[on], s.starts[on]
            turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy()[s.text[on]], counts),
                                "passage": signed(s.passages[np.repeat(on, s.counts)]),
                                "start": np.repeat(start, counts) + turn})

    passages = work.write(docs.join(open_, "doc_id").mapInPandas(extended, "doc_id long, passage long, start int"),
                          "passages")
    work.drop("open")
    first = work.write(passages.groupBy("passage").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                       .where("owner < last").select("passage", "owner"), "first")
    single = passages.join(first, "passage").where("owner < doc_id").select("doc_id", "start", F.lit(1).alias("n"))
    runs = work.write(equal.union(single).groupBy("doc_id").agg(run_list()), "runs")
    work.drop("passages", "first", "equal")
    return runs


def run_list() -> Column:
    """Runs as a list ``runs`` of numbers, which reach Python as one array: first start * 2^32 + consecutive starts."""
    return F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("n")).alias("runs")


def covered(runs: np.ndarray | None, size: int, length: int) -> np.ndarray:
    """Which of ``size`` items lie in a passage that starts in one of the runs of a ``run_list``."""
    change = np.zeros(size + 1, dtype=np.int64)
    if runs is not None and len(runs):
        start = runs >> 32
        stop = np.minimum(size, start + (runs & 0xFFFFFFFF) + length - 1)
        np.add.at(change, start[start < size], 1)
        np.add.at(change, stop[start < size], -1)
    return np.cumsum(change[:-1]) > 0
