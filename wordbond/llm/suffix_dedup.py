"""Substring dedup over bytes: cut strings of 50 bytes that an earlier document already holds.

Suffixes are sorted in buckets, with a difference cover.  The cover is a set of
residues whose differences give every residue, so for any two places in two
texts there is a small shift that puts both on the cover.  Equal strings of
``LENGTH`` bytes therefore share a piece that starts on the cover, and it is
enough to sort the suffixes there:

1. The pieces at covered places are sorted, one bucket of names at a time, to
   find those that several documents hold.
2. Where a piece is shared, its surroundings are ranked.  Documents that tie on
   all the strings around a piece are settled together, however long the tie.
3. Only where one piece has different surroundings are the single strings sorted.

Only equality matters here, so suffixes are ordered by hashed names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.hashes import STEP, from_steps, mixed, restored, squeezed, steps
from wordbond.llm.repeats import covered, run_list, signed
from wordbond.session import WorkFolder
from wordbond.sources.tables import documents

LENGTH = 50
# Every residue modulo PERIOD is a difference of two members of COVER.
PERIOD, COVER = 21, np.array([3, 6, 7, 12, 14])
# A string of LENGTH bytes holds this many bytes after any of its first PERIOD places.
PIECE = LENGTH - PERIOD + 1
NAME_BITS = 48
# Bytes of text in a block, and blocks of text whose names or surroundings fill a bucket.
BLOCK, BUCKET, CLAIM_BUCKET = 8_000_000, 8, 4


class Texts:
    """Several texts side by side, addressed as words of eight bytes at any place."""

    def __init__(self, texts: pd.Series):
        parts = [t.encode() for t in texts]
        self.sizes = np.array([len(p) for p in parts], dtype=np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        data = b"".join(parts) + bytes(8)
        self.words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """A hash of the ``size`` bytes from each place on."""
        value = np.zeros(len(at), dtype=np.uint64)
        for offset in [*range(0, size - 8, 8), size - 8]:
            value = mixed(value * STEP + self.words[at + offset])
        return value

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """(text, place in it) of every covered place that a piece follows, in texts of at least LENGTH bytes."""
        places = np.where(self.sizes >= LENGTH, self.sizes - PIECE + 1, 0)
        counts = len(COVER) * (places // PERIOD) + np.searchsorted(COVER, places % PERIOD)
        text = np.repeat(np.arange(len(counts)), counts)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        return text, PERIOD * (turn // len(COVER)) + COVER[turn % len(COVER)]


def piece_names(texts: Texts, text: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Names of the pieces at covered places; the lowest bit is left free.

    Short names travel in half the space.  Pieces that have the same one by
    chance are told apart by what surrounds them.
    """
    return texts.hashes(texts.first[text] + place, PIECE) >> np.uint64(65 - NAME_BITS) << np.uint64(1)


def bucket_edges(names: np.ndarray, buckets: int) -> np.ndarray:
    """Where sorted names pass from one bucket to the next; buckets are equal ranges of names."""
    return np.searchsorted(names, np.array([(i << NAME_BITS) // buckets for i in range(1, buckets)], dtype=np.uint64))


def shared_pieces(rows: DataFrame, buckets: int) -> DataFrame:
    """(block, names): pieces of each block of texts that several documents hold.

    A block sends each name once, marked if several of its documents have it, so
    a very common piece costs its bucket one entry per block.
    """
    def names(block: pd.DataFrame) -> pd.DataFrame:
        texts = Texts(block["text"])
        text, place = samples = texts.samples()
        found = piece_names(texts, *samples)
        order = np.argsort(found)
        found, owner = found[order], block["doc_id"].to_numpy()[text[order]]
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else order
        if len(first):
            several = np.minimum.reduceat(owner, first) < np.maximum.reduceat(owner, first)
            found = found[first] | several.astype(np.uint64)
        parts = np.split(found, bucket_edges(found, buckets))
        return pd.DataFrame([(i, block["block"].iloc[0], steps(p)) for i, p in enumerate(parts) if len(p)],
                            columns=["bucket", "block", "names"])

    def shared(bucket: pd.DataFrame) -> pd.DataFrame:
        parts = [from_steps(p) for p in bucket["names"]]
        ranked = np.sort(np.concatenate(parts))
        plain = ranked & ~np.uint64(1)
        repeated = np.unique(np.concatenate([plain[1:][plain[1:] == plain[:-1]], plain[plain != ranked]]))
        plain = [p & ~np.uint64(1) for p in parts]
        return pd.DataFrame({"block": bucket["block"], "names": [steps(p[listed(p, repeated)]) for p in plain]})

    sent = rows.groupBy("block").applyInPandas(names, "bucket int, block long, names binary")
    return sent.groupBy("bucket").applyInPandas(shared, "block long, names binary").where("length(names) > 0")


def listed(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted list."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class Places:
    """Where a block of texts holds shared pieces.

    ``text``, ``start`` and ``n`` say where the strings around each place start.
    Places with the same piece and surroundings make one claim; claims are
    sorted, so every pass over the block numbers them alike.
    """

    def __init__(self, block: pd.DataFrame, hits: pd.DataFrame):
        texts = Texts(block["text"])
        text, place = texts.samples()
        names = piece_names(texts, text, place)
        on = listed(names, np.sort(np.concatenate([names[:0], *map(from_steps, hits["names"])])))
        text, place, names = text[on], place[on], names[on]
        low = np.maximum(0, place - PERIOD + 1)
        high = np.minimum(texts.sizes[text], place + LENGTH)
        first = texts.first[text]
        # The first LENGTH bytes and the last 24 hold everything between low and high.
        content = texts.hashes(first + low, LENGTH) * STEP + texts.hashes(first + high - 24, 24)
        content = mixed(content + (high - low).astype(np.uint64))
        self.doc_ids = block["doc_id"].to_numpy("int64")
        self.doc_id, self.text, self.first_byte = self.doc_ids[text], text, texts.first
        self.start, self.n = low, high - low - LENGTH + 1
        self.order, self.first = ties(names, content)
        self.pieces, self.contents = names[self.order][self.first], content[self.order][self.first]

    def runs(self, on: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strings around the chosen places, as one ``run_list`` for each text that has any.

        Places are in order, and so are the ends of their strings; strings of different texts never touch.
        """
        text, start, n = self.text[on], self.start[on], self.n[on]
        place = self.first_byte[text] + start
        first = np.flatnonzero(np.concatenate([[True], place[1:] > (place + n)[:-1]])) if len(text) else text
        last = np.append(first[1:], len(text))[:len(first)] - 1
        runs = (start[first] << 32) + start[last] + n[last] - start[first]
        text, own = np.unique(text[first], return_index=True)
        return self.doc_ids[text], np.split(runs, own[1:]) if len(text) else []


def ties(pieces: np.ndarray, contents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by piece and surroundings, and where each group of equal ones begins in it."""
    order = np.lexsort((contents, pieces))
    pieces, contents = pieces[order], contents[order]
    changes = (pieces[1:] != pieces[:-1]) | (contents[1:] != contents[:-1])
    return order, np.flatnonzero(np.concatenate([[True], changes])) if len(order) else order


def settle(bucket: pd.DataFrame) -> pd.DataFrame:
    """The first document of every claim, and whether its piece has other surroundings elsewhere."""
    claims = np.concatenate([from_steps(p) for p in bucket["pieces"]]), np.frombuffer(b"".join(bucket["contents"]), dtype=np.uint64)
    owners = np.concatenate([restored(p, np.int64) for p in bucket["owners"]])
    order, first = ties(*claims)
    same = np.diff(claims[0][order][first]) == 0
    varied = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    sizes = np.diff(first, append=len(order))
    answers = np.empty(len(order), dtype=np.int64), np.empty(len(order), dtype=bool)
    answers[0][order] = np.repeat(np.minimum.reduceat(owners[order], first), sizes)
    answers[1][order] = np.repeat(varied, sizes)
    edges = np.cumsum([len(p) // 8 for p in bucket["owners"]])[:-1]
    return pd.DataFrame({"block": bucket["block"], "bucket": bucket["bucket"],
                         "owners": [squeezed(a) for a in np.split(answers[0], edges)],
                         "varied": [a.tobytes() for a in np.split(answers[1], edges)]})


def placed_repeats(rows: DataFrame, hits: DataFrame, buckets: int, work: WorkFolder) -> DataFrame:
    """(doc_id, runs, settled): strings around shared pieces that may start in an earlier document.

    Those that are settled do.  ``runs`` is a ``run_list``.  A block sends each claim once, with its first
    document, and finds the places again when the answers are there, so no row
    per place is ever shuffled.
    """
    def claim(block: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(hits):
            found = Places(block, hits)
            if len(found.first):
                owners = np.minimum.reduceat(found.doc_id[found.order], found.first)
                edges = bucket_edges(found.pieces, buckets)
                parts = zip(*[np.split(a, edges) for a in (found.pieces, found.contents, owners)])
                out = [(block["block"].iloc[0], i, steps(pieces), contents.tobytes(), squeezed(first))
                       for i, (pieces, contents, first) in enumerate(parts) if len(pieces)]
        return pd.DataFrame(out, columns=["block", "bucket", "pieces", "contents", "owners"])

    def place(block: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(given):
            return pd.DataFrame({"doc_id": [], "runs": [], "settled": []}, dtype=object)
        answers = given[given["names"].isna()].sort_values("bucket")
        found = Places(block, given[given["names"].notna()])
        which = np.empty(len(found.order), dtype=np.int64)
        which[found.order] = np.repeat(np.arange(len(found.first)), np.diff(found.first, append=len(found.order)))
        owners = np.concatenate([found.doc_id[:0], *[restored(a, np.int64) for a in answers["owners"]]])
        settled = owners[which] < found.doc_id
        # Claims are settled by their first document, which alone may repeat strings with other surroundings.
        open_ = ~settled & np.frombuffer(b"".join(answers["varied"]), dtype=bool)[which]
        parts = [(found.runs(on), kind) for on, kind in ((settled, True), (open_, False))]
        return pd.concat([pd.DataFrame({"doc_id": doc_id, "runs": pd.Series(runs, dtype=object), "settled": kind})
                          for (doc_id, runs), kind in parts])

    blocks = rows.groupBy("block")
    claims = blocks.cogroup(hits.groupBy("block")).applyInPandas(
        claim, "block long, bucket int, pieces binary, contents binary, owners binary")
    answers = work.write(claims.groupBy("bucket").applyInPandas(
        settle, "block long, bucket int, owners binary, varied binary"), "answers")
    given = hits.unionByName(answers, allowMissingColumns=True)
    placed = work.write(blocks.cogroup(given.groupBy("block")).applyInPandas(
        place, "doc_id long, runs array<long>, settled boolean"), "placed")
    work.drop("answers")
    return placed


def single_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every string that starts in the runs of each text."""
    for batch in filter(len, batches):
        texts = Texts(batch["text"])
        starts = [np.flatnonzero(covered(runs, size - LENGTH + 1, 1)) for runs, size in zip(batch["runs"], texts.sizes)]
        text, place = np.repeat(np.arange(len(starts)), [len(s) for s in starts]), np.concatenate(starts)
        yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[text],
                            "string": signed(texts.hashes(texts.first[text] + place, LENGTH)), "start": place})


def repeated_strings(docs: DataFrame, work: WorkFolder) -> DataFrame:
    """(doc_id, runs): where strings start that also start in a document with a smaller id.

    ``docs`` has doc_id (long, not null) and text.  ``runs`` is a ``run_list``;
    documents without any are left out.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(work.spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(least, size // BLOCK)
    rows = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    hits = work.write(shared_pieces(rows, max(least, blocks // BUCKET)), "hits")
    placed = placed_repeats(rows, hits, max(least, blocks // CLAIM_BUCKET), work)
    work.drop("hits")
    joined = F.flatten(F.collect_list("runs")).alias("runs")  # rows that repeat an id have runs each
    open_ = placed.where("not settled").groupBy("doc_id").agg(joined)
    strings = work.write(docs.join(open_, "doc_id").select("doc_id", "text", "runs").mapInPandas(
        single_strings, "doc_id long, string long, start int"), "strings")
    first = work.write(strings.groupBy("string").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                       .where("owner < last").select("string", "owner"), "first")
    single = strings.join(first, "string").where("owner < doc_id").select("doc_id", "start", F.lit(1).alias("n"))
    out = work.write(placed.where("settled").select("doc_id", "runs").union(single.groupBy("doc_id").agg(run_list()))
                     .groupBy("doc_id").agg(joined), "runs")
    work.drop("placed", "strings", "first")
    return out


def cut_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte in a string of 50 bytes that also starts in a document with a smaller id.

    ``docs`` has doc_id and text, taken as UTF-8.  Strings never cross documents
    and are judged on the given texts, not on what is left of them.  Returns
    doc_id, n_bytes, n_removed, n_spans (unbroken removed runs) and kept (the
    remaining bytes, which may split a character).  A null text is empty.  Rows
    without a doc_id are returned whole and count as no one's source; rows that
    repeat an id are one document and expected to repeat its text.
    """
    work = WorkFolder(docs.sparkSession, "suffixes")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_strings(rows.where("doc_id is not null"), work)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["runs"]):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                gone = covered(found, len(data), LENGTH)
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)

    return rows.join(runs, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after cutting repeated strings, as counts and a digest."""
    return cut_repeated_bytes(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
