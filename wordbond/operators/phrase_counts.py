"""Count every phrase of a corpus, packed: one row holds many phrases, so a rare phrase costs a few bytes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.text import tokens
from wordbond.session import WorkFolder

# Bytes of text whose phrases are counted together.
PART_BYTES = 6_000_000
# An array, because products of arrays wrap at 64 bits without a warning.
STEP = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)
SPACE = ord(" ")
LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
# Items of a small table that tells most phrases nobody asks for.
SIEVE = 1 << 22
# Phrases of one part and one bucket as sorted hashes, and how often each occurs.
PACKED = "part int, bucket int, items binary, n binary"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# A random value per byte, and none for a space.
BYTES = np.where(np.arange(256) == SPACE, np.uint64(0), mixed(np.arange(1, 257, dtype=np.uint64)))


def planes(values: np.ndarray) -> bytes:
    """Numbers of eight bytes, all first bytes first: the high ones are mostly zero and compress to little."""
    rows, out = values.view(np.uint8).reshape(-1, 8), np.empty((8, len(values)), dtype=np.uint8)
    for i in range(8):
        out[i] = rows[:, i]
    return out.tobytes()


def packed(items: np.ndarray, n: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted hashes, as the steps from one to the next, and their counts."""
    return planes(np.diff(items, prepend=np.zeros(1, dtype=np.uint64))), planes(n.astype(np.int64))


def unpacked(data: bytes) -> np.ndarray:
    rows = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    out = np.empty((rows.shape[1], 8), dtype=np.uint8)
    for i in range(8):
        out[:, i] = rows[i]
    return out.view(np.int64).ravel()


def hashes_of(items: bytes) -> np.ndarray:
    return np.cumsum(unpacked(items).view(np.uint64), dtype=np.uint64)


class Words:
    """The tokens of many texts in a row, with an empty one after each text.

    ``texts`` has lang and words, a text's tokens with a space between them.
    """

    def __init__(self, texts: pd.DataFrame):
        texts_bytes = [text.encode() + b"  " for text in texts["words"]]
        self.data = b"".join(texts_bytes)
        data = np.frombuffer(self.data, dtype=np.uint8)
        self.stops = np.flatnonzero(data == SPACE)
        self.starts = np.concatenate([[0], self.stops[:-1] + 1])
        self.ends = np.searchsorted(self.stops, np.cumsum([len(t) for t in texts_bytes]))
        first, second = data[self.starts], data[np.minimum(self.starts + 1, len(data) - 1)]
        # In UTF-8, alef to tav are the byte D7 and one from 90 to AA.
        self.usable = LETTER[first] | ((first == 0xD7) & (second >= 0x90) & (second <= 0xAA))
        # A space adds nothing to its word's hash.
        reach = self.stops - self.starts + 1
        powers = np.cumprod(np.repeat(STEP, reach.max()))
        place = np.arange(len(data)) - np.repeat(self.starts, reach)
        words = mixed(np.add.reduceat(BYTES[data] * powers[place], self.starts))
        # Equal words of two languages differ.
        lang = pd.util.hash_array(texts["lang"].to_numpy(object), categorize=True)
        self.hashes = words * STEP + np.repeat(lang, np.diff(self.ends, prepend=0))

    def phrase(self, place: int, length: int) -> str:
        return self.data[self.starts[place]:self.stops[place + length - 1]].decode()

    def langs(self, texts: pd.DataFrame, places: np.ndarray) -> np.ndarray:
        """The language of the text at each place."""
        return texts["lang"].to_numpy(object)[np.searchsorted(self.ends, places, side="right")]

    def phrases(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every length, where phrases of usable words start, and their hashes."""
        places = np.flatnonzero(self.usable)
        total = self.hashes[places]
        for length in range(1, max_words + 1):
            yield length, places, total
            on = self.usable[places + length]  # the last token is empty, so this stays inside
            places, total = places[on], total[on]
            total = total * STEP + self.hashes[places + length]


def phrase_counts(texts: DataFrame, max_words: int, min_count: int, work: WorkFolder) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``max_words`` usable words that occur ``min_count`` times in their language, and the languages' sizes.

    ``texts`` has lang and text, neither null.  Parts of the corpus count their
    phrases by 64-bit hashes; buckets of hashes add them up and ask one part for
    the words of each frequent phrase.  So the texts are read twice, whatever
    the length of the phrases and however often texts repeat.

    Returns (lang, phrase, words, c) and (lang, n), the number of usable words.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(work.spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / PART_BYTES))
    # White space is never part of a token.
    rows = work.write(texts.select("lang", F.array_join(tokens("text"), " ").alias("words"),
                                   F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int").alias("part")), "words")
    def count(group: pd.DataFrame) -> pd.DataFrame:
        found, n = np.unique(np.concatenate([hashes for *_, hashes in Words(group).phrases(max_words)]), return_counts=True)
        # Buckets are equal ranges of hashes.
        bucket = ((found >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)
        held, first = np.unique(bucket, return_index=True)
        return pd.DataFrame([(group["part"].iloc[0], int(b), *packed(items, n)) for b, items, n in zip(
            held, np.split(found, first[1:]), np.split(n, first[1:]))], columns=["part", "bucket", "items", "n"])

    def add_up(bucket: pd.DataFrame) -> pd.DataFrame:
        """The frequent phrases, each in the row of one part that holds it."""
        items = [hashes_of(data) for data in bucket["items"]]
        part = np.repeat(np.arange(len(items)), [len(i) for i in items])
        items, n = np.concatenate(items), np.concatenate([unpacked(data) for data in bucket["n"]])
        order = np.argsort(items)
        items = items[order]
        first = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
        total = np.add.reduceat(n[order], first)
        first, total = first[total >= min_count], total[total >= min_count]
        items, part = items[first], part[order][first]
        return pd.DataFrame([(bucket["part"].iloc[p], bucket["bucket"].iloc[p], *packed(items[part == p], total[part == p]))
                             for p in np.unique(part)], columns=["part", "bucket", "items", "n"])

    def name(group: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        """The words of the wanted phrases.  Phrases without words count the places where others start."""
        if not len(group):
            return pd.DataFrame({"lang": [], "phrase": [], "words": [], "c": []})
        texts = Words(group)
        usable = np.diff(np.cumsum(texts.usable)[texts.ends - 1], prepend=0)
        usable = pd.Series(usable).groupby(group["lang"].to_numpy(object)).sum()
        out = [pd.DataFrame({"lang": usable.index, "phrase": "", "words": 0, "c": usable.to_numpy()})]
        if len(wanted):
            items, n = (np.concatenate(x) for x in ([hashes_of(d) for d in wanted["items"]], [unpacked(d) for d in wanted["n"]]))
            order, sieve = np.argsort(items), np.zeros(SIEVE, dtype=bool)
            items, n = items[order], n[order]
            sieve[items & np.uint64(SIEVE - 1)] = True
            for length, places, hashes in texts.phrases(max_words):
                maybe = np.flatnonzero(sieve[hashes & np.uint64(SIEVE - 1)])
                places, hashes = places[maybe], hashes[maybe]
                at = np.minimum(np.searchsorted(items, hashes), len(items) - 1)
                there = np.flatnonzero(items[at] == hashes)
                at, first = np.unique(at[there], return_index=True)
                places = places[there[first]]
                out.append(pd.DataFrame({"lang": texts.langs(group, places), "phrase": [texts.phrase(p, length) for p in places],
                                         "words": length, "c": n[at]}))
        return pd.concat(out)

    frequent = rows.groupBy("part").applyInPandas(count, PACKED).groupBy("bucket").applyInPandas(add_up, PACKED)
    named = rows.groupBy("part").cogroup(frequent.groupBy("part")).applyInPandas(
        name, "lang string, phrase string, words int, c long")
    named = work.write(named, "phrases")
    work.drop("words")
    return named.where("words > 0"), named.where("words = 0").groupBy("lang").agg(F.sum("c").alias("n"))
