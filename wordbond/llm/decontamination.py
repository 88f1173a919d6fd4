"""Benchmark decontamination: find test items in documents, with up to a budget of edits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.sources.tables import documents, table_path

# Edits allowed, as a share of the item's length.
EDIT_RATE = 0.05
# Characters of test items that one search carries; more items take further passes over the documents.
BLOCK_CHARS = 4_000_000


def plain(text: str) -> str:
    """Text in lower case with every run of white space as one space."""
    return " ".join(text.lower().split())


def edit_match(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """The least edit distance of ``pattern`` to any part of ``text``, and where the part ends.

    Myers' bit-parallel algorithm: one big integer holds a whole column of
    the distance table as steps of +1 and -1.  None if every part is more than
    ``most`` edits away.
    """
    size = len(pattern)
    last, full = 1 << (size - 1), (1 << size) - 1
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    up, down, distance, best = full, 0, size, None
    for end, char in enumerate(text, 1):
        match = places.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | (~(diagonal | up) & full), up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (~((match | down) | right_up) & full), right_up & (match | down)
        if distance <= most and (best is None or distance < best[0]):
            best = (distance, end)
    return best


def pieces(item: str, rate: float) -> list[tuple[str, int]]:
    """Cut an item into one piece more than its edit budget: one of them survives any allowed edits."""
    n = int(len(item) * rate) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(item[a:b], a) for a, b in zip(cuts, cuts[1:])]


class ItemFinder:
    """Finds a block of test items in texts."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items, self.rate = items, rate
        at: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            for piece, offset in pieces(item, rate):
                at.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in at.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def __call__(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item number, distance, start, end) of each item's best match in normalized ``text``."""
        best: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        for end, (size, owners) in self.automaton.iter(text):
            for number, offset in owners:
                if number in best and not best[number][0]:
                    continue
                item = self.items[number][1]
                budget = int(len(item) * self.rate)
                start = end + 1 - size - offset
                if text.startswith(item, max(0, start)):
                    best[number] = (0, max(0, start), max(0, start) + len(item))
                    continue
                if tried.get(number) == start:  # the piece before pointed to the same place
                    continue
                tried[number] = start
                low = max(0, start - budget)
                match = edit_match(item, text[low:start + len(item) + budget], budget)
                if match and (number not in best or match[0] < best[number][0]):
                    stop = low + match[1]
                    best[number] = (match[0], max(low, stop - len(item)), stop)
        for number, (distance, start, stop) in best.items():
            yield number, distance, start, stop


def find_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               rate: float = EDIT_RATE) -> DataFrame:
    """Every (document, test item) pair where the document holds the item, up to ``rate`` edits per character.

    Case and white space do not count.  Items are cut into one piece more than
    their edit budget; a document that holds the item within the budget holds
    one piece unchanged, which an automaton finds, and Myers' algorithm checks
    the text around it.  Benchmarks of any size are searched block by block.

    Returns key, item_id, distance, and where the match starts and ends in the
    normalized text (the start is exact for unedited matches).  Null or blank
    items and texts match nothing; repeated items and rows are all reported.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_CHARS))
    key_type, item_type = docs.schema[key].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"`{key}` {key_type}, item_id {item_type}, distance int, starts int, ends int"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def search(block: int) -> DataFrame:
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = [(i, p) for i, t in mine if (p := plain(t))]
        shared = spark.sparkContext.broadcast((known, rate))

        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(*shared.value) if shared.value[0] else None
            for batch in batches:
                out = [(doc, finder.items[number][0], distance, start, end)
                       for doc, body in zip(batch["key"], batch["text"]) if finder and body
                       for number, distance, start, end in finder(plain(body))]
                yield pd.DataFrame(out, columns=[key, "item_id", "distance", "starts", "ends"])

        return rows.mapInPandas(found, schema)

    return reduce(DataFrame.unionByName, [search(block) for block in range(blocks)])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and its edit distance."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_items(documents(spark, tables_dir), benchmark)
