"""Each operator against a plain version on small invented rows, with nulls, blanks, repeats, ties and clashing names."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordbond.llm import (decontamination, mixing, near_dedup, passage_dedup, quality, sharding,
                          suffix_dedup, vector_search)
from wordbond.session import WorkFolder

SCHEMA = "doc_id long, text string, lang string, source string, copies int, kept string, document string, shard int"


def _texts():
    """Invented word salad: copies, near copies, shared passages, a long text and odd ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(300)]
    salad = lambda n: [rng.choice(words) for _ in range(n)]
    base, shared = salad(120), salad(30)
    near = base[:60] + ["changed"] + base[61:]
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(base).upper()]
    texts += [" ".join(salad(20) + shared + salad(20)) for _ in range(6)]
    texts += [" ".join(salad(60)) for _ in range(6)]
    texts += [None, "", "  \n ", "one", "one", "two words", "Ünïcode — text ✓ " * 8, " ".join(salad(6000)), "x" * 70, "x" * 70]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "en" if i % 3 else None, ["a", "b", None, "a", "a"][i % 5], 9, "k", "d", 4) for i, t in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """Repeated rows and rows without an id."""
    return spark.createDataFrame(rows + rows[:3] + [(None, *rows[0][1:]), (None, None, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _cut(rows, length, items, join):
    first = {}
    for i, text, *_ in rows:
        parts = items(text or "")
        for j in range(len(parts) - length + 1):
            first.setdefault(tuple(parts[j:j + length]), i)
    out = {}
    for i, text, *_ in rows:
        parts = items(text or "")
        gone = [False] * len(parts)
        for j in range(len(parts) - length + 1):
            if first[tuple(parts[j:j + length])] < i:
                gone[j:j + length] = [True] * length
        out[i] = (len(parts), sum(gone), join([p for p, g in zip(parts, gone) if not g]))
    return out


def test_passages_and_strings_are_cut_like_the_plain_version(docs, odd, nothing, rows):
    words = {r.doc_id: (r.n_words, r.n_removed, r.kept.encode()) for r in passage_dedup.cut_repeated_words(docs).collect()}
    assert words == _cut(rows, 13, lambda t: t.encode().split(), b" ".join)
    data = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffix_dedup.cut_repeated_bytes(docs).collect()}
    assert data == _cut(rows, 50, lambda t: list(t.encode()), bytes)
    for cut in (passage_dedup.cut_repeated_words, suffix_dedup.cut_repeated_bytes):
        assert cut(odd).count() == len(rows) + 5
        assert cut(nothing).count() == 0


def _groups(rows):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        sets[i] = {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(docs, odd, nothing, rows):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == _groups(rows)
    repeated = near_dedup.near_duplicates(odd)
    assert repeated.count() == len(rows) + 5
    assert repeated.where("doc_id is null and kept").count() == 2
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_original_links_hundreds_of_copies(spark):
    """Copies that are edited on their own resemble the original alone."""
    rng = random.Random(4)
    base = [f"word{i}" for i in range(200)]
    texts = [" ".join(base)]
    for i in range(600):  # made-up edits, each of which changes five shingles
        edited = list(base)
        for place in rng.sample(range(5, 195, 5), 5):
            edited[place] = f"edit{i}x{place}"
        texts.append(" ".join(edited))
    table = spark.createDataFrame([((i * 7919) % 100_003, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert near_dedup.near_duplicates(table).where("kept").count() == 1


def test_shards_have_equal_rows_and_keep_columns(docs, odd, nothing, rows):
    for table, n in ((docs, len(rows)), (odd, len(rows) + 5)):
        dealt = sharding.interleave(table, shards=4)
        assert sorted(dealt.columns) == sorted([*table.columns, "slot"])
        sizes = Counter(r.shard for r in dealt.collect())
        assert sum(sizes.values()) == n and max(sizes.values()) - min(sizes.values()) <= 1
        slots = dealt.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect()
        assert all(r.s == list(range(len(r.s))) for r in slots)
    assert sharding.interleave(nothing).count() == 0


def test_mixture_meets_targets(spark, odd, nothing):
    table = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 6, "a").when(F.col("id") % 10 < 8, "b").alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 17).cast("int")).alias("text"))
    mixed = mixing.mix(mixing.measured(table), WorkFolder(spark, "mixture-test"))
    sums = mixed.groupBy("source_key", "no_source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    found = {None if r.no_source else r.source_key: r for r in sums.collect()}
    total = sum(r.size for r in found.values())
    # b and the null source: weight 2 and 1; b stops at three times its words only if its share is above.
    shares = {"a": total * 5 / 8, "b": total * 2 / 8, None: total / 8}
    assert all(r.target == pytest.approx(shares[k]) and r.taken == pytest.approx(r.target, rel=0.01) for k, r in found.items())
    assert mixed.where("copies > 3").count() == 0
    for small in (odd, nothing):
        assert mixing.mix(mixing.measured(small), WorkFolder(spark, "mixture-test")).count() == small.count()


def test_edit_distance_and_items(spark, docs, nothing, rows):
    rng = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (9, 20))
        costs = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(costs[j] + 1, row[-1] + 1, costs[j - 1] + (x != y)))
            costs = row
        match = decontamination.edit_match(a, b, len(a))
        assert (match[0] if match else len(a)) == min(costs)
    item = rows[10][1][40:200]
    edited = item[:50] + "#" + item[52:]
    items = spark.createDataFrame([(1, item), (2, edited.upper()), (3, None), (4, " "), (5, "z" * 100)], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_items(docs, items).collect()}
    assert found == {(10, 1): 0, (10, 2): 2}
    assert decontamination.find_items(nothing, items).count() == 0
    assert decontamination.find_items(docs, items.limit(0)).count() == 0


def test_quality_separates_junk_and_keeps_odd_rows(spark, odd, nothing):
    rng = random.Random(5)
    # Made-up clean text, and made-up junk that a marker word gives away.
    clean = [" ".join(rng.choice(["river", "stone", "quiet", "morning", "water", "under"]) for _ in range(40)) for _ in range(300)]
    rows = [(i, t + (" zzkwq vvkzq" if i % 3 == 0 else ""), "en") for i, t in enumerate(clean)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    kept = {r.id for r in quality.classify(table, labels).where("kept").select(F.col("document.doc_id").alias("id")).collect()}
    assert not kept & set(range(0, 300, 3)) and len(kept) >= 198
    assert quality.classify(odd, labels.limit(0)).where("kept").count() == odd.count()
    assert quality.classify(nothing, labels).count() == 0


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)).round(3)
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [None] * 8), (903, [float("nan")] * 8), (904, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.neighbours(table, F.col("vec_id") % 50 == 0).collect()
    near = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {(i, j) for i in range(0, 400, 50)
                for j in sorted((j for j in range(400) if j != i), key=lambda j: (-round(float(near[i] @ near[j]), 12), j))[:5]}
    got = {(r.query_id, r.vec_id) for r in found}
    assert len(got) == 40 and len(got & expected) >= 36
    assert vector_search.neighbours(table.limit(0), F.lit(True)).count() == 0


def test_equally_near_vectors_go_by_id():
    rows = np.outer(np.r_[np.arange(1, 40), 1], [0.3, 0.4, 0.5])
    rows[3] = [1, 0, 0]
    _, found, _ = vector_search.best_pairs(rows[:1], rows, 6)
    assert found.tolist() == [0, 1, 2, 4, 5, 6]


def test_leaked_text_without_an_id_is_dropped(spark, scratch):
    item = "an invented benchmark question that is long enough to be recognised wherever it is copied to, word for word"
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"x {item} y"), (None, "clean"), (1, item), (2, None)], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_text(spark, docs, scratch)
    assert {(r.doc_id, r.text) for r in left.collect()} == {(None, "clean"), (2, None)}


def test_copies_are_dealt_apart(spark):
    table = spark.createDataFrame([(i, f"text {i}", "web" if i % 3 else None) for i in range(300) for _ in range(3)],
                                  "doc_id long, text string, source string")
    dealt = sharding.interleave(table, shards=4, part_copies=True).collect()
    places = {}
    for row in dealt:
        places.setdefault(row.doc_id, []).append(row.shard)
    assert all(len(p) == 3 for p in places.values())
    # By chance, three copies share one of four shards in 1 of 16 cases.
    assert sum(len(set(p)) == 1 for p in places.values()) < 50
    assert sorted((r.shard, r.slot) for r in dealt) == [(s, i) for s in range(4) for i in range(225)]


def test_long_copy_is_placed_as_one_run(spark):
    shared = "".join(random.Random(3).choices("abcdefgh ", k=5000))
    docs = spark.createDataFrame([(1, shared, 0), (2, "before " + shared, 1), (2, "before " + shared, 1)],
                                 "doc_id long, text string, block long")
    work = WorkFolder(spark, "placed")
    hits = work.write(suffix_dedup.shared_pieces(docs, 2), "hits")
    placed = suffix_dedup.placed_repeats(docs, hits, 2, work).where("settled").collect()
    assert {(r.doc_id, len(r.runs)) for r in placed} == {(2, 1)}
    (run,) = {r.runs[0] for r in placed}
    assert 7 <= run >> 32 < 7 + suffix_dedup.PERIOD and (run >> 32) + (run & 0xFFFFFFFF) > 5007 - 50 - suffix_dedup.PERIOD
