"""Shard files and concordances of scanned books against plain loops.  Pages are invented."""

import re
from collections import Counter

from wordbond.plans import books, core
from wordbond.sources import tables
from wordbond.sources.sequence_files import read_sequence_file

TOKEN = re.compile(r"[^\W_]+|[^ \t\n\r\f\v]")
PAGES = [
    (1, 10, 1, 1994, "eng", "The strong tea,\nstrong tea and more strong tea"),
    (2, 10, 1, 1994, "eng", "The strong tea, scanned again"),
    (3, 10, 2, 1994, "eng", "strong tea"),
    (4, 11, 1, 1999, "eng", "tea strong tea strong tea"),
    (5, 12, 1, 2001, "eng", "strong tea of another decade"),
    (6, 13, 1, 1995, "heb", "strong tea in the other corpus"),
    (7, 14, 1, None, "eng", "strong tea without a year"),
    (8, 15, 1, 1990, "eng", None), (9, 16, 1, 1990, "eng", ""), (10, 17, 1, 1990, "eng", "tea"),
]


def _pages(spark, folder):
    spark.createDataFrame(PAGES, tables.SCANNED_PAGES).write.parquet(f"{folder}/scanned_pages.parquet")
    kept = [p for p in PAGES if p[0] != 2 and p[3] is not None and p[5] is not None]
    return [(*p[:5], TOKEN.findall(p[5])) for p in kept]


def test_concordance(spark, scratch):
    pages = _pages(spark, scratch)
    found = spark.createDataFrame([("eng", 1990, "strong", "tea", 9.5), ("eng", 1990, "tea", "strong", 1.5),
                                   ("heb", 1990, "the", "other", 2.5), ("eng", 2000, "Strong", "tea", 3.0)],
                                  "corpus string, decade int, w1 string, w2 string, pmi double")
    scores = {tuple(r)[:4]: r.pmi for r in found.collect()}
    expected = set()
    for page, volume, _, year, lang, t in pages:
        for i in range(len(t) - 1):
            key = (lang, year - year % 10, t[i], t[i + 1])
            if key in scores:
                expected.add((page, i + 1, volume, key[1], t[i], t[i + 1], scores[key],
                              " ".join(t[max(0, i - 3):i]), " ".join(t[i + 2:i + 5])))
    got = [tuple(r) for r in books.concordance(books.dated_pages(spark, scratch), found, 3).collect()]
    assert len(expected) > 8 and len(got) == len(expected) and set(got) == expected


def test_shard_files_read_as_a_corpus(spark, scratch):
    pages = _pages(spark, scratch)
    counts = books.books_to_ngram_shards(spark, scratch, f"{scratch}/shards")
    matches, on_pages, volumes = Counter(), {}, {}
    for page, volume, _, year, lang, t in pages:
        for pair in zip(t, t[1:]):
            key = (lang, " ".join(pair), year)
            matches[key] += 1
            on_pages.setdefault(key, set()).add(page)
            volumes.setdefault(key, set()).add(volume)
    expected = {(*k, n, len(on_pages[k]), len(volumes[k])) for k, n in matches.items()}
    assert {tuple(r) for r in counts.collect()} == expected
    for lang in ("eng", "heb"):
        lines = read_sequence_file(spark, f"{scratch}/shards/{lang}")
        assert sorted(r.value for r in lines.collect()) == sorted("\t".join(map(str, r[1:])) for r in expected if r[0] == lang)
        found = Counter()
        for r in core.clean_records(lines).collect():
            found[r.decade, r.w1, r.w2] += r.occurrences
        own = Counter()
        for (other, ngram, year), n in matches.items():
            w1, w2 = ngram.split(" ")
            if other == lang and w1[0].isalpha() and w2[0].isalpha():
                own[year - year % 10, w1, w2] += n
        assert found == own
