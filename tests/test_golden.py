"""Golden values on a small invented corpus covering decade edges, case, stop words and Hebrew."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_df, rows_by_key
from wordbond.operators import counts as C
from wordbond.operators import records as R
from wordbond.operators import scoring as S
from wordbond.plans import core

H1, H2, H3 = "בית", "ספר", "של"
GOLDEN = [
    "strong tea\t1990\t6\t5\t4", "strong tea\t1999\t4", "strong wind\t1995\t2", "green tea\t1992\t5",
    "tea cup\t1991\t3", "Strong tea\t1993\t1", "The wind\t1994\t20", "3rd cup\t1995\t7",
    "strong tea\t2000\t2", "strong wind\t2004\t1", f"{H1} {H2}\t2005\t4", f"{H3} {H2}\t2009\t1",
]


def records(spark, stop=("the",)):
    recs = core.clean_records(lines_df(spark, GOLDEN))
    if stop:
        recs = R.drop_stop_pairs(recs, spark.createDataFrame([(w,) for w in stop], "word string"))
    return recs


def test_counts_and_marginals(spark):
    stats = core.pair_statistics(records(spark))
    got = rows_by_key(stats, ["decade", "w1", "w2"], ["c12", "c1", "c2"])
    assert got[(1990, "strong", "tea")] == (10, 12, 16)
    assert got[(1990, "Strong", "tea")] == (1, 1, 16)
    assert got[(1990, "tea", "cup")] == (3, 3, 3)
    assert got[(2000, H1, H2)] == (4, 4, 5)
    assert len(got) == 9
    counts = rows_by_key(C.bigram_counts(records(spark)), ["decade", "w1", "w2"], ["n_records"])
    assert counts[(1990, "strong", "tea")] == (2,)


def test_scores_variant_a(spark):
    stats = core.pair_statistics(records(spark))
    rel = core.relative(core.scores(stats))
    got = rows_by_key(rel, ["decade", "w1", "w2"], ["pmi", "rel_pmi"])
    assert got[(1990, "strong", "tea")] == (0.541597, 0.100316)
    assert got[(1990, "tea", "cup")] == (2.397895, 0.444143)
    assert got[(2000, H3, H2)] == (0.788457, 0.18883)
    totals = rows_by_key(C.decade_totals(stats), ["decade"], ["n_weighted", "n_corpus"])
    assert {k: (int(v[0]), v[1]) for k, v in totals.items()} == {(1990,): (33, 21), (2000,): (11, 8)}
    sums = rows_by_key(S.score_sums(core.scores(stats)), ["decade"], ["pmi_sum"])
    assert sums == {(1990,): (5.398931,), (2000,): (4.175481,)}


def test_corpus_pmi_and_npmi(spark):
    scored = S.npmi(core.scores(core.pair_statistics(records(spark)), total="corpus"))
    got = rows_by_key(scored, ["decade", "w1", "w2"], ["pmi", "npmi"])
    assert got[(1990, "strong", "tea")] == (0.089612, 0.120781)
    assert got[(1990, "tea", "cup")] == (1.94591, 1.0)
    assert got[(2000, "strong", "wind")] == (0.980829, 0.471679)


def test_both_thresholds_are_required(spark):
    result = core.collocations(records(spark), 1.0, 0.188)
    got = [(r.decade, r.w1, r.w2, r.position) for r in result.orderBy("position").collect()]
    assert got == [(1990, "tea", "cup", 1), (2000, "strong", "tea", 2), (2000, "strong", "wind", 3)]


def test_variant_b_without_stop_words(spark):
    stats = core.pair_statistics(records(spark, stop=()))
    totals = rows_by_key(C.decade_totals(stats), ["decade"], ["n_weighted", "n_corpus"])
    assert (int(totals[(1990,)][0]), totals[(1990,)][1]) == (53, 41)
    scored = rows_by_key(core.scores(stats), ["decade", "w1", "w2"], ["c2", "pmi"])
    assert scored[(1990, "strong", "wind")] == (22, -0.91251)


def test_variant_c_stop_words_per_language(spark):
    tagged = core.clean_records(
        lines_df(spark, GOLDEN[:-2]).unionByName(lines_df(spark, GOLDEN[-2:], corpus="heb")), keep_cols=["corpus"])
    stops = spark.createDataFrame([("eng", "the"), ("heb", H3)], "lang string, word string")
    kept = R.drop_stop_pairs_by_lang(tagged, stops, "corpus").drop("corpus")
    stats = core.pair_statistics(kept)
    totals = rows_by_key(C.decade_totals(stats), ["decade"], ["n_weighted", "n_corpus"])
    assert (int(totals[(2000,)][0]), totals[(2000,)][1]) == (10, 7)
    got = rows_by_key(core.scores(stats), ["decade", "w1", "w2"], ["pmi"])
    assert got[(2000, H1, H2)] == (0.916291,)
    assert (2000, H3, H2) not in got


def test_word_index(spark):
    index = C.word_index(C.bigram_counts(records(spark))).where(F.col("decade") == 1990)
    got = {r.word: (r.c1, r.c2, [tuple(x) for x in r.starts], [tuple(x) for x in r.ends]) for r in index.collect()}
    assert got["tea"] == (3, 16, [("cup", 3)], [("Strong", 1), ("green", 5), ("strong", 10)])
    assert got["cup"] == (0, 3, [], [("tea", 3)])
    assert got["strong"] == (12, 0, [("tea", 10), ("wind", 2)], [])


def test_negative_sum_flips_shares(spark):
    recs = core.clean_records(lines_df(spark, ["aa xx\t1980\t99", "aa yy\t1980\t1", "bb xx\t1980\t1",
                                               "bb yy\t1980\t99"]))
    rel = rows_by_key(core.relative(core.scores(core.pair_statistics(recs))), ["w1", "w2"], ["pmi", "rel_pmi"])
    assert rel[("aa", "xx")] == (1.376244, -0.373445)
    assert rel[("aa", "yy")] == (-3.218876, 0.873445)
    assert core.collocations(recs, 0.0, 0.0).count() == 0


def test_zero_sum_and_zero_count(spark):
    one = core.clean_records(lines_df(spark, ["aa xx\t1980\t5"]))
    rel = core.relative(core.scores(core.pair_statistics(one))).collect()
    assert rel[0].pmi == 0 and rel[0].rel_pmi is None
    assert core.collocations(one, -1.0, -1.0).count() == 0
    zero = core.clean_records(lines_df(spark, ["aa xx\t1980\t2", "aa yy\t1980\t0"]))
    rel = rows_by_key(core.relative(core.scores(core.pair_statistics(zero))), ["w2"], ["pmi", "rel_pmi"])
    assert rel[("yy",)] == (None, None)
    assert rel[("xx",)] == (0.693147, 1.0)
    assert [r.w2 for r in core.collocations(zero, 0.0, 1.0).collect()] == ["xx"]


def test_counts_beyond_32_bits(spark):
    big = core.clean_records(lines_df(spark, ["aa xx\t1970\t1500000000", "aa yy\t1970\t1"]))
    stats = core.pair_statistics(big)
    assert int(C.decade_totals(stats).first().n_weighted) == 3_000_000_002
    rel = rows_by_key(core.relative(core.scores(stats)), ["w2"], ["pmi", "rel_pmi"])
    assert rel == {("xx",): (0.693147, 0.5), ("yy",): (0.693147, 0.5)}


@pytest.mark.parametrize("min_pmi", [0.0, 0.5, 1.0, 2.0])
def test_raising_a_threshold_never_adds_rows(spark, min_pmi):
    base = core.collocations(records(spark), min_pmi, 0.0).count()
    assert core.collocations(records(spark), min_pmi + 0.5, 0.0).count() <= base
