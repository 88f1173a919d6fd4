"""Approximate statistics stay within their stated bounds of the exact values."""

from pyspark.sql import functions as F

from wordbond.operators import counts as C
from wordbond.plans import approx, core
from wordbond.sources import tables


def _records(spark, sf):
    return core.clean_records(tables.ngram_lines(spark, sf), keep_cols=["corpus"])


def test_distinct_words_within_five_percent(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    recs = _records(spark, sf)
    words = recs.select("corpus", "decade", F.explode(F.array("w1", "w2")).alias("w")).distinct() \
        .groupBy("corpus", "decade").count().collect()
    pairs = recs.select("corpus", "decade", "w1", "w2").distinct().groupBy("corpus", "decade").count().collect()
    exact_w = {(r.corpus, r.decade): r["count"] for r in words}
    exact_p = {(r.corpus, r.decade): r["count"] for r in pairs}
    got = approx.approx_distinct_words(spark, sf).collect()
    assert {(r.corpus, r.decade) for r in got} == set(exact_w)
    for r in got:
        assert abs(r.words - exact_w[(r.corpus, r.decade)]) <= 0.05 * exact_w[(r.corpus, r.decade)]
        assert abs(r.pairs - exact_p[(r.corpus, r.decade)]) <= 0.05 * exact_p[(r.corpus, r.decade)]


def test_pmi_quantiles_are_close_in_rank(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    stats = core.pair_statistics(core.run_records(spark, sf, "eng", remove_stop_words=True))
    scores = {}
    for r in core.scores(stats).where(F.col("pmi").isNotNull()).select("decade", "pmi").collect():
        scores.setdefault(r.decade, []).append(r.pmi)
    for r in approx.approx_pmi_quantiles(spark, sf).collect():
        values = scores[r.decade]
        at_or_below = sum(1 for v in values if v <= r.pmi) / len(values)
        below = sum(1 for v in values if v < r.pmi) / len(values)
        assert r.pmi in values
        assert at_or_below >= r.q - 0.01 and below <= r.q + 0.01


def test_frequent_pairs_bounds(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    share, error = 0.001, 0.0001
    counts = C.bigram_counts(_records(spark, sf), ["corpus"]).collect()
    n = {}
    for r in counts:
        n[(r.corpus, r.decade)] = n.get((r.corpus, r.decade), 0) + r.c12
    got = {(r.corpus, r.decade, r.w1, r.w2): r.est_c12 for r in approx.approx_frequent_pairs(spark, sf).collect()}
    for r in counts:
        key, total = (r.corpus, r.decade, r.w1, r.w2), n[(r.corpus, r.decade)]
        if r.c12 >= share * total:
            assert key in got
        if r.c12 < (share - error) * total:
            assert key not in got
        if key in got:
            assert r.c12 <= got[key] <= r.c12 + error * total
