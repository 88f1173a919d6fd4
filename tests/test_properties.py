"""Properties of the statistics on generated corpora (positive counts)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import lines_df
from wordbond.operators import counts as C
from wordbond.operators import scoring as S
from wordbond.plans import core

WORDS = ["tea", "cup", "Tea", "green", "strong", "wind", "ספר", "בית"]
record = st.tuples(st.sampled_from(WORDS), st.sampled_from(WORDS), st.integers(1950, 1979), st.integers(1, 50))
corpus = st.lists(record, min_size=1, max_size=40)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _lines(rows):
    return [f"{a} {b}\t{y}\t{c}" for a, b, y, c in rows]


@SETTINGS
@given(corpus)
def test_marginals_and_totals(spark, rows):
    recs = core.clean_records(lines_df(spark, _lines(rows)))
    stats = core.pair_statistics(recs).collect()
    assert all(r.c12 <= min(r.c1, r.c2) for r in stats)
    index = C.word_index(C.bigram_counts(recs)).collect()
    for d in {r.decade for r in stats}:
        n = sum(r.c12 for r in stats if r.decade == d)
        assert sum(r.c1 for r in index if r.decade == d) == n
        assert sum(r.c2 for r in index if r.decade == d) == n


@SETTINGS
@given(corpus)
def test_scores(spark, rows):
    stats = core.pair_statistics(core.clean_records(lines_df(spark, _lines(rows))))
    weighted = {(r.decade, r.w1, r.w2): r.pmi for r in core.scores(stats).collect()}
    scored = S.npmi(core.scores(stats, total="corpus"))
    by_decade = {}
    for r in scored.collect():
        by_decade.setdefault(r.decade, set()).add(round(weighted[(r.decade, r.w1, r.w2)] - r.pmi, 9))
        assert -1 - 1e-9 <= r.npmi <= 1 + 1e-9
    assert all(len(v) == 1 for v in by_decade.values())
    rel = core.relative(core.scores(stats)).collect()
    sums = {r.decade: r.pmi_sum for r in S.score_sums(core.scores(stats)).collect()}
    for d, total in sums.items():
        if abs(total) > 1e-6:
            assert math.isclose(sum(r.rel_pmi for r in rel if r.decade == d), 1.0, rel_tol=1e-9)


@SETTINGS
@given(corpus)
def test_splitting_a_count_changes_no_score(spark, rows):
    a, b, y, c = rows[0]
    split = rows[1:] + [(a, b, y, 1)] + ([(a, b, y, c - 1)] if c > 1 else [])
    def key(df):
        return {(r.decade, r.w1, r.w2): round(r.pmi, 9) for r in df.collect()}

    whole = key(core.scores(core.pair_statistics(core.clean_records(lines_df(spark, _lines(rows))))))
    parts = key(core.scores(core.pair_statistics(core.clean_records(lines_df(spark, _lines(split))).repartition(3))))
    assert whole == parts
