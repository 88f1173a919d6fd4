"""Analyses checked against brute force on the small tables, and the classifier on held-out rows."""

import random

from pyspark.sql import functions as F

from wordbond.plans import analysis, classifier
from wordbond.plans.analysis import MIN_PMI_GRID, REL_MIN_GRID, default_run_tables


def test_threshold_sweep_counts_each_cell(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    rel = [r for r in default_run_tables(spark, sf)[2].collect() if r.pmi is not None]
    got = {(r.decade, r.min_pmi, r.rel_min_pmi): r.passing for r in analysis.threshold_sweep(spark, sf).collect()}
    decades = {r.decade for r in rel}
    assert len(got) == 44 * len(decades)
    for d in decades:
        for m in MIN_PMI_GRID:
            for q in REL_MIN_GRID:
                brute = sum(1 for r in rel if r.decade == d and r.pmi >= m and r.rel_pmi is not None and r.rel_pmi >= q)
                assert got[(d, m, q)] == brute


def test_learned_threshold_is_the_best_candidate(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    examples = analysis.scored_examples(spark, sf).collect()
    for row in analysis.learn_pmi_threshold(spark, sf).collect():
        ex = [e for e in examples if e.corpus == row.corpus]
        positives = sum(1 for e in ex if e.label)

        def f1(t):
            tp = sum(1 for e in ex if e.label and e.pmi is not None and e.pmi >= t)
            fp = sum(1 for e in ex if not e.label and e.pmi is not None and e.pmi >= t)
            return 2 * tp / (2 * tp + fp + (positives - tp)) if tp + fp + positives else 0.0

        best = max((f1(t), t) for t in {e.pmi for e in ex if e.pmi is not None})
        assert abs(row.f1 - best[0]) < 1e-12 and row.min_pmi == best[1]
        assert row.examples == len(ex)


def test_classifier_held_out_accuracy(spark):
    # Invented pairs: collocations have high scores and shares, others low ones, with overlap noise.
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        label = rnd.random() < 0.4
        pmi = rnd.gauss(9.0 if label else 4.0, 1.5)
        rows.append((float(rnd.uniform(0, 5)), float(rnd.uniform(0, 6)), float(rnd.uniform(0, 6)), pmi,
                     pmi / 12.0, pmi / 1e4, label, i))
    df = spark.createDataFrame(rows, "log_c12 double, log_c1 double, log_c2 double, pmi double, npmi double, "
                                     "rel_pmi double, label boolean, id int")
    train, test = df.where(F.col("id") % 5 != 0), df.where(F.col("id") % 5 == 0)
    model = classifier.fit_classifier(train)
    pred = model.transform(test).select((F.col("prediction") == F.col("label").cast("double")).alias("ok"))
    accuracy = pred.where("ok").count() / pred.count()
    assert accuracy > 0.9


def test_stop_word_impact_matches_two_runs(spark, data_dir):
    from wordbond.plans.core import collocations, pair_statistics, run_records

    sf = f"{data_dir}/sf0.001"
    got = {r.decade: r for r in analysis.stop_word_impact(spark, sf).collect()}
    for removed, suffix in ((False, "all"), (True, "without_stop")):
        records = run_records(spark, sf, "eng", removed)
        per = {}
        for r in records.groupBy("decade").count().collect():
            per.setdefault(r.decade, {})["records"] = r["count"]
        for r in pair_statistics(records).groupBy("decade").count().collect():
            per[r.decade]["pairs"] = r["count"]
        for r in collocations(records, 15.0, 0.0).groupBy("decade").count().collect():
            per[r.decade]["passing"] = r["count"]
        for d, v in per.items():
            assert got[d][f"records_{suffix}"] == v["records"]
            assert got[d][f"pairs_{suffix}"] == v["pairs"]
            assert got[d][f"passing_{suffix}"] == v.get("passing", 0)
