"""The collocation classifier is measured only on judged pairs that it never saw."""

from pyspark.sql import functions as F

from wordbond.plans import analysis, classifier


def test_every_scored_pair_is_labelled_by_a_fit_without_it(spark, monkeypatch):
    # Made-up pairs: even ones score high and are collocations; each is judged in two decades.
    rows = [("eng", decade, f"a{i}", f"b{i}", 5, *[float(i % 2 == 0) * 9 + i % 3] * 6, i % 2 == 0)
            for i in range(40) for decade in (1980, 1990)]
    names = ", ".join(f"{name} double" for name in classifier.FEATURES)
    examples = spark.createDataFrame(rows, f"corpus string, decade int, w1 string, w2 string, c12 long, {names}, label boolean")
    fits, fit, apply = [], classifier.fit_classifier, classifier.apply_classifier

    def words(df):
        return {(r.w1, r.w2) for r in df.select("w1", "w2").collect()}

    monkeypatch.setattr(classifier, "fit_classifier", lambda df: fits.append(words(df)) or fit(df))

    def checked_apply(model, df):
        assert not fits[-1] & words(df)
        return apply(model, df)

    monkeypatch.setattr(classifier, "apply_classifier", checked_apply)
    labelled = classifier.held_out_labels(examples)
    assert labelled.count() == len(rows) and len(fits) == classifier.FOLDS
    assert labelled.join(examples, classifier.KEY).where("is_collocation != label").count() == 0
    assert classifier.held_out_labels(examples.limit(0)).count() == 0


def test_evaluation_covers_every_example(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    examples = {r.corpus: (r.n, r.yes) for r in analysis.judged_examples(spark, tables).groupBy("corpus").agg(
        F.count("label").alias("n"), F.count_if("label").alias("yes")).collect()}
    found = classifier.learn_collocation_classifier_eval(spark, tables).collect()
    assert {r.corpus: (r.examples, r.positives) for r in found} == examples
    for r in found:
        assert r.tp + r.fp + r.fn + r.tn == r.examples and r.tp + r.fn == r.positives
        assert r.tp + r.fp < 30 or r.precision >= r.positives / r.examples
