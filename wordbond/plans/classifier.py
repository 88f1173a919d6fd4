"""A collocation classifier learned from human judgements with Spark MLlib.

Features of a pair in its decade: log counts (c12, c1, c2), the weighted PMI,
the normalized PMI and the pair's share of the decade's PMI sum.  A logistic
regression is fitted on the judged pairs (majority labels) and applied to every
scored pair of both corpora.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators import counts as C
from wordbond.operators import scoring as S
from wordbond.operators.joins import checked_broadcast, keep, lookup_join, materialize
from wordbond.plans import core
from wordbond.plans.analysis import agreement, both_corpora_english_stop_records, judged_examples

FEATURES = ["log_c12", "log_c1", "log_c2", "pmi", "npmi", "rel_pmi"]
BY = ["corpus"]
KEY = [*BY, "decade", "w1", "w2"]
# Parts of the judged pairs that are held out in turn.
FOLDS = 5


def pair_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored pair of both corpora with its feature columns (no nulls)."""
    stats = core.pair_statistics(both_corpora_english_stop_records(spark, tables_dir), BY)
    totals = C.decade_totals(stats, BY)
    weighted = core.relative(S.pmi(S.attach_totals(stats, totals, BY, "weighted")), BY)
    corpus_n = totals.select(*BY, "decade", F.col("n_corpus").alias("n_c"))
    with_c = lookup_join(weighted, corpus_n, [*BY, "decade"])
    corpus_pmi = S.pmi_expr(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n_c"))
    feats = S.npmi(with_c.withColumn("_cpmi", corpus_pmi), pmi_col="_cpmi", n_col="n_c")
    return feats.where(F.col("pmi").isNotNull()).select(
        *BY, "decade", "w1", "w2", "c12",
        F.log1p(F.col("c12").cast("double")).alias("log_c12"),
        F.log1p(F.col("c1").cast("double")).alias("log_c1"),
        F.log1p(F.col("c2").cast("double")).alias("log_c2"),
        "pmi", F.coalesce("npmi", F.lit(0.0)).alias("npmi"), F.coalesce("rel_pmi", F.lit(0.0)).alias("rel_pmi"))


def fit_classifier(examples: DataFrame, max_iter: int = 100, reg: float = 0.01):
    """Fit a scaled logistic regression on ``examples`` (FEATURES + boolean ``label``)."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="_y", maxIter=max_iter, regParam=reg),
    ])
    return pipe.fit(examples.withColumn("_y", F.col("label").cast("double")))


def apply_classifier(model, pairs: DataFrame) -> DataFrame:
    scored = model.transform(pairs)
    return scored.select(
        *BY, "decade", "w1", "w2", "c12", "pmi", "npmi", "rel_pmi",
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("is_collocation"))


def learn_collocation_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every scored pair as collocation or not with a classifier trained on judged pairs."""
    pairs = keep(pair_features(spark, tables_dir))
    examples = pairs.join(checked_broadcast(judged_examples(spark, tables_dir)), KEY)
    model = fit_classifier(examples)
    return apply_classifier(model, pairs)


def held_out_labels(examples: DataFrame) -> DataFrame:
    """Label each of ``examples`` (KEY, FEATURES, label) with a classifier that never saw its pair.

    Pairs are dealt to ``FOLDS`` parts by corpus and words, so all decades of a
    pair are held out together; each part is labelled by a fit on the others.
    """
    dealt = examples.withColumn("_fold", F.pmod(F.xxhash64(*BY, "w1", "w2"), F.lit(FOLDS)))
    out = dealt.select(*KEY, F.lit(False).alias("is_collocation")).where(F.lit(False))
    for fold in range(FOLDS):
        others = dealt.where(F.col("_fold") != fold)
        if not others.isEmpty():
            own = apply_classifier(fit_classifier(others), dealt.where(F.col("_fold") == fold))
            out = out.union(own.select(*KEY, "is_collocation"))
    return out


def learn_collocation_classifier_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall per corpus of the classifier on judged pairs that it was not fitted on.

    Judged pairs without a score count as labelled negative.
    """
    judged = materialize(judged_examples(spark, tables_dir), "judged")
    examples = materialize(pair_features(spark, tables_dir).join(checked_broadcast(judged), KEY), "judged-features")
    found = agreement(judged, held_out_labels(examples).where("is_collocation"))
    return found.select("corpus", F.col("judged").alias("examples"), (F.col("tp") + F.col("fn")).alias("positives"),
                        "tp", "fp", "fn", "tn", "precision", "recall")
