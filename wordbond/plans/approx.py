"""Cheap estimates: distinct words and pairs, PMI quantiles, and frequent pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators.frequent import frequent_items
from wordbond.operators.joins import spread
from wordbond.plans import core
from wordbond.sources import tables

QUANTILES = [0.01, 0.5, 0.9, 0.99]


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per (corpus, decade): HyperLogLog++ estimates of distinct words and distinct pairs.

    ``rsd`` is the sketch's relative standard deviation; 0.005 keeps the
    estimates well inside 5% of the exact counts.  The sketches merge
    map-side, so nothing but fixed-size registers is shuffled.
    """
    records = core.clean_records(tables.ngram_lines(spark, tables_dir), keep_cols=["corpus"])
    words = records.select("corpus", "decade", F.explode(F.array("w1", "w2")).alias("word")) \
        .groupBy("corpus", "decade").agg(F.approx_count_distinct("word", rsd).cast("double").alias("words"))
    pairs = records.groupBy("corpus", "decade").agg(
        F.approx_count_distinct(F.xxhash64("w1", F.lit("\u0000"), "w2"), rsd).cast("double").alias("pairs"))
    return words.join(pairs, ["corpus", "decade"]).select("corpus", "decade", "words", "pairs")


def approx_pmi_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per decade, scores at ranks 1%, 50%, 90% and 99% (English, stop words removed, weighted total).

    ``percentile_approx`` keeps a bounded summary per decade; its rank error
    is at most 1/accuracy.
    """
    stats = core.pair_statistics(core.run_records(spark, tables_dir, "eng", remove_stop_words=True))
    scored = core.scores(stats).where(F.col("pmi").isNotNull())
    q = scored.groupBy("decade").agg(F.percentile_approx("pmi", QUANTILES, accuracy).alias("_v"))
    return q.select("decade", F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("q"),
                                                     F.col("_v").alias("pmi"))).alias("z")).select(
        "decade", F.col("z.q").alias("q"), F.col("z.pmi").alias("pmi"))


def approx_frequent_pairs(spark: SparkSession, tables_dir: str, share: float = 0.001,
                          error: float = 0.0001) -> DataFrame:
    """Per (corpus, decade), every pair holding at least ``share`` of the decade's occurrences.

    Summaries in each task name the pairs that may reach the share; only these
    are shuffled and counted.  Their counts are exact, which keeps within any ``error``.
    """
    if error < 0:
        raise ValueError("error must not be negative")
    records = core.clean_records(spread(tables.ngram_lines(spark, tables_dir)), keep_cols=["corpus"])
    return frequent_items(records, ["corpus", "decade"], ["w1", "w2"], "occurrences", share).withColumnRenamed("weight", "est_c12")
