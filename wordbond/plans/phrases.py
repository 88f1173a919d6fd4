"""Collocations beyond neighbouring pairs: longer phrases, and words that stand apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.functions.text import VALID_START_PATTERN, decade_of, tokens
from wordbond.operators import counts as C
from wordbond.operators import records as R
from wordbond.operators.joins import lookup_join, materialize, spread
from wordbond.operators.phrase_counts import phrase_counts
from wordbond.plans import core
from wordbond.plans.books import dated_pages
from wordbond.plans.sql_text import CLEAN_STOP, DATED_PAGES, SCORED
from wordbond.session import WorkFolder
from wordbond.sources import tables


def phrase_collocations(spark: SparkSession, tables_dir: str, max_words: int = 5, min_count: int = 5,
                        min_npmi: float = 0.5) -> DataFrame:
    """Phrases of three and more words that hold together however they are cut in two.

    A cut's score is the normalized PMI of its two halves; a phrase has the
    score of its weakest cut.
    """
    texts = spread(tables.documents(spark, tables_dir).where("text is not null and lang is not null").select("lang", "text"))
    phrases, sizes = phrase_counts(texts, max_words, min_count, WorkFolder(spark, "phrases"))
    parts = phrases.select("lang", "phrase", "c")
    cuts = phrases.where("words > 2").withColumn("w", F.split("phrase", " ")).select(
        "lang", "phrase", "words", "c", F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - 1), lambda i: F.struct(
            F.array_join(F.slice("w", F.lit(1), i), " ").alias("a"),
            F.array_join(F.slice("w", i + 1, F.size("w")), " ").alias("b")))).alias("cut")).select("lang", "phrase", "words", "c", "cut.*")
    for half in ("a", "b"):
        cuts = lookup_join(cuts, parts.select("lang", F.col("phrase").alias(half), F.col("c").alias(f"c_{half}")), ["lang", half])
    n = F.log("n")
    scored = lookup_join(cuts, sizes, ["lang"]).withColumn(
        "npmi", F.try_divide(F.log("c") + n - F.log("c_a") - F.log("c_b"), n - F.log("c")))
    return scored.groupBy("lang", "phrase", "words").agg(F.first("c").alias("occurrences"), F.min("npmi").alias("npmi")).where(
        F.col("npmi") >= min_npmi)


def words_at_distance(pages: DataFrame, window: int) -> DataFrame:
    """Every two usable words of a page that stand 1 to ``window`` places apart: decade, w1, w2, distance.

    Places count all tokens.  Unusable ones are dropped before words are paired.
    """
    usable = F.filter(F.transform(tokens("text"), lambda t, i: F.struct(i.alias("place"), t.alias("word"))),
                      lambda t: t["word"].rlike(VALID_START_PATTERN))
    pairs = F.flatten(F.transform("t", lambda a, i: F.transform(
        F.filter(F.slice("t", i + 2, F.lit(window)), lambda b: b["place"] - a["place"] <= window),
        lambda b: F.struct(a["word"].alias("w1"), b["word"].alias("w2"), (b["place"] - a["place"]).alias("distance")))))
    return pages.withColumn("t", usable).select(decade_of("pub_year").alias("decade"), F.explode(pairs).alias("p")).select("decade", "p.*")


def gapped_collocations(spark: SparkSession, tables_dir: str, lang: str = "eng", window: int = 5, remove_stop_words: bool = True,
                        min_count: int = 2, min_pmi: float = 7.0, rel_min_pmi: float = 0.0) -> DataFrame:
    """Words that keep company within ``window`` places in scanned books, with the mean and spread of their distance."""
    records = words_at_distance(dated_pages(spark, tables_dir).where(F.col("lang") == lang), window)
    if remove_stop_words:
        records = R.drop_stop_pairs(records, R.stop_list(core.clean_stop_table(spark, tables_dir), lang))
    pair = ["decade", "w1", "w2"]
    counts = materialize(records.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("c12"), F.avg("distance").alias("mean_distance"), F.stddev_samp("distance").alias("sd_distance")), "distances")
    scored = core.relative(core.scores(materialize(C.attach_marginals(counts), "pair-stats")))
    passing = scored.where((F.col("c12") >= min_count) & (F.col("pmi") >= min_pmi) & (F.col("rel_pmi") >= rel_min_pmi))
    return passing.select(*pair, "c12", "pmi", "rel_pmi").join(counts.drop("c12"), pair)


# Reference SQL (DuckDB, tables as views).
GAPPED_COLLOCATIONS_SQL = "WITH " + CLEAN_STOP + ", " + DATED_PAGES + """,
places AS (
  SELECT page_id, pub_year - pub_year % 10 AS decade, unnest(t) AS w, generate_subscripts(t, 1) AS place
  FROM dated_pages WHERE lang = 'eng'
),
usable AS (
  SELECT * FROM places WHERE regexp_matches(w, '^[A-Za-zא-ת]') AND lower(w) NOT IN (SELECT word FROM clean_stop WHERE lang = 'eng')
),
apart AS (
  SELECT a.decade, a.w AS w1, b.w AS w2, b.place - a.place AS distance
  FROM usable a JOIN usable b ON a.page_id = b.page_id AND b.place - a.place BETWEEN 1 AND 5
),
records AS (SELECT decade, w1, w2, 1::BIGINT AS occurrences FROM apart)""" + SCORED.replace("{n}", "n_weighted") + """,
distances AS (SELECT decade, w1, w2, avg(distance) AS mean_distance, stddev_samp(distance) AS sd_distance FROM apart GROUP BY ALL)
SELECT decade, w1, w2, c12, pmi, rel_pmi, mean_distance, sd_distance
FROM rel JOIN stats USING (decade, w1, w2) JOIN distances USING (decade, w1, w2)
WHERE c12 >= 2 AND pmi >= 7.0 AND rel_pmi >= 0.0"""
PHRASE_COLLOCATIONS_SQL = r"""
WITH t AS (SELECT lang, regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+|\S') AS t FROM documents WHERE lang IS NOT NULL AND text IS NOT NULL),
starts AS (SELECT lang, t, unnest(range(1, len(t) + 1)) AS i FROM t),
places AS (SELECT lang, t[i:i + k - 1] AS p, k AS words FROM starts, (SELECT unnest(range(1, 6)) AS k) WHERE i + k - 1 <= len(t)),
counts AS (
  SELECT lang, p, words, count(*) AS c FROM places
  WHERE len(list_filter(p, lambda w: NOT regexp_matches(w, '^[A-Za-zא-ת]'))) = 0 GROUP BY ALL
),
sizes AS (SELECT lang, sum(c) AS n FROM counts WHERE words = 1 GROUP BY lang),
cuts AS (SELECT *, unnest(range(1, words)) AS i FROM counts WHERE words > 2 AND c >= 5)
SELECT x.lang, array_to_string(x.p, ' ') AS phrase, x.words::INTEGER AS words, any_value(x.c) AS occurrences,
       min((ln(x.c) + ln(n) - ln(a.c) - ln(b.c)) / (ln(n) - ln(x.c))) AS npmi
FROM cuts x JOIN counts a ON a.lang = x.lang AND a.p = x.p[1:i] JOIN counts b ON b.lang = x.lang AND b.p = x.p[i + 1:x.words]
JOIN sizes s ON s.lang = x.lang
GROUP BY ALL HAVING npmi >= 0.5"""
