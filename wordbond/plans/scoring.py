"""Jobs that expose each scoring stage of one corpus, and the result variants built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators import counts as C
from wordbond.operators import scoring as S
from wordbond.operators.ordering import number_rows, top_k
from wordbond.plans import core
from wordbond.plans.corpus import both_corpora_records
from wordbond.plans.sql_text import NPMI as _NPMI_SQL
from wordbond.plans.sql_text import PER_CORPUS_SCORED as _PER_CORPUS_SQL
from wordbond.plans.sql_text import records_by_own_stop_list as _own_stop_sql
from wordbond.plans.sql_text import scored as _scored_sql
from wordbond.plans.sql_text import sorted_result as _sorted_sql


def _stats(spark, tables_dir, lang, remove_stop_words):
    return core.pair_statistics(core.run_records(spark, tables_dir, lang, remove_stop_words))


def pair_marginals(spark: SparkSession, tables_dir: str, lang: str = "eng",
                   remove_stop_words: bool = False) -> DataFrame:
    """Every counted pair with its first-word total c1 and second-word total c2."""
    return _stats(spark, tables_dir, lang, remove_stop_words)


def word_index(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = False) -> DataFrame:
    """Per (decade, word): c1, c2 and the sorted lists of pairs the word starts and ends."""
    return C.word_index(C.bigram_counts(core.run_records(spark, tables_dir, lang, remove_stop_words)))


def decade_totals(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = False) -> DataFrame:
    """Per decade: the weighted total, the corpus total and the number of distinct pairs."""
    return C.decade_totals(_stats(spark, tables_dir, lang, remove_stop_words))


def pmi_scores(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = False,
               total: str = "weighted") -> DataFrame:
    """PMI of every counted pair, with the weighted (staged-run) or the corpus decade total."""
    scored = core.scores(_stats(spark, tables_dir, lang, remove_stop_words), total=total)
    return scored.select("decade", "w1", "w2", "c12", "c1", "c2", "pmi")


def decade_pmi_sums(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = False,
                    total: str = "weighted") -> DataFrame:
    """Per decade: the sum of all non-null PMI scores and how many pairs were summed."""
    return S.score_sums(core.scores(_stats(spark, tables_dir, lang, remove_stop_words), total=total))


def _relative(spark, tables_dir, lang, remove_stop_words, total):
    return core.relative(core.scores(_stats(spark, tables_dir, lang, remove_stop_words), total=total))


def relative_pmi_scores(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = False,
                        total: str = "weighted") -> DataFrame:
    """Each scored pair's share of its decade's PMI sum."""
    return _relative(spark, tables_dir, lang, remove_stop_words, total).select("decade", "w1", "w2", "pmi", "rel_pmi")


def threshold_collocations(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = False,
                           min_pmi: float = 15.0, rel_min_pmi: float = 0.0, total: str = "weighted") -> DataFrame:
    """Pairs passing both the absolute and the relative PMI threshold (inclusive)."""
    rel = _relative(spark, tables_dir, lang, remove_stop_words, total)
    return S.threshold(rel, min_pmi, rel_min_pmi).select("decade", "w1", "w2", "pmi", "rel_pmi")


def sorted_collocations(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = False,
                        min_pmi: float = 15.0, rel_min_pmi: float = 0.0, total: str = "weighted") -> DataFrame:
    """The passing pairs numbered by decade, rounded PMI ascending, then w1 and w2."""
    records = core.run_records(spark, tables_dir, lang, remove_stop_words)
    return core.collocations(records, min_pmi, rel_min_pmi, total=total)


def corpus_pmi_collocations(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = True,
                            min_pmi: float = 10.0, rel_min_pmi: float = 0.0) -> DataFrame:
    """Collocations scored with the true corpus total instead of the inflated weighted total."""
    return sorted_collocations(spark, tables_dir, lang, remove_stop_words, min_pmi, rel_min_pmi, total="corpus")


def npmi_table(spark: SparkSession, tables_dir: str, lang: str, remove_stop_words: bool) -> DataFrame:
    scored = core.scores(_stats(spark, tables_dir, lang, remove_stop_words), total="corpus")
    return S.npmi(scored)


def npmi_scores(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = False) -> DataFrame:
    """Normalized PMI of every counted pair, from the corpus total."""
    return npmi_table(spark, tables_dir, lang, remove_stop_words).select("decade", "w1", "w2", "c12", "pmi", "npmi")


def npmi_collocations(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = True,
                      min_npmi: float = 0.5, rel_min_npmi: float = 0.0) -> DataFrame:
    """Collocations by normalized PMI, with absolute and relative thresholds on the normalized score."""
    scored = npmi_table(spark, tables_dir, lang, remove_stop_words)
    rel = core.relative(scored, score_col="npmi", rel_col="rel_npmi")
    passing = S.threshold(rel, min_npmi, rel_min_npmi, "npmi", "rel_npmi")
    return number_rows(passing.select("decade", "w1", "w2", "c12", "npmi", "rel_npmi"), core.result_order("npmi"))


def collocations_both_corpora(spark: SparkSession, tables_dir: str, min_pmi: float = 15.0,
                              rel_min_pmi: float = 0.0) -> DataFrame:
    """Collocations of both corpora in one job, statistics kept apart per corpus."""
    return core.collocations(both_corpora_records(spark, tables_dir), min_pmi, rel_min_pmi, by=["corpus"])


def top_collocations_per_decade(spark: SparkSession, tables_dir: str, lang: str = "eng",
                                remove_stop_words: bool = True, total: str = "weighted", k: int = 100) -> DataFrame:
    """The k highest-scoring pairs of every decade."""
    scored = core.scores(_stats(spark, tables_dir, lang, remove_stop_words), total=total).where(F.col("pmi").isNotNull())
    keyed = scored.select("decade", "w1", "w2", "c12", "pmi", F.round("pmi", 6).alias("_score"))
    ranked = top_k(keyed, k, ["decade"], [F.col("_score").desc(), F.col("w1"), F.col("w2")])
    return ranked.select("decade", "w1", "w2", "c12", "pmi", F.col("rank").cast("int").alias("rank"))


def word_associates(spark: SparkSession, tables_dir: str, lang: str = "eng", remove_stop_words: bool = True,
                    k: int = 5) -> DataFrame:
    """For every word in every decade, the k words that most strongly follow it by normalized PMI."""
    scored = npmi_table(spark, tables_dir, lang, remove_stop_words).where(F.col("npmi").isNotNull())
    keyed = scored.select("decade", "w1", "w2", "c12", "npmi", F.round("npmi", 6).alias("_score"))
    ranked = top_k(keyed, k, ["decade", "w1"], [F.col("_score").desc(), F.col("c12").desc(), F.col("w2")])
    return ranked.select("decade", "w1", "w2", "c12", "npmi", F.col("rank").cast("int").alias("rank"))


# Reference SQL (DuckDB, tables as views) for the default arguments: English, stop words kept.
PAIR_MARGINALS_SQL = _scored_sql() + "\nSELECT decade, w1, w2, c12, c1, c2 FROM stats"
DECADE_TOTALS_SQL = _scored_sql() + "\nSELECT decade, n_weighted, n_corpus, n_pairs FROM totals"
PMI_SCORES_SQL = _scored_sql() + "\nSELECT decade, w1, w2, c12, c1, c2, pmi FROM scores"
DECADE_PMI_SUMS_SQL = _scored_sql() + """
SELECT decade, coalesce(sum(pmi), 0) AS pmi_sum, count(pmi)::BIGINT AS scored_pairs FROM scores GROUP BY decade"""
RELATIVE_PMI_SCORES_SQL = _scored_sql() + "\nSELECT decade, w1, w2, pmi, rel_pmi FROM rel"
SORTED_COLLOCATIONS_SQL = _scored_sql() + _sorted_sql(15.0, 0.0)
NPMI_SCORES_SQL = _scored_sql(total="corpus") + _NPMI_SQL + "\nSELECT decade, w1, w2, c12, pmi, npmi FROM npmi"
THRESHOLD_COLLOCATIONS_SQL = _scored_sql() + "\nSELECT decade, w1, w2, pmi, rel_pmi FROM rel " \
    "WHERE pmi >= 15.0 AND rel_pmi >= 0.0"
CORPUS_PMI_COLLOCATIONS_SQL = _scored_sql(total="corpus", remove_stop=True) + _sorted_sql(10.0, 0.0)
TOP_COLLOCATIONS_PER_DECADE_SQL = _scored_sql(remove_stop=True) + """
SELECT decade, w1, w2, c12, pmi, rank FROM (
  SELECT decade, w1, w2, c12, pmi,
         row_number() OVER (PARTITION BY decade ORDER BY round(pmi, 6) DESC, w1, w2)::INTEGER AS rank
  FROM scores WHERE pmi IS NOT NULL
) WHERE rank <= 100"""
NPMI_COLLOCATIONS_SQL = _scored_sql(total="corpus", remove_stop=True) + _NPMI_SQL + """,
nsum AS (SELECT decade, coalesce(sum(npmi), 0) AS npmi_sum FROM npmi GROUP BY decade),
nrel AS (
  SELECT n.*, CASE WHEN n.npmi IS NOT NULL AND s.npmi_sum <> 0 THEN n.npmi / s.npmi_sum END AS rel_npmi
  FROM npmi n JOIN nsum s USING (decade)
)
SELECT decade, w1, w2, c12, npmi, rel_npmi,
       row_number() OVER (ORDER BY decade, round(npmi, 6), w1, w2) AS position
FROM nrel WHERE npmi >= 0.5 AND rel_npmi >= 0.0"""
WORD_ASSOCIATES_SQL = _scored_sql(total="corpus", remove_stop=True) + _NPMI_SQL + """
SELECT decade, w1, w2, c12, npmi, rank FROM (
  SELECT decade, w1, w2, c12, npmi,
         row_number() OVER (PARTITION BY decade, w1 ORDER BY round(npmi, 6) DESC, c12 DESC, w2)::INTEGER AS rank
  FROM npmi WHERE npmi IS NOT NULL
) WHERE rank <= 5"""
COLLOCATIONS_BOTH_CORPORA_SQL = "WITH " + _own_stop_sql() + _PER_CORPUS_SQL + """
SELECT corpus, decade, w1, w2, pmi, rel_pmi,
       row_number() OVER (PARTITION BY corpus ORDER BY decade, round(pmi, 6), w1, w2) AS position
FROM rel WHERE pmi >= 15.0 AND rel_pmi >= 0.0"""
WORD_INDEX_SQL = _scored_sql() + """,
roles AS (
  SELECT decade, w1 AS word, true AS first, w2 AS partner, c12 FROM counts
  UNION ALL SELECT decade, w2, false, w1, c12 FROM counts
)
SELECT decade, word,
       coalesce(sum(c12) FILTER (WHERE first), 0)::BIGINT AS c1,
       coalesce(sum(c12) FILTER (WHERE NOT first), 0)::BIGINT AS c2,
       coalesce(list({'partner': partner, 'c12': c12} ORDER BY partner) FILTER (WHERE first), []) AS starts,
       coalesce(list({'partner': partner, 'c12': c12} ORDER BY partner) FILTER (WHERE NOT first), []) AS ends
FROM roles GROUP BY decade, word"""
