"""Analyses built on a run's counts, scores and result.

The default run is English with stop words removed, thresholds 15.0 and 0,
and the weighted total, as the launcher's default arguments give.  Analyses
compute the run's tables in the same job instead of writing stage files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordbond.operators import counts as C
from wordbond.operators import records as R
from wordbond.operators import scoring as S
from wordbond.operators.joins import checked_broadcast, keep
from wordbond.operators.ordering import number_rows
from wordbond.plans import core
from wordbond.plans.runs import DEFAULT_ARGS, parse_run_args
from wordbond.plans.sql_text import DEFAULT_RUN as _DEFAULT_RUN_SQL
from wordbond.plans.sql_text import PER_CORPUS_SCORED as _PER_CORPUS_SQL
from wordbond.plans.sql_text import clean_records as _clean_records_sql
from wordbond.plans.sql_text import records_by_english_stop_list as _english_stop_sql
from wordbond.plans.sql_text import scored as _scored_sql
from wordbond.sources import tables

MIN_PMI_GRID = [float(v) for v in range(0, 21, 2)]
REL_MIN_GRID = [0.0, 1e-6, 1e-5, 1e-4]
LATE_CUTOFF = datetime(2026, 11, 10, tzinfo=timezone.utc)


def default_run_tables(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None, by=()):
    """(records, pair stats, relative scores, numbered result) of the default run."""
    run = parse_run_args(DEFAULT_ARGS)
    records = core.run_records(spark, tables_dir, run.lang, run.remove_stop_words, lines=lines)
    stats = core.pair_statistics(records, by)
    rel = core.relative(core.scores(stats, by), by)
    result = number_rows(S.threshold(rel, run.min_pmi, run.rel_min_pmi).select(
        *by, "decade", "w1", "w2", "pmi", "rel_pmi"), core.result_order(), by)
    return records, stats, rel, result


def collocation_trajectories(spark: SparkSession, tables_dir: str, min_decades: int = 3) -> DataFrame:
    """Pairs passing in at least ``min_decades`` decades, with the decades and their best score.

    A pair's decade list is bounded by the number of decades.
    """
    _, _, _, result = default_run_tables(spark, tables_dir)
    per_pair = result.groupBy("w1", "w2").agg(
        F.sort_array(F.collect_list("decade")).alias("decades"),
        F.max("pmi").alias("max_pmi"),
    )
    return per_pair.select(
        "w1", "w2", "decades", F.array_min("decades").alias("first_decade"),
        F.array_max("decades").alias("last_decade"), F.size("decades").alias("passes"), "max_pmi",
    ).where(F.col("passes") >= min_decades)


def emerging_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows of decade d whose pair did not pass in d - 10, with its score there if any."""
    records, _, rel, result = default_run_tables(spark, tables_dir)
    first_decade = records.agg(F.min("decade")).first()[0]
    current = result.where(F.col("decade") > F.lit(first_decade)) if first_decade is not None else result.limit(0)
    passed_before = result.select((F.col("decade") + 10).alias("decade"), "w1", "w2")
    fresh = current.join(passed_before, ["decade", "w1", "w2"], "left_anti")
    prev = rel.where(F.col("pmi").isNotNull()).select(
        (F.col("decade") + 10).alias("decade"), "w1", "w2", F.col("pmi").alias("prev_pmi"))
    return fresh.join(prev, ["decade", "w1", "w2"], "left").select("decade", "w1", "w2", "pmi", "prev_pmi")


def decade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: records, distinct words and pairs, both totals, the PMI sum and passing pairs."""
    records, stats, rel, result = default_run_tables(spark, tables_dir)
    recs = records.groupBy("decade").agg(F.count(F.lit(1)).alias("records"))
    words = (stats.select("decade", F.col("w1").alias("word"))
             .unionByName(stats.select("decade", F.col("w2").alias("word")))
             .distinct().groupBy("decade").agg(F.count(F.lit(1)).alias("words")))
    totals = C.decade_totals(stats).select("decade", F.col("n_pairs").alias("pairs"), "n_corpus", "n_weighted")
    sums = S.score_sums(rel).select("decade", "pmi_sum")
    passing = result.groupBy("decade").agg(F.count(F.lit(1)).alias("passing"))
    out = recs.join(words, "decade", "left").join(totals, "decade", "left").join(sums, "decade", "left") \
        .join(passing, "decade", "left")
    return out.select("decade", "records", "words", "pairs", "n_corpus", "n_weighted", "pmi_sum",
                      F.coalesce("passing", F.lit(0)).alias("passing"))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade and grid cell (11 x 4): how many pairs pass both thresholds.

    Each pair is reduced to how many grid values of each threshold it meets;
    a histogram of those two indexes per decade (at most 60 cells) is then
    spread over the grid, so no pair is ever paired with the grid.
    """
    _, _, rel, _ = default_run_tables(spark, tables_dir)
    scored = rel.where(F.col("pmi").isNotNull())
    mins = F.array(*[F.lit(v) for v in MIN_PMI_GRID])
    rels = F.array(*[F.lit(v) for v in REL_MIN_GRID])
    i = F.size(F.filter(mins, lambda m: F.col("pmi") >= m))
    j = F.coalesce(F.size(F.filter(rels, lambda r: F.col("rel_pmi") >= r)), F.lit(0))
    hist = scored.groupBy("decade", i.alias("i"), j.alias("j")).agg(F.count(F.lit(1)).alias("cnt"))
    cells = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(MIN_PMI_GRID[a]).alias("min_pmi"),
                               F.lit(REL_MIN_GRID[b]).alias("rel_min_pmi"))
                      for a in range(len(MIN_PMI_GRID)) for b in range(len(REL_MIN_GRID))])
    spread = hist.select("decade", "i", "j", "cnt", F.explode(cells).alias("cell"))
    hit = (F.col("cell.a") < F.col("i")) & (F.col("cell.b") < F.col("j"))
    return spread.groupBy("decade", F.col("cell.min_pmi").alias("min_pmi"),
                          F.col("cell.rel_min_pmi").alias("rel_min_pmi")).agg(
        F.sum(F.when(hit, F.col("cnt")).otherwise(0)).cast("bigint").alias("passing"))


def once_per_record_lines(lines: DataFrame) -> DataFrame:
    """One line per (source_file, rec_key): the copy that arrived first.

    Copies of one record are merged by a partial aggregate, so a record
    delivered many times reaches its reducer once per map task.
    """
    first = lines.groupBy("source_file", "rec_key").agg(
        F.min_by(F.struct("value", "corpus", "arrived_at"), "arrived_at").alias("r"))
    return first.select("source_file", "rec_key", "r.value", "r.corpus", "r.arrived_at")


def once_per_record_collocations(spark: SparkSession, tables_dir: str, min_pmi: str = DEFAULT_ARGS[0],
                                 rel_min_pmi: str = DEFAULT_ARGS[1], lang: str = DEFAULT_ARGS[2],
                                 stop_flag: str = DEFAULT_ARGS[3]) -> DataFrame:
    """A run's collocations with every shard record counted once, however often it was delivered.

    Takes the four arguments of a run and checks them before any data is read.
    """
    run = parse_run_args((min_pmi, rel_min_pmi, lang, stop_flag))
    lines = once_per_record_lines(core.corpus_lines(spark, tables_dir, run.lang))
    records = core.run_records(spark, tables_dir, run.lang, run.remove_stop_words, lines=lines)
    return core.collocations(records, run.min_pmi, run.rel_min_pmi)


def judged_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judgements merged per (corpus, w1, w2, decade): majority label; unsure labels and ties dropped."""
    j = tables.pair_judgments(spark, tables_dir).where(F.col("is_collocation").isNotNull())
    votes = j.groupBy("corpus", "w1", "w2", "decade").agg(
        F.count(F.when(F.col("is_collocation"), 1)).alias("_yes"),
        F.count(F.when(~F.col("is_collocation"), 1)).alias("_no"))
    return votes.where(F.col("_yes") != F.col("_no")).select(
        "corpus", "w1", "w2", "decade", (F.col("_yes") > F.col("_no")).alias("label"))


def both_corpora_english_stop_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records of both corpora (tagged ``corpus``) without pairs holding an English stop word."""
    records = core.clean_records(tables.ngram_lines(spark, tables_dir), keep_cols=["corpus"])
    return R.drop_stop_pairs(records, R.stop_list(core.clean_stop_table(spark, tables_dir), core.STOP_LIST_LANG))


def judged_pair_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: how the default run's collocations agree with human judgements."""
    run = parse_run_args(DEFAULT_ARGS)
    result = core.collocations(both_corpora_english_stop_records(spark, tables_dir), run.min_pmi, run.rel_min_pmi,
                               by=["corpus"])
    return agreement(judged_examples(spark, tables_dir), result)


def agreement(examples: DataFrame, collocations: DataFrame) -> DataFrame:
    """Per corpus: how ``collocations`` (corpus, decade, w1, w2; each once) agree with the labels of ``examples``."""
    predicted = collocations.select("corpus", "decade", "w1", "w2", F.lit(True).alias("predicted"))
    j = examples.join(predicted, ["corpus", "decade", "w1", "w2"], "left").withColumn(
        "predicted", F.coalesce("predicted", F.lit(False)))
    agg = j.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("judged"),
        F.count(F.when(F.col("label") & F.col("predicted"), 1)).alias("tp"),
        F.count(F.when(~F.col("label") & F.col("predicted"), 1)).alias("fp"),
        F.count(F.when(F.col("label") & ~F.col("predicted"), 1)).alias("fn"),
        F.count(F.when(~F.col("label") & ~F.col("predicted"), 1)).alias("tn"))
    return agg.select(
        "corpus", "judged", "tp", "fp", "fn", "tn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"))


def scored_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged judgements with the pair's weighted PMI in its corpus and decade (null when unscored)."""
    by = ["corpus"]
    scored = core.scores(core.pair_statistics(both_corpora_english_stop_records(spark, tables_dir), by), by)
    examples = checked_broadcast(judged_examples(spark, tables_dir))
    return scored.select("corpus", "decade", "w1", "w2", "pmi").join(
        examples, ["corpus", "decade", "w1", "w2"], "right")


def learn_pmi_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, the PMI threshold with the best F1 against the judgements (ties to the largest).

    Candidates are the examples' own scores; the counts of positives and
    negatives at or above each candidate are running sums over the judged
    examples, a table the size of the judgement list.
    """
    ex = keep(scored_examples(spark, tables_dir))
    totals = ex.groupBy("corpus").agg(F.count(F.lit(1)).alias("examples"),
                                      F.count(F.when(F.col("label"), 1)).alias("positives"),
                                      F.count(F.when(F.col("label") & F.col("pmi").isNotNull(), 1)).alias("_sp"))
    per_value = ex.where(F.col("pmi").isNotNull()).groupBy("corpus", "pmi").agg(
        F.count(F.when(F.col("label"), 1)).alias("_pos"), F.count(F.when(~F.col("label"), 1)).alias("_neg"))
    down = Window.partitionBy("corpus").orderBy(F.col("pmi").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_value.select("corpus", "pmi", F.sum("_pos").over(down).alias("tp"), F.sum("_neg").over(down).alias("fp"))
    j = cum.join(totals, "corpus").withColumn("fn", F.col("positives") - F.col("tp"))
    j = j.withColumn("f1", F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
                                  2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0))
    best = Window.partitionBy("corpus").orderBy(F.col("f1").desc(), F.col("pmi").desc())
    top = j.where(F.col("_sp") > 0).withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
    return top.select(
        "corpus", F.col("pmi").alias("min_pmi"),
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).alias("recall"),
        "f1", "examples")


def late_arrival_impact(spark: SparkSession, tables_dir: str, cutoff: datetime = LATE_CUTOFF) -> DataFrame:
    """Pairs whose pass/fail changes when files arriving after ``cutoff`` are included.

    Both inputs are read in one pass and scored in one job, the input
    ('before' or 'after') being one more grouping key.
    """
    run = parse_run_args(DEFAULT_ARGS)
    lines = core.corpus_lines(spark, tables_dir, run.lang)
    # One pass over the lines: every line feeds 'after', lines before the cutoff also feed 'before'.
    tagged = (lines.withColumn("side", F.explode(F.array(F.lit("after"), F.lit("before"))))
              .where((F.col("side") == "after") | (F.col("arrived_at") < F.lit(cutoff))))
    records = core.clean_records(tagged, keep_cols=["side"])
    records = R.drop_stop_pairs(records, R.stop_list(core.clean_stop_table(spark, tables_dir), core.STOP_LIST_LANG))
    by = ["side"]
    rel = core.relative(core.scores(core.pair_statistics(records, by), by), by)
    flagged = rel.withColumn("_pass", S.passes("pmi", "rel_pmi", run.min_pmi, run.rel_min_pmi))
    wide = flagged.groupBy("decade", "w1", "w2").agg(
        F.max(F.when(F.col("side") == "before", F.col("pmi"))).alias("pmi_before"),
        F.max(F.when(F.col("side") == "after", F.col("pmi"))).alias("pmi_after"),
        F.max(F.when(F.col("side") == "before", F.col("_pass"))).alias("_pb"),
        F.max(F.when(F.col("side") == "after", F.col("_pass"))).alias("_pa"))
    pb, pa = F.coalesce("_pb", F.lit(False)), F.coalesce("_pa", F.lit(False))
    return wide.where(pb != pa).select("decade", "w1", "w2", "pmi_before", "pmi_after", pa.alias("passed_after"))


# Reference SQL (DuckDB, tables as views) for the analyses of the default run.
COLLOCATION_TRAJECTORIES_SQL = _DEFAULT_RUN_SQL + """
SELECT w1, w2, list_sort(list(decade)) AS decades, min(decade) AS first_decade, max(decade) AS last_decade,
       count(*)::INTEGER AS passes, max(pmi) AS max_pmi
FROM result GROUP BY w1, w2 HAVING count(*) >= 3"""
EMERGING_COLLOCATIONS_SQL = _DEFAULT_RUN_SQL + """
SELECT r.decade, r.w1, r.w2, r.pmi, p.pmi AS prev_pmi
FROM result r
LEFT JOIN scores p ON p.decade = r.decade - 10 AND p.w1 = r.w1 AND p.w2 = r.w2 AND p.pmi IS NOT NULL
WHERE r.decade > (SELECT min(decade) FROM records)
  AND NOT EXISTS (SELECT 1 FROM result q WHERE q.decade = r.decade - 10 AND q.w1 = r.w1 AND q.w2 = r.w2)"""
DECADE_SUMMARY_SQL = _DEFAULT_RUN_SQL + """,
recs AS (SELECT decade, count(*)::BIGINT AS records FROM records GROUP BY decade),
words AS (
  SELECT decade, count(DISTINCT word)::BIGINT AS words
  FROM (SELECT decade, w1 AS word FROM counts UNION ALL SELECT decade, w2 FROM counts) GROUP BY decade
),
passing AS (SELECT decade, count(*)::BIGINT AS passing FROM result GROUP BY decade)
SELECT r.decade, r.records, w.words, t.n_pairs AS pairs, t.n_corpus, t.n_weighted, s.pmi_sum,
       coalesce(p.passing, 0)::BIGINT AS passing
FROM recs r JOIN words w USING (decade) JOIN totals t USING (decade) JOIN sums s USING (decade)
LEFT JOIN passing p USING (decade)"""
THRESHOLD_SWEEP_SQL = _DEFAULT_RUN_SQL + """,
mins AS (SELECT unnest(range(0, 21, 2))::DOUBLE AS min_pmi),
rels AS (SELECT unnest([0.0, 1e-6, 1e-5, 1e-4]) AS rel_min_pmi),
decades AS (SELECT DISTINCT decade FROM rel WHERE pmi IS NOT NULL)
SELECT d.decade, m.min_pmi, q.rel_min_pmi,
       (SELECT count(*) FROM rel x WHERE x.decade = d.decade AND x.pmi >= m.min_pmi
          AND x.rel_pmi >= q.rel_min_pmi)::BIGINT AS passing
FROM decades d, mins m, rels q"""
JUDGED_PAIR_EVALUATION_SQL = "WITH " + _english_stop_sql() + _PER_CORPUS_SQL + """,
predicted AS (SELECT corpus, decade, w1, w2 FROM rel WHERE pmi >= 15.0 AND rel_pmi >= 0.0),
votes AS (
  SELECT corpus, w1, w2, decade, count(*) FILTER (WHERE is_collocation) AS yes,
         count(*) FILTER (WHERE NOT is_collocation) AS no
  FROM pair_judgments WHERE is_collocation IS NOT NULL GROUP BY ALL
),
examples AS (SELECT corpus, w1, w2, decade, yes > no AS label FROM votes WHERE yes <> no),
joined AS (
  SELECT e.corpus, e.label, p.w1 IS NOT NULL AS predicted
  FROM examples e LEFT JOIN predicted p USING (corpus, decade, w1, w2)
),
agg AS (
  SELECT corpus, count(*)::BIGINT AS judged,
         count(*) FILTER (WHERE label AND predicted)::BIGINT AS tp,
         count(*) FILTER (WHERE NOT label AND predicted)::BIGINT AS fp,
         count(*) FILTER (WHERE label AND NOT predicted)::BIGINT AS fn,
         count(*) FILTER (WHERE NOT label AND NOT predicted)::BIGINT AS tn
  FROM joined GROUP BY corpus
)
SELECT corpus, judged, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM agg"""
# Both inputs side by side: 'after' holds every English line, 'before' those arriving before the cutoff.
LATE_ARRIVAL_IMPACT_SQL = "WITH " + """
sided AS (
  SELECT source_file, rec_key, value, 'after' AS corpus, arrived_at FROM ngram_lines WHERE corpus = 'eng'
  UNION ALL
  SELECT source_file, rec_key, value, 'before' AS corpus, arrived_at FROM ngram_lines
  WHERE corpus = 'eng' AND arrived_at < TIMESTAMPTZ '2026-11-10 00:00:00+00'
),""" + _clean_records_sql(corpus_filter="true", remove_stop=True, source="sided") + _PER_CORPUS_SQL + """,
flagged AS (SELECT *, coalesce(pmi >= 15.0 AND rel_pmi >= 0.0, false) AS pass FROM rel)
SELECT decade, w1, w2, max(pmi) FILTER (WHERE corpus = 'before') AS pmi_before,
       max(pmi) FILTER (WHERE corpus = 'after') AS pmi_after,
       coalesce(bool_or(pass) FILTER (WHERE corpus = 'after'), false) AS passed_after
FROM flagged GROUP BY decade, w1, w2
HAVING coalesce(bool_or(pass) FILTER (WHERE corpus = 'before'), false)
    <> coalesce(bool_or(pass) FILTER (WHERE corpus = 'after'), false)"""
ONCE_PER_RECORD_COLLOCATIONS_SQL = _scored_sql(remove_stop=True, source="once", prefix="""
once AS (
  SELECT source_file, rec_key, arg_min(value, arrived_at) AS value, arg_min(corpus, arrived_at) AS corpus
  FROM ngram_lines GROUP BY source_file, rec_key
),""") + """
SELECT decade, w1, w2, pmi, rel_pmi, row_number() OVER (ORDER BY decade, round(pmi, 6), w1, w2) AS position
FROM rel WHERE pmi >= 15.0 AND rel_pmi >= 0.0"""


__all__ = ["collocation_trajectories", "decade_summary", "emerging_collocations", "judged_pair_evaluation",
           "late_arrival_impact", "learn_pmi_threshold", "once_per_record_collocations", "threshold_sweep",
           "COLLOCATION_TRAJECTORIES_SQL", "DECADE_SUMMARY_SQL", "EMERGING_COLLOCATIONS_SQL",
           "ONCE_PER_RECORD_COLLOCATIONS_SQL", "THRESHOLD_SWEEP_SQL", "JUDGED_PAIR_EVALUATION_SQL",
           "LATE_ARRIVAL_IMPACT_SQL", "stop_word_impact"]


def stop_word_impact(spark: SparkSession, tables_dir: str, lang: str = "eng", min_pmi: float = 15.0,
                     rel_min_pmi: float = 0.0) -> DataFrame:
    """Per decade: records, distinct pairs and passing pairs with and without the English stop list.

    Helps choose a run's stop flag.  Both variants come from one pass over
    the corpus (stop-word pairs are flagged, not re-read) and are scored in
    one job with the variant as a grouping key.
    """
    records = core.clean_records(core.corpus_lines(spark, tables_dir, lang))
    flagged = R.flag_stop_pairs(records, R.stop_list(core.clean_stop_table(spark, tables_dir), core.STOP_LIST_LANG))
    # Each record goes to both variants in the same pass; the stop-word variant drops flagged ones.
    both = (flagged.withColumn("stop_words_removed", F.explode(F.array(F.lit(False), F.lit(True))))
            .where(~(F.col("stop_words_removed") & F.col("has_stop")))
            .drop("has_stop"))
    by = ["stop_words_removed"]
    stats = core.pair_statistics(both, by)
    rel = core.relative(core.scores(stats, by), by)
    passing = S.threshold(rel, min_pmi, rel_min_pmi).groupBy(*by, "decade").agg(F.count(F.lit(1)).alias("passing"))
    recs = both.groupBy(*by, "decade").agg(F.count(F.lit(1)).alias("records"))
    pairs = stats.groupBy(*by, "decade").agg(F.count(F.lit(1)).alias("pairs"))
    wide = recs.join(pairs, [*by, "decade"], "left").join(passing, [*by, "decade"], "left").fillna(0, ["passing"])
    kept, dropped = F.col("stop_words_removed"), ~F.col("stop_words_removed")
    return wide.groupBy("decade").agg(
        F.max(F.when(dropped, F.col("records"))).alias("records_all"),
        F.max(F.when(kept, F.col("records"))).alias("records_without_stop"),
        F.max(F.when(dropped, F.col("pairs"))).alias("pairs_all"),
        F.max(F.when(kept, F.col("pairs"))).alias("pairs_without_stop"),
        F.max(F.when(dropped, F.col("passing"))).alias("passing_all"),
        F.max(F.when(kept, F.col("passing"))).alias("passing_without_stop"),
    ).fillna(0)
