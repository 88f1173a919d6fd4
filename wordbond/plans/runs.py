"""The launcher's jobs: argument checks, a whole collocation run, request batches and stage export.

A run takes four string arguments, ``min_pmi rel_min_pmi lang stop_flag``
(flag '0' removes stop words, '1' keeps them), checks them before any corpus
work, and writes every intermediate stage as keyed text so that existing
consumers and restarts can read them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordbond.functions.text import CONTROL_AND_SPACE, DECIMAL_PATTERN, java_double_text, parse_decimal
from wordbond.operators import counts as C
from wordbond.operators import records as R
from wordbond.operators import scoring as S
from wordbond.operators.joins import checked_broadcast, keep, materialize, spread
from wordbond.operators.ordering import number_rows
from wordbond.plans import core
from wordbond.plans.corpus import QUARANTINE_MALFORMED_LINES_SQL
from wordbond.plans.sql_text import DEFAULT_RUN as _DEFAULT_RUN_SQL
from wordbond.plans.sql_text import clean_records as _clean_records_sql
from wordbond.session import make_folder, new_work_dir
from wordbond.sources import keyed_text as K
from wordbond.sources import tables

LANGS = ("eng", "heb")
STOP_FLAGS = ("0", "1")
DEFAULT_ARGS = ("15.0", "0", "eng", "0")
SCORED_PAIR = ["decade", "w1", "w2", "pmi", "rel_pmi"]


@dataclass(frozen=True)
class RunArgs:
    min_pmi: float
    rel_min_pmi: float
    lang: str
    remove_stop_words: bool


def check_args(args) -> tuple[str | None, RunArgs | None]:
    """The launcher's argument rule for one request: (reason, None) or (None, parsed arguments)."""
    if args is None:
        return "no_args", None
    if len(args) != 4:
        return "arg_count", None
    if any(a is None for a in args):
        return "null_arg", None
    if args[2] not in LANGS:
        return "lang", None
    if args[3] not in STOP_FLAGS:
        return "stop_flag", None
    numbers = []
    for reason, text in (("min_pmi", args[0]), ("rel_min_pmi", args[1])):
        trimmed = text.strip(CONTROL_AND_SPACE)
        if not re.match(DECIMAL_PATTERN, trimmed):
            return reason, None
        numbers.append(float(trimmed))
    return None, RunArgs(numbers[0], numbers[1], args[2], args[3] == "0")


def parse_run_args(args) -> RunArgs:
    reason, parsed = check_args(list(args) if args is not None else None)
    if reason:
        raise ValueError(f"invalid run arguments ({reason}): {args!r}")
    return parsed


def request_check(args: Column) -> tuple[Column, Column, Column]:
    """Column form of the argument rule: (reason, min_pmi, rel_min_pmi)."""
    lang, flag = F.get(args, 2), F.get(args, 3)
    min_pmi, rel_min = parse_decimal(F.get(args, 0)), parse_decimal(F.get(args, 1))
    reason = (
        F.when(args.isNull(), F.lit("no_args"))
        .when(F.size(args) != 4, F.lit("arg_count"))
        .when(F.exists(args, lambda x: x.isNull()), F.lit("null_arg"))
        .when(~F.coalesce(lang.isin(*LANGS), F.lit(False)), F.lit("lang"))
        .when(~F.coalesce(flag.isin(*STOP_FLAGS), F.lit(False)), F.lit("stop_flag"))
        .when(min_pmi.isNull(), F.lit("min_pmi"))
        .when(rel_min.isNull(), F.lit("rel_min_pmi"))
    )
    return reason, min_pmi, rel_min


def checked_requests(requests: DataFrame) -> DataFrame:
    reason, min_pmi, rel_min = request_check(F.col("args"))
    valid = reason.isNull()
    return requests.select(
        "request_id",
        valid.alias("valid"),
        reason.alias("reason"),
        F.when(valid, min_pmi).alias("min_pmi"),
        F.when(valid, rel_min).alias("rel_min_pmi"),
        F.when(valid, F.get("args", 2)).alias("lang"),
        F.when(valid, F.get("args", 3) == "0").alias("remove_stop_words"),
    )


def validate_run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submitted request's outcome and parsed parameters, before any corpus work."""
    return checked_requests(tables.run_requests(spark, tables_dir))


def _records(spark: SparkSession, tables_dir: str, run: RunArgs, lines: DataFrame | None = None) -> DataFrame:
    return core.run_records(spark, tables_dir, run.lang, run.remove_stop_words, core.STOP_LIST_LANG, lines)


def run_stages(spark: SparkSession, records: DataFrame, run: RunArgs, out_dir: str) -> DataFrame:
    """Count, index, score and filter ``records``, writing all seven stages under ``out_dir``.

    Counts and pair statistics are written once because several stages read them;
    the two per-decade tables are tiny and written as one file each.
    Returns the numbered result.
    """
    counts = materialize(C.bigram_counts(records), "counts")
    K.write_stage(K.counts_lines(counts), out_dir, run.lang, "output")
    K.write_stage(K.word_index_lines(C.split_word_index(counts)), out_dir, run.lang, "output1")
    stats = materialize(C.attach_marginals(counts), "pair-stats")
    K.write_stage(K.pair_stats_lines(stats), out_dir, run.lang, "output2")
    totals = checked_broadcast(C.decade_totals(stats).select("decade", F.col("n_weighted").alias("n")))
    K.write_stage(K.totals_lines(totals), out_dir, run.lang, "output3")
    scored = S.pmi(stats.join(totals, "decade"))
    K.write_stage(K.scores_lines(scored), out_dir, run.lang, "output4")
    sums = checked_broadcast(S.score_sums(scored))
    K.write_stage(K.sums_lines(sums), out_dir, run.lang, "output5")
    rel = S.relative_scores(scored, sums)
    passing = S.threshold(rel, run.min_pmi, run.rel_min_pmi).select("decade", "w1", "w2", "pmi", "rel_pmi")
    result = number_rows(passing, core.result_order())
    K.write_stage(K.scores_lines(result, carry=["position"]), out_dir, run.lang, "output6")
    return result


def set_aside(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the malformed ``lines`` of a run, with the first rule each breaks, as ``<out_dir>/quarantine``."""
    path = f"{out_dir}/quarantine"
    bad = R.malformed(R.parse_lines(lines)).select("source_file", "rec_key", "arrived_at", "value", "reason")
    bad.write.parquet(path)
    return lines.sparkSession.read.schema(bad.schema).parquet(path)


def collocation_run_quarantine(spark: SparkSession, tables_dir: str, min_pmi: str = DEFAULT_ARGS[0],
                               rel_min_pmi: str = DEFAULT_ARGS[1], lang: str = DEFAULT_ARGS[2],
                               stop_flag: str = DEFAULT_ARGS[3], out_dir: str | None = None) -> DataFrame:
    """The malformed lines that ``collocation_run`` sets aside for the same arguments, without the run itself."""
    run = parse_run_args((min_pmi, rel_min_pmi, lang, stop_flag))
    return set_aside(core.corpus_lines(spark, tables_dir, run.lang), out_dir or new_work_dir(spark, f"run-{run.lang}"))


def collocation_run(spark: SparkSession, tables_dir: str, min_pmi: str = DEFAULT_ARGS[0],
                    rel_min_pmi: str = DEFAULT_ARGS[1], lang: str = DEFAULT_ARGS[2],
                    stop_flag: str = DEFAULT_ARGS[3], out_dir: str | None = None) -> DataFrame:
    """The whole job from the launcher's four arguments to the numbered collocations of every decade.

    Arguments are checked before any data is read.  Malformed lines are
    skipped and set aside under ``<out_dir>/quarantine``; every stage is
    written under ``out_dir`` (a new folder in the shared checkpoint folder
    when not given).
    """
    run = parse_run_args((min_pmi, rel_min_pmi, lang, stop_flag))
    out_dir = out_dir or new_work_dir(spark, f"run-{run.lang}")
    lines = core.corpus_lines(spark, tables_dir, run.lang)
    set_aside(lines, out_dir)
    return run_stages(spark, _records(spark, tables_dir, run, lines), run, out_dir)


def initial_count_job(spark: SparkSession, tables_dir: str, lang: str = "eng", stop_flag: str = "0",
                      out_dir: str | None = None) -> DataFrame:
    """The first stage alone: per-decade pair counts of one corpus, written as ``<lang>output``."""
    run = parse_run_args(("0", "0", lang, stop_flag))
    out_dir = out_dir or new_work_dir(spark, f"counts-{lang}")
    counts = keep(C.bigram_counts(_records(spark, tables_dir, run)))
    K.write_stage(K.counts_lines(counts), out_dir, lang, "output")
    return counts


def export_stage_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the default job and return every line it wrote, tagged with its stage (word index excluded)."""
    run = parse_run_args(DEFAULT_ARGS)
    out_dir = out_dir or new_work_dir(spark, "export")
    collocation_run(spark, tables_dir, *DEFAULT_ARGS, out_dir=out_dir)
    parts = [K.read_stage(spark, out_dir, run.lang, stage).select(F.lit(stage).alias("stage"), "line")
             for stage in K.STAGES if stage != "output1"]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def hand_over_stage_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a default run's stages under the paths that later jobs open, and list what each path holds.

    Per path and decade: the number of distinct keys, read back from the files.
    The two per-decade stages are opened as files, the others as folders.
    """
    run, out_dir = parse_run_args(DEFAULT_ARGS), out_dir or new_work_dir(spark, "hand-over")
    collocation_run(spark, tables_dir, *DEFAULT_ARGS, out_dir=out_dir)
    held = []
    for stage in K.STAGES:
        path = f"{run.lang}{stage}" + ("/part-00000" if stage in K.SINGLE_FILE_STAGES else "")
        keys = K.read_stage(spark, out_dir, run.lang, stage).select(F.substring_index("line", "\t", 1).alias("key"))
        held.append(keys.groupBy(F.substring_index("key", " ", -1).cast("int").alias("decade")).agg(
            F.count_distinct("key").alias("keys")).select(F.lit(path).alias("path"), "decade", "keys"))
    return reduce(DataFrame.unionByName, held)


def request_scores(spark: SparkSession, tables_dir: str, valid: DataFrame) -> DataFrame:
    """The scored pairs of every corpus variant that requests in ``valid`` (checked requests) select.

    A request selects a corpus variant (language x stop-word flag; at most
    four) and two thresholds.  Each needed variant is scored once.
    """
    # At most len(LANGS) * len(STOP_FLAGS) variants exist once requests are valid.
    variants = valid.select("lang", "remove_stop_words").distinct().collect()
    by = ["lang", "remove_stop_words"]
    if not variants:
        return spark.createDataFrame(
            [], "lang string, remove_stop_words boolean, decade int, w1 string, w2 string, pmi double, rel_pmi double")
    langs = sorted({v["lang"] for v in variants})
    lines = tables.ngram_lines(spark, tables_dir).where(F.col("corpus").isin(*langs))
    stops = R.stop_list(core.clean_stop_table(spark, tables_dir), core.STOP_LIST_LANG)
    # One parse of the needed corpora, written once; each variant is a filter of that table.
    records = materialize(R.flag_stop_pairs(core.clean_records(spread(lines), keep_cols=["corpus"]), stops),
                          "request-records")
    scored = None
    for v in variants:
        part = records.where(F.col("corpus") == v["lang"])
        if v["remove_stop_words"]:
            part = part.where(~F.col("has_stop"))
        tagged = part.select(F.col("corpus").alias("lang"), F.lit(v["remove_stop_words"]).alias("remove_stop_words"),
                             "decade", "w1", "w2", "occurrences")
        scored = tagged if scored is None else scored.unionByName(tagged)
    return core.relative(core.scores(core.pair_statistics(scored, by), by), by).select(*by, *SCORED_PAIR)


def matched(rel: DataFrame, valid: DataFrame, how: str = "inner") -> DataFrame:
    """Scored pairs with the requests of their variant whose thresholds they pass."""
    by = ["lang", "remove_stop_words"]
    req = checked_broadcast(valid.select("request_id", *[F.col(c).alias(f"_r_{c}") for c in by],
                                         "min_pmi", "rel_min_pmi"))
    cond = ((rel["lang"] == req["_r_lang"]) & (rel["remove_stop_words"] == req["_r_remove_stop_words"])
            & (rel["pmi"] >= req["min_pmi"]) & (rel["rel_pmi"] >= req["rel_min_pmi"]))
    return rel.join(req, cond, how)


def number_matches(ordered: DataFrame, valid: DataFrame) -> DataFrame:
    """Every request's pairs among the ``ordered`` scores, with their position in the request's own result.

    Each task counts what its rows add to every request, so rows are never
    shuffled once per request.
    """
    requests = valid.collect()  # requests are submitted by hand
    ids = np.array([r["request_id"] for r in requests], dtype=np.int64)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = np.zeros(len(ids), dtype=np.int64)
        for batch in filter(len, batches):
            lang, flag, pmi, share = (batch[c].to_numpy() for c in ("lang", "remove_stop_words", "pmi", "rel_pmi"))
            passes = np.stack([(lang == r["lang"]) & (flag == r["remove_stop_words"]) & (pmi >= r["min_pmi"])
                               & (share >= r["rel_min_pmi"]) for r in requests], axis=1)
            place = before + np.cumsum(passes, axis=0)
            before = place[-1]
            row, request = np.nonzero(passes)
            yield batch.iloc[row][["_part", *SCORED_PAIR]].assign(request_id=ids[request], _place=place[row, request])

    found = materialize(ordered.withColumn("_part", F.spark_partition_id()).mapInPandas(
        places, "request_id long, decade int, w1 string, w2 string, pmi double, rel_pmi double, _part int, _place long"), "request-places")
    earlier = Window.partitionBy("request_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = found.groupBy("request_id", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "request_id", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return found.join(checked_broadcast(offsets), ["request_id", "_part"]).select(
        "request_id", *SCORED_PAIR, (F.col("_before") + F.col("_place")).alias("position"))


def collocations_for_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every valid request's collocations in one job.

    Invalid requests are written with their reason; each valid request's result
    goes to its own folder.
    """
    out_dir = out_dir or new_work_dir(spark, "requests")
    checked = keep(checked_requests(tables.run_requests(spark, tables_dir)))
    checked.where(~F.col("valid")).select("request_id", "reason").write.parquet(f"{out_dir}/invalid")
    valid = checked.where(F.col("valid")).drop("valid", "reason")
    passing = materialize(matched(request_scores(spark, tables_dir, valid), valid, "left_semi"), "passing")
    # All requests of a variant share one order, so scores are sorted before they are matched.
    order = {f"_o{i}": c for i, c in enumerate(core.result_order())}
    parts, keys = int(spark.conf.get("spark.sql.shuffle.partitions")), ["lang", "remove_stop_words", *order]
    ordered = passing.withColumns(order).repartitionByRange(parts, *keys).sortWithinPartitions(*keys).drop(*order)
    result = number_matches(ordered, valid)
    lines = matched(ordered.withColumn("_row", F.monotonically_increasing_id()), valid).select(
        "request_id", "_row", F.concat(K.pair_key(), F.lit("\t"), java_double_text("pmi")).alias("line"))
    lines.sortWithinPartitions("request_id", "_row").drop("_row").write.partitionBy("request_id").text(f"{out_dir}/results")
    for request in valid.select("request_id").collect():  # requests are submitted by hand; some match no pair
        make_folder(spark, f"{out_dir}/results/request_id={request['request_id']}")
    return result


# Reference SQL (DuckDB, tables as views) for the argument checks.
VALIDATE_RUN_REQUESTS_SQL = r"""
WITH a AS (
  SELECT request_id, args,
         regexp_replace(args[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t0,
         regexp_replace(args[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t1
  FROM run_requests
),
r AS (
  SELECT *, CASE
    WHEN args IS NULL THEN 'no_args'
    WHEN len(args) <> 4 THEN 'arg_count'
    WHEN list_contains(list_transform(args, lambda x: x IS NULL), true) THEN 'null_arg'
    WHEN args[3] NOT IN ('eng', 'heb') THEN 'lang'
    WHEN args[4] NOT IN ('0', '1') THEN 'stop_flag'
    WHEN NOT regexp_full_match(t0, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'min_pmi'
    WHEN NOT regexp_full_match(t1, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'rel_min_pmi'
  END AS reason FROM a
)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN t0::DOUBLE END AS min_pmi,
       CASE WHEN reason IS NULL THEN t1::DOUBLE END AS rel_min_pmi,
       CASE WHEN reason IS NULL THEN args[3] END AS lang,
       CASE WHEN reason IS NULL THEN args[4] = '0' END AS remove_stop_words
FROM r"""
COLLOCATION_RUN_QUARANTINE_SQL = f"""
SELECT source_file, rec_key, arrived_at, value, reason FROM ({QUARANTINE_MALFORMED_LINES_SQL}) WHERE corpus = 'eng'"""
COLLOCATION_RUN_SQL = _DEFAULT_RUN_SQL + """
SELECT decade, w1, w2, pmi, rel_pmi, row_number() OVER (ORDER BY decade, round(pmi, 6), w1, w2) AS position
FROM result"""
INITIAL_COUNT_JOB_SQL = "WITH " + _clean_records_sql(remove_stop=True) + """
SELECT decade, w1, w2, sum(occurrences)::BIGINT AS c12, count(*)::BIGINT AS n_records FROM records GROUP BY ALL"""
HAND_OVER_STAGE_FILES_SQL = _DEFAULT_RUN_SQL + """,
words AS (SELECT decade, w1 AS w FROM counts UNION SELECT decade, w2 FROM counts)
SELECT 'engoutput' AS path, decade, count(*) AS keys FROM counts GROUP BY decade
UNION ALL SELECT 'engoutput1', decade, count(*) FROM words GROUP BY decade
UNION ALL SELECT 'engoutput2', decade, count(*) FROM stats GROUP BY decade
UNION ALL SELECT 'engoutput3/part-00000', decade, 1 FROM totals
UNION ALL SELECT 'engoutput4', decade, count(*) FROM scores WHERE pmi IS NOT NULL GROUP BY decade
UNION ALL SELECT 'engoutput5/part-00000', decade, 1 FROM sums
UNION ALL SELECT 'engoutput6', decade, count(*) FROM result GROUP BY decade"""
