"""Earlier runs against the current corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators.joins import lookup_join, materialize
from wordbond.plans.runs import checked_requests, matched, request_scores
from wordbond.plans.stages import resume_stopped_runs
from wordbond.sources import stage_files, tables


def compare_with_earlier_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun every earlier run's request on the current corpus and set the two results side by side.

    Covers runs with committed counts or a committed result and a valid request;
    stopped runs are finished first.  A pair that only one result holds has a
    null score in the other.  Requests are scored once, however many runs share them.

    Every run's current result is a part of the same few scores.  So scores meet
    the earlier results once per pair, and are copied to the runs only in the output.
    """
    rows = tables.stage_lines(spark, tables_dir)
    usable = stage_files.committed_stages(rows).where(F.col("stage").isin("output", "output6")).select("run_id").distinct()
    valid = checked_requests(tables.run_requests(spark, tables_dir)).where("valid").drop("valid", "reason")
    runs = materialize(rows.select("run_id", "request_id").distinct().join(usable, "run_id").join(valid, "request_id"), "compared-runs")
    variant, pair = ["lang", "remove_stop_words"], ["decade", "w1", "w2"]
    requests = runs.drop("run_id").distinct()
    scores = materialize(matched(request_scores(spark, tables_dir, requests), requests, "left_semi"), "current-scores")
    earlier = materialize(lookup_join(resume_stopped_runs(spark, tables_dir), runs.select("run_id"), ["run_id"], "left_semi").select(
        "run_id", *pair, F.col("pmi").alias("earlier_pmi")), "earlier-results")

    def passes(thresholds: Column) -> Column:
        return (F.col("pmi") >= thresholds["min_pmi"]) & (F.col("rel_pmi") >= thresholds["rel_min_pmi"])

    thresholds = F.struct("min_pmi", "rel_min_pmi")
    held = lookup_join(earlier, runs, ["run_id"]).join(scores, [*variant, *pair], "left").select(
        "run_id", *pair, "earlier_pmi", F.when(passes(thresholds), F.col("pmi")).alias("current_pmi"))
    asking = runs.groupBy(*variant).agg(F.collect_set(F.struct("run_id", "min_pmi", "rel_min_pmi")).alias("runs"))
    holding = earlier.groupBy(*pair).agg(F.collect_set("run_id").alias("holding"))
    current = F.transform(F.filter("runs", passes), lambda run: run["run_id"])
    gained = scores.join(holding, pair, "left").join(F.broadcast(asking), variant).select(
        F.explode(F.array_except(current, F.coalesce("holding", F.array().cast("array<bigint>")))).alias("run_id"),
        *pair, F.lit(None).cast("double").alias("earlier_pmi"), F.col("pmi").alias("current_pmi"))
    return held.unionByName(gained)
