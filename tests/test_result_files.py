"""Result text is in result order, per-decade stages are one named file, and streams publish what they should."""

import glob
import os
from datetime import timedelta

from pyspark.sql import functions as F

from tests.helpers import T0
from wordbond.plans import core, runs
from wordbond.sources.tables import NGRAM_LINES
from wordbond.streaming import jobs


def _lines(folder):
    return [line for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part, encoding="utf-8").read().splitlines()]


def test_run_writes_results_in_order(spark, data_dir, scratch):
    out = f"{scratch}/run"
    result = runs.collocation_run(spark, f"{data_dir}/sf0.001", "5.0", "0", "eng", "0", out_dir=out)
    expected = [f"{r.w1} {r.w2} {r.decade}" for r in result.orderBy("position").collect()]
    assert [line.split("\t")[0] for line in _lines(f"{out}/engoutput6")] == expected
    for stage in ("output3", "output5"):
        assert [os.path.basename(f) for f in glob.glob(f"{out}/eng{stage}/part-*")] == ["part-00000"]


def test_every_valid_request_has_a_folder(spark, data_dir, scratch):
    runs.collocations_for_requests(spark, f"{data_dir}/sf0.001", out_dir=f"{scratch}/requests")
    valid = runs.validate_run_requests(spark, f"{data_dir}/sf0.001").where("valid").count()
    assert len(glob.glob(f"{scratch}/requests/results/request_id=*")) == valid


def _deliver(spark, folder, rows):
    """Add one part file of invented shard lines to a tables folder."""
    part = spark.createDataFrame([("f1", key, value, "eng", at) for key, value, at in rows], NGRAM_LINES)
    part.coalesce(1).write.mode("append").parquet(f"{folder}/ngram_lines.parquet")


def test_delivery_in_two_batches_is_merged_whole(spark, scratch):
    later = T0 + timedelta(days=7)
    _deliver(spark, scratch, [(1, "red fox\t1990\t3\t1", T0), (2, "red fox\t1991\t4\t1", T0)])
    jobs.upsert_pair_counts(spark, scratch, out_dir=f"{scratch}/out")
    _deliver(spark, scratch, [(2, "red fox\t1991\t4\t1", T0), (3, "red fox\t1992\t5\t1", T0)])
    assert [r.c12 for r in jobs.upsert_pair_counts(spark, scratch, out_dir=f"{scratch}/out").collect()] == [12]
    _deliver(spark, scratch, [(1, "red fox\t1990\t3\t1", later)])
    assert [r.c12 for r in jobs.upsert_pair_counts(spark, scratch, out_dir=f"{scratch}/out").collect()] == [12]


def test_empty_result_replaces_the_previous_one(spark, scratch):
    spark.createDataFrame([], "lang string, word string").write.parquet(f"{scratch}/stop_words.parquet")
    args = ("0.5", "0", "eng", "1")
    _deliver(spark, scratch, [(1, "red fox\t1990\t3\t1", T0), (2, "old oak\t1990\t3\t1", T0)])
    assert jobs.stream_collocations(spark, scratch, *args, out_dir=f"{scratch}/out").count() == 2
    # One pair now makes up nearly all of the decade, and the others share its words.
    _deliver(spark, scratch, [(3, "red oak\t1990\t90000\t1", T0), (4, "old fox\t1990\t90000000\t1", T0)])
    batch = runs.run_stages(spark, core.clean_records(
        spark.read.parquet(f"{scratch}/ngram_lines.parquet")), runs.parse_run_args(args), f"{scratch}/batch")
    assert jobs.stream_collocations(spark, scratch, *args, out_dir=f"{scratch}/out").count() == batch.count()
