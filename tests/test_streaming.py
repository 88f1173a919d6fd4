"""Streaming jobs end where the batch jobs end, and a second run over the same input changes nothing."""

from pyspark.sql import functions as F

from tests.helpers import rows_by_key
from wordbond.operators import counts as C
from wordbond.plans import core
from wordbond.plans.analysis import once_per_record_lines
from wordbond.plans.runs import collocation_run
from wordbond.sources import tables
from wordbond.streaming import jobs


def test_stream_pair_counts_equal_batch_counts(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    streamed = jobs.stream_pair_counts(spark, sf, out_dir=scratch)
    batch = C.bigram_counts(core.clean_records(tables.ngram_lines(spark, sf), keep_cols=["corpus"]), ["corpus"])
    key, cols = ["corpus", "decade", "w1", "w2"], ["c12", "n_records"]
    assert rows_by_key(streamed, key, cols) == rows_by_key(batch, key, cols)
    again = jobs.stream_pair_counts(spark, sf, out_dir=scratch)
    assert rows_by_key(again, key, cols) == rows_by_key(batch, key, cols)


def test_stream_collocations_equal_the_batch_run(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    key, cols = ["decade", "w1", "w2"], ["pmi", "position"]
    streamed = rows_by_key(jobs.stream_collocations(spark, sf, out_dir=scratch), key, cols)
    assert streamed == rows_by_key(collocation_run(spark, sf), key, cols)


def test_stream_dedup_keeps_the_first_copy(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    streamed = jobs.stream_dedup_lines(spark, sf, out_dir=scratch)
    batch = once_per_record_lines(tables.ngram_lines(spark, sf))
    key, cols = ["source_file", "rec_key"], ["value", "arrived_at"]
    assert rows_by_key(streamed, key, cols) == rows_by_key(batch, key, cols)
    assert jobs.stream_dedup_lines(spark, sf, out_dir=scratch).count() == streamed.count()


def test_arrival_windows_close_once(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    windows = jobs.stream_arrival_windows(spark, sf, out_dir=scratch)
    lines = tables.ngram_lines(spark, sf)
    last = lines.agg(F.max("arrived_at")).first()[0]
    hourly = lines.groupBy("corpus", F.window("arrived_at", "1 hour").alias("w")).count()
    closed = hourly.where(F.col("w.end").cast("long") <= F.lit(last).cast("long") - 3600)
    assert windows.count() == closed.count()
    assert windows.groupBy("corpus", "window_start").count().where("count > 1").count() == 0
