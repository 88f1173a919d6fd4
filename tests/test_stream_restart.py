"""Streaming jobs stopped after one delivery and restarted after the next count every line once."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.helpers import rows_by_key
from wordbond.operators import counts as C
from wordbond.plans import core
from wordbond.sources.tables import NGRAM_LINES
from wordbond.streaming import jobs

T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)
# Invented shard lines: two files, the first delivered again later, one malformed line.
FIRST = [("eng-all/2gram/a.seq", 0, "strong tea\t1990\t3", "eng", T0),
         ("eng-all/2gram/a.seq", 20, "green tea\t1991\t2", "eng", T0),
         ("eng-all/2gram/a.seq", 40, "green tea\t19x1\t2", "eng", T0),
         ("heb-all/2gram/b.seq", 0, "בית ספר\t1990\t4", "heb", T0)]
SECOND = [(f, k, v, c, T0 + timedelta(days=9)) for f, k, v, c, _ in FIRST[:2]] + \
         [("eng-all/2gram/c.seq", 0, "strong tea\t1995\t1", "eng", T0 + timedelta(days=9))]


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, NGRAM_LINES).coalesce(1).write.mode("append").parquet(f"{folder}/ngram_lines.parquet")


def test_pair_counts_survive_a_restart(spark, scratch):
    tables_dir, out = f"{scratch}/tables", f"{scratch}/out"
    _deliver(spark, tables_dir, FIRST)
    first = jobs.stream_pair_counts(spark, tables_dir, out_dir=out)
    assert rows_by_key(first, ["w1", "w2", "decade"], ["c12"]) == {("strong", "tea", 1990): (3,),
                                                                   ("green", "tea", 1990): (2,),
                                                                   ("בית", "ספר", 1990): (4,)}
    _deliver(spark, tables_dir, SECOND)
    again = jobs.stream_pair_counts(spark, tables_dir, out_dir=out)
    lines = spark.read.schema(NGRAM_LINES).parquet(f"{tables_dir}/ngram_lines.parquet")
    batch = C.bigram_counts(core.clean_records(lines, keep_cols=["corpus"]), ["corpus"])
    key, cols = ["corpus", "decade", "w1", "w2"], ["c12", "n_records"]
    assert rows_by_key(again, key, cols) == rows_by_key(batch, key, cols)
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_upsert_skips_redelivered_files(spark, scratch):
    tables_dir, out = f"{scratch}/tables", f"{scratch}/out"
    _deliver(spark, tables_dir, FIRST)
    jobs.upsert_pair_counts(spark, tables_dir, out_dir=out)
    _deliver(spark, tables_dir, SECOND)
    merged = rows_by_key(jobs.upsert_pair_counts(spark, tables_dir, out_dir=out), ["w1", "w2", "decade"],
                         ["c12", "n_records"])
    # a.seq came again in the second delivery and is skipped; c.seq is new.
    assert merged == {("strong", "tea", 1990): (4, 2), ("green", "tea", 1990): (2, 1), ("בית", "ספר", 1990): (4, 1)}


def test_dedup_emits_each_record_once_across_restarts(spark, scratch):
    tables_dir, out = f"{scratch}/tables", f"{scratch}/out"
    _deliver(spark, tables_dir, FIRST)
    jobs.stream_dedup_lines(spark, tables_dir, out_dir=out)
    _deliver(spark, tables_dir, SECOND)
    records = jobs.stream_dedup_lines(spark, tables_dir, out_dir=out)
    assert records.count() == 5
    late = records.where(F.col("arrived_at") > F.lit(T0)).collect()
    assert [r.source_file for r in late] == ["eng-all/2gram/c.seq"]


def test_collocations_republished_after_a_restart(spark, scratch):
    tables_dir, out = f"{scratch}/tables", f"{scratch}/out"
    _deliver(spark, tables_dir, FIRST)
    jobs.stream_collocations(spark, tables_dir, "0", "0", "eng", "1", out_dir=out)
    _deliver(spark, tables_dir, SECOND)
    live = jobs.stream_collocations(spark, tables_dir, "0", "0", "eng", "1", out_dir=out)
    records = core.run_records(spark, tables_dir, "eng")
    batch = core.collocations(records, 0.0, 0.0)
    key, cols = ["decade", "w1", "w2"], ["pmi", "rel_pmi", "position"]
    assert rows_by_key(live, key, cols) == rows_by_key(batch, key, cols)
