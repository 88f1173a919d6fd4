"""Round trips through SequenceFiles and single keyed-text folders."""

from tests.helpers import lines_df, rows_by_key
from tests.test_golden import GOLDEN
from wordbond.operators import counts as C
from wordbond.plans import core
from wordbond.sources.sequence_files import convert_sequence_files, read_sequence_file


def test_sequence_file_round_trip(spark, scratch):
    path = f"{scratch}/seq"
    # Keys above 2**31 so that they are written as LongWritable, as shard files hold them.
    spark.sparkContext.parallelize([(2 ** 40 + i, v) for i, v in enumerate(GOLDEN)], 2).saveAsSequenceFile(path)
    back = read_sequence_file(spark, path)
    assert sorted((r.rec_key, r.value) for r in back.collect()) == [(2 ** 40 + i, v) for i, v in enumerate(GOLDEN)]
    convert_sequence_files(spark, path, f"{scratch}/parquet", "eng", "eng-all/2gram/golden.seq")
    lines = spark.read.parquet(f"{scratch}/parquet")
    via_seq = rows_by_key(C.bigram_counts(core.clean_records(lines)), ["decade", "w1", "w2"], ["c12"])
    direct = rows_by_key(C.bigram_counts(core.clean_records(lines_df(spark, GOLDEN))), ["decade", "w1", "w2"], ["c12"])
    assert via_seq == direct


def test_score_first_order(spark):
    recs = core.clean_records(lines_df(spark, GOLDEN))
    rows = core.collocations(recs, 0.0, 0.0, by_decade=False).collect()
    expected = sorted(rows, key=lambda r: (round(r.pmi, 6), r.w1, r.w2, r.decade))
    assert [r.position for r in expected] == list(range(1, len(rows) + 1))
    assert [r.decade for r in expected] != sorted(r.decade for r in expected)
