"""A batch of requests returns, per request, exactly the rows of a single run with its arguments."""

from pyspark.sql import functions as F

from tests.helpers import rows_by_key
from wordbond.plans import runs
from wordbond.plans.core import collocations, run_records


def test_requests_equal_single_runs(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    batch = runs.collocations_for_requests(spark, sf, out_dir=scratch)
    checked = runs.validate_run_requests(spark, sf).where("valid").collect()
    assert {r.request_id for r in batch.select("request_id").distinct().collect()} <= {r.request_id for r in checked}
    key, cols = ["decade", "w1", "w2"], ["pmi", "rel_pmi", "position"]
    seen = set()
    for req in checked:
        variant = (req.lang, req.remove_stop_words, req.min_pmi, req.rel_min_pmi)
        if variant in seen:
            continue
        seen.add(variant)
        single = collocations(run_records(spark, sf, req.lang, req.remove_stop_words), req.min_pmi, req.rel_min_pmi)
        got = batch.where(F.col("request_id") == req.request_id)
        assert rows_by_key(got, key, cols, 9) == rows_by_key(single, key, cols, 9)
        if len(seen) >= 4:
            break
    invalid = spark.read.parquet(f"{scratch}/invalid")
    assert invalid.count() == runs.validate_run_requests(spark, sf).where("not valid").count()


def test_positions_run_on_across_partitions(spark):
    scores = spark.range(90).selectExpr(
        "if(id < 60, 'eng', 'heb') AS lang", "id % 2 = 0 AS remove_stop_words", "1990 AS decade", "string(id) AS w1", "'x' AS w2",
        "double(id) AS pmi", "if(id = 40, null, 0.5D) AS rel_pmi").repartitionByRange(4, "pmi").sortWithinPartitions("pmi")
    requests = spark.createDataFrame([(1, 10.0, 0.0, "eng", True), (2, 30.0, 0.5, "eng", True), (3, 0.0, 0.6, "heb", False)],
                                     "request_id long, min_pmi double, rel_min_pmi double, lang string, remove_stop_words boolean")
    found = {(r.request_id, r.position): int(r.w1) for r in runs.number_matches(scores, requests).collect()}
    passing = {request: [i for i in range(least, 60, 2) if i != 40] for request, least in ((1, 10), (2, 30))}
    assert found == {(request, place): i for request, ids in passing.items() for place, i in enumerate(ids, 1)}
