"""A word that half of all pairs share is spread over tasks and lines.  Pairs are invented."""

import pytest

from wordbond.operators import counts as C
from wordbond.operators.joins import materialize


@pytest.fixture(scope="module")
def counts(spark):
    """4,000 pairs that start with 'the', 500 that end with it, and 4,000 others."""
    return materialize(spark.range(4000).selectExpr(
        "1L as run_id", "1990 as decade",
        """inline(array(struct('the' as w1, concat('w', id) as w2, id % 7 + 1 as c12),
                        struct(concat('a', id % 900) as w1, if(id % 8 = 0, 'the', concat('b', id)) as w2, 2L as c12)))""")
        .groupBy("run_id", "decade", "w1", "w2").sum("c12").withColumnRenamed("sum(c12)", "c12"), "test-counts")


def test_marginals_split_the_frequent_word(spark, counts):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.files.maxPartitionBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = C.attach_marginals(counts.repartition(16), ["run_id"])
        assert joined.count() == counts.count()
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
