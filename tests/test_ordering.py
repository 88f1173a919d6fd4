"""Global numbering and top-k against brute force on small invented rows."""

import random

from pyspark.sql import functions as F

from wordbond.operators.ordering import number_rows, top_k


def test_number_rows_matches_a_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([1990, 2000, 2010]), f"w{rnd.randint(0, 50)}", f"v{i}", rnd.choice([0.5, 1.0, 1.0000001, 2.0]))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "decade int, w1 string, w2 string, pmi double").repartition(7)
    got = {(r.decade, r.w1, r.w2): r.position
           for r in number_rows(df, [F.col("decade"), F.round("pmi", 6), F.col("w1"), F.col("w2")]).collect()}
    expected = sorted(rows, key=lambda r: (r[0], round(r[3], 6), r[1], r[2]))
    assert got == {(r[0], r[1], r[2]): i + 1 for i, r in enumerate(expected)}


def test_number_rows_within_groups(spark):
    rows = [(g, i) for g in ("a", "b", "c") for i in range(300)] + [("hot", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, x int").repartition(5)
    got = number_rows(df, ["x"], by=["g"]).collect()
    assert all(r.position == r.x + 1 for r in got)
    assert len(got) == len(rows)


def test_number_rows_of_nothing(spark):
    df = spark.createDataFrame([], "decade int, w1 string")
    assert number_rows(df, ["decade", "w1"]).count() == 0


def test_top_k_per_group(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 4), f"p{i}", rnd.random()) for i in range(1500)]
    df = spark.createDataFrame(rows, "g int, p string, s double")
    got = {(r.g, r.p): r.rank for r in top_k(df, 10, ["g"], [F.col("s").desc(), F.col("p")]).collect()}
    expected = {}
    for g in range(5):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        expected.update({(g, r[1]): i + 1 for i, r in enumerate(ranked)})
    assert got == expected


def test_top_k_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    plan = top_k(df, 5, ["g"], [F.col("v").desc()])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
