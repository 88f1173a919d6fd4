"""Frequent items against exact counts, with summaries too small for all items.  Rows are invented."""

import random
from collections import Counter

from wordbond.operators import frequent


def test_summaries_lose_no_frequent_item(spark, monkeypatch):
    monkeypatch.setattr(frequent, "MERGED_ROWS", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        rng, rows = random.Random(1), []
        for i in range(6000):
            item = f"often{rng.randrange(6)}" if rng.random() < .7 else f"rare{i}"
            rows.append((rng.choice("ab"), item, rng.randint(0, 9)))
        rows.append(("a", None, 5))
        total, counts = Counter(), Counter()
        for group, item, weight in rows:
            total[group] += weight
            counts[group, item] += weight if item else 0
        table = spark.createDataFrame(rows, "g string, item string, w long").repartition(3)
        found = [tuple(r) for r in frequent.frequent_items(table, ["g"], ["item"], "w", 0.1).collect()]
        assert sorted(found) == sorted((*k, n) for k, n in counts.items() if n >= 0.1 * total[k[0]])
        assert found
        assert frequent.frequent_items(table.limit(0), ["g"], ["item"], "w", 0.1).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_words_stay_out_of_the_summaries(spark, monkeypatch):
    table = spark.createDataFrame([("a", "often", 9), ("a", "rare", 1)], "g string, item string, w long")
    seen, original = [], type(table).mapInPandas
    monkeypatch.setattr(type(table), "mapInPandas", lambda df, *args: seen.append(df.dtypes) or original(df, *args))
    found = frequent.frequent_items(table, ["g"], ["item"], "w", 0.5)
    assert [tuple(r) for r in found.collect()] == [("a", "often", 9)]
    assert seen == [[("group", "bigint"), ("item", "bigint"), ("weight", "double")]]
