"""Hard negatives against a plain version that scores everything.  All vectors are invented."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordbond.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, v string"


def _plain(rows, anchors, positives=5, negatives=10):
    ok = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v])
            for i, label, v, *_ in rows if i is not None and label is not None and ok(v)}
    out = set()
    for a in filter(anchors, rows):
        score = {i: sum(x * y for x, y in zip(rows[a][1], v)) for i, (_, v) in rows.items()}
        order = sorted(rows, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and rows[i][0] == rows[a][0]][:positives]:
            inside = [i for i in order if rows[i][0] != rows[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, turn + 1, n, score[p], score[n]) for turn, n in enumerate(inside[:negatives])}
    return out


def _rows():
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(4), [x + rng.gauss(0, .3) for x in rng.choice(centres)], 1, "v") for i in range(700)]
    rows += [(1000 + i, i % 2, [1.0, 1.0, 0.5, 0.0, 0.0, 0.25], 1, "v") for i in range(60)]  # copies, tied scores
    rows += [(2000, None, [1.0] * 6, 1, "v"), (2010, 1, None, 1, "v"), (2020, 1, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, "v"),
             (2030, 2, [float("nan")] * 6, 1, "v"), (2040, 2, [float("inf")] * 6, None, None), (None, 1, [1.0] * 6, 1, "v"),
             (2050, 3, [1.0, 2.0], 1, "v"), (2060, 3, [], 1, "v"), (2070, 3, [0.0] * 6, 1, "v")]
    return rows


@pytest.mark.parametrize("tree, block, team", [(500, 10_000, 10_000), (9, 100, 20)])
def test_equals_scoring_everything(spark, monkeypatch, tree, block, team):
    for name, value in (("TREE", tree), ("BLOCK", block), ("ANCHORS", team)):
        monkeypatch.setattr(H, name, value)
    rows = _rows()
    vectors = spark.createDataFrame(rows + rows[:40], SCHEMA)
    found = [tuple(r) for r in H.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows, lambda i: i % 10 == 0)


def test_few_or_no_rows(spark):
    for rows in ([], [(10, 1, [1.0], 1, "v")], [(10, 1, [1.0], 1, "v"), (11, 1, [2.0], 1, "v"), (12, 2, [1.0], 1, "v")]):
        found = H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
        assert {tuple(r) for r in found} == _plain(rows, lambda i: i % 10 == 0)


def test_bounds_spare_most_scores():
    """Anchors close to each other leave few rows to score."""
    rng = np.random.default_rng(1)
    import pandas as pd
    points = rng.integers(-200, 200, (5000, 8))
    anchors = pd.DataFrame({"vec_id": range(50), "label": 0, "v": list(np.array([90] * 8) + rng.integers(-3, 4, (50, 8)))})
    top = lambda place, low, high: high >= H.at_least(low, 5)
    scored = 0
    for place, chosen, scores in H.bounded_scores(tree := H.spanning_tree(anchors), points, top):
        exact = points @ tree["v"].iloc[place]
        assert set(np.sort(exact)[-5:]) <= set(scores) and (exact[chosen] == scores).all()
        scored += len(chosen) if place else 0
    assert scored < 0.05 * 49 * len(points)
