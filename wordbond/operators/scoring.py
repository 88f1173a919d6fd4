"""Scoring: pointwise mutual information, its normalized form, decade sums and shares, thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.operators.joins import lookup_join

TOTALS = ("weighted", "corpus")


def _keys(by: Sequence[str]) -> list[str]:
    return [*by, "decade"]


def pmi_expr(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """ln c12 + ln n - ln c1 - ln c2 in natural logs; null when any argument is 0 or negative."""
    return F.log(c12.cast("double")) + F.log(n.cast("double")) - F.log(c1.cast("double")) - F.log(c2.cast("double"))


def attach_totals(pair_stats: DataFrame, totals: DataFrame, by: Sequence[str] = (), total: str = "weighted") -> DataFrame:
    """Add ``n``: the decade's weighted or corpus total, looked up in the (small) totals table."""
    if total not in TOTALS:
        raise ValueError(f"total must be one of {TOTALS}, not {total!r}")
    column = "n_weighted" if total == "weighted" else "n_corpus"
    k = _keys(by)
    return lookup_join(pair_stats, totals.select(*k, F.col(column).alias("n")), k)


def pmi(with_n: DataFrame) -> DataFrame:
    """Add ``pmi`` from c12, c1, c2 and n (no smoothing, no minimum count)."""
    return with_n.withColumn("pmi", pmi_expr(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n")))


def npmi(scored: DataFrame, pmi_col: str = "pmi", n_col: str = "n") -> DataFrame:
    """Add ``npmi`` = pmi / (ln n - ln c12), in [-1, 1]; 1 when the pair is the whole decade.

    Meaningful only with the corpus total, where 0 means independence.
    """
    denominator = F.log(F.col(n_col).cast("double")) - F.log(F.col("c12").cast("double"))
    value = (
        F.when(F.col(pmi_col).isNull(), F.lit(None).cast("double"))
        .when(F.col("c12") == F.col(n_col), F.lit(1.0))
        .when(denominator != 0, F.col(pmi_col) / denominator)
    )
    return scored.withColumn("npmi", value)


def score_sums(scores: DataFrame, by: Sequence[str] = (), score_col: str = "pmi",
               sum_col: str = "pmi_sum", count_col: str = "scored_pairs") -> DataFrame:
    """Per decade: the sum of non-null scores (negative ones included) and how many were summed."""
    return scores.groupBy(*_keys(by)).agg(
        F.coalesce(F.sum(score_col), F.lit(0.0)).alias(sum_col),
        F.count(score_col).alias(count_col),
    )


def relative_scores(scores: DataFrame, sums: DataFrame, by: Sequence[str] = (), score_col: str = "pmi",
                    sum_col: str = "pmi_sum", rel_col: str = "rel_pmi") -> DataFrame:
    """Add each pair's share of its decade's score sum; null when the score is null or the sum is 0.

    A negative sum flips the sign of every share in its decade.
    """
    k = _keys(by)
    joined = lookup_join(scores, sums.select(*k, sum_col), k, "left")
    share = F.when(F.col(score_col).isNotNull() & (F.col(sum_col) != 0), F.col(score_col) / F.col(sum_col))
    return joined.withColumn(rel_col, share).drop(sum_col)


def passes(score_col: str, rel_col: str, min_score: float, rel_min: float) -> Column:
    """Both inclusive thresholds; a null or non-finite value never passes."""
    s, r = F.col(score_col), F.col(rel_col)
    finite = ~F.isnan(s) & ~F.isnan(r) & (F.abs(s) != float("inf")) & (F.abs(r) != float("inf"))
    return F.coalesce((s >= F.lit(float(min_score))) & (r >= F.lit(float(rel_min))) & finite, F.lit(False))


def threshold(rel: DataFrame, min_score: float, rel_min: float, score_col: str = "pmi",
              rel_col: str = "rel_pmi") -> DataFrame:
    """Keep the pairs passing both the absolute and the relative threshold."""
    return rel.where(passes(score_col, rel_col, min_score, rel_min))
