"""Counting: pair counts, first/second-word marginals, the word index and decade totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordbond.operators.joins import checked_broadcast, materialize

# Partners that one line of a split word index lists, about; words with more have several lines.
LINE_PARTNERS = 100_000


def _keys(by: Sequence[str]) -> list[str]:
    return [*by, "decade"]


def bigram_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (by, decade, w1, w2): ``c12`` sums the occurrences, ``n_records`` counts records.

    Spark aggregates partially before the shuffle, so a pair repeated on a
    third of all lines still reaches its reducer as one row per map task.
    """
    return records.groupBy(*_keys(by), "w1", "w2").agg(
        F.sum("occurrences").alias("c12"), F.count(F.lit(1)).alias("n_records")
    )


def attach_marginals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Give each counted pair ``c1`` (sum of c12 over its first word) and ``c2`` (over its second).

    Each marginal is a partial aggregate joined back on (decade, word).  A word
    that starts a large share of all pairs makes one join key hot.  Spark splits
    such a key only if both sides come straight from a shuffle, so the marginals
    are written first.
    """
    k = _keys(by)
    first = counts.groupBy(*k, "w1").agg(F.sum("c12").alias("c1"))
    second = counts.groupBy(*k, "w2").agg(F.sum("c12").alias("c2"))
    first, second = materialize(first, "first-words"), materialize(second, "second-words")
    return (
        counts.join(first, [*k, "w1"])
        .join(second, [*k, "w2"])
        .select(*k, "w1", "w2", "c12", "c1", "c2")
    )


def _roles(counts: DataFrame, k: list[str]) -> DataFrame:
    """Every pair twice: once for the word that starts it, once for the word that ends it."""
    return counts.select(
        *k,
        F.explode(F.array(
            F.struct(F.col("w1").alias("word"), F.lit(True).alias("is_first"),
                     F.col("w2").alias("partner"), F.col("c12").alias("c12")),
            F.struct(F.col("w2").alias("word"), F.lit(False).alias("is_first"),
                     F.col("w1").alias("partner"), F.col("c12").alias("c12")),
        )).alias("r"),
    ).select(*k, "r.*")


def _position_totals() -> list[Column]:
    in_role = lambda role: F.coalesce(F.sum(F.when(role, F.col("c12"))), F.lit(0).cast("bigint"))
    return [in_role(F.col("is_first")).alias("c1"), in_role(~F.col("is_first")).alias("c2")]


def _partner_lists() -> list[Column]:
    item = F.struct(F.col("partner"), F.col("c12"))
    return [F.sort_array(F.collect_list(F.when(F.col("is_first"), item))).alias("starts"),
            F.sort_array(F.collect_list(F.when(~F.col("is_first"), item))).alias("ends")]


def word_index(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (decade, word): first- and second-position totals and the pairs the word starts and ends.

    ``starts`` holds (partner=w2, c12) and ``ends`` (partner=w1, c12), each sorted
    by partner; empty lists are empty arrays.  A word's lists hold one item per distinct partner, in one
    row; ``split_word_index`` has rows of bounded size instead.
    """
    k = _keys(by)
    return _roles(counts, k).groupBy(*k, "word").agg(*_position_totals(), *_partner_lists())


def split_word_index(counts: DataFrame, by: Sequence[str] = (), line_partners: int | None = None) -> DataFrame:
    """The word index with the lists of frequent words dealt out to several rows.

    Each row has the word's whole totals and a part of its lists, about
    ``line_partners`` items at most, so whoever adds up items gets the same
    result as from ``word_index``.  The words that need several rows are few and
    found by a partial aggregate; the part of an item depends on its partner, so
    a word that half of all pairs share is spread over many tasks.
    """
    k, most = _keys(by), line_partners or LINE_PARTNERS
    roles = _roles(counts, k)
    frequent = materialize(
        roles.groupBy(*k, "word").agg(F.count(F.lit(1)).alias("_items"), *_position_totals()).where(F.col("_items") > most)
        .select(*k, "word", F.ceil(F.col("_items") / most).alias("_parts"), F.struct("c1", "c2").alias("_whole")),
        "frequent-words")
    dealt = roles.join(checked_broadcast(frequent), [*k, "word"], "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("partner"), "_parts"), F.lit(0)))
    lists = dealt.groupBy(*k, "word", "part").agg(*_position_totals(), *_partner_lists(), F.first("_whole").alias("_whole"))
    return lists.select(*k, "word", "part", *[F.coalesce(f"_whole.{c}", c).alias(c) for c in ("c1", "c2")], "starts", "ends")


def decade_totals(pair_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per decade: ``n_weighted`` (sum of c1 over distinct pairs, exact as decimal(38,0)),
    ``n_corpus`` (sum of c12) and ``n_pairs``.

    The weighted total is what a staged run uses as n: a first word's total
    is added once per distinct partner, so it exceeds the corpus size.
    """
    return pair_stats.groupBy(*_keys(by)).agg(
        F.sum(F.col("c1").cast("decimal(38,0)")).alias("n_weighted"),
        F.sum("c12").alias("n_corpus"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
