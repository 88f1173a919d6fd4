"""From raw shard lines to clean, decade-bucketed word-pair records.

A shard line is ``w1 w2<TAB>year<TAB>match_count[<TAB>...]``.  Parsing is strict
and never throws: each line gets a ``reason`` (null when well formed) so that
callers can drop, quarantine or fail on malformed lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.text import decade_of, java_trim, parse_integer, starts_validly
from wordbond.operators.joins import checked_broadcast

# Reasons a line is malformed, in the order they are checked.
MALFORMED_REASONS = ("fields", "ngram", "year", "count")


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``ngram``, ``year`` (int), ``occurrences`` (bigint) and ``reason``.

    A line is malformed when it has fewer than three tab-separated fields, its
    n-gram holds no space, or its year (32-bit) or count (64-bit) is not a
    base-10 integer after trimming characters at or below U+0020.  ``reason``
    names the first rule broken; fields past the third are ignored.
    """
    fields = F.split(F.coalesce(F.col(value_col), F.lit("")), "\t", -1)
    with_fields = lines.withColumn("_fields", fields)
    ngram = F.get(F.col("_fields"), 0)
    year = parse_integer(F.get(F.col("_fields"), 1), "int")
    count = parse_integer(F.get(F.col("_fields"), 2), "bigint")
    reason = (
        F.when(F.size("_fields") < 3, F.lit("fields"))
        .when(~ngram.contains(" "), F.lit("ngram"))
        .when(year.isNull(), F.lit("year"))
        .when(count.isNull(), F.lit("count"))
    )
    return (
        with_fields.withColumn("ngram", ngram)
        .withColumn("year", year)
        .withColumn("occurrences", count)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def malformed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def fail_on_malformed(parsed: DataFrame, value_col: str = "value") -> None:
    """Raise when any line is malformed, quoting one offending value.

    Runs one job that stops at the first malformed line it finds.
    """
    bad = malformed(parsed).select(value_col, "reason").limit(1).collect()
    if bad:
        raise ValueError(f"malformed shard line ({bad[0]['reason']}): {bad[0][value_col]!r}")


def split_pair(records: DataFrame, ngram_col: str = "ngram") -> DataFrame:
    """Add ``w1`` and ``w2``: the first two space-separated pieces, each trimmed; case is kept."""
    pieces = F.split(F.col(ngram_col), " ", -1)
    return records.withColumn("w1", java_trim(F.get(pieces, 0))).withColumn("w2", java_trim(F.get(pieces, 1)))


def valid_pair(w1: str = "w1", w2: str = "w2"):
    """Both words non-empty and starting with A-Z, a-z or a Hebrew letter."""
    return starts_validly(w1) & starts_validly(w2)


def clean_pairs(records: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Well-formed records -> ``decade, w1, w2, occurrences`` for pairs that pass the word rule."""
    pairs = split_pair(records).where(valid_pair())
    return pairs.select(*keep_cols, decade_of("year").alias("decade"), "w1", "w2", "occurrences")


def clean_stop_words(raw: DataFrame) -> DataFrame:
    """Raw word lists -> distinct ``lang, word`` with trimmed, lower-cased words.

    Blank lines and ``#`` comment lines are dropped.
    """
    word = F.lower(java_trim("word"))
    return (
        raw.select("lang", word.alias("word"))
        .where((F.col("word") != "") & ~F.col("word").startswith("#"))
        .distinct()
    )


def stop_list(clean: DataFrame, lang: str) -> DataFrame:
    """One language's clean stop words, as a single ``word`` column."""
    return clean.where(F.col("lang") == lang).select("word")


def drop_stop_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Drop pairs whose lower-cased w1 or w2 is in ``words`` (one column ``word``).

    The list is broadcast only after its size is checked; both tests are hash
    anti-joins, so no pair is compared with the list row by row.
    """
    small = checked_broadcast(words.select(F.col("word").alias("_stop")).distinct())
    first = pairs.join(small, F.lower(pairs["w1"]) == small["_stop"], "left_anti")
    return first.join(small, F.lower(first["w2"]) == small["_stop"], "left_anti")


def drop_stop_pairs_by_lang(pairs: DataFrame, clean: DataFrame, lang_col: str = "corpus") -> DataFrame:
    """Drop pairs whose lower-cased w1 or w2 is on the stop list of the pair's own language."""
    small = checked_broadcast(clean.select(F.col("lang").alias("_lang"), F.col("word").alias("_stop")))
    first = pairs.join(small, (pairs[lang_col] == small["_lang"]) & (F.lower(pairs["w1"]) == small["_stop"]),
                       "left_anti")
    return first.join(small, (first[lang_col] == small["_lang"]) & (F.lower(first["w2"]) == small["_stop"]),
                      "left_anti")


def flag_stop_pairs(pairs: DataFrame, words: DataFrame, flag: str = "has_stop") -> DataFrame:
    """Add ``flag``: whether the lower-cased w1 or w2 is in ``words`` (one column ``word``).

    Two left joins against the distinct, size-checked list; no row is lost or
    repeated, so one table can serve both the filtered and the unfiltered
    variant of a corpus.
    """
    small = checked_broadcast(words.select(F.col("word").alias("_stop")).distinct())
    s1 = small.select(F.col("_stop").alias("_s1"), F.lit(True).alias("_hit1"))
    s2 = small.select(F.col("_stop").alias("_s2"), F.lit(True).alias("_hit2"))
    joined = pairs.join(s1, F.lower(pairs["w1"]) == s1["_s1"], "left")
    joined = joined.join(s2, F.lower(joined["w2"]) == s2["_s2"], "left")
    return joined.withColumn(flag, F.col("_hit1").isNotNull() | F.col("_hit2").isNotNull()).drop(
        "_s1", "_hit1", "_s2", "_hit2")
