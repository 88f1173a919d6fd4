"""Jobs on scanned books: shard files for the staged run, and every mention of a collocation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.functions.text import decade_of, tokens
from wordbond.operators.joins import lookup_join, materialize
from wordbond.operators.text_records import text_to_bigram_records
from wordbond.plans.scoring import collocations_both_corpora
from wordbond.plans.sql_text import DATED_PAGES
from wordbond.plans.texts import dedup_rescanned_pages
from wordbond.session import new_work_dir
from wordbond.sources.sequence_files import write_sequence_file


def dated_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scan of every page that has a text and a year."""
    return dedup_rescanned_pages(spark, tables_dir).where(F.col("pub_year").isNotNull() & F.col("text").isNotNull())


def shard_counts(pages: DataFrame) -> DataFrame:
    """How often, on how many pages and in how many volumes every ngram occurs per language and year.

    Pages and volumes are counted level by level: occurrences per page, pages
    per volume, volumes.  So an ngram that is on every page is spread over many
    tasks, and no set of pages is held in memory.
    """
    key = ["lang", "ngram", "year"]
    records = text_to_bigram_records(pages, "text", F.col("pub_year"), keep_cols=["lang", "volume_id", "page_id"])
    per_page = records.groupBy(*key, "volume_id", "page_id").agg(F.count(F.lit(1)).alias("n"))
    per_volume = per_page.groupBy(*key, "volume_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("pages"))
    return per_volume.groupBy(*key).agg(F.sum("n").alias("match_count"), F.sum("pages").alias("page_count"),
                                        F.count(F.lit(1)).alias("volume_count"))


def books_to_ngram_shards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn scanned books into ngram shard files, so that a collocation run can read them as a corpus.

    Each language's lines (ngram, year, match_count, page_count and volume_count,
    separated by tabs) are written as SequenceFiles to ``out_dir/<lang>``.
    """
    out_dir = out_dir or new_work_dir(spark, "ngram-shards")
    counts = materialize(shard_counts(dated_pages(spark, tables_dir)), "ngram-counts")
    line = F.concat_ws("\t", "ngram", *[F.col(c).cast("string") for c in ("year", "match_count", "page_count", "volume_count")])
    for row in counts.select("lang").distinct().collect():
        write_sequence_file(counts.where(F.col("lang") == row["lang"]).select(line.alias("line")), f"{out_dir}/{row['lang']}")
    return counts


def concordance(pages: DataFrame, collocations: DataFrame, width: int = 5) -> DataFrame:
    """Every mention of a collocation with up to ``width`` tokens before and after it.

    ``pages`` has page_id, volume_id, pub_year, lang and text; ``collocations``
    has corpus, decade, w1, w2 and pmi.  Pairs of tokens are matched first;
    contexts are cut only from the pages with mentions, once per page.
    """
    texts = pages.withColumn("t", tokens("text")).withColumn("decade", decade_of("pub_year"))
    places = F.sequence(F.lit(1), F.size("t") - 1)
    pair = lambda i: F.struct(i.cast("int").alias("token_no"), F.get("t", i - 1).alias("w1"), F.get("t", i).alias("w2"))
    pairs = texts.where(F.size("t") > 1).select("page_id", "decade", F.col("lang").alias("corpus"),
                                                F.explode(F.transform(places, pair)).alias("p"))
    found = lookup_join(pairs.select("page_id", "decade", "corpus", "p.*"),
                        collocations.select("corpus", "decade", "w1", "w2", "pmi"), ["corpus", "decade", "w1", "w2"])
    mentions = found.groupBy("page_id").agg(F.collect_list(F.struct("token_no", "w1", "w2", "pmi")).alias("mentions"))

    def context(first: Column, last: Column) -> Column:
        first = F.greatest(first, F.lit(1))
        return F.array_join(F.slice("t", first, F.greatest(last - first + 1, F.lit(0))), " ")

    def with_context(m: Column) -> Column:
        return F.struct(*[m[c].alias(c) for c in ("token_no", "w1", "w2", "pmi")],
                        context(m["token_no"] - width, m["token_no"] - 1).alias("before"),
                        context(m["token_no"] + 2, m["token_no"] + 1 + width).alias("after"))

    return texts.join(mentions, "page_id").select(
        "page_id", "volume_id", "decade", F.explode(F.transform("mentions", with_context)).alias("m")).select(
        "page_id", "m.token_no", "volume_id", "decade", "m.w1", "m.w2", "m.pmi", "m.before", "m.after")


def collocation_concordance(spark: SparkSession, tables_dir: str, width: int = 5) -> DataFrame:
    """Every mention in the scanned books of a collocation of its page's language and decade."""
    found = materialize(collocations_both_corpora(spark, tables_dir), "collocations")
    return concordance(dated_pages(spark, tables_dir), found, width)


# Reference SQL (DuckDB, tables as views).
BOOKS_TO_NGRAM_SHARDS_SQL = "WITH " + DATED_PAGES + """
SELECT lang, a || ' ' || b AS ngram, pub_year AS year, count(*) AS match_count, count(DISTINCT page_id) AS page_count,
       count(DISTINCT volume_id) AS volume_count
FROM (SELECT lang, pub_year, page_id, volume_id, unnest(t[1:len(t) - 1]) AS a, unnest(t[2:len(t)]) AS b
      FROM dated_pages WHERE len(t) > 1)
GROUP BY ALL"""
