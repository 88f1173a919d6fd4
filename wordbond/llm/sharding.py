"""Shards that each mirror the whole collection's mixture of sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators.joins import lookup_join
from wordbond.operators.ordering import number_rows
from wordbond.sources.tables import documents

SHARDS = 16


def interleave(docs: DataFrame, shards: int = SHARDS, source: str = "source",
               key: Sequence[str] = ("doc_id", "text"), seed: int = 1, part_copies: bool = False) -> DataFrame:
    """Deal every row to a shard so that each shard has the same share of every source.

    The rows of each source are shuffled by a seeded hash of ``key`` and ranked.
    A row's rank over its source's size says how far into the source it lies;
    ordering all rows by that fraction interleaves the sources in proportion,
    and the ordered rows are cut into ``shards`` runs whose row counts differ
    by at most one.  A source of any size is ranked by several tasks.

    Rows with the same key have the same hash, so copies of a row lie side by
    side.  ``part_copies`` shuffles again by hash and rank, which sends copies
    to places of their own.

    Returns the columns of ``docs`` plus ``shard`` (from 0) and ``slot`` (the
    position in the shard, from 0 without gaps); columns of those names are
    replaced.  Null sources form one source of their own; repeated rows and
    rows with null keys are dealt like any other; an empty table stays empty.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(
        F.struct(*[docs[c] for c in kept]).alias("document"),
        docs[source].isNull().alias("no_source"),
        F.coalesce(docs[source].cast("string"), F.lit("")).alias("source_key"),
        F.xxhash64(F.lit(seed), *[docs[c] for c in key]).alias("shuffled"),
    )
    by = ["no_source", "source_key"]
    ranked = number_rows(rows, ["shuffled"], by=by, name="source_rank")
    if part_copies:
        dealt = ranked.withColumn("shuffled", F.xxhash64("shuffled", "source_rank")).drop("source_rank")
        ranked = number_rows(dealt, ["shuffled"], by=by, name="source_rank")
    sizes = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("source_rows"))
    placed = lookup_join(ranked, sizes, by).withColumn(
        "fraction", (F.col("source_rank") - 0.5) / F.col("source_rows")
    )
    ordered = number_rows(placed, ["fraction", *by, "source_rank"], name="position")
    total = F.lit(sizes.agg(F.coalesce(F.sum("source_rows"), F.lit(0))).first()[0])
    shard = F.expr("div(shards * (position - 1), total)")
    start = F.expr("div(shard * total + shards - 1, shards)")
    return (
        ordered.withColumns({"total": total, "shards": F.lit(shards).cast("long")})
        .withColumn("shard", shard)
        .withColumn("slot", F.col("position") - 1 - start)
        .select("document.*", F.col("shard").cast("int").alias("shard"), "slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 16 shards with equal row counts and the same mixture of sources."""
    docs = documents(spark, tables_dir)
    sized = docs.select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return interleave(sized, key=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
