"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, tables_dir) and returns documents; ``run`` writes
every stage's result and reads it back as the next one's input, so a stopped
stage repeats only its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordbond.llm.decontamination import find_items
from wordbond.llm.mixing import measured, mix
from wordbond.llm.near_dedup import near_duplicates
from wordbond.llm.quality import classify
from wordbond.llm.sharding import interleave
from wordbond.session import WorkFolder
from wordbond.sources.tables import documents, table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return classify(docs, labels).where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, and one of exactly repeated rows."""
    work = WorkFolder(spark, "one-of-each")
    kept = near_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct()
    kept = work.write(kept, "kept")
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("row_id"),
                       F.xxhash64("text").alias("row_hash"))
    match = F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_hash") == F.col("kept_hash"))
    found = rows.join(kept, match, "left_semi")
    # Rows without an id were never compared, so all of them stay.
    alike = Window.partitionBy("row_id", "row_hash").orderBy("row_hash")
    return found.withColumn("turn", F.row_number().over(alike)).where("turn = 1 or row_id is null").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, also those without an id."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    # Names every row by its id and text, since ids may be null.
    name = F.xxhash64("doc_id", "text")
    found = find_items(docs.select(name.alias("doc_id"), "text"), benchmark)
    leaks = WorkFolder(spark, "leaks").write(found.select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, name == F.col("leak"), "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    sized = measured(docs)
    mixed = mix(sized, WorkFolder(spark, "mixture"))
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents to training shards that all have the same mixture, copies apart from each other."""
    return interleave(docs, part_copies=True)


STAGES = [
    ("quality", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    work = WorkFolder(spark, "pipeline")
    docs, before = documents(spark, tables_dir), None
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, tables_dir), name)
        if before:
            work.drop(before)
        before = name
    return docs
