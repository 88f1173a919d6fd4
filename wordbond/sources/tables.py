"""Explicit schemas and readers for the tables a collocation job consumes.

Every table is one Parquet dataset under a tables folder, read with a declared
schema (never inferred), so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NGRAM_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("rec_key", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

STOP_WORDS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("word", T.StringType()),
])

RUN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("args", T.ArrayType(T.StringType())),
])

STAGE_LINES = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCANNED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("volume_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("pub_year", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

PAIR_JUDGMENTS = T.StructType([
    T.StructField("judgment_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("decade", T.IntegerType()),
    T.StructField("is_collocation", T.BooleanType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS = {
    "ngram_lines": NGRAM_LINES,
    "stop_words": STOP_WORDS,
    "run_requests": RUN_REQUESTS,
    "stage_lines": STAGE_LINES,
    "scanned_pages": SCANNED_PAGES,
    "pair_judgments": PAIR_JUDGMENTS,
    "documents": DOCUMENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def ngram_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ngram_lines")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_requests")


def stage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stage_lines")


def scanned_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scanned_pages")


def pair_judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pair_judgments")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def select_corpus(lines: DataFrame, lang: str) -> DataFrame:
    """Rows of one language's corpus; the equality filter is pushed into the Parquet scan."""
    return lines.where(lines.corpus == lang)
