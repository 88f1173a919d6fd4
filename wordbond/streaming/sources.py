"""Streaming sources and the helpers that drive a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordbond.sources.tables import NGRAM_LINES, table_path


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream path: a folder as is; a single file as a glob naming it (the source needs a pattern)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path if fs.exists(p) and fs.getFileStatus(p).isDirectory() else f"{path}*"


def line_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shard lines as a stream with their declared schema."""
    reader = spark.readStream.schema(NGRAM_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, table_path(tables_dir, "ngram_lines")))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
