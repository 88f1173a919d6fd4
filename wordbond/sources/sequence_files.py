"""Hadoop SequenceFiles of shard records (LongWritable offset, Text line), as n-gram corpora ship.

Spark SQL has no SequenceFile data source, so the files are opened through the
SparkContext; the records then cross into Python once.  Convert a corpus to
Parquet a single time with ``convert_sequence_files`` and run every job on the
Parquet copy (columnar, pushdown, no Python on the read path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_CLASS = "org.apache.hadoop.io.LongWritable"
VALUE_CLASS = "org.apache.hadoop.io.Text"


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """The ``value`` (line) and ``rec_key`` (byte offset) of every record under ``path``."""
    rdd = spark.sparkContext.sequenceFile(path, KEY_CLASS, VALUE_CLASS)
    return spark.createDataFrame(rdd, "rec_key bigint, value string")


def convert_sequence_files(spark: SparkSession, path: str, out_path: str, corpus: str, source_file: str | None = None,
                           mode: str = "errorifexists") -> None:
    """Write the records of ``path`` as shard lines in Parquet (the ``ngram_lines`` layout)."""
    lines = read_sequence_file(spark, path).select(
        F.lit(source_file or path).alias("source_file"), "rec_key", "value", F.lit(corpus).alias("corpus"),
        F.current_timestamp().alias("arrived_at"))
    lines.write.mode(mode).parquet(out_path)


def write_sequence_file(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one record per row of ``line_col`` as SequenceFiles (LongWritable number, Text line) in a new folder.

    Record numbers start above 2^32: smaller ones would reach Java as 32-bit keys.
    """
    numbered = lines.select((F.monotonically_increasing_id() + 2 ** 32).alias("key"), line_col)
    numbered.rdd.map(tuple).saveAsNewAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat", KEY_CLASS, VALUE_CLASS)
