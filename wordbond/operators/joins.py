"""Joins against small lookup tables, broadcast only after their size is checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is sent whole to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(small)`` when its row count is proven within ``max_rows``, else ``small`` as is.

    Beyond the bound Spark plans a shuffled join, whose hot keys adaptive
    execution splits (skew join).
    """
    return F.broadcast(small) if row_count_at_most(small, max_rows) else small


def lookup_join(big: DataFrame, small: DataFrame, on: Sequence[str] | Column | list, how: str = "inner",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a large table with a lookup table whose size is checked before it is broadcast."""
    return big.join(checked_broadcast(small, max_rows), on, how)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps (and retries after a lost executor) read
    the written table instead of recomputing it, and a nondeterministic
    column (a partition id, a row id) keeps the values written once.
    """
    from wordbond.session import new_work_dir

    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Persist a table that several later steps read.

    Blocks go to the executors' local disks, leaving their memory to
    execution (intermediates here are as large as the pair vocabulary); lost
    executors recompute their blocks from the lineage.
    """
    return df.persist(StorageLevel.DISK_ONLY)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table over the cluster when it arrives in fewer partitions than there are cores.

    Large inputs come in many file splits and pass through untouched; a
    single-split input (one big row group) would otherwise leave one task to
    do all the per-row work.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
