"""Ordering without a single-partition window: global positions and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordbond.operators.joins import checked_broadcast, materialize


def _as_cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def number_rows(df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = (),
                name: str = "position") -> DataFrame:
    """Number the rows from 1 in ``order`` within each ``by`` group (or over the whole table).

    The rows are range partitioned on (by, order), sorted within each
    partition and written once with their partition and row ids, so a group
    larger than one task is spread over several partitions.  One small job
    counts the rows of each (partition, group); the running sum of those
    counts gives every partition its offset.  The order must be total (a key)
    for the numbering to be unique.

    Sort keys are computed once into columns first: a sort compares rows many
    times per row, and an expression key (such as a rounded score) would be
    re-evaluated on every comparison.
    """
    order_cols = [f"_o{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(_as_cols(order), order_cols)])
    keys = [*by, *order_cols]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(
        keyed.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .drop(*order_cols),
        "ordered",
    )
    per_part = tagged.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", *by, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(checked_broadcast(offsets), ["_part", *by])
    return numbered.withColumn(name, F.col("_before") + (F.col("_row") - F.col("_first")) + 1).drop(
        "_part", "_row", "_first", "_before"
    )


def top_k(df: DataFrame, k: int, partition: Sequence[str], order: Sequence[Column | str],
          name: str = "rank") -> DataFrame:
    """Rows ranked 1..k (no gaps, ``row_number``) within each ``partition`` group.

    The ``rank <= k`` filter lets Spark insert a partial window group limit
    before the shuffle, so each map task sends at most k rows per group and a
    hot group never reaches one task whole.  Pass computed keys (a rounded
    score) as columns, not expressions, so the sort does not re-evaluate them.
    """
    w = Window.partitionBy(*partition).orderBy(*_as_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
