"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.session import WorkFolder

MOST_STEPS = 60


def settled(stars: DataFrame) -> bool:
    """Whether every id hangs below one centre, and no centre hangs below another."""
    ends = stars.select(F.col("a").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("centre")).union(
        stars.select("b", F.lit(0), F.lit(1)))
    ends = ends.groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("centre").alias("centre"))
    return ends.where("hangs > 1 or hangs + centre > 1").isEmpty()


def connected(links: DataFrame, work: WorkFolder, name: str) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); a component is named by its smallest id.

    Distributed union-find: each step first hangs every larger neighbour of
    an id below the id's smallest neighbour, then does the same with the smaller
    ones, until the links form one star per component.  The links of a crowded
    id are only ever joined and aggregated, never gathered.
    """
    stars = work.write(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct(), f"{name}_0")
    for step in range(1, MOST_STEPS + 1):
        if settled(stars):
            break
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Smallest neighbours themselves keep their link to the centre.
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.union(least).where("a != b").distinct()
        stars = work.write(small, f"{name}_{step}")
        work.drop(f"{name}_{step - 1}")
    else:
        raise RuntimeError(f"components did not settle in {MOST_STEPS} steps")
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
