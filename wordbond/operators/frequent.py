"""Items that hold a large share of all weight, without shuffling the rare ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.operators.joins import checked_broadcast, lookup_join

MERGED_ROWS = 250_000


def _heaviest(counts: pd.Series, groups: list[str], items: list[str], room: int) -> tuple[pd.Series, pd.Series]:
    """Within each group, cut all counts by that of the first item without room; returns what is left and the cuts."""
    order = counts.groupby(level=groups).rank(method="first", ascending=False)
    cuts = counts[order == room + 1].groupby(level=groups).max()
    if cuts.empty:
        return counts, cuts
    left = counts - cuts.reindex(counts.index.droplevel(items), fill_value=0).to_numpy()
    return left[left > 0], cuts


def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in larger batches, so that summaries are merged less often."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= MERGED_ROWS:
            yield pd.concat(waiting)
            waiting = []
    if waiting:
        yield pd.concat(waiting)


def frequent_items(rows: DataFrame, groups: Sequence[str], items: Sequence[str], weight: str, share: float) -> DataFrame:
    """Items that hold at least ``share`` of their group's weight, with their exact weight as ``weight``.

    An item that holds a share of the whole holds it in some partition too.  So
    each task keeps a summary of at most 10 / ``share`` counters per group
    (Misra and Gries, 1982) and names the items that may reach the share in its
    rows.  Only these are then counted exactly: rare items never leave their
    task.  Summaries know groups and items by hashes, which cost less to pass on
    and count than words.  Weights must not be negative, and rows with a null
    group or item don't count as items.  Rows are read twice.
    """
    keys, room = [*groups, *items], int(10 / share)
    whole = rows.dropna(subset=keys).select(*keys, weight, F.xxhash64(*keys).alias("_item"))
    named = whole.select(F.xxhash64(*groups).alias("group"), F.col("_item").alias("item"), F.col(weight).cast("double").alias("weight"))

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = total = missed = None
        for rows in gathered(batches):
            counts, sums = rows.groupby(["group", "item"], sort=False)["weight"].sum(), rows.groupby("group")["weight"].sum()
            kept = counts if kept is None else pd.concat([kept, counts]).groupby(level=["group", "item"], sort=False).sum()
            total = sums if total is None else total.add(sums, fill_value=0)
            kept, cuts = _heaviest(kept, ["group"], ["item"], room)
            missed = cuts if missed is None else missed.add(cuts, fill_value=0)
        if kept is not None:
            # A counter is too low by at most what was cut from its group; the last digits are rounding.
            least = (total * share * (1 - 1e-9)).sub(missed, fill_value=0).rename("least")
            found = kept.rename("weight").reset_index().merge(least.reset_index(), on="group")
            yield found.loc[found["weight"] >= found["least"], ["item"]]

    few = named.mapInPandas(candidates, "item long").distinct().withColumnRenamed("item", "_item")
    totals = rows.groupBy(*groups).agg(F.sum(weight).alias("_all"))
    exact = whole.join(checked_broadcast(few), "_item", "left_semi").groupBy(*keys).agg(F.sum(weight).alias("weight"))
    return lookup_join(exact, totals, groups).where(F.col("weight") >= share * F.col("_all")).select(*keys, "weight")
