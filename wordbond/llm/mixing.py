"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators.joins import lookup_join
from wordbond.operators.ordering import number_rows
from wordbond.session import WorkFolder
from wordbond.sources.tables import documents

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BY = ["no_source", "source_key"]
# Newton stops when every source is this close to its target; rounding closes the rest.
TOLERANCE = 1e-3
NEWTON_STEPS = 40
# Each rounding pass splits the remaining interval of shifts into so many parts.
PARTS = 16
ROUNDING_PASSES = 6


def measured(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Each document's size in words with its source and a reproducible draw in [0, 1).

    The row itself travels as the struct ``document``, so its column names
    cannot clash with the working columns.  A null text has size 0.
    """
    words = F.regexp_count(docs[text], F.lit("[^\\x20\\x09-\\x0D]+"))
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
        docs[source].isNull().alias("no_source"),
        F.coalesce(docs[source].cast("string"), F.lit("")).alias("source_key"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        (F.shiftrightunsigned(F.xxhash64(docs[key], docs[text]), 11) / float(1 << 53)).alias("draw"),
    )


def source_targets(sized: DataFrame, work: WorkFolder, weights: Sequence[float] = WEIGHTS,
                   cap: float = MOST_COPIES) -> DataFrame:
    """Each source's share of all words: by weight, but at most ``cap`` times its own words.

    Sources take the weights in code-point order, repeating, the null source
    last.  What a capped source leaves is shared among the others by weight,
    until none is above its cap.
    """
    sums = work.write(sized.groupBy(*BY).agg(F.sum("size").alias("source_size")), "source_sizes")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("turn") - 1) % len(weights) + 1).cast("int"))
    sources = work.write(number_rows(sums, BY, name="turn").withColumn("weight", weight), "source_weights")
    most = F.col("source_size") * float(cap)
    words = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, capped = 0.0, -1
    while True:
        above = most <= level * F.col("weight")
        row = sources.agg(F.count_if(above).alias("n"), F.sum(F.when(above, most)).alias("fixed"),
                          F.sum(F.when(~above, F.col("weight"))).alias("open")).first()
        if row["n"] == capped or not row["open"]:
            break
        capped, level = row["n"], (words - (row["fixed"] or 0.0)) / row["open"]
    return sources.withColumn("target", F.least(most, F.lit(level) * F.col("weight")))


def tilted_rate(cap: float = MOST_COPIES) -> Column:
    """A document's rate: the exponential tilt by its size, at most ``cap``."""
    tilt = F.least(F.col("multiplier") * F.col("size") / F.col("mean_size"), F.lit(math.log(cap)))
    return F.when(F.col("full"), F.lit(float(cap))).otherwise(F.exp(tilt))


def balance(sized: DataFrame, targets: DataFrame, work: WorkFolder, cap: float = MOST_COPIES) -> DataFrame:
    """Solve the dual of entropy balancing: one multiplier per source, by Newton's method.

    Among all document rates whose words add up to the source's target, the
    tilted ones stay closest (in relative entropy) to taking every document
    once.  The dual is convex in the multiplier; each step sums its value and
    slope over a table of distinct sizes and halves the bracket where Newton
    would leave it.
    """
    sizes = work.write(sized.where("size > 0").groupBy(*BY, "size").agg(F.count(F.lit(1)).alias("n")), "size_counts")
    means = sizes.groupBy(*BY).agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean_size"))
    state = work.write(
        lookup_join(targets, means, BY).select(
            *BY, "source_size", "target", "mean_size",
            (F.col("target") >= F.col("source_size") * cap * (1 - 1e-9)).alias("full"),
            F.log(F.col("target") / F.col("source_size")).alias("multiplier"),
            F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"), F.lit(False).alias("done"),
        ), "newton_0")
    for step in range(1, NEWTON_STEPS + 1):
        rate = F.col("n") * F.col("size") * tilted_rate(cap)
        free = F.col("multiplier") * F.col("size") / F.col("mean_size") < math.log(cap)
        sums = lookup_join(sizes, state, BY).groupBy(*BY).agg(
            F.sum(rate).alias("words"),
            F.sum(F.when(free, rate * F.col("size") / F.col("mean_size")).otherwise(0.0)).alias("slope"),
        )
        over = F.col("words") - F.col("target")
        moved = (
            lookup_join(state, sums, BY)
            .withColumn("done", F.col("full") | (F.abs(over) <= TOLERANCE * F.col("target")))
            .withColumn("low", F.when(over < 0, F.col("multiplier")).otherwise(F.col("low")))
            .withColumn("high", F.when(over > 0, F.col("multiplier")).otherwise(F.col("high")))
            .withColumn("newton", F.col("multiplier") - F.try_divide(over, F.col("slope")))
            .withColumn("multiplier", F.when(F.col("done"), F.col("multiplier"))
                        .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select(*state.columns)
        )
        state = work.write(moved, f"newton_{step}")
        work.drop(f"newton_{step - 1}")
        if state.where(~F.col("done")).isEmpty():
            break
    # Sums of doubles depend on their order; rounding makes reruns agree.
    return state.withColumn("multiplier", F.round("multiplier", 9)).drop("low", "high", "done")


def copies(shift: Column, cap: float = MOST_COPIES) -> Column:
    """Whole copies of a document: its rate plus its (shifted) draw, rounded down."""
    draw = F.greatest(F.lit(0.0), F.least(F.col("draw") + shift, F.lit(1 - 1e-9)))
    return F.floor(tilted_rate(cap) + draw)


def rounding_shifts(sized: DataFrame, plan: DataFrame, work: WorkFolder, cap: float = MOST_COPIES) -> DataFrame:
    """Shift each source's draws so that its rounded copies come closest to the target.

    The words taken never fall as the shift grows, so every pass evaluates a
    grid of shifts for all sources at once and keeps the cell with the target.
    """
    state = work.write(plan.withColumns({"from": F.lit(-1.0), "width": F.lit(2.0)}), "shifts_0")
    narrow = work.write(sized.where("size > 0").select(*BY, "size", "draw"), "draws")
    for step in range(1, ROUNDING_PASSES + 1):
        grid = [F.col("from") + F.col("width") * i / PARTS for i in range(PARTS + 1)]
        taken = lookup_join(narrow, state, BY).groupBy(*BY).agg(
            F.array(*[F.sum(F.col("size") * copies(x, cap)) for x in grid]).alias("taken"))
        joined = lookup_join(state, taken, BY)
        if step < ROUNDING_PASSES:
            # The last grid point that does not exceed the target starts the next cell.
            cell = F.greatest(F.lit(0), F.least(F.lit(PARTS - 1), F.size(F.expr("filter(taken, t -> t <= target)")) - 1))
            moved = joined.withColumn("from", F.col("from") + F.col("width") * cell / PARTS).withColumn(
                "width", F.col("width") / PARTS)
        else:
            best = F.expr("array_position(transform(taken, t -> abs(t - target)),"
                          " array_min(transform(taken, t -> abs(t - target)))) - 1")
            moved = joined.withColumn("from", F.col("from") + F.col("width") * best / PARTS)
        state = work.write(moved.drop("taken"), f"shifts_{step}")
        work.drop(f"shifts_{step - 1}")
    work.drop("draws")
    return state.withColumnRenamed("from", "shift").drop("width")


def mix(sized: DataFrame, work: WorkFolder, weights: Sequence[float] = WEIGHTS, cap: int = MOST_COPIES) -> DataFrame:
    """Give every row of ``measured`` documents its number of copies in the mixture.

    Adds ``source_size``, ``target`` and ``copies`` (0 to ``cap``).  Documents
    without words are copied once and count nothing; sources without words
    have target 0.
    """
    targets = source_targets(sized, work, weights, cap)
    plan = rounding_shifts(sized, balance(sized, targets, work, cap), work, cap)
    full = lookup_join(targets.select(*BY, "source_size", "target"),
                       plan.select(*BY, "mean_size", "full", "multiplier", "shift"), BY, "left")
    counted = F.when(F.col("size") > 0, copies(F.col("shift"), cap)).otherwise(1).cast("int")
    return lookup_join(sized, full, BY).withColumn("copies", counted)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mixture with source weights 5, 2, 1, ... takes."""
    work = WorkFolder(spark, "mixture")
    docs = documents(spark, tables_dir).select("doc_id", "text", "source")
    sized = work.write(measured(docs).select(F.col("document.doc_id").alias("doc_id"), *BY, "size", "draw"), "sized")
    return mix(sized, work).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "copies", F.when(~F.col("no_source"), F.col("source_key")).alias("source"),
    )
