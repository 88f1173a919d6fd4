"""Repair the turn structure of conversations at the least cost.

A conversation becomes a string with one symbol per row: the speaker and the
row's fault.  Frequent pairs of symbols get rules (Re-Pair), so conversations
share most of their structure.  Each rule has one min-plus matrix: the cheapest
edits that lead from one state of the dialogue to another.  Matrices are worked
out once, from the small rules up, and multiplied along a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.session import WorkFolder

# Rows with an error that only deleting mends, then rows whose text breaks off.
FAULTS = ("", "blank", "duplicate", "truncated")
SPEAKERS = "sua?"  # initials of system, user and assistant, and any other
LEGAL = ("su", "ua", "au")
# What each edit costs; a truncated row that stays costs extra.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States of a repaired dialogue, by its last speaker so far: none, system, user, assistant.  It may end in ENDS.
USER, ASSISTANT = {0: 2, 1: 2, 3: 2}, {2: 3}
ENDS = (0, 3)
# Most rows of one string; longer conversations have several.
PART = 4096
# Each round gives rules to pairs that share no symbol, so a rule stands for up to 2**ROUNDS rows.
ROUNDS = 8
FIRST_RULE = 0x4E00  # symbols of rules start here, far from those of rows

Rope = str | tuple  # edits in order: a text or a pair of ropes, shared and never copied


def letters(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield from part
        else:
            stack += part[::-1]


def earlier(a: Rope, b: Rope) -> bool:
    """Whether ``a`` sorts before ``b``; parts in common at the front are skipped whole."""
    while isinstance(a, tuple) and isinstance(b, tuple) and a[0] is b[0]:
        a, b = a[1], b[1]
    return next((x < y for x, y in zip_longest(letters(a), letters(b), fillvalue="") if x != y), False)


class Effect(NamedTuple):
    """What a run of rows does: its outer speakers, illegal neighbours, and the cheapest edits from state to state."""

    first: str
    last: str
    illegal: int
    edits: dict[tuple[int, int], tuple[int, Rope]]


def add(edits: dict, states: tuple[int, int], cost: int, rope: Rope) -> None:
    """Keep the cheapest edits, of equally cheap ones those that sort first.

    Equally cheap edits of the same rows never continue each other, since only
    insertions could, and these cost.  So the order holds whatever follows.
    """
    known = edits.get(states)
    if known is None or cost < known[0] or cost == known[0] and earlier(rope, known[1]):
        edits[states] = cost, rope


def then(one: dict, other: dict) -> dict:
    """The min-plus product: the cheapest way through any state in between."""
    out: dict = {}
    for (start, middle), (cost, rope) in one.items():
        for (enter, end), (more, rest) in other.items():
            if middle == enter:
                add(out, (start, end), cost + more, (rope, rest) if rope and rest else rope or rest)
    return out


def joined(effects: list[Effect]) -> Effect:
    """The effect of runs that follow each other, combined in pairs, so that ropes stay shallow."""
    while len(effects) > 1:
        pairs = zip(effects[::2], effects[1::2])
        effects = [Effect(a.first, b.last, a.illegal + b.illegal + (a.last + b.first not in LEGAL), then(a.edits, b.edits))
                   for a, b in pairs] + effects[len(effects) // 2 * 2:]
    return effects[0]


def insertions() -> dict:
    """Nothing, or as many inserted rows as can lead to another state."""
    edits = {(state, state): (0, "") for state in range(4)}
    one = {(a, b): (INSERT, "I") for a, b in (USER | ASSISTANT).items()}
    for states, (cost, rope) in (then(one, one) | one).items():
        add(edits, states, cost, rope)
    return edits


def symbol(speaker: int, fault: int) -> str:
    return chr(ord("A") + 4 * speaker + fault)


def row_effects() -> dict[str, Effect]:
    """The effect of every kind of row, with insertions before it."""
    out = {}
    for s, speaker in enumerate(SPEAKERS):
        for f, fault in enumerate(FAULTS):
            edits = {(state, state): (DELETE, "D") for state in range(4)}
            if fault in ("", "truncated"):
                extra = TRUNCATED if fault else 0
                for a, b in (USER | ASSISTANT).items():
                    add(edits, (a, b), RENAME + extra, "R")
                for a, b in {"s": {0: 1}, "u": USER, "a": ASSISTANT}.get(speaker, {}).items():
                    add(edits, (a, b), extra, "K")
            out[symbol(s, f)] = Effect(speaker, speaker, 0, then(insertions(), edits))
    return out


def learn_rules(sequences: DataFrame) -> list[tuple[str, str]]:
    """(pair, new symbol) rules for the frequent pairs of ``sequence``, in the order in which they apply.

    Counts cover all sequences.  What comes back to the driver is bounded by the number of symbols.
    """
    rules: list[tuple[str, str]] = []
    for _ in range(ROUNDS):
        packed = sequences.select(compress(rules).alias("s")).where(F.length("s") > 1)
        pairs = packed.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("s") - 1),
                                                    lambda i: F.substring("s", i, F.lit(2)))).alias("pair"))
        found = pairs.groupBy("pair").count().where("count > 1").orderBy(F.desc("count"), "pair").limit(500).collect()
        used: set[str] = set()
        for pair in (row["pair"] for row in found):
            if not used & set(pair):
                used |= set(pair)
                rules.append((pair, chr(FIRST_RULE + len(rules))))
        if not used:
            break
    return rules


def compress(rules: list[tuple[str, str]]):
    """``sequence`` with every rule applied."""
    out = F.col("sequence")
    for pair, new in rules:
        out = F.replace(out, F.lit(pair), F.lit(new))
    return out


def grammar_effects(rules: list[tuple[str, str]]) -> dict[str, Effect]:
    """One effect per symbol, from the rows' own up to the longest rules."""
    out = row_effects()
    for pair, new in rules:
        out[new] = joined([out[part] for part in pair])
    return out


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and the repaired rows.

    ``rows`` has conv_id, turn, role and text.  Rows are taken by turn (nulls
    first), then role and text.  A null role or text counts as one space, and only
    roles that start with s, u or a can be kept; rows without a conv_id take no part.  A row is blank if it has nothing but white
    space, a duplicate if an earlier row of the conversation has its role and
    text, and truncated if it doesn't end in ``.``, ``!`` or ``?``; the first of
    these that holds counts.

    A repaired conversation is empty or alternates between user and assistant,
    ending with the assistant, with a system row in front or not.  Rows are kept
    (K), given the other role (R, cost 1) or deleted (D, 2, which blank rows and
    duplicates must be), and empty ones are inserted (I, 5); a truncated row
    that stays costs 5.  Of equally cheap repairs, the first in text order wins.

    The first table has conv_id, gaps (turns missing between the first and the
    last), blank, duplicate, truncated, illegal (neighbours out of order), cost
    and audit (the edits in order).  The second has conv_id, step (their order),
    edit, role and text.

    Rows are ordered by range and handled in strings of bounded length, so a
    conversation of any length is spread over tasks.  Only its compressed
    symbols and its audit come together.
    """
    work = WorkFolder(rows.sparkSession, "conversations")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    space = r"\x20\x09-\x0D"
    order = ["conv_id", "turn", "role", "text"]
    ordered = rows.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Row ids follow the order, and rows of one conversation in one partition have consecutive ids.
    ordered = work.write(ordered.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("row_id", F.monotonically_increasing_id()), "ordered")

    said = F.md5(F.concat("role", F.lit("\0"), "text").cast("binary"))
    speaker = F.lit(len(SPEAKERS) - 1)
    for place, initial in enumerate(SPEAKERS[:-1]):
        speaker = F.when(F.col("role").startswith(initial), place).otherwise(speaker)
    marked = work.write(ordered.select(
        "conv_id", "turn", "row_id", said.alias("said"), speaker.alias("speaker"),
        (~F.col("text").rlike(f"[^{space}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{space}]*\z")).alias("truncated")), "marked")
    firsts = marked.groupBy("conv_id", "said").agg(F.min("row_id").alias("row_id")).select("row_id", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), 1).when(F.col("new").isNull(), 2).when(F.col("truncated"), 3).otherwise(0)
    symbols = work.write(marked.join(firsts, "row_id", "left").select(
        "conv_id", "turn", "row_id", fault.alias("fault"),
        F.char(F.lit(ord("A")) + 4 * F.col("speaker") + fault).alias("symbol")), "symbols")

    sequences = work.write(
        symbols.groupBy("conv_id", F.floor(F.col("row_id") / PART).alias("part")).agg(
            F.min("row_id").alias("start"), F.sort_array(F.collect_list(F.struct("row_id", "symbol"))).alias("s"))
        .select("conv_id", "start", F.size("s").alias("rows"), F.array_join("s.symbol", "").alias("sequence")), "sequences")
    rules = learn_rules(sequences.select("sequence").distinct())
    effects = rows.sparkSession.sparkContext.broadcast(grammar_effects(rules))  # bounded by the number of rules

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        after = insertions()
        for batch in batches:
            out = []
            for strings in batch["strings"]:
                whole = joined([effects.value[s] for string in strings for s in string])
                edits = then({k: v for k, v in whole.edits.items() if not k[0]}, after)
                cost, audit = min((edits[0, end][0], "".join(letters(edits[0, end][1]))) for end in ENDS if (0, end) in edits)
                out.append((whole.illegal, cost, audit))
            yield pd.concat([batch[["conv_id", "runs"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["illegal", "cost", "audit"])], axis=1)

    runs = sequences.select("conv_id", F.struct("start", "rows", compress(rules).alias("sequence")).alias("run")).groupBy(
        "conv_id").agg(F.sort_array(F.collect_list("run")).alias("run"))
    runs = runs.select("conv_id", F.transform("run", lambda r: F.struct(r["start"].alias("start"), r["rows"].alias("rows"))).alias("runs"),
                       F.col("run.sequence").alias("strings"))
    run_type = "runs array<struct<start:long,rows:int>>"
    solved = work.write(runs.mapInPandas(solve, f"conv_id long, {run_type}, illegal long, cost long, audit string"), "solved")

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every edit that leaves a row, with the id of that row (none if inserted) and its new role."""
        for batch in batches:
            out = []
            for conv_id, runs, audit in zip(batch["conv_id"], batch["runs"], batch["audit"]):
                ids = (run["start"] + i for run in runs for i in range(run["rows"]))
                to_come = len(audit) - audit.count("D")  # even before a user's row, odd before an assistant's
                for step, edit in enumerate(audit):
                    row = None if edit == "I" else next(ids)
                    if edit != "D":
                        role = None if edit == "K" else "assistant" if to_come % 2 else "user"
                        out.append((conv_id, step, edit, role, row))
                        to_come -= 1
                    if len(out) >= 10_000:
                        yield frame(out)
                        out = []
            yield frame(out)

    def frame(out: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(out, columns=["conv_id", "step", "edit", "new_role", "row_id"]).astype({"row_id": "Int64"})

    edits = work.write(solved.select("conv_id", "runs", "audit").mapInPandas(
        steps, "conv_id long, step long, edit string, new_role string, row_id long"), "edits")
    stayed = edits.where("row_id is not null").join(ordered.select("row_id", "role", "text"), "row_id").select(
        "conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    repaired = stayed.unionByName(edits.where("row_id is null").select(
        "conv_id", "step", "edit", F.col("new_role").alias("role"), F.lit("").alias("text")))

    count = lambda kind: F.count(F.when(F.col("fault") == FAULTS.index(kind), 1)).alias(kind)
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    summary = symbols.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
                                             *map(count, FAULTS[1:]))
    return summary.join(solved.select("conv_id", "illegal", "cost", "audit"), "conv_id"), repaired


def digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's rows, ``role:text`` joined by newlines: conv_id and sha256.

    A digest needs its rows in order, so they stream through one task, which
    holds one batch at a time.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            out = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                if conv_id != current:
                    if state:
                        out.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pd.DataFrame(out, columns=["conv_id", "sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conv_id", "sha256"])

    return repaired.select("conv_id", "step", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "step").mapInPandas(run, "conv_id long, sha256 string")
