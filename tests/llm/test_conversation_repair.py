"""Repairs against a plain search over all edits.  All chat turns are invented for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from wordbond.llm import conversation_repair as C

SCHEMA = "conv_id long, turn long, role string, text string, step int, cost string"


def _faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        solid = re.sub(r"[ \t-\r]", "", text)
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def _cheapest(rows, faults):
    """Best first by (cost, audit) over all edit sequences; returns cost, audit and the repaired rows."""
    queue, closed = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, kept = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in kept)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, kept
        state = at, initials[-1:]
        if state in closed or not re.fullmatch("s?(ua)*u?", initials):
            continue
        closed.add(state)
        if len(audit) < 2 * len(rows) + 3:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 5, audit + "I", at, kept + ((role, ""),)))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, kept))
            if faults[at] in ("", "truncated"):
                extra = 5 if faults[at] else 0
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, kept + ((role, text),)))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, kept + ((new, text),)))


def _plain(rows):
    out = {}
    for conv in {r[0] for r in rows} - {None}:
        own = sorted([(r[1], r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in rows if r[0] == conv],
                     key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults = _faults(own)
        turns = {t for t, _, _ in own if t is not None}
        cost, audit, kept = _cheapest(own, faults)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        out[conv] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, C.FAULTS[1:]),
                     illegal, cost, audit, kept)
    return out


def _rows():
    rng = random.Random(8)
    texts = ["Fine.", "Why?", "It breaks off", "Stop! ", "", " \n", "One more.", "Sure thing.\n", "Two.", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "unknown"]
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 7)):
            role = ("user", "assistant")[turn % 2] if rng.random() < .7 else rng.choice(roles)
            text = f"Turn {turn}." if rng.random() < .6 else rng.choice(texts)
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]), role, text, 1, "x"))
    return rows + rows[:30] + [(None, 1, "user", "Hi.", 1, "x"), (900, None, None, None, None, None)]


def _found(rows):
    summary, repaired = C.repair(rows)
    kept = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.step)):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, tuple(kept.get(r.conv_id, ())))
             for r in summary.collect()}
    return found, {r.conv_id: r.sha256 for r in C.digests(repaired).collect()}


@pytest.mark.parametrize("part", [4096, 2])
def test_equals_a_search_over_all_edits(spark, monkeypatch, part):
    monkeypatch.setattr(C, "PART", part)
    rows = _rows()
    found, digests = _found(spark.createDataFrame(rows, SCHEMA).repartition(3))
    expected = _plain(rows)
    assert {k: v for k, v in found.items() if expected[k] != v} == {} and len(found) == len(expected)
    assert digests == {k: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in v[-1]).encode()).hexdigest()
                       for k, v in expected.items() if v[-1]}


def test_a_long_conversation_and_no_rows(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", 1, "x") for i in range(20_000)]
    rows[7001:7002] = []  # the assistant's answer is missing
    found, _ = _found(spark.createDataFrame(rows, SCHEMA))
    gaps, *_, illegal, cost, audit, kept = found[1]
    assert (gaps, illegal, cost, len(kept)) == (1, 1, 2, 19_998)
    assert audit == "K" * 7000 + "D" + "K" * 12_998
    assert _found(spark.createDataFrame([], SCHEMA)) == ({}, {})


def test_rules_shorten_what_conversations_share(spark):
    shapes = spark.createDataFrame([("EIEIEIEIEIEIEIEI" * 16,), ("AEIEIEIEI",), ("E",), ("",)], "sequence string")
    rules = C.learn_rules(shapes)
    packed = [r[0] for r in shapes.select(C.compress(rules)).collect()]
    assert len(packed[0]) <= 2
    spelled = dict((new, pair) for pair, new in rules)
    def expand(text):
        while any(s in spelled for s in text):
            text = "".join(spelled.get(s, s) for s in text)
        return text
    assert [expand(p) for p in packed] == [r.sequence for r in shapes.collect()]
