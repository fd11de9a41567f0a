"""Repaired conversations against all ways to edit them. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pricecast.llm import repair
from pricecast.llm.jobs import repaired_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, copy int"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def all_repairs(turns, found, left=2):
    """``cost, audit, lines`` of every way to edit the turns, with at most two inserted in a row."""
    if not turns:
        yield 0, "", []
    else:
        (_, role, text), fault = turns[0], found[0]
        rest = list(all_repairs(turns[1:], found[1:]))
        extra = 3 if fault == "truncated" else 0
        ways = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            ways += [(extra, "K", [(role, text)])] + [(3 + extra, "R", [(new, text)]) for new in ("user", "assistant")]
        for cost, letter, line in ways:
            yield from ((cost + c, letter + a, line + lines) for c, a, lines in rest)
    if left:
        for cost, audit, lines in all_repairs(turns, found, left - 1):
            for role in ("user", "assistant"):
                yield cost + 3, "I" + audit, [(role, ""), *lines]


def best_repair(turns):
    legal = (way for way in all_repairs(turns, faults(turns)) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in way[2])))
    return min(legal, key=lambda way: way[:2])


def conversations():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "and then", "", " \n", "Why? ", "é"]
    for conv_id in range(60):
        yield conv_id, [(rng.choice([None, 1, 2, 3, 7]), rng.choice(["user", "assistant", "system", "", "tool"]), rng.choice(texts)) for _ in range(conv_id % 4)]


@pytest.mark.parametrize("bits", [14, 1])  # segments of two turns are joined again
def test_every_conversation_gets_its_cheapest_repair(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "SEGMENT_BITS", bits)
    given = dict(conversations())
    turns = spark.createDataFrame([(c, *turn, 1) for c, rows in given.items() for turn in rows], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id bigint")
    found = {row["conv_id"]: row for row in repaired_conversations(turns.repartition(5), ids).collect()}
    assert set(found) == set(given)
    for conv_id, rows in given.items():
        rows = sorted(rows, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        row, (cost, audit, lines) = found[conv_id], best_repair(rows)
        numbers, kinds = {t for t, _, _ in rows if t is not None}, faults(rows)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert [row[c] for c in COUNTS] == [gaps, *map(kinds.count, ("blank", "duplicate", "truncated")), illegal, cost]
        assert row["audit"] == audit
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()


def test_repaired_turns_are_in_order_and_keep_their_texts(spark):
    rows = [(None, 1, "user", "Hello.", 0), (None, 2, None, "Good day.", 0), (None, 4, "assistant", None, 0), (3, None, "assistant", "x" * 200_000 + ".", 0)]
    reports, turns = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert {r["conv_id"]: r["audit"] for r in reports.collect()} == {None: "KRD", 3: "IK"}
    found = sorted((r["conv_id"] or 0, r["position"], r["role"], len(r["text"]), r["edit"]) for r in turns.collect())
    assert found == [(0, 0, "user", 6, "K"), (0, 1, "assistant", 9, "R"), (3, 0, "user", 0, "I"), (3, 1, "assistant", 200_001, "K")]


def test_no_turns_give_empty_tables(spark):
    reports, turns = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert reports.count() == turns.count() == 0


def test_long_audits_are_compared_at_their_first_difference():
    tree = repair.AuditTree()

    def node(audit):
        at = 0
        for letter in audit:
            at = tree.extend(at, letter)
        return at

    rng = random.Random(1)
    audits = ["".join(rng.choices("DIKR", k=rng.randrange(9))) for _ in range(60)] + ["K" * 500 + x for x in ("", "D", "DR", "I", "KK")]
    for a in audits:
        assert tree.read(node(a)) == a and node(a) == node(a)
        for b in audits:
            assert tree.less(node(a), node(b)) == (a < b)
