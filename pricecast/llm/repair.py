"""Repair of conversations whose turns are missing, repeated, blank, cut short or out of order.

A well-formed conversation is empty, or user and assistant take turns, the user
first and the assistant last, after at most one system turn. The cheapest edits
that lead there are found for every conversation, and their letters in order are
its *audit*:

====== ========================================================== ====
letter edit                                                       cost
====== ========================================================== ====
K      keep a turn                                                   0
R      give a turn the role user or assistant                        3
D      delete a turn, which blank and repeated ones require          4
I      insert an empty turn of the user or assistant                 3
====== ========================================================== ====

A turn that is cut short costs 3 more unless it is deleted. Of equally cheap
audits the alphabetically least one is taken.

The search keeps the best audit for every role that the repaired conversation
can end with so far. Audits share their beginnings as nodes of one tree, and a
node knows its ancestors at distances of 1, 2, 4 and so on. So two long audits
are compared at their first difference in a logarithmic number of steps.

A conversation may hold a large share of all turns. Turns are sorted over many
tasks and cut into segments of bounded length. Each segment is solved by itself
for every role before it, and only the audits are brought together.

Defined results: turns are ordered by turn, role and text, nulls first. A null
role or text counts as empty, and an empty role is never in order. Null ids form
one conversation. Other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm import chunks
from pricecast.session import materialize

SEGMENT_BITS = 14
REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
SPACE = " \t\n\x0b\x0c\r"

#: What a repaired conversation ends with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: What a turn of role s, u or a leads to after each of them; anything else is out of order.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (NOTHING, ASSISTANT)
ROLES = "sua?"
FINE, SHORT, BLANK, REPEATED = range(4)
#: One letter for each role and fault of a turn.
CODES = "abcdefghijklmnop"


class AuditTree:
    """Audits as nodes of a tree; the same audit is always the same node.

    Nodes are found by a rolling hash of their whole audit. Parent and letter
    confirm a find, so two audits with one hash stay apart.
    """

    MODULUS, BASE = (1 << 61) - 1, 1_000_003

    def __init__(self):
        self.letters, self.depths, self.hashes, self.ancestors = [""], [0], [0], [[0]]
        self._nodes: dict[int, int] = {}

    def extend(self, node: int, letter: str) -> int:
        own = key = (self.hashes[node] * self.BASE + ord(letter)) % self.MODULUS
        while (found := self._nodes.get(key)) is not None:
            if self.ancestors[found][0] == node and self.letters[found] == letter:
                return found
            key += 1
        ancestors = [node]
        while len(self.ancestors[ancestors[-1]]) >= len(ancestors) and ancestors[-1]:
            ancestors.append(self.ancestors[ancestors[-1]][len(ancestors) - 1])
        self._nodes[key] = new = len(self.letters)
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append(own)
        self.ancestors.append(ancestors)
        return new

    def _above(self, node: int, k: int) -> int:
        return self.ancestors[node][k] if k < len(self.ancestors[node]) else 0

    def less(self, a: int, b: int) -> bool:
        """Whether audit ``a`` comes before ``b``."""
        shorter = self.depths[a] < self.depths[b]
        for k in reversed(range(max(len(self.ancestors[a]), len(self.ancestors[b])))):
            if self.depths[a] - self.depths[b] >= 1 << k:
                a = self._above(a, k)
            elif self.depths[b] - self.depths[a] >= 1 << k:
                b = self._above(b, k)
        if a == b:
            return shorter
        for k in reversed(range(len(self.ancestors[a]))):
            if self._above(a, k) != self._above(b, k):
                a, b = self._above(a, k), self._above(b, k)
        return self.letters[a] < self.letters[b]

    def read(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))


def _with_inserts(best: dict[int, tuple[int, int]], offer, tree: AuditTree) -> None:
    """Add what empty turns lead to; more than two in a row never pay off."""
    for state in (NOTHING, SYSTEM, ASSISTANT, USER):
        if state in best:
            cost, node = best[state]
            for role in "ua":
                if role in NEXT[state]:
                    offer(best, NEXT[state][role], cost + INSERT, tree.extend(node, "I"))


def segment_audits(codes: str) -> list[tuple[int, int, int, str]]:
    """``before, after, cost, audit`` for a run of turns: the best audit between each two states.

    Turns may be inserted behind every turn of the run, but not in front of it.
    """
    tree, found = AuditTree(), []

    def offer(best: dict, state: int, cost: int, node: int) -> None:
        if state not in best or cost < best[state][0] or (cost == best[state][0] and tree.less(node, best[state][1])):
            best[state] = cost, node

    for before in range(4):
        best = {before: (0, 0)}
        for code in codes:
            role, fault = ROLES[CODES.index(code) // 4], CODES.index(code) % 4
            extra, after = CUT_SHORT if fault == SHORT else 0, {}
            for state, (cost, node) in best.items():
                offer(after, state, cost + DELETE, tree.extend(node, "D"))
                if fault in (BLANK, REPEATED):
                    continue
                if role in NEXT[state]:
                    offer(after, NEXT[state][role], cost + extra, tree.extend(node, "K"))
                for new in "ua":
                    if new in NEXT[state]:
                        offer(after, NEXT[state][new], cost + extra + REROLE, tree.extend(node, "R"))
            _with_inserts(after, offer, tree)
            best = after
        found += [(before, after, cost, tree.read(node)) for after, (cost, node) in best.items()]
    return found


def _join_audits(segments: list[dict]) -> tuple[int, str, list[tuple[int, str]]]:
    """Cost and audit of a whole conversation, and each segment's last state and part of the audit."""
    best = {NOTHING: (0, "", None), USER: (INSERT, "I", None), ASSISTANT: (2 * INSERT, "II", None)}
    for segment in segments:
        after: dict = {}
        for way in segment["ways"]:
            if way["before"] in best:
                cost, audit, path = best[way["before"]]
                new = cost + way["cost"], audit + way["audit"]
                if way["after"] not in after or new < after[way["after"]][:2]:
                    after[way["after"]] = *new, (path, way["after"], len(audit) if path else 0)
        best = after
    cost, audit, path = min((best[state] for state in COMPLETE if state in best), key=lambda found: found[:2])
    parts, end = [], len(audit)
    while path:
        path, after, start = path
        parts.append((after, audit[start:end]))
        end = start
    return cost, audit, parts[::-1]


def _in_order(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """A stored copy of the turns in which ``at`` numbers them in order, without gaps inside a segment."""
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    # Spark samples the keys of a range partitioning, so they hold only the start of each text.
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    return materialize(dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()))


def _segments(ordered: DataFrame) -> DataFrame:
    """Runs of turns of one conversation, each turn as one letter."""
    said = F.rtrim("text", F.lit(SPACE))
    own = F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256)
    first = ordered.where(said != "").groupBy("conv_id", own).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    short = F.when(F.substring(said, -1, 1).isin(".", "!", "?"), FINE).otherwise(SHORT)
    turns = ordered.select("conv_id", "turn", "at", role.alias("role"), F.when(said == "", BLANK).otherwise(short).alias("fault"))
    fault = F.when((F.col("fault") != BLANK) & F.isnull("first"), REPEATED).otherwise(F.col("fault"))
    coded = turns.join(first, "at", "left").select("conv_id", "turn", "at", F.substring(F.lit(CODES), 4 * F.col("role") + fault + 1, F.lit(1)).alias("code"))
    grouped = coded.groupBy("conv_id", F.shiftright("at", SEGMENT_BITS).alias("segment")).agg(
        F.min("at").alias("first_at"), F.array_sort(F.collect_list(F.struct("at", "code", "turn"))).alias("turns"))
    numbers = F.array_compact(F.col("turns.turn"))
    return grouped.select("conv_id", "first_at", F.array_join("turns.code", "").alias("codes"), F.array_min(numbers).alias("low"),
                          F.array_max(numbers).alias("high"), F.size(F.array_distinct(numbers)).alias("n_turns"))


def _solved(segments: DataFrame) -> DataFrame:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        way = pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
        for batch in batches:
            # Many conversations look alike, so each pattern of a batch is solved once.
            solved = {codes: segment_audits(codes) for codes in set(batch.column(2).to_pylist())}
            ways = [solved[codes] for codes in batch.column(2).to_pylist()]
            named = [[dict(zip(("before", "after", "cost", "audit"), x)) for x in found] for found in ways]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(named, pa.list_(way))], [*batch.schema.names, "ways"])

    kind = segments.schema["conv_id"].dataType.simpleString()
    return segments.mapInArrow(solve, f"conv_id {kind}, first_at bigint, codes string, low bigint, high bigint, n_turns int, "
                                      "ways array<struct<before int, after int, cost bigint, audit string>>")


def _report(segments: list[dict]) -> dict:
    codes = "".join(s["codes"] for s in segments)
    roles = codes.translate(str.maketrans(CODES, "".join(4 * role for role in ROLES)))
    faults = codes.translate(str.maketrans(CODES, "0123" * 4))
    cost, audit, parts = _join_audits(segments)
    numbered = [s for s in segments if s["low"] is not None]
    # A turn number that lies on both sides of a cut counts once.
    distinct = sum(s["n_turns"] for s in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
    found, before = [], 0
    for segment, (after, part) in zip(segments, parts):
        found.append({"first_at": segment["first_at"], "before": before, "after": after, "audit": part})
        before += len(part) - part.count("D")
    return {"conv_id": segments[0]["conv_id"], "gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct if numbered else 0,
            "blank": faults.count(str(BLANK)), "duplicate": faults.count(str(REPEATED)), "truncated": faults.count(str(SHORT)),
            "illegal": max(len(roles) - 1, 0) - sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            "cost": cost, "audit": audit, "parts": found}


def _edits(reports: DataFrame) -> DataFrame:
    """One row for every turn of the repaired conversations; ``at`` is null for inserted ones."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([None, None, "user", "assistant"], object)
        for batch in batches:
            for row, first_at, before, after, audit in zip(range(len(batch)), *(c.to_pylist() for c in batch.columns[1:])):
                letters = np.frombuffer(audit.encode(), np.uint8)
                source = first_at + np.cumsum(letters != ord("I")) - 1
                stays = letters != ord("D")
                letters, source = letters[stays], source[stays]
                # Roles alternate, so a turn's role follows from its distance to the last one.
                role = names[np.where(np.arange(len(letters))[::-1] % 2 == 0, after, USER + ASSISTANT - after)] if after >= USER else np.full(len(letters), None)
                inserted, kept = letters == ord("I"), letters == ord("K")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(letters), row))), pa.array(before + np.arange(len(letters))), pa.array(source, mask=inserted),
                     pa.array([chr(x) for x in letters], pa.string()), pa.array(role, pa.string(), mask=kept)], ["conv_id", "position", "at", "edit", "new_role"])

    parts = reports.select("conv_id", F.explode("parts").alias("part")).select("conv_id", "part.*")
    kind = reports.schema["conv_id"].dataType.simpleString()
    return parts.mapInArrow(spell, f"conv_id {kind}, position bigint, at bigint, edit string, new_role string")


def repair_conversations(turns: DataFrame, conv_id="conv_id", turn="turn", role="role", text="text") -> tuple[DataFrame, DataFrame]:
    """The faults and the audit of every conversation, and the repaired turns.

    The first table has one row per conversation: ``conv_id``, the numbers of
    missing turn numbers (``gaps``), of ``blank``, ``duplicate`` and
    ``truncated`` turns (each counts under its first fault), of ``illegal``
    neighbours, and ``cost`` and ``audit``. The second has ``conv_id, position,
    turn, role, text, edit`` for every turn of the repaired conversations.
    """
    ordered = _in_order(turns, conv_id, turn, role, text)
    part = pa.struct([("first_at", pa.int64()), ("before", pa.int64()), ("after", pa.int32()), ("audit", pa.string())])
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("parts", pa.list_(part))])
        rows = (row for batch in chain([first], batches) for row in batch.to_pylist())
        waiting: list[dict] = []
        for _, segments in groupby(rows, lambda row: row["conv_id"]):
            waiting.append(_report(list(segments)))
            if len(waiting) == 1024 or len(waiting[-1]["audit"]) > 1 << SEGMENT_BITS:
                yield pa.RecordBatch.from_pylist(waiting, schema)
                waiting = []
        yield pa.RecordBatch.from_pylist(waiting, schema)

    solved = _solved(_segments(ordered)).repartition("conv_id").sortWithinPartitions("conv_id", "first_at")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    reports = materialize(solved.mapInArrow(join, f"conv_id {kind}, {', '.join(f'{c} bigint' for c in counts)}, audit string, "
                                                  "parts array<struct<first_at bigint, before bigint, after int, audit string>>"))

    edits = _edits(reports)
    stored = edits.where("at is not null").join(ordered.drop("conv_id"), "at").select(
        "conv_id", "position", "turn", F.coalesce("new_role", "role").alias("role"), "text", "edit")
    inserted = edits.where("at is null").select(
        "conv_id", "position", F.lit(None).cast("bigint").alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    return reports.drop("parts"), stored.unionByName(inserted)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, digest``: SHA-256 of each repaired conversation's ``role:text`` lines.

    A digest is sequential, so a conversation's turns stream through one task,
    of which only one batch is in memory.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = digest = None
        for batch in batches:
            for rows in chunks.slices(batch, 2) if len(batch) else ():
                ids, done = rows.column(0).to_pylist(), []
                for row, (key, line) in enumerate(zip(ids, rows.column(2).to_pylist())):
                    if digest is None or key != current:
                        if digest is not None:
                            done.append((current, digest.hexdigest()))
                        current, digest = key, hashlib.sha256(line.encode())
                    else:
                        digest.update(b"\n" + line.encode())
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], rows.schema.field(0).type), pa.array([d for _, d in done], pa.string())], ["conv_id", "digest"])
                kind = rows.schema.field(0).type
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "digest"])

    lines = turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(scan, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, digest string")

