"""Null and repeated ids, long items and long encoded texts. All texts and keys here are made up for the tests."""

from __future__ import annotations

import base64
import random
import time

import pytest

from pricecast.llm import chat, decontaminate, jobs, secrets

ITEM = "one two three four five six seven eight nine ten eleven twelve"


def test_only_texts_decide_which_documents_stay(spark):
    docs = spark.createDataFrame([
        (None, f"before {ITEM} after", 1), (None, "a clean text", 2), (7, f"x {ITEM}", 3), (7, "another clean text", 4),
        (8, None, 5), (8, "", 6), (9, f"x {ITEM}", 7)], "doc_id long, text string, item_words int")
    benchmark = spark.createDataFrame([("a", ITEM), (None, None)], "item_id string, text string")
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["item_words"] for r in kept.collect()) == [2, 4, 5, 6]
    found = decontaminate.find_benchmark_passages(docs, benchmark).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in found) == [
        (0, 3, 0), (0, 14, 12), (7, 3, 0), (7, 13, 12), (8, 0, 0), (8, 0, 0), (9, 13, 12)]


def test_a_long_item_is_found_wherever_it_is_cut(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEM_SLICE", 1000)
    rng = random.Random(5)
    words = [f"w{rng.randrange(10**6)}" for _ in range(30_000)]
    places = [0, 985, 995, 1000, 17_000, 29_990]
    docs = spark.createDataFrame([(p, " ".join(["x", *words[p:p + 10], "y"])) for p in places] + [(-1, " ".join(words[5:14]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([("long", " ".join(words))], "item_id string, text string")
    found = {r["doc_id"]: r["n_hit"] for r in decontaminate.find_benchmark_passages(docs, benchmark).collect()}
    assert found == {**dict.fromkeys(places, 10), -1: 0}


@pytest.mark.parametrize("kind, ids", [("string", ["a", None, "b"]), ("long", [2**60 + 1, None, 2**60 + 3])])
def test_conversations_with_null_or_text_ids(spark, kind, ids):
    rows = [(c, t, "assistant" if t % 2 else "user", f"{c} says {t}") for c in ids for t in range(4)]
    turns = spark.createDataFrame(rows, f"conv_id {kind}, turn int, role string, text string")
    found = {r["conv_id"]: chat.read_turns(r["formatted"]) for r in chat.format_conversations(turns).collect()}
    assert found == {c: [(role, text) for d, _, role, text in rows if d == c] for c in ids}
    assert {(r["conv_id"], r["n_turns"]) for r in jobs.formatted_conversations(turns).collect()} == {(c, 4) for c in ids}


@pytest.mark.parametrize("lines", [
    pytest.param(lambda rng: base64.b64encode(rng.randbytes(750_000)).decode(), id="random"),
    pytest.param(lambda rng: "M" * 1_000_000, id="every line starts like a key"),
    pytest.param(lambda rng: ("b3BlbnNzaC1rZXktdjEA" + "Q" * 44) * 15_000, id="every line starts like a key container"),
    pytest.param(lambda rng: "eyJ" * 300_000, id="starts of tokens"),
])
def test_long_encoded_texts_are_read_once(lines):
    digits = lines(random.Random(3))
    text = "\n".join(digits[k:k + 64] for k in range(0, len(digits), 64))
    for whole in (text, digits):
        began = time.process_time()
        assert not [s for s in secrets.find_secrets(whole) if s[0] not in secrets.PLAIN]
        assert time.process_time() - began < 3
