"""Near-duplicate groups by sketches against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from pricecast.llm import sketches


def brute_force(texts, width, percent):
    """``n_shingles`` and the first row of the group, for every row."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [min(old, new) if g in (old, new) else g for g in group]
    return [len(s) for s in sets], group


def families(rng, count, size, words):
    """Texts that differ from their family's first one in up to a twentieth of the words."""
    for _ in range(count):
        base = [f"w{rng.randrange(5000)}" for _ in range(words)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(words // 20 + 1)):
                copy[rng.randrange(words)] = f"x{rng.randrange(5000)}"
            yield " ".join(copy)


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(sketches, "FOLLOWERS", 3)
    monkeypatch.setattr(sketches, "BLOCK_ROWS", 4)
    rng = random.Random(3)
    texts = [*families(rng, 4, 40, 200), *families(rng, 10, 4, 12), None, "", " \t", "one", "ONE", "one two three", "one  two three", "a b c d e", "long " * 30_000]
    rng.shuffle(texts)
    found = sketches.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)).collect()
    sizes, groups = brute_force(texts, 5, 80)
    assert len(set(groups)) < len(texts) - 50
    assert sorted(map(tuple, found)) == [(k, n, g) for k, (n, g) in enumerate(zip(sizes, groups))]


def test_null_and_repeated_ids_keep_their_rows_apart(spark):
    text = "the same ten words are in this very short text"
    rows = [(None, text, 1), (None, "another text that nobody else has written so far", 1), (7, text, 2), (7, text, 3), (9, text + " here", 4)]
    found = sketches.near_duplicate_groups(spark.createDataFrame(rows, "doc_id int, text string, row int")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 6, 7), (None, 5, None), (7, 6, 7), (7, 6, 7), (9, 7, 7)], key=str)


def test_no_documents_give_no_groups(spark):
    assert sketches.near_duplicate_groups(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_sketches_agree_as_much_as_their_sets():
    rng = np.random.default_rng(4)
    for size in (1, 20, 5000):
        for share in (0.5, 0.85):
            shares = []
            for _ in range(40):
                grams = rng.integers(0, 1 << 63, size, dtype=np.uint64)
                common = max(round(size * share), 1)
                a, b = sketches.similarity_sketches([grams, np.concatenate([grams[:common], rng.integers(0, 1 << 63, size - common, dtype=np.uint64)])])
                shares.append((a == b).mean())
            assert abs(np.mean(shares) - common / (2 * size - common)) < 0.03
