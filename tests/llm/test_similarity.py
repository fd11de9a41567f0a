"""Near duplicates, benchmark passages and nearest vectors against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.llm import decontaminate, jaccard, neighbors
from pricecast.llm.components import connected_components

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def words(text, pattern):
    return re.findall(pattern, (text or "").translate(LOWER))


def edited(rng, base, edits):
    base = list(base)
    for at in rng.sample(range(len(base)), edits):
        base[at] = f"x{rng.randrange(10**9)}"
    return base


def brute_groups(texts, width, percent):
    sets = {}
    for doc, text in texts:
        found = words(text, r"[^\x20\x09-\x0D]+")
        grams = {tuple(found[i:i + width]) for i in range(len(found) - width + 1)}
        sets[doc] = grams or ({tuple(found)} if found else set())
    root = {doc: doc for doc, _ in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {doc: (len(sets[doc]), find(doc)) for doc in sets}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    texts = [" ".join(edited(rng, base, rng.randrange(6))) for _ in range(70)]  # a crowd of near copies
    texts += [" ".join([f"u{rng.randrange(10**6)}" for _ in range(60)] + passage) for _ in range(30)]  # share a passage only
    chain = [f"c{i}" for i in range(100)]
    texts += [" ".join(chain[k:] + [f"c{100 + i}" for i in range(k)]) for k in range(0, 30, 3)]  # each like the next one only
    texts += [None, "", "  \n ", "one", "ONE", "one two three", "One  two\tthree", "é É", texts[0], texts[0].upper(), "long " * 5000]
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n", F.lit("clashing")).repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(df, width=width, percent=percent).collect()}
    assert found == brute_groups(rows, width, percent)
    kept = jaccard.keep_one_of_each(df, width=width, percent=percent)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {component for _, component in found.values()}


def test_texts_that_share_a_passage_of_common_words_are_hardly_compared(spark, monkeypatch):
    rng = random.Random(8)
    passage = [f"w{i}" for i in range(40)]
    texts = [(i, " ".join([*rng.choices(passage, k=60), *passage])) for i in range(200)]
    compare, compared = jaccard._compare, []

    def counted(rows, text, width, pairs):
        compared.append(pairs.distinct().count())
        return compare(rows, text, width, pairs)

    monkeypatch.setattr(jaccard, "_compare", counted)
    df = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(2)
    found = jaccard.near_duplicates(df, width=4, percent=85).collect()
    assert all(r["component_id"] == r["doc_id"] for r in found) and len(found) == len(texts)
    assert sum(compared) < len(texts)


def test_null_and_repeated_ids_keep_rows_apart(spark):
    def text(name, edits=0):
        return " ".join([*(f"{name}{i}" for i in range(60 - edits)), *(f"{name}x{edits}y{i}" for i in range(edits))])

    rows = [(None, text("a")), (7, text("a", 1)), (5, text("a", 2)), (None, text("b")), (None, text("b")), (None, text("c")), (None, None),
            (3, text("d")), (3, text("d")), (3, text("d", 1)), (3, text("e")), (9, text("f")), (9, text("g"))]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found = jaccard.near_duplicates(df).groupBy("doc_id", "component_id").count().collect()
    assert {(r["doc_id"], r["component_id"]): r["count"] for r in found} == {(None, 5): 1, (7, 5): 1, (5, 5): 1, (None, None): 4, (3, 3): 4, (9, 9): 2}
    kept = [(r["doc_id"], (r["text"] or "-")[0]) for r in jaccard.keep_one_of_each(df).collect()]
    assert sorted(kept, key=str) == sorted([(5, "a"), (None, "b"), (None, "c"), (None, "-"), (3, "d"), (3, "e"), (9, "f"), (9, "g")], key=str)


def test_no_documents_have_no_groups(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 51), (51, 50)], "a int, b int")
    found = dict(connected_components(edges, "a", "b").collect())
    assert found == {**dict.fromkeys(range(1, 41), 1), 50: 50, 51: 50}


def test_benchmark_passages_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "to", "é", "a1"] + [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice((1, 2, 3, 9, 10, 11, 25))))) for i in range(12)]
    items += [(3, "w1 w2"), (3, "w1 w2"), (20, None), (21, "..."), (None, "w7 w8 w9 of")]
    texts = [None, "", "?!", "THE"]
    for _ in range(60):
        text = rng.choices(vocabulary, k=rng.randrange(60))
        for _, item in rng.sample(items, 2):
            at = rng.randrange(len(text) + 1)
            text[at:at] = (item or "").split()[rng.randrange(3):]
        texts.append("; ".join(text).title())
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = {}
    for doc, text in enumerate(texts):
        found, hit, ids = words(text, pattern), set(), set()
        for item, passage in items:
            wanted = words(passage, pattern)
            size = min(10, len(wanted))
            windows = {tuple(wanted[k:k + size]) for k in range(len(wanted) - size + 1)} if wanted else set()
            for k in range(len(found) - size + 1):
                if tuple(found[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids.update({str(item)} if item is not None else ())
        expected[doc] = (len(found), len(hit), sorted(ids))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("item_id", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.find_benchmark_passages(documents, benchmark)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found.collect()} == expected
    kept = decontaminate.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {doc for doc, (_, n, _) in expected.items() if not n}
    assert decontaminate.find_benchmark_passages(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("width", [1, 2, 3, 48])
def test_vectors_are_skipped_at_full_recall(width):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, width))
    vectors = centres[rng.integers(0, 40, 6000)] + 0.4 * rng.standard_normal((6000, width))
    queries, longest = vectors[:200], np.linalg.norm(vectors, axis=1).max()
    if width == 48:  # of one length, as embeddings often are
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        queries, longest = vectors[:200], 1.0
    found, scores, verified = neighbors.search_block(vectors, queries, 20, longest, 0.15)
    best = -np.sort(-queries @ vectors.T, axis=1)[:, :20]
    assert np.einsum("ij,ikj->ik", queries, vectors[found]) == pytest.approx(scores)
    assert (scores >= best[:, -1:] - 1e-9).mean() >= 0.95
    if width == 48:
        assert verified < 0.5 * len(queries) * len(vectors)


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((15, 16))
    vectors = (centres[rng.integers(0, 15, 900)] + 0.3 * rng.standard_normal((900, 16))) * rng.uniform(0.5, 2, (900, 1))
    vectors[100:300] = vectors[100]  # many equal vectors, so ties by id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in neighbors.nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert set(found) == set(range(0, 900, 20))
    hits = 0
    for query, got in found.items():
        scores = np.array([sum(a * b for a, b in zip(vectors[query], v)) for v in vectors])
        order = [i for i in np.lexsort((np.arange(900), -scores.round(9))) if i != query][:20]
        hits += len(set(order) & set(got))
        assert len(got) == 20
    assert hits / (20 * len(found)) >= 0.95
    few = neighbors.nearest_vectors(df.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2
    assert neighbors.nearest_vectors(df.limit(0), F.lit(True)).count() == 0
