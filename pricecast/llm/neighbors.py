"""Nearest vectors by inner product, through low-dimensional stable projections.

Vectors are projected onto a few random Gaussian directions. The squared length
of a projected difference, divided by that of the difference itself, follows a
chi-square distribution. So once some near projections have been verified on the
original vectors, the distribution tells how likely it is that a vector with a
farther projection is nearer than the k-th best so far. Where that chance is at
most ``miss``, the vector is not read. The directions are made orthogonal, which
spreads the lengths less than the distribution says, so fewer are missed.

The projections of a block of vectors are indexed by a kd-tree. A query goes from
leaf to leaf, nearest first, verifies the projections that pass the test, and
stops when a whole leaf is too far. Blocks have a fixed size, and each query's
best vectors of all blocks are merged.

The largest inner product becomes the smallest distance when every vector gets
one more component that brings all of them to the same length.

Defined results: vectors that are null, zero, of another dimension than most, or
that hold null or non-finite components take no part. Equal vectors are searched
as one. Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.session import materialize

DIRECTIONS = 32
LEAF_ROWS = 128
BLOCK_ROWS = 8192
QUERY_ROWS = 4096


def chi_square_limit(miss: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees exceeds with probability ``miss``."""
    low, high = 0.0, 1e3
    for _ in range(100):
        half = (low + high) / 4
        tail = math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = ((low + high) / 2, high) if tail > miss else (low, (low + high) / 2)
    return high


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of a kd-tree's leaves: halves by the widest direction until they are small."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        here = points[rows]
        order = np.argpartition(here[:, np.ptp(here, axis=0).argmax()], len(rows) // 2)
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def search_block(vectors: np.ndarray, queries: np.ndarray, k: int, longest: float, miss: float, seed=11) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows of each query's ``k`` best vectors (-1 where there are fewer), their inner products, and how many pairs were verified."""
    width = vectors.shape[1] + 1
    degrees = min(DIRECTIONS, width // 2 * 2)
    directions = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, degrees)))[0] * math.sqrt(width)
    limit = chi_square_limit(miss, degrees)
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    points = vectors @ directions[:-1] + rest[:, None] * directions[-1]
    wanted = queries @ directions[:-1]
    leaves = _leaves(points)
    lows, highs = (np.stack([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    gaps = np.stack([(np.maximum(np.maximum(low - wanted, wanted - high), 0) ** 2).sum(axis=1) for low, high in zip(lows, highs)], axis=1)
    order = gaps.argsort(axis=1)
    gaps = np.take_along_axis(gaps, order, axis=1)
    constant = (queries ** 2).sum(axis=1) + longest ** 2
    point_sizes, wanted_sizes = (points ** 2).sum(axis=1), (wanted ** 2).sum(axis=1)

    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    active, verified = np.arange(len(queries)), 0
    for turn in range(len(leaves)):
        distance = constant[active] - 2 * best[active, -1]
        active = active[gaps[active, turn] < limit * distance]
        if not len(active):
            break
        by_leaf = active[order[active, turn].argsort(kind="stable")]
        numbers, starts = np.unique(order[by_leaf, turn], return_index=True)
        for leaf, who in zip(numbers, np.split(by_leaf, starts[1:])):
            rows = leaves[leaf]
            apart = wanted_sizes[who, None] + point_sizes[rows] - 2 * wanted[who] @ points[rows].T
            query, row = np.nonzero(apart < limit * (constant[who] - 2 * best[who, -1])[:, None])
            verified += len(query)
            products = np.einsum("ij,ij->i", queries[who[query]], vectors[rows[row]])
            better = products > best[who[query], -1]
            if not better.any():
                continue
            improved, query = np.unique(query[better], return_inverse=True)
            who, fresh = who[improved], np.full((len(improved), len(rows)), -np.inf)
            fresh[query, row[better]] = products[better]
            scores = np.concatenate([best[who], fresh], axis=1)
            ids = np.concatenate([found[who], np.where(fresh > -np.inf, rows, -1)], axis=1)
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            top = np.take_along_axis(top, np.take_along_axis(-scores, top, axis=1).argsort(axis=1), axis=1)
            best[who], found[who] = np.take_along_axis(scores, top, axis=1), np.take_along_axis(ids, top, axis=1)
    return found, best, verified


def nearest_vectors(vectors: DataFrame, is_query: Column, k=20, vec_id="vec_id", vector="embedding", miss=0.15) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query row's ``k`` best other rows."""
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), values.alias("vector"), is_query.alias("is_query"), sound.alias("sound")).where("sound")
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    width = size["size"] if size else 0
    rows = rows.where(F.size("vector") == width)

    # Of equal vectors, no query needs more than the k smallest ids besides its own.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = materialize(
        rows.select("vec_id", "vector").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    queries = rows.where("is_query").select("vec_id", "vector")
    facts = distinct.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    blocks, query_blocks = -(-facts[0] // BLOCK_ROWS) or 1, -(-queries.count() // QUERY_ROWS) or 1
    longest = math.sqrt(facts[1] or 0.0)

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if data.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "score": []})
        known, wanted = np.stack(data["vector"]), np.stack(asked["vector"])
        # A query's own vector may be among the best without giving another row.
        found = search_block(known, wanted, min(k + 1, len(known)), longest, miss)[0]
        query, place = np.nonzero(found >= 0)
        row = found[query, place]
        # Summed in one order for every pair, so that equal vectors score the same.
        score = np.einsum("ij,ij->i", wanted[query], known[row])
        return pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[query], "ids": data["ids"].to_numpy()[row], "score": score})

    def spread(df: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    keys = ["block", "query_block"]
    kind = vectors.schema[vec_id].dataType.simpleString()
    met = spread(distinct, "vector", "block", blocks, "query_block", query_blocks).groupBy(*keys).cogroup(
        spread(queries, "vec_id", "query_block", query_blocks, "block", blocks).groupBy(*keys)).applyInPandas(
        search, f"query_id {kind}, ids array<{kind}>, score double")
    pairs = met.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
