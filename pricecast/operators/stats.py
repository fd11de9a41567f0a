"""Profiles of tables: missing values, correlations, histograms, densities, errors.

Each profile is one or two aggregations whose partial results combine
map-side, so no task ever holds a whole column; optional ``by`` keys give one
profile per group (per series, say) in the same pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.session import materialize

SQRT_2PI = math.sqrt(2.0 * math.pi)


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN for floating columns.

    One row per column with the table's row and column counts. Infinities are
    not missing.
    """
    fields = df.schema.fields
    missing = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        test = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            test = test | F.isnan(c)
        missing.append(F.count_if(test).alias(f"m{i}"))
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *missing)
    entries = F.array(
        *[F.struct(F.lit(f.name).alias("column"), F.col(f"m{i}").alias("missing")) for i, f in enumerate(fields)]
    )
    return row.select(F.inline(entries), F.col("_rows").alias("rows")).select(
        "column",
        F.col("missing").cast("long").alias("missing"),
        F.col("rows").cast("long").alias("rows"),
        F.lit(len(fields)).cast("int").alias("columns"),
    )


def _pair_sums(cols, by, shift):
    d = len(cols)
    index = np.arange(4 * d * d, dtype="int32")

    def sums_of(pdf: pd.DataFrame) -> np.ndarray:
        x = pdf[cols].to_numpy(dtype=float) - shift
        present = ~np.isnan(x)
        x0 = np.where(present, x, 0.0)
        m = present.astype(float)
        return np.concatenate(
            [(m.T @ m).ravel(), (x0.T @ m).ravel(), ((x0 * x0).T @ m).ravel(), (x0.T @ x0).ravel()]
        )

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            if by:
                for key, part in pdf.groupby(by, sort=False, dropna=False):
                    key = key if isinstance(key, tuple) else (key,)
                    acc[key] = acc.get(key, 0.0) + sums_of(part)
            else:
                acc[()] = acc.get((), 0.0) + sums_of(pdf)
        for key, values in acc.items():
            out = pd.DataFrame({"i": index, "v": values})
            for b, value in zip(by, key):
                out[b] = value
            yield out

    return run


def _pair_correlations(cols, by):
    d = len(cols)
    names_a = np.repeat(np.array(cols, dtype=object), d)
    names_b = np.tile(np.array(cols, dtype=object), d)

    def finish(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        v = np.zeros(4 * d * d)
        v[pdf["i"].to_numpy()] = pdf["v"].to_numpy(dtype=float)
        n, a, q, p = (v[k * d * d:(k + 1) * d * d].reshape(d, d) for k in range(4))
        with np.errstate(divide="ignore", invalid="ignore"):
            sa, sb = a, a.T
            sxx = q - sa * sa / n
            syy = q.T - sb * sb / n
            sxy = p - sa * sb / n
            scale_x = np.maximum(q, 1e-300)
            scale_y = np.maximum(q.T, 1e-300)
            varies = (n >= 2) & (sxx > 1e-12 * scale_x) & (syy > 1e-12 * scale_y)
            corr = np.where(varies, sxy / np.sqrt(sxx * syy), np.nan)
        corr = np.clip(corr, -1.0, 1.0)
        corr = (corr + corr.T) / 2.0
        diagonal = np.eye(d, dtype=bool)
        corr[diagonal] = np.where(varies[diagonal], 1.0, np.nan)
        out = pd.DataFrame({"col_a": names_a, "col_b": names_b, "corr": corr.ravel()})
        for b, value in zip(by, key):
            out[b] = value
        return out[[*by, "col_a", "col_b", "corr"]]

    return finish


def correlation_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, per group of ``by``.

    Each pair uses the rows where both are non-NULL. The result is NULL, not an
    error, with fewer than two such rows or a constant column among them.
    Output: ``by`` columns, ``col_a``, ``col_b``, ``corr``; symmetric, with 1 on
    the diagonal unless NULL.

    Every task reduces its batches to pairwise sums (counts, sums and products
    over rows where both columns are present) about the overall means; Spark
    adds them per group, and each group's small sum table becomes its matrix.
    """
    cols = list(cols)
    by = list(by)
    key_types = [f"`{b}` {df.schema[b].dataType.simpleString()}" for b in by]
    values = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
    if by:
        # Centre each group on its own means, so sums of squares keep their digits.
        means = values.groupBy(*by).agg(*[F.avg(c).alias(f"_mean_{i}") for i, c in enumerate(cols)])
        centred = values.join(means, by, "left").select(
            *by, *[(F.col(c) - F.coalesce(F.col(f"_mean_{i}"), F.lit(0.0))).alias(c) for i, c in enumerate(cols)]
        )
        shift = np.zeros(len(cols))
    else:
        row = values.agg(*[F.avg(c) for c in cols]).first()
        shift = np.array([float(v) if v is not None else 0.0 for v in row])
        centred = values
    partial = centred.mapInPandas(_pair_sums(cols, by, shift), ", ".join(["i int", "v double", *key_types]))
    sums = partial.groupBy(*by, "i").agg(F.sum("v").alias("v"))
    out_schema = ", ".join([*key_types, "col_a string", "col_b string", "corr double"])
    if by:
        return sums.groupBy(*by).applyInPandas(_pair_correlations(cols, by), out_schema)
    finish = _pair_correlations(cols, [])

    def finish_all(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return finish((), pdf)

    return sums.groupBy(F.lit(0).alias("_g")).applyInPandas(finish_all, out_schema)


def regression_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """R², mean absolute error, mean squared error and its root, per group.

    With constant labels R² is 1 for a perfect fit and 0 otherwise.
    """
    e = F.col(label) - F.col(prediction)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop(F.col(label)).alias("_var"),
    ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    r2 = (
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
        .when(F.col("mse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return grouped.select(
        *by,
        F.col("n").cast("long").alias("n"),
        r2.alias("r2"),
        F.col("mae"),
        F.col("mse"),
        F.sqrt(F.col("mse")).alias("rmse"),
    )


def order_statistics(
    df: DataFrame, col: str, ranks: Sequence[int], read_rows: int = 10_000, splits: int = 1024
) -> dict[int, float]:
    """Exact order statistics (0-based ranks) of the non-NULL values of ``col``.

    Each rank lies in a range of values that exact bucket counts narrow until at
    most ``read_rows`` rows remain in it; those few are read. Bucket bounds come
    from approximate quantiles, and each round cuts a range about
    ``splits``-fold. One pass serves all ranges, so many ranks take no more
    passes than one, and no task or driver ever holds more than ``read_rows``
    values per rank.
    """
    values = materialize(df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v")))
    probs = [i / splits for i in range(1, splits)]
    out: dict[int, float] = {}
    # Ranges that hold wanted ranks: (least, greatest) -> (rows below the range, ranks).
    ranges = {(-math.inf, math.inf): (0, sorted(set(int(r) for r in ranks)))}
    while ranges:
        inside = F.lit(None).cast("int")
        for i, (lo, hi) in enumerate(ranges):
            inside = F.when((F.col("v") >= lo) & (F.col("v") <= hi), i).otherwise(inside)
        rows = values.withColumn("w", inside).where(F.col("w").isNotNull())
        found = {r["w"]: r for r in rows.groupBy("w").agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("a"), F.max("v").alias("b"), F.percentile_approx("v", probs, 10 * splits).alias("q")).collect()}
        small, large, cuts = [], [], set()
        for i, (below, wanted) in enumerate(ranges.values()):
            if i not in found or wanted[-1] - below >= found[i]["n"] or wanted[0] < below:
                raise ValueError(f"a rank of {wanted} is out of range")
            least, greatest = found[i]["a"], found[i]["b"]
            if least == greatest:
                out.update(dict.fromkeys(wanted, float(least)))
            elif found[i]["n"] <= read_rows:
                small.append(i)
            else:
                large.append(i)
                # With nearly all values equal to the smallest, set those apart.
                cuts |= {float(p) for p in found[i]["q"] if least < p <= greatest} or {math.nextafter(least, math.inf)}
        if small:
            read: dict[int, list[float]] = {i: [] for i in small}
            for r in rows.where(F.col("w").isin(small)).collect():
                read[r["w"]].append(r["v"])
            for i in small:
                below, wanted = list(ranges.values())[i]
                ordered = sorted(read[i])
                out.update({rank: float(ordered[rank - below]) for rank in wanted})
        narrower = {}
        if large:
            bounds = [-math.inf, *sorted(cuts), math.inf]
            bucketed = Bucketizer(splits=bounds, inputCol="v", outputCol="k").transform(rows.where(F.col("w").isin(large)))
            counts = sorted((r["w"], int(r["k"]), r["count"]) for r in bucketed.groupBy("w", "k").count().collect())
            for i in large:
                (lo, hi), (seen, wanted) = list(ranges.items())[i]
                for _, k, count in (c for c in counts if c[0] == i):
                    here = [rank for rank in wanted if seen <= rank < seen + count]
                    if here:
                        last = k + 2 == len(bounds)  # its upper end may be infinite
                        narrower[max(lo, bounds[k]), hi if last else min(hi, math.nextafter(bounds[k + 1], -math.inf))] = seen, here
                    seen += count
        ranges = narrower
    return out


def quantiles(df: DataFrame, col: str, probs: Sequence[float], n: int | None = None) -> list[float]:
    """Exact quantiles by linear interpolation between order statistics."""
    if n is None:
        n = df.where(F.col(col).isNotNull()).count()
    wanted = {}
    for p in probs:
        h = (n - 1) * p
        wanted[p] = (math.floor(h), math.ceil(h), h - math.floor(h))
    ranks = {r for lo, hi, _ in wanted.values() for r in (lo, hi)}
    stats = order_statistics(df, col, sorted(ranks))
    return [stats[lo] + frac * (stats[hi] - stats[lo]) for lo, hi, frac in wanted.values()]


def auto_bin_count(n: int, lo: float, hi: float, iqr: float) -> int:
    """Bin count of the automatic width rule: the smaller of the Sturges width
    and the larger of the Freedman-Diaconis and square-root widths."""
    r = hi - lo
    if r <= 0:
        return 1
    fd = 2.0 * iqr * n ** (-1.0 / 3.0)
    sturges = r / (math.log2(n) + 1.0)
    width = min(max(fd, r / (2.0 * math.sqrt(n))), sturges)
    return max(1, int(math.ceil(r / width)))


def histogram(df: DataFrame, col: str, bins: int | str = "auto") -> DataFrame:
    """Equal-width histogram of ``col``; the last bin also holds the maximum.

    ``bins="auto"`` picks the count from the data. Empty bins are kept. A
    constant column gives one bin [v - 0.5, v + 0.5].
    """
    spark = df.sparkSession
    values = materialize(df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()))
    s = values.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("a"), F.max("v").alias("b")).first()
    n, lo, hi = int(s["n"]), s["a"], s["b"]
    if n == 0:
        return spark.createDataFrame([], "bin int, lo double, hi double, count bigint")
    if lo == hi:
        lo, hi, k = lo - 0.5, hi + 0.5, 1
    elif bins == "auto":
        q1, q3 = quantiles(values, "v", [0.25, 0.75], n)
        k = auto_bin_count(n, lo, hi, q3 - q1)
    else:
        k = int(bins)
    width = (hi - lo) / k
    idx = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(k))
    counts = values.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(hi - lo) / F.lit(k)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(hi - lo) / F.lit(k)).alias("hi"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced values from min to max.

    The bandwidth is the sample deviation times ``n ** (-1/5)``. All grid sums
    are one aggregation over the data, combined map-side; fewer than two values
    or zero deviation give no rows.
    """
    spark = df.sparkSession
    values = materialize(df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()))
    s = values.agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("a"), F.max("v").alias("b"), F.stddev_samp("v").alias("sd")
    ).first()
    n = int(s["n"])
    if n < 2 or not s["sd"]:
        return spark.createDataFrame([], "point int, x double, density double")
    h = float(s["sd"]) * n ** (-0.2)
    lo, hi = float(s["a"]), float(s["b"])
    xs = np.array([lo + (hi - lo) * i / (points - 1) for i in range(points)])
    point_ids = np.arange(1, points + 1, dtype="int32")

    def partial_sums(batches):
        acc = np.zeros(points)
        for pdf in batches:
            v = pdf["v"].to_numpy(dtype=float)
            for start in range(0, len(v), 4096):
                u = (xs[None, :] - v[start:start + 4096, None]) / h
                acc += np.exp(-0.5 * u * u).sum(axis=0)
        yield pd.DataFrame({"point": point_ids, "k": acc})

    sums = values.mapInPandas(partial_sums, "point int, k double").groupBy("point").agg(F.sum("k").alias("k"))
    grid = spark.createDataFrame(pd.DataFrame({"point": point_ids, "x": xs}), "point int, x double")
    return grid.join(sums, "point").select("point", "x", (F.col("k") / F.lit(n * h * SQRT_2PI)).alias("density"))
