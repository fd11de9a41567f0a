"""Sufficient statistics of linear models as one distributed aggregation.

Every task reduces its Arrow batches to partial sums of ``[x, y]`` products
with NumPy, per group when groups are asked for; Spark adds the partial sums
per group and index, and only a ``(d + 1) x (d + 1)`` matrix per group reaches
the driver. Its size depends on the number of columns, never on the number of
rows, and a large group is summed in many tasks, not one. Values are shifted
by given centres before the products, so sums of squares stay well
conditioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Weighted means and co-moments (sums about the means) of ``x`` and ``y``."""

    n: float
    mean_x: np.ndarray
    mean_y: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    @property
    def d(self) -> int:
        return len(self.mean_x)

    def combine(self, other: "Moments") -> "Moments":
        """Moments of the union of two disjoint row sets."""
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        f = self.n * other.n / n
        return Moments(
            n,
            self.mean_x + dx * other.n / n,
            self.mean_y + dy * other.n / n,
            self.sxx + other.sxx + f * np.outer(dx, dx),
            self.sxy + other.sxy + f * dx * dy,
            self.syy + other.syy + f * dy * dy,
        )

    def standardized(self) -> tuple["Moments", np.ndarray, np.ndarray]:
        """Moments of ``(x - mean) / sd`` (sd 0 counts as 1), with the means and sds."""
        sd = np.sqrt(np.maximum(np.diag(self.sxx) / self.n, 0.0))
        sd = np.where(sd > 0, sd, 1.0)
        scaled = Moments(
            self.n,
            np.zeros(self.d),
            self.mean_y,
            self.sxx / np.outer(sd, sd),
            self.sxy / sd,
            self.syy,
        )
        return scaled, self.mean_x.copy(), sd


def _sums_to_moments(vals: dict[int, float], d: int, cx: np.ndarray, cy: float) -> Moments:
    k = d + 1
    w = vals.get(0, 0.0)
    if w == 0.0:
        return Moments(0.0, np.zeros(d), 0.0, np.zeros((d, d)), np.zeros(d), 0.0)
    s = np.array([vals.get(1 + j, 0.0) for j in range(k)])
    p = np.array([vals.get(1 + k + j, 0.0) for j in range(k * k)]).reshape(k, k)
    p = (p + p.T) / 2.0
    m = s / w
    c = p - w * np.outer(m, m)
    return Moments(w, m[:d] + cx, float(m[d] + cy), c[:d, :d], c[:d, d], float(c[d, d]))


def _partial_sums(cols, label, weight, by, cx, cy):
    d = len(cols)
    k = d + 1
    index = np.arange(1 + k + k * k, dtype="int32")

    def sums_of(pdf: pd.DataFrame) -> np.ndarray:
        z = np.empty((len(pdf), k))
        z[:, :d] = pdf[cols].to_numpy(dtype=float) - cx
        z[:, d] = (pdf[label].to_numpy(dtype=float) - cy) if label else 0.0
        wt = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
        zw = z * wt[:, None]
        return np.concatenate([[wt.sum()], zw.sum(axis=0), (zw.T @ z).ravel()])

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


def moment_sums(df: DataFrame, cols: Sequence[str], label: str, by: Sequence[str]) -> DataFrame:
    """Per group, the sums that ``group_moments`` turns into moments; the columns should be centred."""
    cols, by = list(cols), list(by)
    keys = "".join(f", `{b}` {df.schema[b].dataType.simpleString()}" for b in by)
    sums = _partial_sums(cols, label, None, by, np.zeros(len(cols)), 0.0)
    partial = df.select(*by, *cols, label).mapInPandas(sums, f"i int, v double{keys}")
    return partial.groupBy(*by, "i").agg(F.sum("v").alias("v"))


def group_moments(sums: pd.DataFrame, d: int) -> Moments:
    """The moments of one group from its rows of ``moment_sums``."""
    return _sums_to_moments(dict(zip(sums["i"], sums["v"])), d, np.zeros(d), 0.0)


def moments(
    df: DataFrame,
    cols: Sequence[str],
    label: str | None = None,
    weight: str | None = None,
    centre: tuple[Sequence[float], float] | None = None,
    by: Sequence[str] = (),
):
    """Moments of ``cols`` and ``label`` over ``df``: one ``Moments``, or a dict
    from ``by`` key tuples to ``Moments``.

    ``centre`` gives shifts for the columns and the label; without it the
    means are computed first by one extra aggregation (per group with ``by``,
    the overall means serve as the shift).
    """
    cols = list(cols)
    by = list(by)
    d = len(cols)
    if centre is None:
        stats = df.agg(*[F.avg(c) for c in cols], *([F.avg(label)] if label else [])).first()
        cx = np.array([float(v or 0.0) for v in list(stats)[:d]])
        cy = float(stats[d] or 0.0) if label else 0.0
    else:
        cx, cy = np.asarray(centre[0], dtype=float), float(centre[1])
    needed = by + cols + ([label] if label else []) + ([weight] if weight else [])
    key_schema = "".join(f", `{b}` {df.schema[b].dataType.simpleString()}" for b in by)
    partial = df.select(*needed).mapInPandas(
        _partial_sums(cols, label, weight, by, cx, cy), f"i int, v double{key_schema}"
    )
    rows = partial.groupBy(*by, "i").agg(F.sum("v").alias("v")).collect()
    if not by:
        return _sums_to_moments({int(r["i"]): float(r["v"]) for r in rows}, d, cx, cy)
    grouped: dict[tuple, dict[int, float]] = {}
    for r in rows:
        grouped.setdefault(tuple(r[b] for b in by), {})[int(r["i"])] = float(r["v"])
    return {key: _sums_to_moments(vals, d, cx, cy) for key, vals in grouped.items()}
