"""Labelled training sets, ordered holdouts, folds, scaling and degree-2 terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast import BAR_KEY, FEATURES, SERIES_KEYS, TIME_COL
from pricecast.operators.features import features_partial
from pricecast.operators.ordered import BLOCK, RN, next_value, number_rows, number_within_blocks

TEST_SIZE = 0.15
SPLIT = "split"
LABEL = "label"


def chronological_split(df: DataFrame, keys: Sequence[str], test_size: float = TEST_SIZE) -> DataFrame:
    """Add ``split``: the last ``ceil(test_size * n)`` rows of each series are 'test'.

    ``df`` must carry ``_block`` and ``_rn``. Nothing is shuffled across the
    split: every test row comes after every training row of its series.
    """
    numbered = number_within_blocks(df, keys, "_pos")
    n = F.col("_total")
    n_test = F.ceil(F.lit(float(test_size)) * n)
    split = F.when(F.col("_pos") > n - n_test, F.lit("test")).otherwise(F.lit("train"))
    return numbered.withColumn(SPLIT, split).drop("_pos", "_total")


def training_set(
    history: DataFrame,
    features: Sequence[str] = FEATURES,
    test_size: float = TEST_SIZE,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    keep_order: bool = False,
    **feature_options,
) -> DataFrame:
    """The labelled table: each feature row with the next feature row's close.

    A series' last feature row has no label and is dropped; the row's own close
    is not kept. ``split`` marks each series' last ``ceil(test_size * n)``
    labelled rows as 'test'.
    """
    table = features_partial(history, keys=list(keys), time_col=time_col, keep_order=True, **feature_options)
    return label_features(table, features, test_size, keys, time_col, keep_order)


def label_features(
    table: DataFrame,
    features: Sequence[str] = FEATURES,
    test_size: float = TEST_SIZE,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    keep_order: bool = False,
) -> DataFrame:
    """``training_set`` from a feature table that kept its row order."""
    keys = list(keys)
    labelled = next_value(table, keys, "close", LABEL).where(F.col(LABEL).isNotNull())
    split = chronological_split(labelled, keys, test_size)
    columns = [*keys, time_col, *features, LABEL, SPLIT]
    return split.select(*columns, *([RN, BLOCK] if keep_order else []))


def kfold_assign(
    df: DataFrame, id_cols: Sequence[str] = BAR_KEY, k: int = 5, seed: int = 42, hash_bits: int = 16
) -> DataFrame:
    """Add ``fold`` in 0..k-1: shuffled, disjoint folds whose sizes differ by at most one.

    Rows are ranked by a seeded 64-bit hash of their ids (ties by the ids), and
    the rank modulo ``k`` is the fold, so folds depend only on the ids and the
    seed, never on row order or partitioning. The ranking numbers rows within
    ``2**hash_bits`` hash buckets, so no task sorts the whole table.
    """
    ids = [F.col(c) for c in id_cols]
    hashed = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), *ids))
    bucket = F.shiftrightunsigned(F.col("_h"), 64 - hash_bits)
    numbered = number_rows(hashed, [], ["_h", *id_cols], bucket=bucket)
    return numbered.withColumn("fold", ((F.col(RN) - 1) % F.lit(k)).cast("int")).drop("_h", RN, "_bucket")


class _ScaleParams(HasInputCols):
    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.toListFloat)
    scales = Param(
        Params._dummy(), "scales", "training population deviations", typeConverter=TypeConverters.toListFloat
    )


class StandardScale(Estimator, _ScaleParams, DefaultParamsReadable, DefaultParamsWritable):
    """Standardize columns by their mean and population deviation over the fit rows.

    A deviation of 0 (a constant column) counts as 1. Columns keep their names.
    """

    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, dataset: DataFrame) -> "StandardScaleModel":
        cols = self.getInputCols()
        stats = dataset.agg(
            *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
        ).first()
        means = [float(stats[f"m{i}"] or 0.0) for i in range(len(cols))]
        scales = [float(stats[f"s{i}"] or 0.0) for i in range(len(cols))]
        scales = [s if s > 0.0 else 1.0 for s in scales]
        return StandardScaleModel(cols, means, scales)


class StandardScaleModel(Model, _ScaleParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted ``StandardScale``: ``(x - mean) / deviation`` per column."""

    def __init__(self, inputCols=None, means=None, scales=None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols), means=list(means), scales=list(scales))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols, means, scales = self.getInputCols(), self.getOrDefault("means"), self.getOrDefault("scales")
        return dataset.withColumns(
            {c: (F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(cols, means, scales)}
        )


def polynomial_terms(cols: Sequence[str], degree: int = 2) -> list[tuple[str, tuple[str, ...]]]:
    """Names and factors of all monomials of degree 1..degree, no constant.

    Order: every column, then for degree 2 the pairs (i, j) with i <= j in
    column order; ten inputs give 65 terms.
    """
    if degree not in (1, 2):
        raise ValueError("degree must be 1 or 2")
    terms = [(c, (c,)) for c in cols]
    if degree == 2:
        for i, a in enumerate(cols):
            for b in cols[i:]:
                terms.append((f"{a}__{b}", (a, b)))
    return terms


def polynomial_features(df: DataFrame, cols: Sequence[str], degree: int = 2) -> tuple[DataFrame, list[str]]:
    """Add the degree-2 products of ``cols`` as named columns; return the term names."""
    terms = polynomial_terms(cols, degree)
    extra = {name: F.col(f[0]) * F.col(f[1]) for name, f in terms if len(f) == 2}
    return df.withColumns(extra), [name for name, _ in terms]
