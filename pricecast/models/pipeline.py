"""Model pipelines: optional degree-2 terms, standardization, then a regressor.

The scaler is a pipeline stage, so it is refitted whenever the pipeline is,
for instance on every cross-validation fold, and test rows never move it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from pricecast.operators.prepare import StandardScale, polynomial_features, polynomial_terms


class PolynomialTerms(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the named degree-2 products of the input columns."""

    degree = Param(Params._dummy(), "degree", "highest degree", typeConverter=TypeConverters.toInt)

    def __init__(self, inputCols: Sequence[str] | None = None, degree: int = 2):
        super().__init__()
        self._setDefault(degree=2)
        self._set(degree=degree)
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def terms(self) -> list[str]:
        return [name for name, _ in polynomial_terms(self.getInputCols(), self.getOrDefault("degree"))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out, _ = polynomial_features(dataset, self.getInputCols(), self.getOrDefault("degree"))
        return out


def model_pipeline(regressor, inputs: Sequence[str], degree: int = 1) -> Pipeline:
    """Pipeline of [degree-2 terms], a standard scaler and ``regressor``."""
    stages = []
    terms = list(inputs)
    if degree > 1:
        poly = PolynomialTerms(list(inputs), degree)
        stages.append(poly)
        terms = poly.terms()
    stages.append(StandardScale(terms))
    regressor.set(regressor.inputCols, terms)
    stages.append(regressor)
    return Pipeline(stages=stages)
