"""Experiment jobs: cross-validated searches, recorded runs, saved models and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast import BAR_KEY, FEATURES, SERIES_KEYS
from pricecast.models.bayes import BayesianLinearRegressor
from pricecast.models.linear import LinearRegressor
from pricecast.models.neighbors import NeighbourRegressor
from pricecast.models.pipeline import model_pipeline
from pricecast.operators import features as feat
from pricecast.operators.prepare import LABEL, label_features
from pricecast.operators.topk import tail
from pricecast.plans import tuning
from pricecast.plans.jobs import window_history
from pricecast.plans.modeling import PREDICTION, fit_predict, knn_predict, model_inputs, test_rows, train_rows
from pricecast.plans.runs import ModelRegistry, record_run, run_row
from pricecast.session import materialize, tables_root
from pricecast.sources.tables import VersionedTable

TEST_SIZE = 0.15
LINEAR_PARAMS = {"fit_intercept": True, "positive": False}


def _registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, f"{tables_root(spark)}/models")


def _runs_path(spark: SparkSession) -> str:
    return f"{tables_root(spark)}/runs"


def grid_search_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """R², MAE and MSE of the four least-squares candidates on each of five folds."""
    train = tuning.with_folds(train_rows(model_inputs(spark, data_dir)))
    return tuning.linear_grid_scores(train, tuning.linear_candidates()).select(*tuning.SCORE_COLUMNS)


def record_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the least-squares model's test metrics as a run of the experiment."""
    _, scored = fit_predict(model_inputs(spark, data_dir), LinearRegressor(fitIntercept=True))
    row = run_row(spark, tuning.EXPERIMENT, "linear_regression", LINEAR_PARAMS, materialize(scored), TEST_SIZE,
                  "linear_regression model for price prediction")
    return record_run(_runs_path(spark), row).select(
        "experiment", "run_id", "model", "params", "test_size", "tag", "r2", "mae", "mse", "rmse"
    )


def save_linear_model(spark: SparkSession, table: DataFrame) -> int:
    """Fit least squares on the training rows and save it as the next version; returns the version."""
    fitted = model_pipeline(LinearRegressor(fitIntercept=True), FEATURES).fit(train_rows(table))
    version, _ = _registry(spark).register("linear_regression", fitted, list(FEATURES), PREDICTION, train_rows(table))
    return version


def saved_linear_model(spark: SparkSession, version: int):
    return _registry(spark).load("linear_regression", version)


def save_and_reload_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the least-squares pipeline as the next version, reload it, score the test rows."""
    table = model_inputs(spark, data_dir)
    reloaded = saved_linear_model(spark, save_linear_model(spark, table))
    return reloaded.transform(test_rows(table)).select(*BAR_KEY, LABEL, PREDICTION)


def score_latest_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next close from its latest feature row with a saved,
    reloaded least-squares model; the forecasts are written as a table."""
    table = materialize(feat.features_partial(window_history(spark, data_dir), keep_order=True))
    labelled = materialize(label_features(table))
    fitted = model_pipeline(LinearRegressor(fitIntercept=True), FEATURES).fit(train_rows(labelled))
    registry = _registry(spark)
    version, _ = registry.register("linear_regression", fitted, list(FEATURES), PREDICTION, train_rows(labelled))
    model = registry.load("linear_regression", version)
    latest = tail(table, 1).drop("pos")
    forecasts = model.transform(latest).select(*SERIES_KEYS, "bar_time", PREDICTION)
    return VersionedTable(spark, f"{tables_root(spark)}/latest_forecasts").append(forecasts)


def actual_vs_predicted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares and nearest-neighbour test predictions, stacked by model."""
    table = model_inputs(spark, data_dir)
    _, linear = fit_predict(table, LinearRegressor(fitIntercept=True))
    knn = knn_predict(table, 5, "uniform")
    cols = ["model", *BAR_KEY, LABEL, PREDICTION]
    return linear.withColumn("model", F.lit("linear_regression")).select(*cols).unionByName(
        knn.withColumn("model", F.lit("knn_regression")).select(*cols)
    )


def _bayesian_run(spark: SparkSession, data_dir: str, name: str, per_term: bool) -> DataFrame:
    table = model_inputs(spark, data_dir)
    fitted, scored = fit_predict(table, BayesianLinearRegressor(perTerm=per_term), degree=2, extra=["prediction_std"])
    scored = materialize(scored)
    VersionedTable(spark, f"{tables_root(spark)}/predictions/{name}").write(scored)
    row = run_row(spark, tuning.EXPERIMENT, name, {"degree": 2}, scored, TEST_SIZE, f"{name} model for price prediction")
    record_run(_runs_path(spark), row)
    _registry(spark).register(name, fitted, list(FEATURES), PREDICTION, train_rows(table))
    return row.select(*tuning.RESULT_COLUMNS)


def bayesian_ridge_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, score, record and save the Bayesian ridge model on degree-2 terms."""
    return _bayesian_run(spark, data_dir, "bayesian_ridge", False)


def ard_regression_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, score, record and save the ARD model on degree-2 terms."""
    return _bayesian_run(spark, data_dir, "ard_regression", True)


def tune_linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune least squares over intercept and sign constraint; refit, score, record, save."""
    candidates = tuning.linear_candidates()
    return tuning.tune_and_evaluate(
        model_inputs(spark, data_dir), "linear_regression", candidates, tuning.make_linear,
        lambda folds: tuning.linear_grid_scores(folds, candidates),
    )


def tune_elastic_net_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the elastic net over its penalty grid; refit, score, record, save."""
    candidates = tuning.elastic_net_candidates()
    return tuning.tune_and_evaluate(
        model_inputs(spark, data_dir), "elastic_net", candidates, tuning.make_linear,
        lambda folds: tuning.linear_grid_scores(folds, candidates),
    )


def tune_knn_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune neighbour count and weighting; refit, score, record, save."""
    candidates = tuning.knn_candidates()
    return tuning.tune_and_evaluate(
        model_inputs(spark, data_dir), "knn_regression", candidates,
        lambda p: NeighbourRegressor(k=int(p["n_neighbors"]), weights=p["weights"]),
        lambda folds: tuning.knn_grid_scores(folds, candidates),
    )


def tune_gamma_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the Gamma model's penalty and intercept; labels <= 0 left out of every fit."""
    candidates = tuning.gamma_candidates()
    return tuning.tune_and_evaluate(
        model_inputs(spark, data_dir), "gamma_regression", candidates, tuning.make_tweedie(True),
        lambda folds: tuning.tweedie_grid_scores(folds, candidates, drop_out_of_domain=True),
    )


def tune_tweedie_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the Tweedie model over power, penalty, intercept and link; impossible fits fail and rank last."""
    candidates = tuning.tweedie_candidates()
    return tuning.tune_and_evaluate(
        model_inputs(spark, data_dir), "tweedie_regression", candidates, tuning.make_tweedie(False),
        lambda folds: tuning.tweedie_grid_scores(folds, candidates, drop_out_of_domain=False),
    )


def _tune_trees(spark: SparkSession, data_dir: str, model: str, candidates: list[dict], last: str | None = None) -> DataFrame:
    def search(folds: DataFrame) -> DataFrame:
        if last:
            return tuning.two_step_tree_scores(folds, model, candidates, last)
        return tuning.tree_grid_scores(folds, model, candidates)

    return tuning.tune_and_evaluate(model_inputs(spark, data_dir), model, candidates, tuning.make_tree(model), search)


def tune_random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest over tree count, split criterion, depth and minimum split size."""
    return _tune_trees(spark, data_dir, "random_forest", tuning.forest_candidates())


def tune_adaboost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune AdaBoost.R2 over tree count and learning rate."""
    return _tune_trees(spark, data_dir, "adaboost", tuning.adaboost_candidates())


def tune_gradient_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune squared-loss gradient boosting over trees, rate and depth, then over the minimum split size."""
    return _tune_trees(spark, data_dir, "gradient_boosting", tuning.gradient_boosting_candidates(), "min_samples_split")


def tune_regularized_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune second-order boosting over trees, rate and depth, then over the minimum child weight."""
    return _tune_trees(spark, data_dir, "regularized_boosting", tuning.regularized_boosting_candidates(), "min_child_weight")
