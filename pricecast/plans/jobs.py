"""End-to-end batch jobs over a folder of raw tables.

Each job takes a session and the folder that holds ``price_bars.parquet`` and
the other raw tables, runs one piece of the workload, writes what the job is
meant to persist under the session's tables folder (see
``pricecast.session.tables_root``), and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast import BAR_KEY, FEATURES, SERIES_KEYS
from pricecast.functions.columns import utc_date
from pricecast.operators import features as feat
from pricecast.operators import stats
from pricecast.operators.adjust import adjusted_bars
from pricecast.operators.drift import feature_drift
from pricecast.operators.fx import usd_bars
from pricecast.operators.gaps import missing_bar_ranges
from pricecast.operators.history import HISTORY_VALUES, apply_load, bucketed_history, history_table, load_by_year, merge_bar_history
from pricecast.operators.ordered import next_value
from pricecast.operators.overlay import price_overlay
from pricecast.operators.prepare import LABEL, StandardScale, kfold_assign, training_set
from pricecast.operators.requests import price_history
from pricecast.operators.rollup import daily_bars
from pricecast.operators.spans import features_by_interval
from pricecast.operators.topk import head, tail
from pricecast.operators.validate import classify_bars, split_valid
from pricecast.session import materialize, source_key, tables_root
from pricecast.sources.bars import ingest_bars, read_table
from pricecast.sources.tables import VersionedTable

BAR_VIEW = ["open", "high", "low", "close", "volume"]


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


# The history columns the feature tables read.
PRICE_VALUES = ("open", "high", "low", "close")
STRICT_VALUES = PRICE_VALUES + ("volume",)


def history(spark: SparkSession, data_dir: str, values=HISTORY_VALUES) -> DataFrame:
    """H: the clean bar history of the folder's raw bars, with the given value columns."""
    return merge_bar_history(raw_bars(spark, data_dir), values)


def window_history(spark: SparkSession, data_dir: str, values=PRICE_VALUES) -> DataFrame:
    """H for ordered-window jobs: clustered by series and time bucket, so the
    reduction and the row numbering share one shuffle of the raw rows."""
    return bucketed_history(ingest_bars(raw_bars(spark, data_dir)), values)


def _out(spark: SparkSession, name: str) -> str:
    return f"{tables_root(spark)}/{name}"


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Store ``df`` as the next snapshot of the named table and read that snapshot back."""
    return VersionedTable(spark, _out(spark, name)).append(df, partition_by)


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw bar rows, repeats included."""
    return stats.null_profile(raw_bars(spark, data_dir))


def ingest_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw bar rows under the declared schema, NaN prices as NULL, stored."""
    return _write_and_read(spark, ingest_bars(raw_bars(spark, data_dir)), "bars_typed")


def merge_bar_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the folder's raw bars into the history kept for that folder, and return it."""
    table = history_table(spark, _out(spark, f"bar_history-{source_key(data_dir)}"))
    apply_load(table, raw_bars(spark, data_dir))
    return table.read()


def load_history_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the raw bars year by year to a history stored by month; one row per load and month that it changed."""
    table = history_table(spark, _out(spark, f"bar_history_by_load-{source_key(data_dir)}"))
    log = [(e["load"], e["bar_interval"], e["month"], e["added"], e["replaced"], e["bars"]) for e in load_by_year(table, raw_bars(spark, data_dir))]
    return spark.createDataFrame(log, "load int, bar_interval string, month string, added bigint, replaced bigint, bars bigint")


def features_partial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table from 2019-01-01, written as Parquet."""
    return _write_and_read(spark, feat.features_partial(window_history(spark, data_dir)), "features_partial")


def features_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict feature table from 2022-01-01, written as Parquet."""
    return _write_and_read(spark, feat.features_strict(window_history(spark, data_dir, STRICT_VALUES)), "features_strict")


def features_strict_notebook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict feature table without the close return, written as Parquet."""
    table = feat.features_strict(window_history(spark, data_dir, STRICT_VALUES), close_diff=False)
    return _write_and_read(spark, table, "features_strict_notebook")


def training_set_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(window_history(spark, data_dir))


def training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled, split table, written with its split column."""
    return _write_and_read(spark, training_set_of(spark, data_dir), "training_set")


def price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fetch request, the stored bars it asks for."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return price_history(requests, history(spark, data_dir))


def quarantine_invalid_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid raw rows to a clean table and invalid ones, with a reason, to
    a quarantine table; return the quarantined rows."""
    classified = classify_bars(raw_bars(spark, data_dir), read_table(spark, data_dir, "instruments"))
    clean, quarantined = split_valid(classified)
    # Two filtered scans cost less than keeping the whole classified table.
    _write_and_read(spark, clean, "bars_clean")
    return _write_and_read(spark, quarantined, "bars_quarantine")


def head_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest bars of every series."""
    top = head(history(spark, data_dir), 5)
    return top.select(*BAR_KEY, "pos", *BAR_VIEW)


def tail_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest bars of every series, in ascending time order."""
    top = tail(history(spark, data_dir), 5)
    return top.select(*BAR_KEY, "pos", *BAR_VIEW)


def price_overlay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and its complete-window averages as long-form chart series."""
    return price_overlay(history(spark, data_dir))


def usd_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar's close in US dollars by the latest daily rate of its currency."""
    return usd_bars(
        history(spark, data_dir), read_table(spark, data_dir, "instruments"), read_table(spark, data_dir, "fx_rates")
    )


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of the ten inputs and the label over the labelled table."""
    return stats.correlation_matrix(materialize(training_set_of(spark, data_dir)), [*FEATURES, LABEL])


def correlation_by_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same correlation matrix, separately for every series."""
    table = materialize(training_set_of(spark, data_dir))
    return stats.correlation_matrix(table, [*FEATURES, LABEL], by=list(SERIES_KEYS))


def label_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-width histogram of the label over the labelled table."""
    return stats.histogram(training_set_of(spark, data_dir), LABEL)


def label_kernel_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the label on a 200-point grid."""
    return stats.kernel_density(training_set_of(spark, data_dir), LABEL, 200)


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with the next row's close as label and the own close as a
    'tomorrow equals today' prediction; a series' last row is dropped."""
    table = feat.features_partial(window_history(spark, data_dir), keep_order=True)
    labelled = next_value(table, list(SERIES_KEYS), "close", LABEL).where(F.col(LABEL).isNotNull())
    return labelled.withColumn("prediction", F.col("close"))


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series errors of the 'tomorrow equals today' forecast."""
    return stats.regression_metrics(naive_forecast(spark, data_dir), LABEL, "prediction", by=list(SERIES_KEYS))


def kfold_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded, balanced folds over the training rows of all series."""
    train = training_set_of(spark, data_dir).where(F.col("split") == "train")
    return kfold_assign(train.select(*BAR_KEY), BAR_KEY, 5, 42)


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten inputs standardized with training-row statistics only."""
    table = materialize(training_set_of(spark, data_dir))
    scaler = StandardScale(list(FEATURES)).fit(table.where(F.col("split") == "train"))
    return scaler.transform(table).select(*BAR_KEY, "split", *FEATURES)


def write_features_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table in year/month folders of the bar's UTC date and read it back."""
    table = feat.features_partial(window_history(spark, data_dir))
    day = utc_date("bar_time")
    dated = table.withColumn("year", F.year(day).cast("int")).withColumn("month", F.month(day).cast("int"))
    # A month's rows meet in few tasks, so they fill few files; adaptive execution splits the large months.
    dated = dated.hint("rebalance", F.col("year"), F.col("month"))
    back = _write_and_read(spark, dated, "features_by_month", ["year", "month"])
    return back.select(*table.columns, F.col("year").cast("int"), F.col("month").cast("int"))


def features_by_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table of intraday bars over spans of time, written as Parquet."""
    return _write_and_read(spark, features_by_interval(window_history(spark, data_dir)), "features_by_interval")


def adjusted_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar history with prices adjusted for later splits and dividends."""
    return adjusted_bars(window_history(spark, data_dir, (*PRICE_VALUES, "dividends", "stock_splits")))


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input and the label moved between training and test rows of every series."""
    return feature_drift(training_set_of(spark, data_dir))


def missing_bar_ranges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranges of bars to fetch again."""
    return missing_bar_ranges(window_history(spark, data_dir, ("close",)), read_table(spark, data_dir, "instruments"))


def daily_bars_from_intraday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of all series that come in hourly or one-minute bars."""
    return daily_bars(history(spark, data_dir, STRICT_VALUES))
