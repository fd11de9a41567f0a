"""DuckDB statements of what the batch jobs return, used to test them.

Each statement runs over views named after the raw tables (price_bars,
instruments, fetch_requests, fx_rates) and returns the same columns as the
job of the same name.
"""

from __future__ import annotations

from pricecast import FEATURES
from pricecast.operators.features import FEATURES_PARTIAL_SQL
from pricecast.operators.history import BAR_HISTORY_SQL

PRICE_BAR_COLUMNS = [
    ("symbol", "string"),
    ("bar_interval", "string"),
    ("bar_time", "timestamp"),
    ("open", "double"),
    ("high", "double"),
    ("low", "double"),
    ("close", "double"),
    ("volume", "bigint"),
    ("dividends", "double"),
    ("stock_splits", "double"),
    ("request_id", "bigint"),
    ("fetched_at", "timestamp"),
]


def _missing(name: str, kind: str) -> str:
    test = f"{name} IS NULL" + (f" OR isnan({name})" if kind == "double" else "")
    return (
        f"SELECT '{name}' AS column, count(*) FILTER (WHERE {test})::BIGINT AS missing, "
        f"count(*)::BIGINT AS rows, {len(PRICE_BAR_COLUMNS)}::INTEGER AS columns FROM price_bars"
    )


NULL_PROFILE_SQL = "\nUNION ALL\n".join(_missing(n, k) for n, k in PRICE_BAR_COLUMNS)

INGEST_BARS_SQL = """
SELECT symbol, bar_interval, bar_time,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, dividends, stock_splits, request_id, fetched_at
FROM price_bars
"""

MERGE_BAR_HISTORY_SQL = BAR_HISTORY_SQL

_FEATURE_LIST = ", ".join(FEATURES)

TRAINING_SET_SQL = f"""
WITH f AS ({FEATURES_PARTIAL_SQL}),
l AS (SELECT *, lead(close) OVER (PARTITION BY symbol, bar_interval ORDER BY bar_time) AS label FROM f),
m AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY bar_time) AS pos,
         count(*) OVER (PARTITION BY symbol, bar_interval) AS n
  FROM l WHERE label IS NOT NULL)
SELECT symbol, bar_interval, bar_time, {_FEATURE_LIST}, label,
       CASE WHEN pos > n - ceil(0.15 * n) THEN 'test' ELSE 'train' END AS split
FROM m
"""

PRICE_HISTORY_SQL = f"""
WITH h AS ({BAR_HISTORY_SQL}),
r AS (
  SELECT request_id,
         upper(regexp_replace(symbol_raw, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS symbol,
         bar_interval,
         start_date::TIMESTAMPTZ AS lo,
         coalesce(end_date::TIMESTAMPTZ, requested_at) AS hi
  FROM fetch_requests)
SELECT r.request_id, h.symbol, h.bar_interval, h.bar_time, h.open, h.high, h.low, h.close, h.volume
FROM r JOIN h ON h.symbol = r.symbol AND h.bar_interval = r.bar_interval
             AND h.bar_time >= r.lo AND h.bar_time < r.hi
"""

QUARANTINE_INVALID_BARS_SQL = """
WITH b AS (
  SELECT symbol, bar_interval, bar_time, request_id, fetched_at, volume,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM price_bars),
c AS (
  SELECT b.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM instruments i
                               WHERE i.symbol = b.symbol AND i.bar_interval = b.bar_interval)
                THEN 'unknown_symbol'
              WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
              WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
              WHEN high < low THEN 'high_below_low'
              WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END AS reason
  FROM b)
SELECT symbol, bar_interval, bar_time, request_id, fetched_at, reason FROM c WHERE reason IS NOT NULL
"""


def _top(latest: bool) -> str:
    order = "DESC" if latest else "ASC"
    pos = "n - r + 1" if latest else "r"
    return f"""
WITH h AS ({BAR_HISTORY_SQL}),
k AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY bar_time {order}) AS r,
         least(count(*) OVER (PARTITION BY symbol, bar_interval), 5) AS n
  FROM h)
SELECT symbol, bar_interval, bar_time, ({pos})::INTEGER AS pos, open, high, low, close, volume
FROM k WHERE r <= 5
"""


HEAD_BARS_SQL = _top(False)
TAIL_BARS_SQL = _top(True)

PRICE_OVERLAY_SQL = f"""
WITH h AS ({BAR_HISTORY_SQL}),
a AS (
  SELECT symbol, bar_interval, bar_time, close,
         CASE WHEN count(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
              THEN avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS m_avg_7,
         CASE WHEN count(close) OVER (w ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) = 25
              THEN avg(close) OVER (w ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) END AS m_avg_25,
         CASE WHEN count(close) OVER (w ROWS BETWEEN 98 PRECEDING AND CURRENT ROW) = 99
              THEN avg(close) OVER (w ROWS BETWEEN 98 PRECEDING AND CURRENT ROW) END AS m_avg_99
  FROM h WHERE bar_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
  WINDOW w AS (PARTITION BY symbol, bar_interval ORDER BY bar_time))
SELECT symbol, bar_interval, bar_time, line, value FROM (
  SELECT symbol, bar_interval, bar_time, 'close' AS line, close AS value FROM a
  UNION ALL SELECT symbol, bar_interval, bar_time, 'm_avg_7', m_avg_7 FROM a
  UNION ALL SELECT symbol, bar_interval, bar_time, 'm_avg_25', m_avg_25 FROM a
  UNION ALL SELECT symbol, bar_interval, bar_time, 'm_avg_99', m_avg_99 FROM a)
WHERE value IS NOT NULL
"""

USD_BARS_SQL = f"""
WITH h AS ({BAR_HISTORY_SQL}),
q AS (SELECT h.symbol, h.bar_interval, h.bar_time, h.close, i.quote_currency,
             (h.bar_time AT TIME ZONE 'UTC')::DATE AS day
      FROM h LEFT JOIN instruments i ON i.symbol = h.symbol),
fx AS (SELECT DISTINCT currency, rate_date, usd_per_unit FROM fx_rates WHERE usd_per_unit IS NOT NULL),
r AS (SELECT q.*, fx.usd_per_unit AS rate FROM q ASOF LEFT JOIN fx
        ON fx.currency = q.quote_currency AND fx.rate_date <= q.day)
SELECT symbol, bar_interval, bar_time, quote_currency, close,
       CASE WHEN quote_currency = 'USD' THEN 1.0 ELSE rate END AS usd_per_unit,
       close * CASE WHEN quote_currency = 'USD' THEN 1.0 ELSE rate END AS close_usd
FROM r
"""

_CORR_COLS = [*FEATURES, "label"]


def _corr_sql(by: str) -> str:
    parts = []
    group = f" GROUP BY {by}" if by else ""
    select_by = f"{by}, " if by else ""
    for a in _CORR_COLS:
        for b in _CORR_COLS:
            if a == b:
                value = f"CASE WHEN regr_sxx({b}, {a}) > 0 THEN 1.0 END"
            else:
                value = (
                    f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
                )
            parts.append(f"SELECT {select_by}'{a}' AS col_a, '{b}' AS col_b, {value} AS corr FROM t{group}")
    return f"WITH t AS ({TRAINING_SET_SQL})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql("")
CORRELATION_BY_SERIES_SQL = _corr_sql("symbol, bar_interval")

LABEL_HISTOGRAM_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
s AS (SELECT count(label) AS n, min(label) AS a, max(label) AS b,
             quantile_cont(label, 0.75) - quantile_cont(label, 0.25) AS iqr FROM t),
k AS (SELECT *, b - a AS r,
             CASE WHEN b = a THEN 1 ELSE ceil((b - a) / least(greatest(2 * iqr * pow(n, -1.0 / 3), (b - a) / (2 * sqrt(n))),
                                                        (b - a) / (log2(n) + 1)))::INTEGER END AS bins,
             CASE WHEN b = a THEN a - 0.5 ELSE a END AS lo0,
             CASE WHEN b = a THEN b + 0.5 ELSE b END AS hi0
      FROM s),
g AS (SELECT i::INTEGER AS bin, lo0 + (i - 1) * (hi0 - lo0) / bins AS lo, lo0 + i * (hi0 - lo0) / bins AS hi
      FROM k, range(1, (SELECT bins FROM k) + 1) AS gs(i)),
c AS (SELECT least(floor((label - lo0) / ((hi0 - lo0) / bins))::INTEGER + 1, bins) AS bin, count(*) AS cnt
      FROM t, k WHERE label IS NOT NULL GROUP BY 1)
SELECT g.bin, g.lo, g.hi, coalesce(c.cnt, 0)::BIGINT AS count FROM g LEFT JOIN c USING (bin)
"""

LABEL_KERNEL_DENSITY_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
s AS (SELECT count(label) AS n, min(label) AS a, max(label) AS b,
             stddev_samp(label) * pow(count(label), -0.2) AS h FROM t),
g AS (SELECT i::INTEGER AS point, a + (b - a) * (i - 1) / 199.0 AS x FROM s, range(1, 201) AS gs(i)
      WHERE n >= 2 AND h > 0)
SELECT point, x, sum(exp(-0.5 * pow((x - label) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM g, t, s WHERE label IS NOT NULL GROUP BY point, x, n, h
"""

REGRESSION_METRICS_SQL = f"""
WITH f AS ({FEATURES_PARTIAL_SQL}),
l AS (SELECT symbol, bar_interval, close AS prediction,
             lead(close) OVER (PARTITION BY symbol, bar_interval ORDER BY bar_time) AS label FROM f),
e AS (SELECT *, label - prediction AS e FROM l WHERE label IS NOT NULL)
SELECT symbol, bar_interval, count(*)::BIGINT AS n,
       CASE WHEN var_pop(label) > 0 THEN 1 - avg(e * e) / var_pop(label)
            WHEN avg(e * e) = 0 THEN 1.0 ELSE 0.0 END AS r2,
       avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse
FROM e GROUP BY symbol, bar_interval
"""

_SCALED = ",\n       ".join(
    f"({c} - (SELECT avg({c}) FROM t WHERE split = 'train')) / "
    f"coalesce(nullif((SELECT stddev_pop({c}) FROM t WHERE split = 'train'), 0), 1) AS {c}"
    for c in FEATURES
)

STANDARD_SCALE_SQL = f"""
WITH t AS ({TRAINING_SET_SQL})
SELECT symbol, bar_interval, bar_time, split,
       {_SCALED}
FROM t
"""

WRITE_FEATURES_BY_MONTH_SQL = f"""
SELECT *, year((bar_time AT TIME ZONE 'UTC'))::INTEGER AS year, month((bar_time AT TIME ZONE 'UTC'))::INTEGER AS month
FROM ({FEATURES_PARTIAL_SQL})
"""


# Bars that each year's fetches added to and replaced in every month of the history.
LOAD_HISTORY_BY_MONTH_SQL = """
WITH f AS (
  SELECT DISTINCT symbol, bar_interval, bar_time, strftime(bar_time AT TIME ZONE 'UTC', '%Y-%m') AS month,
         CAST(year(fetched_at AT TIME ZONE 'UTC') AS INTEGER) AS load
  FROM price_bars),
g AS (SELECT *, min(load) OVER (PARTITION BY symbol, bar_interval, bar_time) AS first_load FROM f),
l AS (
  SELECT load, bar_interval, month, count(*) FILTER (first_load = load) AS added, count(*) FILTER (first_load < load) AS replaced
  FROM g GROUP BY ALL)
SELECT load, bar_interval, month, added, replaced,
       CAST(sum(added) OVER (PARTITION BY bar_interval, month ORDER BY load) AS BIGINT) AS bars
FROM l
"""

FEATURE_DRIFT_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
u AS (UNPIVOT t ON {_FEATURE_LIST}, label INTO NAME feature VALUE value),
c AS (
  SELECT *, count(*) FILTER (split = 'train') OVER g AS n_train, count(*) FILTER (split = 'test') OVER g AS n_test,
         min(value) FILTER (split = 'train') OVER g AS least, max(value) FILTER (split = 'train') OVER g AS greatest,
         count(*) FILTER (split = 'train') OVER v AS train_upto, count(*) FILTER (split = 'test') OVER v AS test_upto
  FROM u
  WINDOW g AS (PARTITION BY symbol, bar_interval, feature),
         v AS (PARTITION BY symbol, bar_interval, feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT symbol, bar_interval, feature, n_train, n_test, max(abs(train_upto / NULLIF(n_train, 0) - test_upto / n_test)) AS ks,
       CASE WHEN n_train > 0 THEN count(*) FILTER (split = 'test' AND (value < least OR value > greatest)) / n_test END AS outside
FROM c GROUP BY symbol, bar_interval, feature, n_train, n_test
"""
