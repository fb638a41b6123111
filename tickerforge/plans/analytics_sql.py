"""Reference SQL (DuckDB dialect) of the panel reports, over views named
after the raw inputs. Tests compare each report with its statement."""

from tickerforge.plans.dashboard import REQUEST_MEMBERS_SQL, REQUEST_RANGES_SQL
from tickerforge.plans.panel import (
    CURATED_PRICES_SQL,
    FUNDAMENTALS_FIRST_ROW_SQL,
    LABELLED_PANEL_SQL,
    SECURITIES_LOOKUP_SQL,
    TRAILING_RETURNS_SQL,
)

_PANEL = f"WITH panel AS ({LABELLED_PANEL_SQL})\n"

LABEL_CLASSES_SQL = _PANEL + """
SELECT label, label_encoded, count(*) AS n_rows FROM panel GROUP BY 1, 2
"""

FEATURE_SCALING_FIT_SQL = _PANEL + """
SELECT 'ret_3m' AS feature, 0 AS position, avg(ret_3m) AS mean,
       coalesce(nullif(stddev_pop(ret_3m), 0), 1) AS scale FROM panel
UNION ALL SELECT 'ret_6m', 1, avg(ret_6m), coalesce(nullif(stddev_pop(ret_6m), 0), 1) FROM panel
UNION ALL SELECT 'ret_12m', 2, avg(ret_12m), coalesce(nullif(stddev_pop(ret_12m), 0), 1) FROM panel
UNION ALL SELECT 'pe', 3, avg(pe), coalesce(nullif(stddev_pop(pe), 0), 1) FROM panel
UNION ALL SELECT 'roe', 4, avg(roe), coalesce(nullif(stddev_pop(roe), 0), 1) FROM panel
"""

PANEL_STAGE_SIZES_SQL = f"""
WITH cur AS ({CURATED_PRICES_SQL}), fund AS ({FUNDAMENTALS_FIRST_ROW_SQL}),
sec AS ({SECURITIES_LOOKUP_SQL}), panel AS ({LABELLED_PANEL_SQL}),
n AS (SELECT count(*) AS n FROM panel)
SELECT 'curated_prices' AS stage, (SELECT count(*) FROM cur) AS n_rows,
       CAST(NULL AS INTEGER) AS n_features
UNION ALL SELECT 'joined', (SELECT count(*) FROM cur c JOIN fund f ON c.symbol = f.ticker
                            JOIN sec s ON c.symbol = s.ticker), NULL
UNION ALL SELECT 'panel', n, 5 FROM n
UNION ALL SELECT 'test', CAST(ceil(0.2 * n) AS BIGINT), 5 FROM n
UNION ALL SELECT 'train', n - CAST(ceil(0.2 * n) AS BIGINT), 5 FROM n
"""

_BOX = _PANEL + """,
q AS (SELECT label, count(*) AS n_rows, quantile_cont(ret_3m, 0.25) AS q1,
             quantile_cont(ret_3m, 0.5) AS median, quantile_cont(ret_3m, 0.75) AS q3
      FROM panel GROUP BY label),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
box AS (
  SELECT f.label, f.n_rows, f.q1, f.median, f.q3,
         min(CASE WHEN p.ret_3m >= f.lo THEN p.ret_3m END) AS whisker_low,
         max(CASE WHEN p.ret_3m <= f.hi THEN p.ret_3m END) AS whisker_high,
         sum(CASE WHEN p.ret_3m < f.lo OR p.ret_3m > f.hi THEN 1 ELSE 0 END) AS n_outliers
  FROM f JOIN panel p ON p.label = f.label
  GROUP BY f.label, f.n_rows, f.q1, f.median, f.q3)
"""

RETURN_BOX_STATS_SQL = _BOX + "SELECT * FROM box"

RETURN_BOX_OUTLIERS_SQL = _BOX + """
SELECT p.ticker, p.date, p.label, p.ret_3m FROM panel p JOIN box b ON p.label = b.label
WHERE p.ret_3m < b.whisker_low OR p.ret_3m > b.whisker_high
"""

_HIST = _PANEL + """,
s AS (SELECT count(*) AS n, min(ret_3m) AS lo, max(ret_3m) AS hi,
             quantile_cont(ret_3m, 0.75) - quantile_cont(ret_3m, 0.25) AS iqr FROM panel),
w AS (SELECT *, least(greatest(2 * iqr * pow(n, -1.0 / 3), (hi - lo) / sqrt(n) / 2),
                      (hi - lo) / (log2(n) + 1)) AS width FROM s),
k AS (SELECT *, CAST(ceil((hi - lo) / width) AS BIGINT) AS k FROM w),
e AS (SELECT *, (hi - lo) / k AS step FROM k),
assigned AS (
  SELECT p.ret_3m AS x, e.*,
         least(CAST(floor((p.ret_3m - lo) * (k / (hi - lo))) AS BIGINT), k - 1) AS b0
  FROM panel p, e),
a1 AS (SELECT *, CASE WHEN x < (CASE WHEN b0 >= k THEN hi ELSE b0 * step + lo END)
                      THEN b0 - 1 ELSE b0 END AS b1 FROM assigned),
a2 AS (SELECT *, CASE WHEN x >= (CASE WHEN b1 + 1 >= k THEN hi ELSE (b1 + 1) * step + lo END)
                       AND b1 <> k - 1 THEN b1 + 1 ELSE b1 END AS bin FROM a1),
counts AS (SELECT bin, count(*) AS n_rows FROM a2 GROUP BY bin),
bins AS (SELECT CAST(r.range AS INTEGER) AS bin,
                CASE WHEN r.range >= e.k THEN e.hi ELSE r.range * e.step + e.lo END AS lower,
                CASE WHEN r.range + 1 >= e.k THEN e.hi ELSE (r.range + 1) * e.step + e.lo END
                  AS upper, e.step, e.n, e.lo, e.hi
         FROM e, range(e.k) r)
"""

RETURN_HISTOGRAM_SQL = _HIST + """
SELECT b.bin, b.lower, b.upper, coalesce(c.n_rows, 0) AS n_rows
FROM bins b LEFT JOIN counts c ON c.bin = b.bin
"""

RETURN_DENSITY_SQL = _HIST + """,
d AS (SELECT count(*) AS n, min(ret_3m) AS lo, max(ret_3m) AS hi,
             stddev_samp(ret_3m) * pow(count(*), -0.2) AS h FROM panel),
grid AS (SELECT CAST(r.range AS INTEGER) AS point, d.lo + r.range * (d.hi - d.lo) / 199 AS x,
                d.n, d.h FROM d, range(200) r),
sums AS (SELECT g.point, g.x, g.n, g.h,
                sum(exp(-0.5 * ((g.x - p.ret_3m) / g.h) * ((g.x - p.ret_3m) / g.h))) AS ksum
         FROM grid g, panel p GROUP BY g.point, g.x, g.n, g.h)
SELECT point, x, ksum / (n * h * sqrt(2 * pi())) AS density,
       ksum / (n * h * sqrt(2 * pi())) * n * (SELECT step FROM e) AS scaled
FROM sums
"""

RETURN_SCATTER_POINTS_SQL = _PANEL + "SELECT ticker, date, ret_3m, ret_6m, label FROM panel"

RETURN_SCATTER_GRID_SQL = _PANEL + """
SELECT CAST(floor(ret_3m / 0.01) AS BIGINT) AS x_bin, CAST(floor(ret_6m / 0.01) AS BIGINT) AS y_bin,
       label, count(*) AS n_rows
FROM panel GROUP BY 1, 2, 3
"""

SECTOR_LABEL_COUNTS_SQL = _PANEL + """
SELECT sector, CAST(year(date) AS INTEGER) AS year, label, count(*) AS n_rows
FROM panel GROUP BY 1, 2, 3
"""

LATEST_TICKER_LABELS_SQL = _PANEL + """
SELECT ticker, date, close, sector, ret_3m, ret_6m, ret_12m, label
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM panel)
WHERE rn = 1
"""

SECTOR_MEAN_RETURNS_SQL = _PANEL + """
SELECT sector, date, count(*) AS n_tickers, avg(ret_3m) AS mean_ret_3m,
       avg(ret_6m) AS mean_ret_6m, avg(ret_12m) AS mean_ret_12m
FROM panel GROUP BY 1, 2
"""

TOP_3M_RETURNS_SQL = _PANEL + """
SELECT date, CAST(rank AS INTEGER) AS rank, ticker, ret_3m, label
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY ret_3m DESC, ticker ASC) AS rank
      FROM panel)
WHERE rank <= 10
"""

TICKER_PANEL_COVERAGE_SQL = f"""
WITH cur AS ({CURATED_PRICES_SQL}), fund AS ({FUNDAMENTALS_FIRST_ROW_SQL}),
sec AS ({SECURITIES_LOOKUP_SQL}), panel AS ({LABELLED_PANEL_SQL}),
priced AS (SELECT symbol AS ticker, count(*) AS price_rows FROM cur GROUP BY 1),
inp AS (SELECT ticker, count(*) AS panel_rows FROM panel GROUP BY 1)
SELECT p.ticker, p.price_rows, coalesce(i.panel_rows, 0) AS panel_rows,
       CASE WHEN coalesce(i.panel_rows, 0) > 0 THEN NULL
            WHEN p.ticker NOT IN (SELECT ticker FROM fund WHERE ticker IS NOT NULL)
              THEN 'no_fundamentals'
            WHEN p.ticker NOT IN (SELECT ticker FROM sec) THEN 'no_sector'
            WHEN p.price_rows < 253 THEN 'short_history'
            ELSE 'incomplete' END AS reason
FROM priced p LEFT JOIN inp i ON i.ticker = p.ticker
"""

APPLY_SAVED_SCALING_SQL = f"""
WITH panel AS ({LABELLED_PANEL_SQL}),
s AS (SELECT avg(ret_3m) AS m1, coalesce(nullif(stddev_pop(ret_3m), 0), 1) AS s1,
             avg(ret_6m) AS m2, coalesce(nullif(stddev_pop(ret_6m), 0), 1) AS s2,
             avg(ret_12m) AS m3, coalesce(nullif(stddev_pop(ret_12m), 0), 1) AS s3 FROM panel),
t AS ({TRAILING_RETURNS_SQL})
SELECT t.ticker, t.date, (t.ret_3m - m1) / s1 AS ret_3m_scaled, (t.ret_6m - m2) / s2 AS ret_6m_scaled,
       (t.ret_12m - m3) / s3 AS ret_12m_scaled
FROM t, s
"""

INPUT_QUALITY_COUNTS_SQL = f"""
WITH cur AS ({CURATED_PRICES_SQL}), rr AS ({REQUEST_RANGES_SQL}), mem AS ({REQUEST_MEMBERS_SQL}),
dist AS (SELECT DISTINCT symbol, date, batch_id FROM prices),
req AS (SELECT DISTINCT * FROM signal_requests)
SELECT 'prices' AS table_name, 'extra_copy' AS rule,
       (SELECT count(*) FROM prices) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prices)) AS n_rows
UNION ALL SELECT 'prices', 'superseded',
       (SELECT count(*) FROM dist d WHERE NOT EXISTS (
          SELECT 1 FROM cur c WHERE c.symbol = d.symbol AND c.date = d.date
                                AND c.batch_id = d.batch_id))
UNION ALL SELECT 'prices', 'close_missing', (SELECT count(*) FROM cur WHERE close IS NULL)
UNION ALL SELECT 'prices', 'close_not_positive', (SELECT count(*) FROM cur WHERE close <= 0)
UNION ALL SELECT 'fundamentals', 'ticker_null',
       (SELECT count(*) FROM fundamentals WHERE ticker IS NULL)
UNION ALL SELECT 'fundamentals', 'ticker_repeated',
       (SELECT count(*) - count(DISTINCT ticker) FROM fundamentals WHERE ticker IS NOT NULL)
UNION ALL SELECT 'securities', 'ticker_repeated',
       (SELECT coalesce(sum(n), 0) FROM (SELECT ticker, count(*) AS n FROM securities
                                         GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'signal_requests', 'extra_copy',
       (SELECT count(*) FROM signal_requests) - (SELECT count(DISTINCT request_id) FROM signal_requests)
UNION ALL SELECT 'signal_requests', 'range_invalid', (SELECT count(*) FROM rr WHERE NOT valid)
UNION ALL SELECT 'signal_requests', 'ticker_list_empty',
       (SELECT count(*) FROM req WHERE form IN ('basket', 'signals')
          AND request_id NOT IN (SELECT request_id FROM mem))
"""

TICKER_DRAWDOWNS_SQL = f"""
WITH cur AS ({CURATED_PRICES_SQL}),
falls AS (
  SELECT symbol, date, close,
         max(close) OVER (PARTITION BY symbol ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM cur),
dd AS (SELECT *, CASE WHEN peak > 0 AND close IS NOT NULL THEN close / peak - 1 END AS drawdown
       FROM falls),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol
                               ORDER BY coalesce(drawdown, 'inf'::DOUBLE), date) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n_rows
  FROM dd)
SELECT symbol AS ticker, n_rows, drawdown AS max_drawdown,
       CASE WHEN drawdown IS NOT NULL THEN date END AS trough_date,
       CASE WHEN drawdown IS NOT NULL THEN peak END AS peak_close
FROM ranked WHERE rn = 1
"""
