"""Reference SQL (DuckDB dialect) of the training jobs whose result is fixed:
a brute-force neighbour search to check the grid search against."""

from tickerforge.plans.panel import LABELLED_PANEL_SQL

SAME_CLASS_NEIGHBOURS_SQL = f"""
WITH panel AS ({LABELLED_PANEL_SQL}),
pairs AS (
  SELECT a.ticker, a.date, b.ticker AS neighbour_ticker, b.date AS neighbour_date,
         sqrt((a.ret_3m_scaled - b.ret_3m_scaled) * (a.ret_3m_scaled - b.ret_3m_scaled)
              + (a.ret_6m_scaled - b.ret_6m_scaled) * (a.ret_6m_scaled - b.ret_6m_scaled)
              + (a.ret_12m_scaled - b.ret_12m_scaled) * (a.ret_12m_scaled - b.ret_12m_scaled))
           AS distance
  FROM panel a JOIN panel b ON a.label_encoded = b.label_encoded
   AND NOT (a.ticker = b.ticker AND a.date = b.date)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY distance, neighbour_ticker, neighbour_date) AS rank
  FROM pairs)
SELECT ticker, date, CAST(rank AS INTEGER) AS rank, neighbour_ticker, neighbour_date, distance
FROM ranked WHERE rank <= 5
"""
