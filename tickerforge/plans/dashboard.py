"""Dashboard answers for the whole request log: index charts, basket sums,
price histories and signal features.

Each function answers every request of its form in one plan against the
curated price table; nothing loops over requests or tickers on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.operators import requests as R
from tickerforge.operators.returns import (
    SIGNAL_FEATURES,
    complete_signal_rows,
    rolling_signal_features,
    with_history_start,
)
from tickerforge.operators.risk import minimum_risk_weights
from tickerforge.plans.panel import CURATED_PRICES_SQL, curated_prices, price_history
from tickerforge.sources.tables import read_signal_requests

HISTORY_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


def requests_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_requests(read_signal_requests(spark, data_dir))


def request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved [start, end) range and validity of every request."""
    return R.request_ranges(requests_once(spark, data_dir))


def request_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered member tickers of every basket and signals request."""
    return R.request_members(requests_once(spark, data_dir))


def request_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that a result cache would have answered, with the earlier
    request they repeat; the other rows are the entries of such a cache."""
    return R.repeated_requests(requests_once(spark, data_dir))


def _ranges_of(spark: SparkSession, data_dir: str, form: str) -> DataFrame:
    return request_ranges(spark, data_dir).where(F.col("form") == form)


def index_close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes of the market index over each index request's range."""
    ranges = _ranges_of(spark, data_dir, "index").withColumn("ticker", F.lit(R.INDEX_TICKER))
    bars = R.bars_in_ranges(ranges, price_history(spark, data_dir), ["close"])
    return bars.select("request_id", "date", "close")


def basket_answers(requests: DataFrame, curated: DataFrame) -> DataFrame:
    """Basket sums of the basket requests in ``requests`` (one row per id)."""
    baskets = requests.where(F.col("form") == "basket")
    return R.basket_sums(R.request_members(baskets), R.request_ranges(baskets), curated)


def basket_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed close of each basket request's members on the first member's dates."""
    return basket_answers(requests_once(spark, data_dir), price_history(spark, data_dir))


def minimum_risk_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-only weights of each basket request's tickers that would have
    had the lowest volatility over its range."""
    baskets = requests_once(spark, data_dir).where(F.col("form") == "basket")
    return minimum_risk_weights(R.request_members(baskets), R.request_ranges(baskets),
                                price_history(spark, data_dir))


def history_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, ticker, start, end) of every request with a valid range:
    distinct typed members for baskets and signals, the index for charts."""
    ranges = request_ranges(spark, data_dir).where("valid")
    typed = R.with_request(request_members(spark, data_dir).select("request_id", "ticker").distinct(),
                           ranges.select("request_id", "start", "end"))
    index = ranges.where(F.col("form") == "index").select(
        "request_id", F.lit(R.INDEX_TICKER).alias("ticker"), "start", "end")
    return typed.unionByName(index)


def request_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated bars of each request's members inside its range."""
    bars = R.bars_in_ranges(history_members(spark, data_dir), price_history(spark, data_dir),
                            HISTORY_COLUMNS)
    return bars.select("request_id", "ticker", "date", *HISTORY_COLUMNS)


def ticker_signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day return, 20-row moving average and volatility of every ticker
    over its whole curated history, complete rows only."""
    feats = rolling_signal_features(curated_prices(spark, data_dir), ["symbol"])
    return complete_signal_rows(feats).select(F.col("symbol").alias("ticker"), "date",
                                              *SIGNAL_FEATURES)


def signal_request_features(requests: DataFrame, curated: DataFrame) -> DataFrame:
    """Signal features of the signals requests in ``requests`` (one row per id).

    The windows of a request warm up inside its range. Their rows are those of the
    ticker's own history that need no bar from before the range, so the windows
    run once per ticker, however many requests ask for it.
    """
    chosen = requests.where(F.col("form") == "signals")
    ranges = R.request_ranges(chosen).where("valid")
    members = R.with_request(R.request_members(chosen).select("request_id", "ticker").distinct(),
                             ranges.select("request_id", "start", "end"))
    asked = members.select(F.col("ticker").alias("symbol")).distinct().hint("merge")
    bars = R.in_touched_quarters(ranges, curated).select("symbol", "date", *HISTORY_COLUMNS).join(
        asked, "symbol", "left_semi")
    feats = complete_signal_rows(with_history_start(rolling_signal_features(bars, ["symbol"]), ["symbol"]))
    found = R.bars_in_ranges(members, feats, [*SIGNAL_FEATURES, "needs_from"])
    return found.where(F.col("needs_from") >= F.col("start")).select(
        "request_id", "ticker", "date", *SIGNAL_FEATURES)


def signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal features of each signals request's distinct members, with the
    windows warming up inside the requested range."""
    return signal_request_features(requests_once(spark, data_dir), price_history(spark, data_dir))


# ------------------------------------------------------------------ oracle SQL

REQUEST_RANGES_SQL = """
SELECT request_id, form, CAST(submitted_at AS DATE) AS as_of,
       coalesce(start_date, CAST(submitted_at AS DATE) - INTERVAL 365 DAY)::DATE AS start,
       coalesce(end_date, CAST(submitted_at AS DATE)) AS "end",
       coalesce(start_date, CAST(submitted_at AS DATE) - INTERVAL 365 DAY)::DATE
         < coalesce(end_date, CAST(submitted_at AS DATE)) AS valid
FROM (SELECT DISTINCT * FROM signal_requests)
"""

REQUEST_CACHE_HITS_SQL = f"""
WITH asked AS (
  SELECT q.request_id, q.form, q.submitted_at, q.tickers, r.start, r."end"
  FROM (SELECT DISTINCT * FROM signal_requests) q JOIN ({REQUEST_RANGES_SQL}) r USING (request_id))
SELECT request_id, form, row_number() OVER w > 1 AS is_hit, row_number() OVER w - 1 AS n_earlier,
       lag(request_id) OVER w AS previous_request_id
FROM asked
WINDOW w AS (PARTITION BY form, tickers, start, "end" ORDER BY submitted_at, request_id)
"""

REQUEST_MEMBERS_SQL = """
WITH req AS (SELECT DISTINCT * FROM signal_requests WHERE form IN ('basket', 'signals')),
raw_items AS (
  SELECT request_id, form, unnest(string_split(tickers, ',')) AS item,
         generate_subscripts(string_split(tickers, ','), 1) AS pos
  FROM req WHERE tickers IS NOT NULL),
items AS (
  SELECT request_id, form, pos,
         trim(item, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS ticker
  FROM raw_items)
SELECT request_id, form,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY pos) - 1 AS INTEGER) AS position,
       ticker
FROM items WHERE ticker <> ''
"""

INDEX_CLOSE_SERIES_SQL = f"""
WITH cur AS ({CURATED_PRICES_SQL}), rr AS ({REQUEST_RANGES_SQL})
SELECT r.request_id, c.date, c.close
FROM rr r JOIN cur c ON c.symbol = '^EQX' AND c.date >= r.start AND c.date < r."end"
WHERE r.form = 'index' AND r.valid
"""

BASKET_MOVEMENT_SQL = f"""
WITH cur AS ({CURATED_PRICES_SQL}), rr AS ({REQUEST_RANGES_SQL}),
mem AS ({REQUEST_MEMBERS_SQL}),
bm AS (SELECT m.* FROM mem m WHERE m.form = 'basket'),
sizes AS (SELECT request_id, CAST(count(*) AS INTEGER) AS n_members FROM bm GROUP BY 1),
firsts AS (
  SELECT b.request_id, c.date FROM bm b JOIN rr r USING (request_id)
  JOIN cur c ON c.symbol = b.ticker AND c.date >= r.start AND c.date < r."end"
  WHERE b.position = 0),
sums AS (
  SELECT f.request_id, f.date, count(c.close) AS n_present, sum(c.close) AS total
  FROM firsts f JOIN bm b USING (request_id)
  LEFT JOIN cur c ON c.symbol = b.ticker AND c.date = f.date
  GROUP BY 1, 2)
SELECT s.request_id, s.date, z.n_members,
       CASE WHEN s.n_present = z.n_members THEN s.total END AS basket_close
FROM sums s JOIN sizes z USING (request_id)
"""

REQUEST_PRICE_HISTORY_SQL = f"""
WITH cur AS ({CURATED_PRICES_SQL}), rr AS ({REQUEST_RANGES_SQL}),
mem AS ({REQUEST_MEMBERS_SQL}),
members AS (
  SELECT DISTINCT request_id, ticker FROM mem
  UNION ALL SELECT request_id, '^EQX' FROM rr WHERE form = 'index')
SELECT m.request_id, m.ticker, c.date, c.open, c.high, c.low, c.close, c.adj_close, c.volume
FROM members m JOIN rr r USING (request_id)
JOIN cur c ON c.symbol = m.ticker AND c.date >= r.start AND c.date < r."end"
WHERE r.valid
"""

_ROLLING_BODY = """
filled AS (
  SELECT *, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY {part} ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a
  FROM series),
r1 AS (
  SELECT *, CASE WHEN lag(a) OVER (PARTITION BY {part} ORDER BY date) <> 0
                 THEN a / lag(a) OVER (PARTITION BY {part} ORDER BY date) - 1 END AS ret_1d
  FROM filled),
feats AS (
  SELECT *,
    CASE WHEN count(adj_close) OVER w = 20 THEN avg(adj_close) OVER w END AS moving_avg,
    CASE WHEN count(ret_1d) OVER w = 20 THEN stddev_samp(ret_1d) OVER w END AS volatility
  FROM r1 WINDOW w AS (PARTITION BY {part} ORDER BY date
                       ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
"""

_COMPLETE = """
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND adj_close IS NOT NULL AND volume IS NOT NULL AND ret_1d IS NOT NULL
  AND moving_avg IS NOT NULL AND volatility IS NOT NULL
"""

TICKER_SIGNAL_FEATURES_SQL = (
    f"WITH series AS (SELECT symbol AS ticker, * EXCLUDE (symbol) FROM ({CURATED_PRICES_SQL})),"
    + _ROLLING_BODY.format(part="ticker")
    + "SELECT ticker, date, ret_1d, moving_avg, volatility FROM feats" + _COMPLETE)

SIGNAL_FEATURES_SQL = (
    f"""WITH cur AS ({CURATED_PRICES_SQL}), rr AS ({REQUEST_RANGES_SQL}),
mem AS ({REQUEST_MEMBERS_SQL}),
series AS (
  SELECT m.request_id, m.ticker, c.* EXCLUDE (symbol)
  FROM (SELECT DISTINCT request_id, ticker FROM mem WHERE form = 'signals') m
  JOIN rr r USING (request_id)
  JOIN cur c ON c.symbol = m.ticker AND c.date >= r.start AND c.date < r."end"
  WHERE r.valid),"""
    + _ROLLING_BODY.format(part="request_id, ticker")
    + "SELECT request_id, ticker, date, ret_1d, moving_avg, volatility FROM feats" + _COMPLETE)
