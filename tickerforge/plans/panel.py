"""The labelled training panel and the curated inputs it is built from.

Plan shape: the raw price scan is reduced to one current bar per ticker-day
(map-side combined hash aggregate), written once as the curated price table.
The panel reads that table, joins the two per-ticker dimensions (Spark's
adaptive planner turns these joins into broadcasts only when the measured
dimension is small, and keeps a shuffle join otherwise), computes the
trailing returns in one per-ticker window, drops incomplete rows and scales
five features with a single statistics aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerforge.functions.labels import five_way_label
from tickerforge.models.labels import encode, fit_label_codes
from tickerforge.models.scaling import ScalingModel, fit_scaling
from tickerforge.operators.curation import (
    PRICE_COLUMNS,
    first_row_per_key,
    latest_bars,
    unique_lookup,
)
from tickerforge.operators.returns import RETURN_HORIZONS, trailing_returns
from tickerforge.session import materialize, session_artifact, session_table
from tickerforge.sources.tables import read_fundamentals, read_prices, read_securities

RETURN_COLUMNS = list(RETURN_HORIZONS)
# Features scaled in the panel, in this order.
PANEL_FEATURES = ["ret_3m", "ret_6m", "ret_12m", "pe", "roe"]
SCALED_FEATURES = [f"{f}_scaled" for f in PANEL_FEATURES]
PANEL_COLUMNS = ["ticker", "date", "close", "pe", "roe", "sector", *RETURN_COLUMNS,
                 *SCALED_FEATURES, "label", "label_encoded"]


# ---------------------------------------------------------------- curated inputs

def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated price table with its layout column ``quarter``.

    It is written once per application and input folder, in one folder per
    quarter and in the order of symbols, so that a query for some dates or
    tickers opens few files and skips most of their rows. Adaptive execution
    splits a large quarter over several files and joins small ones.
    """
    def build(path: str) -> None:
        bars = latest_bars(read_prices(spark, data_dir)).withColumn("quarter", F.trunc("date", "quarter"))
        (bars.hint("rebalance", F.col("quarter")).sortWithinPartitions("quarter", "symbol", "date")
         .write.mode("overwrite").partitionBy("quarter").parquet(path))

    return spark.read.parquet(session_artifact(spark, "curated_prices", data_dir, build))


def curated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated price table: one current bar per (symbol, date)."""
    return price_history(spark, data_dir).drop("quarter")


def fundamentals_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole fundamentals row per ticker value: the first in file order."""
    return first_row_per_key(read_fundamentals(spark, data_dir), "ticker", "row_id")


def securities_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(ticker-to-sector lookup of tickers listed once, quarantine of the rest)."""
    return unique_lookup(read_securities(spark, data_dir), "ticker", "sector")


def securities_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-to-sector lookup; tickers listed more than once are written to a
    quarantine table with their row counts and left out."""
    lookup, quarantine = securities_split(spark, data_dir)
    session_table(spark, "securities_quarantine", data_dir, lambda: quarantine)
    return lookup


# ------------------------------------------------------------------------ panel

def joined_rows(curated: DataFrame, fundamentals_first: DataFrame,
                lookup: DataFrame) -> DataFrame:
    """Curated bars joined to the first fundamentals row and the sector of
    exactly the same ticker text; tickers missing anywhere drop."""
    fund = fundamentals_first.withColumnRenamed("ticker", "symbol")
    sec = lookup.withColumnRenamed("ticker", "symbol")
    return curated.join(fund, "symbol").join(sec, "symbol")


def _all_present(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_panel_rows(curated: DataFrame, fundamentals_first: DataFrame,
                        lookup: DataFrame) -> DataFrame:
    """Joined rows with returns, keeping only rows without any null.

    A null anywhere in a ticker's kept fundamentals row, or a null sector,
    removes every row of the ticker; those checks run on the per-ticker
    dimensions before the join, which gives the same rows and keeps
    doomed tickers out of the shuffle.
    """
    fund = fundamentals_first.where(_all_present(fundamentals_first.columns))
    sec = lookup.where(F.col("sector").isNotNull())
    joined = joined_rows(curated, fund, sec)
    with_returns = trailing_returns(joined, key="symbol", price="close", label_from=None)
    keep = [c for c in PRICE_COLUMNS if c != "symbol"] + RETURN_COLUMNS
    return with_returns.where(_all_present(keep)).withColumnRenamed("symbol", "ticker")


@dataclass(frozen=True)
class Panel:
    path: str
    scaling: ScalingModel
    classes: tuple[str, ...]

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/panel")


def build_panel(spark: SparkSession, curated: DataFrame, fundamentals_first: DataFrame,
                lookup: DataFrame, path: str) -> Panel:
    """Write the labelled panel (and its scaling and classes) under ``path``.

    Price/earnings and return on equity are features only where the filings
    have these columns.
    """
    rows = complete_panel_rows(curated, fundamentals_first, lookup)
    complete = materialize(rows.select(*[c for c in PANEL_COLUMNS if c in rows.columns]), f"{path}/complete")
    scaling = fit_scaling(complete, [c for c in PANEL_FEATURES if c in complete.columns])
    labelled = complete.withColumn("label", five_way_label("ret_3m"))
    classes = fit_label_codes(labelled)
    panel = scaling.transform(labelled).withColumn("label_encoded", encode(classes))
    panel.select(*[c for c in PANEL_COLUMNS if c in panel.columns]).write.mode("overwrite").parquet(f"{path}/panel")
    scaling.save(spark, f"{path}/scaling")
    spark.createDataFrame([(c,) for c in classes], "label string").coalesce(1).write.mode(
        "overwrite").json(f"{path}/classes")
    return Panel(path, scaling, tuple(classes))


def panel_build(spark: SparkSession, data_dir: str) -> Panel:
    """The labelled panel of the inputs in ``data_dir``, built once per application."""
    state: dict[str, Panel] = {}

    def build(path: str) -> None:
        state["panel"] = build_panel(spark, curated_prices(spark, data_dir),
                                     fundamentals_first_row(spark, data_dir),
                                     securities_lookup(spark, data_dir), path)

    path = session_artifact(spark, "labelled_panel", data_dir, build)
    if "panel" in state:
        return state["panel"]
    classes = tuple(sorted(r["label"] for r in spark.read.json(f"{path}/classes").collect()))
    return Panel(path, ScalingModel.load(spark, f"{path}/scaling"), classes)


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training panel: curated prices joined to the first
    fundamentals row and sector, trailing returns, complete rows only, five
    standardised features, five-way label and its code."""
    return panel_build(spark, data_dir).table(spark)


def trailing_returns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 63/126/252-row returns and label of every curated row."""
    out = trailing_returns(curated_prices(spark, data_dir), key="symbol", price="close")
    return out.select(F.col("symbol").alias("ticker"), "date", "close", *RETURN_COLUMNS, "label")


# ------------------------------------------------------------------ oracle SQL

CURATED_PRICES_SQL = """
SELECT symbol, date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       batch_id, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date
                                   ORDER BY ingested_at DESC, batch_id DESC) AS rn
      FROM prices)
WHERE rn = 1
"""

FUNDAMENTALS_FIRST_ROW_SQL = """
SELECT row_id, ticker, period_ending, for_year, total_revenue, net_income, total_equity,
       shares_outstanding, eps, pe, roe, cash_ratio, current_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY row_id) AS rn FROM fundamentals)
WHERE rn = 1
"""

SECURITIES_LOOKUP_SQL = """
SELECT ticker, any_value(sector) AS sector FROM securities GROUP BY ticker HAVING count(*) = 1
"""

TRAILING_RETURNS_SQL = f"""
WITH cur AS ({CURATED_PRICES_SQL}),
filled AS (
  SELECT symbol, date, close,
         last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM cur),
lagged AS (
  SELECT *, lag(p, 63) OVER w AS p63, lag(p, 126) OVER w AS p126, lag(p, 252) OVER w AS p252
  FROM filled WINDOW w AS (PARTITION BY symbol ORDER BY date)),
rets AS (
  SELECT symbol AS ticker, date, close,
         CASE WHEN p63 <> 0 THEN p / p63 - 1 END AS ret_3m,
         CASE WHEN p126 <> 0 THEN p / p126 - 1 END AS ret_6m,
         CASE WHEN p252 <> 0 THEN p / p252 - 1 END AS ret_12m
  FROM lagged)
SELECT *, CASE WHEN ret_3m > 0.2 THEN 'StrongBuy' WHEN ret_3m > 0.1 THEN 'Buy'
               WHEN ret_3m < -0.2 THEN 'StrongSell' WHEN ret_3m < -0.1 THEN 'Sell'
               ELSE 'Hold' END AS label
FROM rets
"""

LABELLED_PANEL_SQL = f"""
WITH cur AS ({CURATED_PRICES_SQL}),
fund AS ({FUNDAMENTALS_FIRST_ROW_SQL}),
sec AS ({SECURITIES_LOOKUP_SQL}),
joined AS (
  SELECT c.*, f.row_id, f.period_ending, f.for_year, f.total_revenue, f.net_income,
         f.total_equity, f.shares_outstanding, f.eps, f.pe, f.roe, f.cash_ratio,
         f.current_ratio, s.sector
  FROM cur c JOIN fund f ON c.symbol = f.ticker JOIN sec s ON c.symbol = s.ticker),
filled AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM joined),
lagged AS (
  SELECT *, lag(p, 63) OVER w AS p63, lag(p, 126) OVER w AS p126, lag(p, 252) OVER w AS p252
  FROM filled WINDOW w AS (PARTITION BY symbol ORDER BY date)),
rets AS (
  SELECT *, CASE WHEN p63 <> 0 THEN p / p63 - 1 END AS ret_3m,
            CASE WHEN p126 <> 0 THEN p / p126 - 1 END AS ret_6m,
            CASE WHEN p252 <> 0 THEN p / p252 - 1 END AS ret_12m
  FROM lagged),
complete AS (
  SELECT * FROM rets
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND adj_close IS NOT NULL AND volume IS NOT NULL AND batch_id IS NOT NULL
    AND ingested_at IS NOT NULL AND row_id IS NOT NULL AND period_ending IS NOT NULL
    AND for_year IS NOT NULL AND total_revenue IS NOT NULL AND net_income IS NOT NULL
    AND total_equity IS NOT NULL AND shares_outstanding IS NOT NULL AND eps IS NOT NULL
    AND pe IS NOT NULL AND roe IS NOT NULL AND cash_ratio IS NOT NULL
    AND current_ratio IS NOT NULL AND sector IS NOT NULL AND ret_3m IS NOT NULL
    AND ret_6m IS NOT NULL AND ret_12m IS NOT NULL),
stats AS (
  SELECT avg(ret_3m) AS m1, coalesce(nullif(stddev_pop(ret_3m), 0), 1) AS s1,
         avg(ret_6m) AS m2, coalesce(nullif(stddev_pop(ret_6m), 0), 1) AS s2,
         avg(ret_12m) AS m3, coalesce(nullif(stddev_pop(ret_12m), 0), 1) AS s3,
         avg(pe) AS m4, coalesce(nullif(stddev_pop(pe), 0), 1) AS s4,
         avg(roe) AS m5, coalesce(nullif(stddev_pop(roe), 0), 1) AS s5
  FROM complete),
labelled AS (
  SELECT c.*, CASE WHEN ret_3m > 0.2 THEN 'StrongBuy' WHEN ret_3m > 0.1 THEN 'Buy'
                   WHEN ret_3m < -0.2 THEN 'StrongSell' WHEN ret_3m < -0.1 THEN 'Sell'
                   ELSE 'Hold' END AS label
  FROM complete c),
codes AS (
  SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_encoded
  FROM (SELECT DISTINCT label FROM labelled))
SELECT l.symbol AS ticker, l.date, l.close, l.pe, l.roe, l.sector, l.ret_3m, l.ret_6m, l.ret_12m,
       (l.ret_3m - m1) / s1 AS ret_3m_scaled, (l.ret_6m - m2) / s2 AS ret_6m_scaled,
       (l.ret_12m - m3) / s3 AS ret_12m_scaled, (l.pe - m4) / s4 AS pe_scaled,
       (l.roe - m5) / s5 AS roe_scaled, l.label, k.label_encoded
FROM labelled l CROSS JOIN stats JOIN codes k ON l.label = k.label
"""
