"""Valuation of every ticker on every trading day by its latest filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerforge.plans.panel import CURATED_PRICES_SQL, curated_prices
from tickerforge.sources.tables import read_fundamentals

FILING_VALUES = ["eps", "shares_outstanding", "total_equity"]


def value_by_latest_filing(curated: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Price/earnings, market value and price/book of each curated bar.

    The filing in force is the one with the latest ``period_ending`` up to
    the bar's date (of several, the greatest ``row_id``). Bars before the
    first filing are left out. A ratio is null if an input is null or its
    divisor is 0.

    Filings are merged into each ticker's bars by date and carried forward in
    one per-ticker window, so no bar is paired with more than one filing.
    """
    filings = (fundamentals.where("ticker is not null and period_ending is not null")
               .groupBy("ticker", F.col("period_ending").alias("date"))
               .agg(F.max(F.struct("row_id", *FILING_VALUES)).alias("filing")))
    bars = curated.select(F.col("symbol").alias("ticker"), "date", "close", F.lit(True).alias("is_bar"))
    merged = bars.unionByName(filings.withColumn("is_bar", F.lit(False)), allowMissingColumns=True)
    so_far = (Window.partitionBy("ticker").orderBy("date", "is_bar")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_force = (merged.withColumn("filing", F.last("filing", ignorenulls=True).over(so_far))
                .where("is_bar and filing is not null")
                .select("ticker", "date", "close", "filing.*")
                .withColumn("market_cap", F.col("close") * F.col("shares_outstanding")))
    return in_force.select("ticker", "date", F.col("row_id").alias("filing_id"), "close",
                           F.try_divide("close", "eps").alias("pe"), "market_cap",
                           F.try_divide("market_cap", "total_equity").alias("price_to_book"))


def daily_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the whole curated history by the filings of its time."""
    return value_by_latest_filing(curated_prices(spark, data_dir), read_fundamentals(spark, data_dir))


DAILY_VALUATION_SQL = f"""
WITH cur AS ({CURATED_PRICES_SQL}),
filings AS (
  SELECT row_id, ticker, period_ending, nullif(eps, 'nan'::DOUBLE) AS eps,
         nullif(shares_outstanding, 'nan'::DOUBLE) AS shares, nullif(total_equity, 'nan'::DOUBLE) AS equity
  FROM fundamentals WHERE ticker IS NOT NULL AND period_ending IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, period_ending ORDER BY row_id DESC) = 1)
SELECT f.ticker, c.date, f.row_id AS filing_id, c.close, c.close / nullif(f.eps, 0) AS pe,
       c.close * f.shares AS market_cap, c.close * f.shares / nullif(f.equity, 0) AS price_to_book
FROM cur c ASOF JOIN filings f ON c.symbol = f.ticker AND c.date >= f.period_ending
"""
