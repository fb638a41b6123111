"""Declared schemas of the four raw inputs.

Jobs never infer types: a declared schema keeps a scan cheap (no sampling
pass) and makes a drifted file fail loudly instead of silently retyping.
"""

from pyspark.sql import types as T

# Daily price landing table: one row per delivered bar; not unique on (symbol, date).
PRICES_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# Yearly filings per ticker; row_id is the position in the source file.
FUNDAMENTALS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("period_ending", T.DateType()),
    T.StructField("for_year", T.IntegerType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("net_income", T.DoubleType()),
    T.StructField("total_equity", T.DoubleType()),
    T.StructField("shares_outstanding", T.DoubleType()),
    T.StructField("eps", T.DoubleType()),
    T.StructField("pe", T.DoubleType()),
    T.StructField("roe", T.DoubleType()),
    T.StructField("cash_ratio", T.DoubleType()),
    T.StructField("current_ratio", T.DoubleType()),
])

# Ticker to company and sector.
SECURITIES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("security", T.StringType()),
    T.StructField("sec_filings", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("sub_industry", T.StringType()),
    T.StructField("hq_address", T.StringType()),
    T.StructField("date_first_added", T.DateType()),
    T.StructField("cik", T.LongType()),
    T.StructField("description", T.StringType()),
])

# Dashboard request log: one row per form submission.
SIGNAL_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("form", T.StringType()),
    T.StructField("tickers", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

SCHEMAS = {
    "prices": PRICES_SCHEMA,
    "fundamentals": FUNDAMENTALS_SCHEMA,
    "securities": SECURITIES_SCHEMA,
    "signal_requests": SIGNAL_REQUESTS_SCHEMA,
}
