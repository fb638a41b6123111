"""Scans of the raw inputs.

Each reader takes the folder that holds the tables, applies the declared
schema and normalises NaN to null in double columns, so that no later
comparison or ordering ever meets a NaN (Spark orders NaN above every number,
which would turn a missing return into the strongest buy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerforge.functions.columns import nan_to_null
from tickerforge.sources.schemas import SCHEMAS

# Text tokens read as missing in CSV inputs, as pandas' reader treats them.
CSV_NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                   "nan", "null"]

# Headers of the vendor's CSV files and the declared columns they hold.
VENDOR_HEADERS = {
    "fundamentals": {"Ticker Symbol": "ticker", "P/E": "pe", "ROE": "roe"},
    "securities": {"Ticker symbol": "ticker", "GICS Sector": "sector"},
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` (a parquet file or folder) inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def with_nan_as_null(df: DataFrame) -> DataFrame:
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw input with its declared schema, NaN normalised to null."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return with_nan_as_null(df)


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prices")


def read_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """The filings, without declared columns that the stored table lacks."""
    stored = spark.read.parquet(table_path(folder, "fundamentals")).columns
    filings = read_table(spark, folder, "fundamentals")
    return filings.select(*[column for column in filings.columns if column in stored])


def read_securities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "securities")


def read_signal_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signal_requests")


def _csv_columns(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, dict[str, tuple[Column, Column]]]:
    """The file as text, and per declared column that it has (cleaned text, typed value)."""
    text = (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", name == "securities").csv(path))
    headers = {VENDOR_HEADERS.get(name, {}).get(header, header): header for header in text.columns}
    columns = {}
    for field in SCHEMAS[name].fields:
        if field.name in headers:
            raw = F.col(f"`{headers[field.name]}`")
            cleaned = F.when(~F.trim(raw).isin(CSV_NULL_TOKENS), raw)
            # Exports write whole numbers as 2010.0 where a column has gaps.
            whole = isinstance(field.dataType, T.IntegralType)
            digits = F.regexp_replace(cleaned, r"\.0*$", "") if whole else cleaned
            columns[field.name] = cleaned, digits.try_cast(field.dataType)
    return text, columns


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a CSV export of one raw input (header row, declared types).

    Vendor headers are accepted beside the declared names, and columns that
    the file lacks are left out. Every pandas-style missing token becomes
    null: the file is read as text first, the tokens are nulled, and only then
    are columns cast, because a CSV scan accepts a single null token. A value
    that cannot be parsed is null too; ``count_unparsed`` reports those.
    """
    text, columns = _csv_columns(spark, path, name)
    return with_nan_as_null(text.select(*[value.alias(column) for column, (_, value) in columns.items()]))


def count_unparsed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Per column of a CSV export, how many values are present but cannot be
    parsed: ``table``, ``column``, ``n_unparsed``."""
    text, columns = _csv_columns(spark, path, name)
    counts = text.agg(*[F.count_if(cleaned.isNotNull() & value.isNull()).alias(column)
                        for column, (cleaned, value) in columns.items()])
    return counts.unpivot([], list(columns), "column", "n_unparsed").select(
        F.lit(name).alias("table"), "column", "n_unparsed")
