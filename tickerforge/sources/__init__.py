"""Readers of the raw inputs (declared schemas) and writers of job outputs."""

from tickerforge.sources.schemas import (
    FUNDAMENTALS_SCHEMA,
    PRICES_SCHEMA,
    SECURITIES_SCHEMA,
    SIGNAL_REQUESTS_SCHEMA,
)
from tickerforge.sources.tables import (
    read_csv_table,
    read_fundamentals,
    read_prices,
    read_securities,
    read_signal_requests,
    table_path,
)

__all__ = [
    "FUNDAMENTALS_SCHEMA",
    "PRICES_SCHEMA",
    "SECURITIES_SCHEMA",
    "SIGNAL_REQUESTS_SCHEMA",
    "read_csv_table",
    "read_fundamentals",
    "read_prices",
    "read_securities",
    "read_signal_requests",
    "table_path",
]
