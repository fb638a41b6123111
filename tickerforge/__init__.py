"""tickerforge: equity price curation, trailing-return panels, buy/sell/hold
signal models and dashboard answers, all as Spark DataFrame and MLlib jobs."""

__version__ = "0.1.0"
