"""Structured Streaming jobs over the price landing folder and the request log."""
