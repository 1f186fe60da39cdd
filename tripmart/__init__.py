"""tripmart: taxi and for-hire trip analytics on Spark.

Loads monthly trip files idempotently, cleans them into a star schema, builds
revenue and percentile marts, runs data-quality checks, trains a tip model and
ingests new files and trip messages with Structured Streaming.  Every job is a
plain function from DataFrames to DataFrames so Catalyst sees one plan per write.
"""

__all__ = ["session", "feeds"]
