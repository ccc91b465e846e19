"""candlewick: market price-series analytics on Spark.

Batch and streaming jobs that turn landed quotes, ticks and candles into typed
tables, compute per-asset technical indicators, train and apply direction
classifiers, compare champion and challenger models, and watch for feature
drift. Every job is a DataFrame plan; see the README for the list.
"""

__all__ = ["session"]
