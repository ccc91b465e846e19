"""Runnable jobs: each reads the landed tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
documented defaults. Jobs that write output put it under a fresh folder of
the session's checkpoint root (see :mod:`candlewick.session`).
"""
