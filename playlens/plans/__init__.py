"""Runnable jobs: each function reads the tables from a data folder and returns or stores a result.

Functions taking ``(spark, data_dir, ...)`` read the named tables from
``data_dir`` (one Parquet folder per table) and compose the operators of
:mod:`playlens.operators`. Parameters have defaults so that every job can be
run as is; pass your own values for production runs.
"""
