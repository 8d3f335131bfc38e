"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

A data folder holds the Parquet datasets listed in :mod:`logcells.sources.datasets`. Queries never
modify it: those that load or rewrite a table use a temporary table in shared scratch space.
"""
