"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory holds the tables of :mod:`barflow.sources.schemas` as ``<name>.parquet``. Queries
that write output also take ``output_dir``; without one they write to a new directory under
``spark.checkpoint.dir``. Their dates default to those in :mod:`barflow.plans.defaults`.

Each ``*_sql`` module provides straightforward DuckDB SQL reference implementations of the queries
in the corresponding module. The tests compare the two.
"""
