"""Batch jobs.

Functions named for an action (``write_...``, ``train_...``) take input and output paths. Functions that take
``(spark, data_dir)`` expose the same jobs as predefined queries over a folder of Parquet tables: they return the
result and write any files to the application's scratch folder.

Each ``*_sql`` module holds the DuckDB reference queries that the tests compare its sibling module against.
"""
