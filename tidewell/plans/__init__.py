"""End-to-end jobs, from input tables to results.

A job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``out_dir``, which defaults to scratch space that lasts for the lifetime of the application. The ``*_sql``
modules contain equivalent DuckDB reference queries, which the tests compare the jobs against.
"""
